"""Order jobs over ``order_log`` and ``pay_log``: timeouts, reconciliation, joins and funnels.

Times are ``epoch_s`` text, trimmed and read as whole UTC seconds; rows whose time does not
parse are ignored by the time-based jobs. Per-order "first event" picks are aggregates
(``min`` of a ``(time, arrival_seq)`` struct) with map-side partial aggregation, so an order
with many events never needs a sort of its whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.time import parse_whole_seconds, seconds_ts
from eventlens.operators.running import keyed_neighbors, time_bucket
from eventlens.session import prepare

HOUR_S = 3600
ORDER = ["t", "arrival_seq"]


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events, one per delivery, with parsed time ``t`` (null when unparseable)."""
    df = tables.deliveries(tables.read(spark, tables_dir, "order_log"))
    return df.withColumn("t", parse_whole_seconds("epoch_s"))


def receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.deliveries(tables.read(spark, tables_dir, "pay_log"))
    return df.withColumn("t", parse_whole_seconds("epoch_s"))


def timeout_pattern(events: DataFrame, within_s: int = 5) -> DataFrame:
    """Creates not directly followed by another event of the order before ``create + within_s``."""
    e = events.where(F.col("t").isNotNull())
    n = keyed_neighbors(e, ["order_id"], ORDER, time_bucket("t", HOUR_S), ["event_type"], lags=0, leads=1)
    deadline = F.col("t") + within_s
    out = n.where((F.col("event_type") == "create") & (F.col("next_1").isNull() | (F.col("next_1.t") >= deadline)))
    return out.select("order_id", seconds_ts("t").alias("created_at"), seconds_ts(deadline).alias("deadline"))


def timeout_timer(events: DataFrame, within_s: int = 5) -> DataFrame:
    """Orders with no non-create event at or before five seconds after the first create."""
    e = events.where(F.col("t").isNotNull())
    firsts = e.where(F.col("event_type") == "create").groupBy("order_id").agg(F.min(F.struct(*ORDER)).alias("_c"))
    others = e.where(F.col("event_type") != "create").groupBy("order_id").agg(F.min("t").alias("_other"))
    j = firsts.join(others, "order_id", "left")
    deadline = F.col("_c.t") + within_s
    return j.where(F.col("_other").isNull() | (F.col("_other") > deadline)).select(
        "order_id", seconds_ts("_c.t").alias("created_at"), seconds_ts(deadline).alias("deadline")
    )


def reconcile(events: DataFrame, pays: DataFrame, tolerance_s: int = 5) -> DataFrame:
    """Pair each order's first pay event with its first receipt within ``tolerance_s`` (inclusive)."""
    first_pay = events.where(F.col("t").isNotNull() & (F.col("event_type") == "pay")).groupBy("order_id").agg(
        F.min(F.struct(*ORDER))["t"].alias("paid")
    )
    first_receipt = pays.where(F.col("t").isNotNull()).groupBy("order_id").agg(
        F.min(F.struct("t", "arrival_seq", "channel")).alias("_r")
    ).select("order_id", F.col("_r.t").alias("received"), F.col("_r.channel").alias("channel"))
    j = first_pay.join(first_receipt, "order_id", "full")
    matched = F.col("paid").isNotNull() & F.col("received").isNotNull() & (F.abs(F.col("paid") - F.col("received")) <= tolerance_s)
    m = j.where(matched).select("order_id", seconds_ts("paid").alias("paid_at"), seconds_ts("received").alias("receipt_at"),
                                "channel", F.lit("matched").alias("status"))
    rest = j.where(~matched)
    uo = rest.where(F.col("paid").isNotNull()).select(
        "order_id", seconds_ts("paid").alias("paid_at"), F.lit(None).cast("timestamp").alias("receipt_at"),
        F.lit(None).cast("string").alias("channel"), F.lit("unmatched_order").alias("status"))
    up = rest.where(F.col("received").isNotNull()).select(
        "order_id", F.lit(None).cast("timestamp").alias("paid_at"), seconds_ts("received").alias("receipt_at"),
        "channel", F.lit("unmatched_payment").alias("status"))
    return m.unionByName(uo).unionByName(up)


def payment_join(events: DataFrame, pays: DataFrame) -> DataFrame:
    """Every (create, receipt) pair of the same order id."""
    c = events.where(F.col("event_type") == "create").select(
        "order_id", seconds_ts("t").alias("created_at"), F.col("arrival_seq").alias("create_seq"))
    p = pays.select("order_id", seconds_ts("t").alias("paid_at"), "channel", F.col("arrival_seq").alias("receipt_seq"))
    return c.join(p, "order_id", "inner").select("order_id", "created_at", "paid_at", "channel", "create_seq", "receipt_seq")


def event_stream(events: DataFrame, pays: DataFrame) -> DataFrame:
    """Orders and receipts as one typed event stream (a tagged union, not a join)."""
    o = events.select(F.lit("order").alias("source"), "order_id", F.col("event_type").alias("kind"),
                      seconds_ts("t").alias("event_time"), "arrival_seq")
    p = pays.select(F.lit("payment").alias("source"), "order_id", F.col("channel").alias("kind"),
                    seconds_ts("t").alias("event_time"), "arrival_seq")
    return o.unionByName(p)


def funnel_hourly(events: DataFrame, pays: DataFrame) -> DataFrame:
    """Per UTC hour of an order's first create: created, timed out, matched and unmatched orders."""
    e = events.where(F.col("t").isNotNull())
    firsts = e.where(F.col("event_type") == "create").groupBy("order_id").agg(F.min("t").alias("c"))
    timed = timeout_timer(events).select("order_id", F.lit(1).alias("_to"))
    rec = reconcile(events, pays)
    matched = rec.where(F.col("status") == "matched").select("order_id", F.lit(1).alias("_m"))
    unmatched = rec.where(F.col("status") == "unmatched_order").select("order_id", F.lit(1).alias("_u"))
    j = firsts.join(timed, "order_id", "left").join(matched, "order_id", "left").join(unmatched, "order_id", "left")
    hour = seconds_ts(F.floor(F.col("c") / HOUR_S) * HOUR_S)
    return j.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("created"), F.count("_to").alias("timed_out"),
        F.count("_m").alias("matched"), F.count("_u").alias("unmatched_orders"),
    )


def payment_delays(events: DataFrame) -> DataFrame:
    """Orders created per UTC hour, those paid, and the median and 95th-percentile delay in seconds.

    Percentiles are delays that occur. They are read off the running number of orders per distinct
    delay, so an hour's orders are never gathered.
    """
    def first(kind: str) -> Column:
        return F.min(F.when(F.col("event_type") == kind, F.col("t")))

    orders = events.groupBy("order_id").agg(first("create").alias("created"), first("pay").alias("paid")).where(F.col("created").isNotNull())
    counts = orders.groupBy(F.floor(F.col("created") / HOUR_S).alias("hour"), (F.col("paid") - F.col("created")).alias("delay")).agg(F.count("*").alias("n"))
    paid = F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)
    hour = Window.partitionBy("hour")
    ranked = counts.withColumn("upto", F.sum(paid).over(hour.orderBy("delay"))).withColumn("paid", F.sum(paid).over(hour))

    def reached(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("paid") * percent, F.col("delay")))

    out = ranked.groupBy("hour").agg(F.sum("n").alias("orders"), F.max("paid").alias("paid_orders"), reached(50).alias("median_s"), reached(95).alias("p95_s"))
    return out.select(seconds_ts(F.col("hour") * HOUR_S).alias("hour_start"), "orders", "paid_orders", "median_s", "p95_s")


def run_payment_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_delays(order_events(prepare(spark), tables_dir))


def run_timeout_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeout_pattern(order_events(prepare(spark), tables_dir))


def run_timeout_timer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeout_timer(order_events(prepare(spark), tables_dir))


def run_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return reconcile(order_events(spark, tables_dir), receipts(spark, tables_dir))


def run_payment_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return payment_join(order_events(spark, tables_dir), receipts(spark, tables_dir))


def run_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return event_stream(order_events(spark, tables_dir), receipts(spark, tables_dir))


def run_funnel_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return funnel_hourly(order_events(spark, tables_dir), receipts(spark, tables_dir))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_ORDERS = """(SELECT *, CASE WHEN regexp_full_match(trim(epoch_s), '[+-]?[0-9]{1,18}') THEN CAST(trim(epoch_s) AS BIGINT) END AS t
  FROM (SELECT DISTINCT * FROM order_log))"""
_PAYS = """(SELECT *, CASE WHEN regexp_full_match(trim(epoch_s), '[+-]?[0-9]{1,18}') THEN CAST(trim(epoch_s) AS BIGINT) END AS t
  FROM (SELECT DISTINCT * FROM pay_log))"""

ORDER_TIMEOUT_PATTERN_SQL = f"""
WITH e AS (SELECT *, lead(t) OVER (PARTITION BY order_id ORDER BY t, arrival_seq) AS nt FROM {_ORDERS} WHERE t IS NOT NULL)
SELECT order_id, epoch_ms(t * 1000) AS created_at, epoch_ms((t + 5) * 1000) AS deadline
FROM e WHERE event_type = 'create' AND (nt IS NULL OR nt >= t + 5)
"""

ORDER_TIMEOUT_TIMER_SQL = f"""
WITH c AS (SELECT order_id, min(t) AS c FROM {_ORDERS} WHERE t IS NOT NULL AND event_type = 'create' GROUP BY 1)
SELECT order_id, epoch_ms(c * 1000) AS created_at, epoch_ms((c + 5) * 1000) AS deadline FROM c
WHERE NOT EXISTS (SELECT 1 FROM {_ORDERS} o WHERE o.order_id = c.order_id AND o.t IS NOT NULL
                  AND o.event_type <> 'create' AND o.t <= c.c + 5)
"""

ORDER_PAY_RECONCILE_SQL = f"""
WITH p AS (SELECT order_id, min(t) AS paid FROM {_ORDERS} WHERE t IS NOT NULL AND event_type = 'pay' GROUP BY 1),
r AS (SELECT order_id, arg_min(t, (t, arrival_seq)) AS received, arg_min(channel, (t, arrival_seq)) AS channel
      FROM {_PAYS} WHERE t IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(p.order_id, r.order_id) AS order_id, paid, received, channel,
             paid IS NOT NULL AND received IS NOT NULL AND abs(paid - received) <= 5 AS m
      FROM p FULL JOIN r ON p.order_id = r.order_id)
SELECT order_id, epoch_ms(paid * 1000) AS paid_at, epoch_ms(received * 1000) AS receipt_at, channel, 'matched' AS status FROM j WHERE m
UNION ALL SELECT order_id, epoch_ms(paid * 1000), NULL, NULL, 'unmatched_order' FROM j WHERE NOT m AND paid IS NOT NULL
UNION ALL SELECT order_id, NULL, epoch_ms(received * 1000), channel, 'unmatched_payment' FROM j WHERE NOT m AND received IS NOT NULL
"""

ORDER_PAYMENT_JOIN_SQL = f"""
SELECT o.order_id, epoch_ms(o.t * 1000) AS created_at, epoch_ms(p.t * 1000) AS paid_at, p.channel,
       o.arrival_seq AS create_seq, p.arrival_seq AS receipt_seq
FROM {_ORDERS} o JOIN {_PAYS} p ON o.order_id = p.order_id WHERE o.event_type = 'create'
"""

ORDER_EVENT_STREAM_SQL = f"""
SELECT 'order' AS source, order_id, event_type AS kind, epoch_ms(t * 1000) AS event_time, arrival_seq FROM {_ORDERS}
UNION ALL SELECT 'payment', order_id, channel, epoch_ms(t * 1000), arrival_seq FROM {_PAYS}
"""

ORDER_FUNNEL_HOURLY_SQL = f"""
WITH f AS (SELECT order_id, min(t) AS c FROM {_ORDERS} WHERE t IS NOT NULL AND event_type = 'create' GROUP BY 1),
tt AS (SELECT order_id FROM ({ORDER_TIMEOUT_TIMER_SQL})),
rc AS ({ORDER_PAY_RECONCILE_SQL})
SELECT epoch_ms((c // 3600) * 3600000) AS hour_start, count(*) AS created,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM tt)) AS timed_out,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM rc WHERE status = 'matched')) AS matched,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM rc WHERE status = 'unmatched_order')) AS unmatched_orders
FROM f GROUP BY 1
"""

PAYMENT_DELAY_REPORT_SQL = f"""
WITH o AS (SELECT order_id, min(t) FILTER (WHERE event_type = 'create') AS created, min(t) FILTER (WHERE event_type = 'pay') AS paid
           FROM {_ORDERS} GROUP BY 1)
SELECT epoch_ms((created // 3600) * 3600000) AS hour_start, count(*) AS orders, count(paid) AS paid_orders,
       quantile_disc(paid - created, 0.5) AS median_s, quantile_disc(paid - created, 0.95) AS p95_s
FROM o WHERE created IS NOT NULL GROUP BY 1
"""
