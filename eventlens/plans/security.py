"""Login security jobs over ``login_log``: failure pairs, patterns, bursts and digests.

A failure is ``event_type = 'fail'`` exactly; anything else is a success. Each user's events
are ordered by ``(epoch_s, arrival_seq)``. Adjacent-event patterns read neighbouring rows with
:func:`~eventlens.operators.running.keyed_neighbors`, split by event-time hour so a user with
a huge history does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.time import seconds_ts, utc_day_of_seconds
from eventlens.operators.running import B, keyed_neighbors, prefix_aggregate, time_bucket
from eventlens.session import prepare

HOUR_S = 3600
ORDER = ["epoch_s", "arrival_seq"]


def logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.read(spark, tables_dir, "login_log")
    return tables.deliveries(df).withColumn("is_fail", F.col("event_type") == "fail")


def _hour() -> F.Column:
    return time_bucket("epoch_s", HOUR_S)


def fail_sequences(df: DataFrame, steps: int, within_s: int) -> DataFrame:
    """Runs of ``steps`` adjacent failures whose last minus first time is below ``within_s``."""
    n = keyed_neighbors(df, ["user_id"], ORDER, _hour(), ["is_fail"], lags=steps - 1)
    cond = F.col("is_fail")
    for i in range(1, steps):
        cond = cond & F.coalesce(F.col(f"prev_{i}.is_fail"), F.lit(False))
    cond = cond & (F.col("epoch_s") - F.col(f"prev_{steps - 1}.epoch_s") < within_s)
    return n.where(cond)


def fail_pairs(df: DataFrame, within_s: int = 2) -> DataFrame:
    p = fail_sequences(df, 2, within_s)
    return p.select("user_id", seconds_ts("prev_1.epoch_s").alias("first_fail"),
                    seconds_ts("epoch_s").alias("last_fail"), F.col("arrival_seq").alias("last_seq"))


def fail_sequence(df: DataFrame, within_s: int = 3) -> DataFrame:
    p = fail_sequences(df, 2, within_s)
    return p.select("user_id", seconds_ts("prev_1.epoch_s").alias("first_fail"),
                    seconds_ts("epoch_s").alias("second_fail"), F.col("arrival_seq").alias("second_seq"))


def fail_triples(df: DataFrame, within_s: int = 10) -> DataFrame:
    p = fail_sequences(df, 3, within_s)
    return p.select("user_id", seconds_ts("prev_2.epoch_s").alias("t1"), seconds_ts("prev_1.epoch_s").alias("t2"),
                    seconds_ts("epoch_s").alias("t3"), F.col("arrival_seq").alias("last_seq"))


def fail_bursts(df: DataFrame, min_fails: int = 3, within_s: int = 5) -> DataFrame:
    """One alert per failure streak with at least ``min_fails`` failures within ``within_s`` of its start."""
    n = keyed_neighbors(df, ["user_id"], ORDER, _hour(), ["is_fail"], lags=1)
    starts = n.withColumn("_start", F.col("is_fail") & ~F.coalesce(F.col("prev_1.is_fail"), F.lit(False)))
    marked = prefix_aggregate(
        starts, ["user_id"], ORDER, _hour(),
        {"_streak": ("max", F.when(F.col("_start"), F.struct(*ORDER)))},
    )
    fails = marked.where("is_fail")
    return (
        fails.groupBy("user_id", F.col("_streak.epoch_s").alias("f"), F.col("_streak.arrival_seq").alias("first_seq"))
        .agg(F.count_if(F.col("epoch_s") < F.col("_streak.epoch_s") + within_s).alias("fails"))
        .where(F.col("fails") >= min_fails)
        .select("user_id", seconds_ts("f").alias("first_fail"), "fails", "first_seq")
    )


def running_ip_list(df: DataFrame) -> DataFrame:
    """Per user, after every event, all addresses seen so far in event order (repeats kept).

    The output itself grows quadratically with a user's history. Lists are built per
    (user, hour) and prefixed with the concatenated lists of the user's earlier hours.
    """
    d = df.withColumn(B, _hour())
    w = Window.partitionBy("user_id", B).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_within", F.collect_list("ip").over(w))
    per_hour = d.groupBy("user_id", B).agg(
        F.transform(F.array_sort(F.collect_list(F.when(F.col("ip").isNotNull(), F.struct(*ORDER, "ip")))),
                    lambda x: x["ip"]).alias("_hour_ips")
    )
    earlier = Window.partitionBy("user_id").orderBy(B).rowsBetween(Window.unboundedPreceding, -1)
    before = per_hour.select("user_id", B, F.flatten(F.collect_list("_hour_ips").over(earlier)).alias("_before"))
    j = d.join(before, ["user_id", B], "left")
    return j.select("user_id", "arrival_seq", F.concat(F.coalesce("_before", F.array().cast("array<string>")), "_within").alias("ips"))


def alerts_daily(df: DataFrame) -> DataFrame:
    """Per user and UTC day with any pair or burst alert: failures, pairs, bursts, addresses."""
    pairs = fail_pairs(df).groupBy("user_id", F.to_date("last_fail").alias("day")).agg(F.count(F.lit(1)).alias("pairs"))
    bursts = fail_bursts(df).groupBy("user_id", F.to_date("first_fail").alias("day")).agg(F.count(F.lit(1)).alias("bursts"))
    fails = df.where("is_fail").groupBy("user_id", utc_day_of_seconds("epoch_s").alias("day")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("ip").alias("addresses")
    )
    alerted = pairs.join(bursts, ["user_id", "day"], "full")
    return alerted.join(fails, ["user_id", "day"], "left").select(
        "user_id", "day", F.coalesce("failures", F.lit(0)).alias("failures"),
        F.coalesce("pairs", F.lit(0)).alias("pairs"), F.coalesce("bursts", F.lit(0)).alias("bursts"),
        F.coalesce("addresses", F.lit(0)).alias("addresses"),
    )


def run_fail_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fail_pairs(logins(prepare(spark), tables_dir))


def run_fail_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fail_sequence(logins(prepare(spark), tables_dir))


def run_fail_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fail_triples(logins(prepare(spark), tables_dir))


def run_fail_burst(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fail_bursts(logins(prepare(spark), tables_dir))


def run_running_ip_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_ip_list(logins(prepare(spark), tables_dir))


def run_alerts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts_daily(logins(prepare(spark), tables_dir))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_LOGINS = """(SELECT *, lag(event_type) OVER w = 'fail' AS prev_fail, lag(epoch_s) OVER w AS prev_t,
        lag(event_type, 2) OVER w = 'fail' AS prev2_fail, lag(epoch_s, 2) OVER w AS prev2_t
  FROM (SELECT DISTINCT * FROM login_log) WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, arrival_seq))"""

LOGIN_FAIL_PAIRS_SQL = f"""
SELECT user_id, epoch_ms(prev_t * 1000) AS first_fail, epoch_ms(epoch_s * 1000) AS last_fail, arrival_seq AS last_seq
FROM {_LOGINS} WHERE event_type = 'fail' AND prev_fail AND epoch_s - prev_t < 2
"""

LOGIN_FAIL_SEQUENCE_SQL = f"""
SELECT user_id, epoch_ms(prev_t * 1000) AS first_fail, epoch_ms(epoch_s * 1000) AS second_fail, arrival_seq AS second_seq
FROM {_LOGINS} WHERE event_type = 'fail' AND prev_fail AND epoch_s - prev_t < 3
"""

LOGIN_FAIL_TRIPLES_SQL = f"""
SELECT user_id, epoch_ms(prev2_t * 1000) AS t1, epoch_ms(prev_t * 1000) AS t2, epoch_ms(epoch_s * 1000) AS t3,
       arrival_seq AS last_seq
FROM {_LOGINS} WHERE event_type = 'fail' AND prev_fail AND prev2_fail AND epoch_s - prev2_t < 10
"""

LOGIN_FAIL_BURST_SQL = f"""
WITH s AS (SELECT *, event_type = 'fail' AND coalesce(NOT prev_fail, true) AS is_start FROM {_LOGINS}),
k AS (SELECT *, max(CASE WHEN is_start THEN {{'t': epoch_s, 's': arrival_seq}} END)
                 OVER (PARTITION BY user_id ORDER BY epoch_s, arrival_seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak FROM s)
SELECT user_id, epoch_ms(streak.t * 1000) AS first_fail, count(*) FILTER (WHERE epoch_s < streak.t + 5) AS fails,
       streak.s AS first_seq
FROM k WHERE event_type = 'fail' GROUP BY user_id, streak HAVING fails >= 3
"""

LOGIN_RUNNING_IP_LIST_SQL = """
SELECT user_id, arrival_seq,
       list_filter(list(ip) OVER (PARTITION BY user_id ORDER BY epoch_s, arrival_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), lambda x: x IS NOT NULL) AS ips
FROM (SELECT DISTINCT * FROM login_log)
"""

LOGIN_ALERTS_DAILY_SQL = f"""
WITH p AS (SELECT user_id, CAST(epoch_ms(epoch_s * 1000) AS DATE) AS day, count(*) AS pairs FROM {_LOGINS}
           WHERE event_type = 'fail' AND prev_fail AND epoch_s - prev_t < 2 GROUP BY ALL),
b AS (SELECT user_id, CAST(first_fail AS DATE) AS day, count(*) AS bursts FROM ({LOGIN_FAIL_BURST_SQL}) GROUP BY ALL),
f AS (SELECT user_id, CAST(epoch_ms(epoch_s * 1000) AS DATE) AS day, count(*) AS failures,
             count(DISTINCT ip) AS addresses FROM (SELECT DISTINCT * FROM login_log) WHERE event_type = 'fail' GROUP BY ALL),
a AS (SELECT user_id, day FROM p UNION SELECT user_id, day FROM b)
SELECT a.user_id, a.day, coalesce(f.failures, 0) AS failures, coalesce(p.pairs, 0) AS pairs,
       coalesce(b.bursts, 0) AS bursts, coalesce(f.addresses, 0) AS addresses
FROM a LEFT JOIN p USING (user_id, day) LEFT JOIN b USING (user_id, day) LEFT JOIN f USING (user_id, day)
"""
