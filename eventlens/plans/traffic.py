"""Shop traffic jobs over the click log: hot items, page views and visitor counts.

The click log is ``user_behavior``; a page view is ``behavior = 'pv'`` exactly. Event time is
``epoch_s`` (UTC seconds). Every job counts one row per delivery (``arrival_seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.hashing import DEFAULT_BITS, bitmap_position
from eventlens.operators.joins import asof_lookup, latest_per_key, lookup
from eventlens.operators.ranking import ranking_report, top_n
from eventlens.operators.running import prefix_aggregate, seq_bucket
from eventlens.operators.windows import window_count, window_distinct_count, window_sums
from eventlens.session import prepare, work_dir
from eventlens.sinks.files import write_table

HOUR_S = 3600
FIVE_MIN_S = 300


def page_view_rows(clicks: DataFrame) -> DataFrame:
    """Page views with a known event time, one per delivery."""
    return tables.deliveries(
        clicks.where((F.col("behavior") == "pv") & F.col("epoch_s").isNotNull())
    )


def hot_items(clicks: DataFrame, n: int = 3, size_s: int = HOUR_S, slide_s: int = FIVE_MIN_S) -> DataFrame:
    """The ``n`` most viewed items of every sliding window, ties broken by item id."""
    views = page_view_rows(clicks.select("item_id", "behavior", "epoch_s", "arrival_seq"))
    counts = window_count(views, "epoch_s", size_s, slide_s, ["item_id"], "views")
    ranked = top_n(counts, ["window_end"], [F.col("views").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "item_id", "views", "rnk")


def run_hot_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hot-items batch job: rank, write the ranking partitioned by day of window end, read it back."""
    prepare(spark)
    ranking = hot_items(tables.read(spark, tables_dir, "user_behavior"))
    out = out_dir or work_dir(spark, "hot_items")
    write_table(ranking.withColumn("day", F.to_date("window_end")), out, ["day"])
    return spark.read.parquet(out).select("window_end", "item_id", "views", "rnk")


# Reference SQL for hot_items (DuckDB, tables as views). Copies share arrival_seq and are
# exact, so DISTINCT keeps one row per delivery.
HOT_ITEMS_SQL = """
WITH v AS (SELECT DISTINCT item_id, epoch_s, arrival_seq FROM user_behavior
           WHERE behavior = 'pv' AND epoch_s IS NOT NULL),
w AS (SELECT (epoch_s // 300 + 1 + k) * 300 AS end_s, item_id FROM v, range(0, 12) t(k)),
c AS (SELECT end_s, item_id, count(*) AS views FROM w GROUP BY ALL)
SELECT epoch_ms(end_s * 1000) AS window_end, item_id, views,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY views DESC, item_id) AS INTEGER) AS rnk
FROM c QUALIFY rnk <= 3
"""


# --- page views and visitors -----------------------------------------------------------------

def page_views(clicks: DataFrame, size_s: int = HOUR_S, slide_s: int = FIVE_MIN_S) -> DataFrame:
    views = page_view_rows(clicks.select("behavior", "epoch_s", "arrival_seq"))
    return window_count(views, "epoch_s", size_s, slide_s, [], "pv").select("window_end", "pv")


def _pv(clicks: DataFrame) -> DataFrame:
    return clicks.where((F.col("behavior") == "pv") & F.col("epoch_s").isNotNull())


def unique_visitors(clicks: DataFrame, size_s: int = HOUR_S, slide_s: int | None = None) -> DataFrame:
    """Exact distinct users among page views per window (tumbling unless ``slide_s``)."""
    return window_distinct_count(_pv(clicks), "epoch_s", size_s, slide_s, "user_id", count_name="uv").select(
        "window_end", "uv")


def unique_visitors_bitmap(clicks: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Visitors per hour as the number of distinct bitmap positions of their ids."""
    pos = _pv(clicks).withColumn("_pos", bitmap_position("user_id", bits))
    return window_distinct_count(pos, "epoch_s", HOUR_S, None, "_pos", count_name="visitors").select(
        "window_end", "visitors")


def unique_visitors_approx(clicks: DataFrame, lg_entries: int = 12) -> DataFrame:
    """Approximate distinct users per hour with a theta sketch of fixed size.

    The sketch is exact while an hour has fewer distinct users than its nominal entries
    (2**lg_entries) and keeps a relative standard error of about 2**(-lg_entries/2) beyond,
    in bounded memory per hour; partial sketches merge across tasks.
    """
    pv = _pv(clicks).withColumn("_end", (F.floor(F.col("epoch_s") / HOUR_S) + 1) * HOUR_S)
    agg = pv.groupBy("_end").agg(F.theta_sketch_agg("user_id", lg_entries).alias("_sk"))
    return agg.select(F.timestamp_seconds("_end").alias("window_end"),
                      F.theta_sketch_estimate("_sk").cast("double").alias("visitors_estimate"))


def running_window_visitors(clicks: DataFrame, bits: int = DEFAULT_BITS, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """After every page view, the distinct bitmap positions of its hour so far, in arrival order.

    A position counts from its first arrival in the hour, so the running count is a running
    sum of first-arrival flags per hour, computed over arrival ranges (see
    :func:`~eventlens.operators.running.prefix_aggregate`). Copies are dropped by ``arrival_seq``, and
    the flags are joined by it, so page views stay where they are for the join.
    """
    hour = ((F.floor(F.col("epoch_s") / HOUR_S) + 1) * HOUR_S).alias("_hour")
    pv = page_view_rows(clicks.select("user_id", "behavior", "epoch_s", "arrival_seq")).select("user_id", hour, "arrival_seq")
    known = pv.where("user_id IS NOT NULL AND _hour IS NOT NULL")
    firsts = known.groupBy("_hour", bitmap_position("user_id", bits).alias("_pos")).agg(F.min("arrival_seq").alias("arrival_seq"))
    flags = firsts.where("arrival_seq IS NOT NULL").select("_hour", "arrival_seq", F.lit(1).alias("_first"))
    flagged = pv.join(flags.drop("_hour"), "arrival_seq", "left")
    # Each range of an hour needs a total, also one without a first arrival. Copies do not change it.
    seen = _pv(clicks)
    ranges = seen.select(hour, "arrival_seq").unionByName(flags, allowMissingColumns=True)
    out = prefix_aggregate(flagged, ["_hour"], ["arrival_seq"], seq_bucket(seen, "arrival_seq", rows_per_bucket),
                           {"visitors": ("count", F.col("_first"))}, totals_of=ranges)
    return out.select("arrival_seq", F.timestamp_seconds("_hour").alias("window_end"), "user_id", "visitors")


def window_mean_event_time(clicks: DataFrame, size_s: int = HOUR_S, slide_s: int = FIVE_MIN_S) -> DataFrame:
    """Mean event time of each item's page views per sliding window, whole milliseconds (truncated)."""
    views = page_view_rows(clicks.select("item_id", "behavior", "epoch_s", "arrival_seq"))
    ms = (F.col("epoch_s") * 1000).cast("decimal(38,0)")
    out = window_sums(views, "epoch_s", size_s, slide_s, ["item_id"], {"_total": ms}, "views")
    return out.select("window_end", "item_id", "views", F.expr("CAST(_total div views AS BIGINT)").alias("mean_ms"))


def category_sliding_count(clicks: DataFrame, size_s: int = HOUR_S, slide_s: int = FIVE_MIN_S) -> DataFrame:
    rows = tables.deliveries(
        clicks.select("category_id", "epoch_s", "arrival_seq").where(
            F.col("epoch_s").isNotNull() & F.col("category_id").isNotNull())
    )
    return window_count(rows, "epoch_s", size_s, slide_s, ["category_id"], "n").select("window_end", "category_id", "n")


def hot_items_report(ranking: DataFrame) -> DataFrame:
    """One text block per window: the window end, then 'No<rank>: item <id> views <n>' lines."""
    header = F.concat(F.lit("window end: "), F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"))
    line = F.format_string("No%d: item %d views %d", "rnk", "item_id", "views")
    return ranking_report(ranking, "window_end", "rnk", line, header)


def hourly_traffic_summary(clicks: DataFrame) -> DataFrame:
    """Per UTC hour: page views, visitors, purchases, buyers and buyer/visitor conversion.

    Rows are reduced to one per (hour, user) first, so the two distinct counts become plain
    counts of flags with partial aggregation and no expansion of the input.
    """
    d = tables.deliveries(clicks.select("user_id", "behavior", "epoch_s", "arrival_seq").where(F.col("epoch_s").isNotNull()))
    hour = F.floor(F.col("epoch_s") / HOUR_S) * HOUR_S
    per_user = d.groupBy(hour.alias("_h"), "user_id").agg(
        F.count_if(F.col("behavior") == "pv").alias("_pv"), F.count_if(F.col("behavior") == "buy").alias("_buy"),
    )
    out = per_user.groupBy("_h").agg(
        F.sum("_pv").alias("pv"), F.count_if(F.col("_pv") > 0).alias("uv"),
        F.sum("_buy").alias("buys"), F.count_if(F.col("_buy") > 0).alias("buyers"),
    )
    return out.select(
        F.timestamp_seconds("_h").alias("hour_start"), "pv", "uv", "buys", "buyers",
        F.when(F.col("uv") > 0, F.col("buyers") / F.col("uv")).alias("conversion"),
    )


def sql_behavior_totals(spark: SparkSession, clicks: DataFrame, view: str = "user_behavior_feed") -> DataFrame:
    """Register the click log as a named table and total rows per behaviour in SQL."""
    clicks.createOrReplaceTempView(view)
    return spark.sql(f"SELECT behavior, count(*) AS total FROM {view} GROUP BY behavior")


# --- category dimension ---------------------------------------------------------------------

def current_labels(labels: DataFrame) -> DataFrame:
    """One row per category: the label of its latest version (greatest label among ties)."""
    return latest_per_key(labels, ["category_id"], ["updated_ms", "label"], "label")


def category_lookup(clicks: DataFrame, labels: DataFrame, default: str = "unknown") -> DataFrame:
    c = tables.deliveries(clicks.select("arrival_seq", "item_id", "category_id"))
    out = lookup(c, current_labels(labels), "category_id", "label", default)
    return out.select("arrival_seq", "item_id", "category_id", "label")


def category_asof(clicks: DataFrame, labels: DataFrame) -> DataFrame:
    c = tables.deliveries(clicks.select("arrival_seq", "category_id", "epoch_s"))
    out = asof_lookup(c, labels.select("category_id", "updated_ms", "label"), "category_id",
                      F.col("epoch_s") * 1000, "updated_ms", "label")
    return out.select("arrival_seq", "category_id", "epoch_s", "label")


def hot_categories(clicks: DataFrame, labels: DataFrame, n: int = 3) -> DataFrame:
    views = page_view_rows(clicks.select("category_id", "behavior", "epoch_s", "arrival_seq")).where(
        F.col("category_id").isNotNull())
    counts = window_count(views, "epoch_s", HOUR_S, FIVE_MIN_S, ["category_id"], "views")
    ranked = top_n(counts, ["window_end"], [F.col("views").desc(), F.col("category_id").asc()], n)
    out = lookup(ranked, current_labels(labels), "category_id", "label", "unknown")
    return out.select("window_end", "rnk", "category_id", "label", "views")


def write_label_file(labels: DataFrame, path: str) -> str:
    """Write the dimension as one text file of ``category_id,label`` lines in version order."""
    lines = labels.orderBy("category_id", "updated_ms", "label").select(
        F.concat_ws(",", F.col("category_id").cast("string"), F.coalesce("label", F.lit(""))).alias("value"))
    lines.coalesce(1).write.mode("overwrite").text(path)
    return path


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Load an ``id,label`` file; the last line for an id wins and an empty label is a miss."""
    raw = spark.read.text(path).select(F.monotonically_increasing_id().alias("_line"), "value")
    parts = raw.select("_line", F.split("value", ",", 2).alias("_p"))
    kv = parts.select("_line", F.try_element_at("_p", F.lit(1)).cast("int").alias("category_id"),
                      F.try_element_at("_p", F.lit(2)).alias("label"))
    last = kv.groupBy("category_id").agg(F.max(F.struct("_line", "label"))["label"].alias("label"))
    return last.where(F.col("label") != "")


def category_lookup_file(spark: SparkSession, clicks: DataFrame, label_file: str, default: str = "unknown") -> DataFrame:
    """Enrich page views from the label file, broadcast once to every executor."""
    c = tables.deliveries(clicks.where(F.col("behavior") == "pv").select("arrival_seq", "category_id"))
    out = lookup(c, read_label_file(spark, label_file), "category_id", "label", default)
    return out.select("arrival_seq", "category_id", "label")


# --- jobs -----------------------------------------------------------------------------------

def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read(prepare(spark), tables_dir, "user_behavior")


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read(spark, tables_dir, "category_labels")


def run_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_views(_clicks(spark, tables_dir))


def run_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_visitors(_clicks(spark, tables_dir))


def run_unique_visitors_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_visitors(_clicks(spark, tables_dir), HOUR_S, FIVE_MIN_S)


def run_unique_visitors_bitmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_visitors_bitmap(_clicks(spark, tables_dir))


def run_unique_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_visitors_approx(_clicks(spark, tables_dir))


def run_running_window_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_window_visitors(_clicks(spark, tables_dir))


def run_window_mean_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_mean_event_time(_clicks(spark, tables_dir))


def run_category_sliding_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_sliding_count(_clicks(spark, tables_dir))


def run_hot_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_report(hot_items(_clicks(spark, tables_dir)))


def run_hourly_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_traffic_summary(_clicks(spark, tables_dir))


def run_sql_behavior_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_behavior_totals(spark, _clicks(spark, tables_dir))


def run_category_lookup_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_lookup(_clicks(spark, tables_dir), _labels(spark, tables_dir))


def run_category_asof_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_asof(_clicks(spark, tables_dir), _labels(spark, tables_dir))


def run_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_categories(_clicks(spark, tables_dir), _labels(spark, tables_dir))


def run_category_lookup_file(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Write the label file, then enrich page views from it."""
    clicks = _clicks(spark, tables_dir)
    path = write_label_file(_labels(spark, tables_dir), f"{work or work_dir(spark, 'category_lookup_file')}/labels")
    return category_lookup_file(spark, clicks, path)


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_PV = "(SELECT DISTINCT * FROM user_behavior WHERE behavior = 'pv' AND epoch_s IS NOT NULL)"
_SLIDE = "(SELECT *, (epoch_s // 300 + 1 + k) * 300 AS end_s FROM {src}, range(0, 12) t(k))"
_CURRENT = """(SELECT category_id, label FROM category_labels
  QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY updated_ms DESC, label DESC NULLS LAST) = 1)"""

PAGE_VIEWS_SQL = f"""
SELECT epoch_ms(end_s * 1000) AS window_end, count(*) AS pv FROM {_SLIDE.format(src=_PV)} GROUP BY end_s
"""

UNIQUE_VISITORS_SQL = f"""
SELECT epoch_ms((epoch_s // 3600 + 1) * 3600000) AS window_end, count(DISTINCT user_id) AS uv FROM {_PV} GROUP BY 1
"""

UNIQUE_VISITORS_SLIDING_SQL = f"""
SELECT epoch_ms(end_s * 1000) AS window_end, count(DISTINCT user_id) AS uv FROM {_SLIDE.format(src=_PV)} GROUP BY end_s
"""

_BITMAP_HASH = "list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)), lambda h, c: (h * 61 + c) % 65536, 0)"

UNIQUE_VISITORS_BITMAP_SQL = f"""
SELECT epoch_ms((epoch_s // 3600 + 1) * 3600000) AS window_end, count(DISTINCT {_BITMAP_HASH}) AS visitors
FROM {_PV} GROUP BY 1
"""

RUNNING_WINDOW_VISITORS_SQL = f"""
WITH p AS (SELECT arrival_seq, user_id, epoch_s // 3600 AS h, {_BITMAP_HASH} AS pos FROM {_PV}),
f AS (SELECT *, arrival_seq = min(arrival_seq) OVER (PARTITION BY h, pos) AS first FROM p)
SELECT arrival_seq, epoch_ms((h + 1) * 3600000) AS window_end, user_id,
       count(*) FILTER (WHERE first) OVER (PARTITION BY h ORDER BY arrival_seq
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visitors
FROM f
"""

WINDOW_MEAN_EVENT_TIME_SQL = f"""
SELECT epoch_ms(end_s * 1000) AS window_end, item_id, count(*) AS views,
       CAST(sum(CAST(epoch_s AS HUGEINT) * 1000) // count(*) AS BIGINT) AS mean_ms
FROM {_SLIDE.format(src=_PV)} GROUP BY end_s, item_id
"""

CATEGORY_SLIDING_COUNT_SQL = f"""
SELECT epoch_ms(end_s * 1000) AS window_end, category_id, count(*) AS n
FROM {_SLIDE.format(src="(SELECT DISTINCT * FROM user_behavior WHERE epoch_s IS NOT NULL AND category_id IS NOT NULL)")}
GROUP BY end_s, category_id
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH r AS ({HOT_ITEMS_SQL})
SELECT window_end, 'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No' || rnk || ': item ' || item_id || ' views ' || views, chr(10) ORDER BY rnk) AS report
FROM r GROUP BY window_end
"""

HOURLY_TRAFFIC_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_behavior WHERE epoch_s IS NOT NULL),
h AS (SELECT epoch_s // 3600 AS h, count(*) FILTER (WHERE behavior = 'pv') AS pv,
             count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS uv,
             count(*) FILTER (WHERE behavior = 'buy') AS buys,
             count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers FROM d GROUP BY 1)
SELECT epoch_ms(h * 3600000) AS hour_start, pv, uv, buys, buyers,
       CASE WHEN uv > 0 THEN buyers / uv END AS conversion FROM h
"""

SQL_BEHAVIOR_TOTALS_SQL = """
SELECT behavior, count(*) AS total FROM user_behavior GROUP BY behavior
"""

CATEGORY_LOOKUP_BROADCAST_SQL = f"""
SELECT c.arrival_seq, c.item_id, c.category_id, coalesce(l.label, 'unknown') AS label
FROM (SELECT DISTINCT * FROM user_behavior) c LEFT JOIN {_CURRENT} l ON c.category_id = l.category_id
"""

CATEGORY_LOOKUP_FILE_SQL = """
WITH f AS (SELECT category_id, coalesce(label, '') AS label FROM category_labels
           QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY updated_ms DESC, label DESC NULLS LAST) = 1)
SELECT c.arrival_seq, c.category_id, coalesce(nullif(f.label, ''), 'unknown') AS label
FROM (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'pv') c LEFT JOIN f ON c.category_id = f.category_id
"""

CATEGORY_ASOF_LABEL_SQL = """
WITH v AS (SELECT category_id, updated_ms, max(label) AS label FROM category_labels GROUP BY 1, 2)
SELECT c.arrival_seq, c.category_id, c.epoch_s,
       (SELECT v.label FROM v WHERE v.category_id = c.category_id
          AND v.updated_ms <= c.epoch_s * 1000 ORDER BY v.updated_ms DESC LIMIT 1) AS label
FROM (SELECT DISTINCT * FROM user_behavior) c
"""

HOT_CATEGORIES_SQL = f"""
WITH c AS (SELECT end_s, category_id, count(*) AS views
           FROM {_SLIDE.format(src="(SELECT DISTINCT * FROM user_behavior WHERE behavior = 'pv' AND epoch_s IS NOT NULL AND category_id IS NOT NULL)")}
           GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY end_s ORDER BY views DESC, category_id) AS INTEGER) AS rnk
      FROM c QUALIFY rnk <= 3)
SELECT epoch_ms(end_s * 1000) AS window_end, rnk, r.category_id, coalesce(l.label, 'unknown') AS label, views
FROM r LEFT JOIN {_CURRENT} l ON r.category_id = l.category_id
"""
