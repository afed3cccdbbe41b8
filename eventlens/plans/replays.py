"""Final results of the continuous jobs, replayed exactly over a table in arrival order.

A continuous job sees deliveries in ``arrival_seq`` order, and its watermark before a delivery
is the largest earlier event time (minus an allowed disorder). Replaying that rule over the
whole table gives the result the stream converges to, computed in parallel: the watermark is a
prefix maximum over arrival ranges (:func:`~eventlens.operators.lateness.with_watermark`).

* windowed jobs count a row in a window only while the window is still open, i.e. its end is
  after the watermark;
* keyed pattern jobs first drop deliveries whose own time is below the watermark, then run the
  batch pattern on what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.text import csv_field
from eventlens.functions.space import strip_space
from eventlens.operators.lateness import with_watermark
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import open_parts, sums_by_window, window_end_units
from eventlens.plans import ads, orders, security, traffic
from eventlens.session import prepare, work_dir
from eventlens.sinks import stores, topics
from eventlens.sources.ingest import parse_delimited

HOUR_S = 3600


def open_window_pairs(rows: DataFrame, time_s: str, size_s: int, slide_s: int | None, delay_s: int = 0) -> DataFrame:
    """(row, window) pairs whose window was still open when the row arrived."""
    w = with_watermark(rows, time_s, delay_s)
    pairs = w.withColumn("_end", F.explode(window_end_units(time_s, size_s, slide_s)))
    return pairs.where(F.col("wm_ms").isNull() | (F.col("_end") > F.col("wm_ms")))


def hot_items_ascending(clicks: DataFrame, n: int = 3) -> DataFrame:
    pv = traffic.page_view_rows(clicks.select("item_id", "behavior", "epoch_s", "arrival_seq"))
    pairs = open_window_pairs(pv.select("item_id", "epoch_s", "arrival_seq"), "epoch_s", HOUR_S, 300)
    counts = pairs.groupBy("_end", "item_id").agg(F.count(F.lit(1)).alias("views")).withColumn(
        "window_end", F.timestamp_seconds("_end"))
    ranked = top_n(counts, ["window_end"], [F.col("views").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "item_id", "views", "rnk")


def unique_visitors_ascending(clicks: DataFrame) -> DataFrame:
    pv = traffic.page_view_rows(clicks.select("user_id", "behavior", "epoch_s", "arrival_seq"))
    pairs = open_window_pairs(pv.select("user_id", "epoch_s", "arrival_seq"), "epoch_s", HOUR_S, None)
    return pairs.groupBy("_end").agg(F.count_distinct("user_id").alias("uv")).select(
        F.timestamp_seconds("_end").alias("window_end"), "uv")


def ad_clicks_ascending(clicks: DataFrame) -> DataFrame:
    """Province counts after the cap; the cap counts every click, late or not."""
    all_clicks = tables.deliveries(clicks.select(*ads.CLICK_COLS))
    passed = ads.cap_filter(clicks)
    w = with_watermark(all_clicks.select("epoch_s", "arrival_seq"), "epoch_s", 0)
    tagged = passed.join(w.select("arrival_seq", "wm_ms"), "arrival_seq")
    pairs = tagged.withColumn("_end", F.explode(window_end_units("epoch_s", HOUR_S, 600))).where(
        F.col("wm_ms").isNull() | (F.col("_end") > F.col("wm_ms")))
    return pairs.groupBy("_end", strip_space("province").alias("province")).agg(F.count(F.lit(1)).alias("clicks")).select(
        F.timestamp_seconds("_end").alias("window_end"), "province", "clicks")


def drop_behind_watermark(rows: DataFrame, time_s: str, delay_s: int) -> DataFrame:
    w = with_watermark(rows, time_s, delay_s)
    return w.where(F.col("wm_ms").isNull() | (F.col(time_s) >= F.col("wm_ms"))).drop("wm_ms")


def login_fail_pairs_bounded(logins: DataFrame, delay_s: int = 3) -> DataFrame:
    return security.fail_pairs(drop_behind_watermark(logins, "epoch_s", delay_s))


def order_timeout_ascending(events: DataFrame) -> DataFrame:
    e = events.where(F.col("t").isNotNull())
    return orders.timeout_pattern(drop_behind_watermark(e, "t", 0))


def render_click_lines(clicks: DataFrame) -> DataFrame:
    """Each click-log row as ``user_id,item_id,category_id,behavior,epoch_s`` (nulls empty), keyed by arrival."""
    line = F.concat_ws(",", *[csv_field(c) for c in ["user_id", "item_id", "category_id", "behavior", "epoch_s"]])
    return clicks.select(line.alias("line"), "arrival_seq")


CLICK_LINE_SCHEMA = [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"),
                     ("behavior", "string"), ("epoch_s", "bigint")]


def hot_items_documents(lines: DataFrame, position: str = "record_id") -> DataFrame:
    """Top three items per window from click lines, one search document per window."""
    parsed, _ = parse_delimited(lines.select("line", F.col(position).alias("arrival_seq")), CLICK_LINE_SCHEMA)
    pv = parsed.where((F.col("behavior") == "pv") & F.col("epoch_s").isNotNull()).select("item_id", "epoch_s", "arrival_seq")
    # Views are read twice, and lines are costly to parse.
    path = work_dir(lines.sparkSession, "click_line_views")
    pv.write.parquet(path)
    parts = open_parts(lines.sparkSession.read.schema(pv.schema).parquet(path), "epoch_s", ["item_id"], HOUR_S, 300)
    counts = sums_by_window(parts, ["item_id"], ["views"], HOUR_S, 300).withColumn("window_end", F.timestamp_seconds("end_s"))
    ranked = top_n(counts, ["window_end"], [F.col("views").desc(), F.col("item_id").asc()], 3)
    report = traffic.hot_items_report(ranked).withColumnRenamed("report", "ranking")
    doc = stores.json_document([("window_end", F.unix_millis("window_end")), ("ranking", F.col("ranking"))])
    return report.select("window_end", "ranking", doc.alias("document"))


def run_ad_clicks_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_clicks_ascending(tables.read(prepare(spark), tables_dir, "ad_click_log"))


def run_hot_items_search_documents(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Publish click lines to a topic in arrival order, consume them from the start, rank, index."""
    base = work or work_dir(spark, "hot_items_search_documents")
    clicks = tables.read(prepare(spark), tables_dir, "user_behavior")
    lines = render_click_lines(tables.deliveries(clicks))
    topics.publish(topics.records(lines, F.col("line"), F.col("arrival_seq")), f"{base}/clicks")
    consumed = spark.read.parquet(f"{base}/clicks").select(F.col("value").cast("string").alias("line"), "record_id")
    docs = hot_items_documents(consumed)
    stores.index_documents(docs.select("document", "window_end", "ranking"), f"{base}/index")
    return spark.read.parquet(f"{base}/index").select("window_end", "ranking", "document")


def hot_urls(lines: DataFrame, n: int = 5, size_s: int = 60, slide_s: int = 5, disorder_s: int = 1) -> tuple[DataFrame, DataFrame]:
    """The ``n`` most requested URLs per sliding window of an out-of-order access log.

    A line counts in a window only while no earlier-arrived line has a time at or past the
    window end plus ``disorder_s``. Returns ``(ranking, rejected lines)``.
    """
    from eventlens.sources.ingest import parse_access_log

    accepted, rejected = parse_access_log(tables.deliveries(lines))
    hits = accepted.select("url", F.unix_seconds("ts").alias("t"), "arrival_seq")
    pairs = open_window_pairs(hits, "t", size_s, slide_s, disorder_s)
    counts = pairs.groupBy("_end", "url").agg(F.count(F.lit(1)).alias("hits")).withColumn(
        "window_end", F.timestamp_seconds("_end"))
    ranked = top_n(counts, ["window_end"], [F.col("hits").desc(), F.col("url").asc()], n)
    return ranked.select("window_end", "url", "hits", "rnk"), rejected


def run_hot_urls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank URLs; rejected lines are set aside with their arrival_seq."""
    ranking, rejected = hot_urls(tables.read(prepare(spark), tables_dir, "access_log_lines"))
    out = out_dir or work_dir(spark, "hot_urls")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return ranking


# Reference SQL for hot_urls (DuckDB).
HOT_URLS_SQL = """
WITH p AS (SELECT arrival_seq, string_split(regexp_replace(line, '[ \\t\\n\\r\\f\\v]+$', ''), ' ') AS f
           FROM (SELECT DISTINCT * FROM access_log_lines)),
a AS (SELECT arrival_seq, f[7] AS url, epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT AS t FROM p
      WHERE len(f) >= 7 AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL),
w AS (SELECT *, max(t) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM a),
x AS (SELECT (t // 5 + 1 + k) * 5 AS e, url, pm FROM w, range(0, 12) r(k)),
c AS (SELECT e, url, count(*) AS hits FROM x WHERE pm IS NULL OR e > pm - 1 GROUP BY ALL)
SELECT epoch_ms(e * 1000) AS window_end, url, hits,
       CAST(row_number() OVER (PARTITION BY e ORDER BY hits DESC, url) AS INTEGER) AS rnk
FROM c QUALIFY rnk <= 5
"""
