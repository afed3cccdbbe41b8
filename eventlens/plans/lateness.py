"""Late-data jobs over the sensor feed (and an audit over every feed).

Deliveries are replayed in ``arrival_seq`` order; the watermark before a delivery is the
largest earlier event time minus a delay (1 ms for ordered input, 5 s for bounded disorder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.time import millis_ts
from eventlens.operators.lateness import late_by_time, late_by_window, with_watermark
from eventlens.session import prepare, work_dir

READING_COLS = ["sensor_id", "epoch_ms", "temperature", "arrival_seq"]


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.deliveries(tables.read(prepare(spark), tables_dir, "sensor_readings").select(*READING_COLS))


def watermarks(df: DataFrame, delay_ms: int, rows_per_bucket: int = 2_000_000) -> DataFrame:
    r = df.select("arrival_seq", "epoch_ms").where(F.col("epoch_ms").isNotNull())
    return with_watermark(r, "epoch_ms", delay_ms, rows_per_bucket=rows_per_bucket).select("arrival_seq", "epoch_ms", "wm_ms")


def late_rows_by_window(df: DataFrame, size_ms: int = 5_000, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Rows tagged late when their window had closed; adds ``window_end_ms`` and ``late``."""
    w = with_watermark(df, "epoch_ms", 1, rows_per_bucket=rows_per_bucket)
    return w.withColumn("late", late_by_window(w, "epoch_ms", size_ms)).withColumn(
        "window_end_ms", (F.floor(F.col("epoch_ms") / size_ms) + 1) * size_ms)


def window_counts_with_late(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("sensor_id", "window_end_ms").agg(
        F.count_if(~F.col("late")).alias("on_time"), F.count_if("late").alias("late")
    ).select("sensor_id", millis_ts("window_end_ms").alias("window_end"), "on_time", "late")


def allowed_lateness(df: DataFrame, size_ms: int = 5_000, delay_ms: int = 5_000, lateness_ms: int = 5_000,
                     rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Window counts at close, then one corrected count per late row within the grace period."""
    w = with_watermark(df, "epoch_ms", delay_ms, rows_per_bucket=rows_per_bucket)
    end = (F.floor(F.col("epoch_ms") / size_ms) + 1) * size_ms
    w = w.withColumn("_end", end)
    closed = F.col("wm_ms").isNotNull() & (F.col("wm_ms") >= F.col("_end") - 1)
    in_grace = F.col("wm_ms") < F.col("_end") - 1 + lateness_ms
    w = w.withColumn("_class", F.when(~closed, "on_time").when(in_grace, "grace").otherwise("dropped"))
    on_time = w.where(F.col("_class") == "on_time").groupBy("sensor_id", "_end").agg(F.count(F.lit(1)).alias("_n0"))
    grace = w.where(F.col("_class") == "grace").select("sensor_id", "_end", "arrival_seq")
    ranked = grace.withColumn("_i", F.row_number().over(Window.partitionBy("sensor_id", "_end").orderBy("arrival_seq")))
    updates = ranked.join(on_time, ["sensor_id", "_end"], "left").select(
        "sensor_id", "_end", (F.coalesce("_n0", F.lit(0)) + F.col("_i")).alias("n"),
        (F.col("_n0").isNotNull() | (F.col("_i") > 1)).alias("is_update"),
    )
    firsts = on_time.select("sensor_id", "_end", F.col("_n0").alias("n"), F.lit(False).alias("is_update"))
    return firsts.unionByName(updates).select("sensor_id", millis_ts("_end").alias("window_end"), "n", "is_update")


def early_firing_counts(df: DataFrame, size_ms: int = 5_000, every_ms: int = 1_000) -> DataFrame:
    """Count of each window's rows before every whole tick after its first row, up to its end."""
    r = df.withColumn("_end", (F.floor(F.col("epoch_ms") / size_ms) + 1) * size_ms).withColumn(
        "_tick", F.floor(F.col("epoch_ms") / every_ms))
    per_tick = r.groupBy("sensor_id", "_end", "_tick").agg(F.count(F.lit(1)).alias("_c"))
    per_window = per_tick.groupBy("sensor_id", "_end").agg(
        F.array_sort(F.collect_list(F.struct("_tick", "_c"))).alias("_ticks"), F.min("_tick").alias("_first"))
    asof = per_window.select(
        "sensor_id", "_end", "_ticks",
        F.explode(F.sequence((F.col("_first") + 1) * every_ms, F.col("_end"), F.lit(every_ms).cast("bigint"))).alias("_asof"),
    )
    n = F.aggregate(F.filter("_ticks", lambda x: (x["_tick"] + 1) * every_ms <= F.col("_asof")),
                    F.lit(0).cast("bigint"), lambda acc, x: acc + x["_c"])
    return asof.select("sensor_id", millis_ts("_end").alias("window_end"), millis_ts("_asof").alias("as_of"), n.alias("n"))


FEED_TIMES = {
    "user_behavior": "epoch_s",
    "ad_click_log": "epoch_s",
    "login_log": "epoch_s",
    "sensor_readings": "epoch_ms",
}


def late_data_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and UTC hour of event time: deliveries and deliveries behind the 1 ms watermark."""
    out = None
    for feed, col in FEED_TIMES.items():
        ms = F.col(col) * (1000 if col == "epoch_s" else 1)
        d = tables.deliveries(tables.read(spark, tables_dir, feed).select(col, "arrival_seq")).where(F.col(col).isNotNull())
        d = d.select("arrival_seq", ms.alias("t_ms"))
        w = with_watermark(d, "t_ms", 1)
        per_hour = w.groupBy(F.floor(F.col("t_ms") / 3_600_000).alias("_h")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(late_by_time("t_ms")).alias("late"))
        per_hour = per_hour.select(F.lit(feed).alias("feed"), millis_ts(F.col("_h") * 3_600_000).alias("hour_start"), "rows", "late")
        out = per_hour if out is None else out.unionByName(per_hour)
    return out


def run_watermark_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermarks(_readings(spark, tables_dir), 1)


def run_watermark_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermarks(_readings(spark, tables_dir), 5_000)


def run_late_rows_by_window(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per sensor and window; late rows are also written to a side output."""
    tagged = late_rows_by_window(_readings(spark, tables_dir))
    out = out_dir or work_dir(spark, "late_rows_by_window")
    tagged.where("late").select(*READING_COLS).write.mode("overwrite").parquet(f"{out}/late_rows")
    return window_counts_with_late(tagged)


def run_late_rows_by_watermark(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Late rows (own time below the watermark); on-time rows go to the main output."""
    w = with_watermark(_readings(spark, tables_dir), "epoch_ms", 1).withColumn(
        "output", F.when(late_by_time("epoch_ms"), "late").otherwise("main"))
    out = out_dir or work_dir(spark, "late_rows_by_watermark")
    w.write.mode("overwrite").partitionBy("output").parquet(out)
    return spark.read.parquet(out).where(F.col("output") == "late").select(*READING_COLS)


def run_allowed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allowed_lateness(_readings(spark, tables_dir))


def run_early_firing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return early_firing_counts(_readings(spark, tables_dir))


def run_late_data_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_data_audit(prepare(spark), tables_dir)


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_R = "(SELECT DISTINCT sensor_id, epoch_ms, temperature, arrival_seq FROM sensor_readings)"
_WM = f"""(SELECT *, max(epoch_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM {_R})"""

WATERMARK_ASCENDING_SQL = f"SELECT arrival_seq, epoch_ms, pm - 1 AS wm_ms FROM {_WM}"
WATERMARK_BOUNDED_SQL = f"SELECT arrival_seq, epoch_ms, pm - 5000 AS wm_ms FROM {_WM}"

LATE_ROWS_BY_WINDOW_SQL = f"""
WITH t AS (SELECT *, (epoch_ms // 5000 + 1) * 5000 AS e, pm IS NOT NULL AND (epoch_ms // 5000 + 1) * 5000 - 1 <= pm - 1 AS late
           FROM {_WM})
SELECT sensor_id, epoch_ms(e) AS window_end, count(*) FILTER (WHERE NOT late) AS on_time,
       count(*) FILTER (WHERE late) AS late FROM t GROUP BY sensor_id, e
"""

LATE_ROWS_BY_WATERMARK_SQL = f"""
SELECT sensor_id, epoch_ms, temperature, arrival_seq FROM {_WM} WHERE pm IS NOT NULL AND epoch_ms < pm - 1
"""

ALLOWED_LATENESS_COUNTS_SQL = f"""
WITH t AS (SELECT *, (epoch_ms // 5000 + 1) * 5000 AS e, pm - 5000 AS wm FROM {_WM}),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < e - 1 THEN 'on' WHEN wm < e - 1 + 5000 THEN 'grace' ELSE 'drop' END AS k FROM t),
n0 AS (SELECT sensor_id, e, count(*) AS n0 FROM c WHERE k = 'on' GROUP BY ALL),
g AS (SELECT sensor_id, e, row_number() OVER (PARTITION BY sensor_id, e ORDER BY arrival_seq) AS i FROM c WHERE k = 'grace')
SELECT sensor_id, epoch_ms(e) AS window_end, n0 AS n, false AS is_update FROM n0
UNION ALL
SELECT g.sensor_id, epoch_ms(g.e), coalesce(n0.n0, 0) + g.i, n0.n0 IS NOT NULL OR g.i > 1
FROM g LEFT JOIN n0 USING (sensor_id, e)
"""

EARLY_FIRING_COUNTS_SQL = f"""
WITH r AS (SELECT sensor_id, epoch_ms, (epoch_ms // 5000 + 1) * 5000 AS e FROM {_R}),
w AS (SELECT sensor_id, e, min(epoch_ms) AS f FROM r GROUP BY ALL),
a AS (SELECT sensor_id, e, unnest(range((f // 1000 + 1) * 1000, e + 1, 1000)) AS asof FROM w)
SELECT a.sensor_id, epoch_ms(a.e) AS window_end, epoch_ms(a.asof) AS as_of,
       (SELECT count(*) FROM r WHERE r.sensor_id = a.sensor_id AND r.e = a.e AND r.epoch_ms < a.asof) AS n
FROM a
"""

LATE_DATA_AUDIT_SQL = """
WITH f AS (
  SELECT 'user_behavior' AS feed, arrival_seq, epoch_s * 1000 AS t FROM (SELECT DISTINCT * FROM user_behavior) WHERE epoch_s IS NOT NULL
  UNION ALL SELECT 'ad_click_log', arrival_seq, epoch_s * 1000 FROM (SELECT DISTINCT * FROM ad_click_log) WHERE epoch_s IS NOT NULL
  UNION ALL SELECT 'login_log', arrival_seq, epoch_s * 1000 FROM (SELECT DISTINCT * FROM login_log) WHERE epoch_s IS NOT NULL
  UNION ALL SELECT 'sensor_readings', arrival_seq, epoch_ms FROM (SELECT DISTINCT * FROM sensor_readings) WHERE epoch_ms IS NOT NULL),
w AS (SELECT *, max(t) OVER (PARTITION BY feed ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM f)
SELECT feed, epoch_ms((t // 3600000) * 3600000) AS hour_start, count(*) AS rows,
       count(*) FILTER (WHERE pm IS NOT NULL AND t < pm - 1) AS late FROM w GROUP BY ALL
"""
