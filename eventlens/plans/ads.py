"""Ad-click jobs over ``ad_click_log``: the click-fraud cap, blacklist warnings and province counts.

The cap passes the first ``cap`` clicks of each (user, ad, UTC day) in ``(epoch_s,
arrival_seq)`` order. It is a top-n per group, which Spark plans with a partial
``WindowGroupLimit``: every task forwards at most ``cap`` rows per group to the shuffle, so a
bot clicking one ad millions of times costs ``cap`` rows per task, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.time import seconds_ts, utc_day_of_seconds
from eventlens.functions.space import strip_space
from eventlens.operators.windows import window_count
from eventlens.session import prepare, work_dir
from eventlens.sources.ingest import parse_delimited

CAP = 30
CLICK_COLS = ["user_id", "ad_id", "province", "city", "epoch_s", "arrival_seq"]
CLICK_CSV_SCHEMA = [("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"), ("city", "string"),
                    ("epoch_s", "bigint"), ("arrival_seq", "bigint")]


def _ranked(clicks: DataFrame) -> tuple[DataFrame, F.Column]:
    d = tables.deliveries(clicks.select(*CLICK_COLS)).withColumn("day", utc_day_of_seconds("epoch_s"))
    w = Window.partitionBy("user_id", "ad_id", "day").orderBy("epoch_s", "arrival_seq")
    return d, F.row_number().over(w)


def cap_filter(clicks: DataFrame, cap: int = CAP) -> DataFrame:
    """Pass the first ``cap`` clicks per (user, ad, UTC day); drop the rest."""
    d, rn = _ranked(clicks)
    return d.withColumn("_rn", rn).where(F.col("_rn") <= cap).select(*CLICK_COLS)


def blacklist(clicks: DataFrame, cap: int = CAP) -> DataFrame:
    """One warning per (user, ad, day) that exceeds ``cap``, raised on click ``cap + 1``."""
    d, rn = _ranked(clicks)
    hit = d.withColumn("_rn", rn).where(F.col("_rn") == cap + 1)
    return hit.select(
        "user_id", "ad_id", "day", seconds_ts("epoch_s").alias("blocked_at"),
        F.format_string("user %d clicked ad %d more than %d times today", "user_id", "ad_id", F.lit(cap)).alias("message"),
    )


def clicks_by_province(passed: DataFrame, size_s: int = 3600, slide_s: int = 600) -> DataFrame:
    p = passed.withColumn("province", strip_space("province"))
    return window_count(p, "epoch_s", size_s, slide_s, ["province"], "clicks").select("window_end", "province", "clicks")


def fraud_daily_summary(clicks: DataFrame, cap: int = CAP) -> DataFrame:
    """Per UTC day and trimmed province: clicks, clicks passed by the cap, blacklisted users."""
    d = tables.deliveries(clicks.select(*CLICK_COLS)).withColumn("province", strip_space("province")).withColumn(
        "day", utc_day_of_seconds("epoch_s"))
    allc = d.groupBy("day", "province").agg(F.count(F.lit(1)).alias("clicks"))
    passed = cap_filter(clicks, cap).withColumn("province", strip_space("province")).groupBy(
        utc_day_of_seconds("epoch_s").alias("day"), "province").agg(F.count(F.lit(1)).alias("passed"))
    blocked = blacklist(clicks, cap).select("user_id", "day").distinct()
    where_seen = d.select("user_id", "day", "province").distinct()
    blocked_by_prov = where_seen.join(blocked, ["user_id", "day"], "left_semi").groupBy("day", "province").agg(
        F.count(F.lit(1)).alias("blocked_users"))
    return (
        allc.join(passed, ["day", "province"], "left").join(blocked_by_prov, ["day", "province"], "left")
        .select("day", "province", "clicks", F.coalesce("passed", F.lit(0)).alias("passed"),
                F.coalesce("blocked_users", F.lit(0)).alias("blocked_users"))
    )


def run_cap_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap_filter(tables.read(prepare(spark), tables_dir, "ad_click_log"))


def run_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blacklist(tables.read(prepare(spark), tables_dir, "ad_click_log"))


def run_fraud_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_daily_summary(tables.read(prepare(spark), tables_dir, "ad_click_log"))


def run_clicks_by_province_from_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Whole ad job on comma-separated click lines.

    Parses the lines (trimmed fields), applies the cap, counts per province and sliding hour,
    and writes the counts and the blacklist side output as two tables. Returns the counts.
    """
    prepare(spark)
    lines = spark.read.text(csv_path).withColumnRenamed("value", "line")
    clicks, _ = parse_delimited(lines, CLICK_CSV_SCHEMA)
    clicks = clicks.where(F.col("arrival_seq").isNotNull() & F.col("epoch_s").isNotNull())
    out = out_dir or work_dir(spark, "ad_clicks_by_province")
    clicks_by_province(cap_filter(clicks)).write.mode("overwrite").parquet(f"{out}/province_counts")
    blacklist(clicks).write.mode("overwrite").parquet(f"{out}/blacklist")
    return spark.read.parquet(f"{out}/province_counts")


def run_clicks_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province counts after the cap, straight from the Parquet click log."""
    return clicks_by_province(cap_filter(tables.read(prepare(spark), tables_dir, "ad_click_log")))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_RANKED = """(SELECT *, CAST(epoch_ms(epoch_s * 1000) AS DATE) AS day,
  row_number() OVER (PARTITION BY user_id, ad_id, CAST(epoch_ms(epoch_s * 1000) AS DATE) ORDER BY epoch_s, arrival_seq) AS rn
  FROM (SELECT DISTINCT * FROM ad_click_log))"""

AD_CLICK_CAP_FILTER_SQL = f"""
SELECT user_id, ad_id, province, city, epoch_s, arrival_seq FROM {_RANKED} WHERE rn <= 30
"""

AD_CLICK_BLACKLIST_SQL = f"""
SELECT user_id, ad_id, day, epoch_ms(epoch_s * 1000) AS blocked_at,
       format('user {{}} clicked ad {{}} more than {{}} times today', user_id, ad_id, 30) AS message
FROM {_RANKED} WHERE rn = 31
"""

AD_CLICKS_BY_PROVINCE_SQL = f"""
WITH p AS (SELECT trim(province) AS province, epoch_s FROM {_RANKED} WHERE rn <= 30),
w AS (SELECT (epoch_s // 600 + 1 + k) * 600 AS end_s, province FROM p, range(0, 6) t(k))
SELECT epoch_ms(end_s * 1000) AS window_end, province, count(*) AS clicks FROM w GROUP BY ALL
"""

AD_FRAUD_DAILY_SUMMARY_SQL = f"""
WITH r AS (SELECT *, trim(province) AS prov FROM {_RANKED}),
b AS (SELECT DISTINCT user_id, day FROM r WHERE rn = 31)
SELECT day, prov AS province, count(*) AS clicks, count(*) FILTER (WHERE rn <= 30) AS passed,
       count(DISTINCT user_id) FILTER (WHERE (user_id, day) IN (SELECT (user_id, day) FROM b)) AS blocked_users
FROM r GROUP BY day, prov
"""
