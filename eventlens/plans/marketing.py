"""App-market funnel jobs over ``marketing_events`` (event time ``epoch_ms``, UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.time import millis_ts, utc_day_of_millis
from eventlens.operators.running import time_bucket, with_stretch
from eventlens.operators.windows import window_count
from eventlens.session import prepare

UNINSTALL = "UNINSTALL"


def _kept(events: DataFrame) -> DataFrame:
    d = tables.deliveries(events.select("behavior", "channel", "epoch_ms", "arrival_seq"))
    return d.where(F.col("behavior") != UNINSTALL)


def by_channel(events: DataFrame, size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    out = window_count(_kept(events), "epoch_ms", size_ms, slide_ms, ["channel", "behavior"], "n", unit_ms=1)
    return out.select("window_end", "channel", "behavior", "n")


def total(events: DataFrame, size_ms: int = 5_000, slide_ms: int = 1_000) -> DataFrame:
    return window_count(_kept(events), "epoch_ms", size_ms, slide_ms, [], "n", unit_ms=1).select("window_end", "n")


def channel_daily(events: DataFrame) -> DataFrame:
    """Per UTC day and channel: events (not uninstalls), distinct browsers, downloaders,
    installers, and uninstall count.

    Users are first reduced to one row per (day, channel, user) with flags, so the distinct
    counts become plain counts and need no expansion of the input.
    """
    d = tables.deliveries(events).withColumn("day", utc_day_of_millis("epoch_ms"))
    b = F.col("behavior")
    per_user = d.groupBy("day", "channel", "user_id").agg(
        F.count_if(b != UNINSTALL).alias("_events"), F.count_if(b == UNINSTALL).alias("_uninstalls"),
        F.max((b == "BROWSE").cast("int")).alias("_br"), F.max((b == "DOWNLOAD").cast("int")).alias("_dl"),
        F.max((b == "INSTALL").cast("int")).alias("_in"),
    )
    return per_user.groupBy("day", "channel").agg(
        F.sum("_events").alias("events"), F.sum("_br").cast("bigint").alias("browsers"),
        F.sum("_dl").cast("bigint").alias("downloaders"), F.sum("_in").cast("bigint").alias("installers"),
        F.sum("_uninstalls").alias("uninstalls"),
    )


def install_attribution(events: DataFrame) -> DataFrame:
    """Each install with the first and last channel that the user touched since the install before it."""
    order = ["epoch_ms", "arrival_seq"]
    installed = F.col("behavior") == "INSTALL"
    e = tables.deliveries(events.where(F.col("behavior").isin("BROWSE", "CLICK", "INSTALL")))
    e = with_stretch(e, ["user_id"], order, time_bucket("epoch_ms", 86_400_000), installed)
    touch = F.when(~installed & F.col("channel").isNotNull(), F.struct(*order, "channel"))
    out = e.groupBy("user_id", "stretch").agg(
        F.max(F.when(installed, F.struct(*order))).alias("install"), F.count(touch).alias("touches"), F.min(touch).alias("first"), F.max(touch).alias("last"))
    return out.where(F.col("install").isNotNull()).select(
        F.col("install.arrival_seq").alias("arrival_seq"), "user_id", millis_ts("install.epoch_ms").alias("installed_at"), "touches",
        F.col("first.channel").alias("first_channel"), F.col("last.channel").alias("last_channel"))


def install_survival(events: DataFrame) -> DataFrame:
    """Share of each channel's installs still kept, by their age in hours.

    Installs never removed count as kept up to the newest event; they leave the installs at risk
    at that age without lowering the share.
    """
    order = ["epoch_ms", "arrival_seq"]
    newest = events.agg(F.max("epoch_ms")).first()[0]
    removed = F.col("behavior") == UNINSTALL
    e = tables.deliveries(events.where(removed | (F.col("behavior") == "INSTALL")))
    e = with_stretch(e, ["user_id"], order, time_bucket("epoch_ms", 86_400_000), removed)
    installs = e.groupBy("user_id", "stretch").agg(F.min(F.when(~removed, F.struct(*order, "channel"))).alias("install"), F.max(F.when(removed, F.col("epoch_ms"))).alias("end"))
    age = F.floor((F.coalesce("end", F.lit(newest)) - F.col("install.epoch_ms")) / 3_600_000)
    ages = installs.where(F.col("install").isNotNull()).groupBy(F.col("install.channel").alias("channel"), age.alias("age_hours")).agg(F.count("*").alias("n"), F.count("end").alias("removed"))
    channel = Window.partitionBy("channel")
    at_risk = ages.withColumn("at_risk", F.sum("n").over(channel.orderBy(F.col("age_hours").desc()))).where(F.col("removed") > 0)
    kept = F.product(1 - F.col("removed") / F.col("at_risk")).over(channel.orderBy("age_hours"))
    return at_risk.select("channel", "age_hours", "at_risk", "removed", kept.alias("kept_share"))


def run_install_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return install_survival(tables.read(prepare(spark), tables_dir, "marketing_events"))


def run_install_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return install_attribution(tables.read(prepare(spark), tables_dir, "marketing_events"))


def run_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_channel(tables.read(prepare(spark), tables_dir, "marketing_events"))


def run_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total(tables.read(prepare(spark), tables_dir, "marketing_events"))


def run_channel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_daily(tables.read(prepare(spark), tables_dir, "marketing_events"))


_KEPT = "(SELECT DISTINCT * FROM marketing_events WHERE behavior <> 'UNINSTALL')"

MARKETING_BY_CHANNEL_SQL = f"""
WITH w AS (SELECT (epoch_ms // 5000 + 1 + k) * 5000 AS e, channel, behavior FROM {_KEPT}, range(0, 2) t(k))
SELECT epoch_ms(e) AS window_end, channel, behavior, count(*) AS n FROM w GROUP BY ALL
"""

MARKETING_TOTAL_SQL = f"""
WITH w AS (SELECT (epoch_ms // 1000 + 1 + k) * 1000 AS e FROM {_KEPT}, range(0, 5) t(k))
SELECT epoch_ms(e) AS window_end, count(*) AS n FROM w GROUP BY ALL
"""

MARKETING_CHANNEL_DAILY_SQL = """
SELECT CAST(epoch_ms(epoch_ms) AS DATE) AS day, channel,
       count(*) FILTER (WHERE behavior <> 'UNINSTALL') AS events,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'BROWSE') AS browsers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'DOWNLOAD') AS downloaders,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'INSTALL') AS installers,
       count(*) FILTER (WHERE behavior = 'UNINSTALL') AS uninstalls
FROM (SELECT DISTINCT * FROM marketing_events) GROUP BY ALL
"""

INSTALL_ATTRIBUTION_SQL = """
WITH e AS (SELECT *, count(*) FILTER (WHERE behavior = 'INSTALL') OVER (PARTITION BY user_id ORDER BY epoch_ms, arrival_seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS installs FROM (SELECT DISTINCT * FROM marketing_events)),
t AS (SELECT * FROM e WHERE behavior IN ('BROWSE', 'CLICK') AND channel IS NOT NULL)
SELECT i.arrival_seq, i.user_id, epoch_ms(any_value(i.epoch_ms)) AS installed_at, count(t.arrival_seq) AS touches,
       arg_min(t.channel, (t.epoch_ms, t.arrival_seq)) AS first_channel, arg_max(t.channel, (t.epoch_ms, t.arrival_seq)) AS last_channel
FROM e i LEFT JOIN t ON t.user_id = i.user_id AND t.installs = i.installs WHERE i.behavior = 'INSTALL' GROUP BY i.arrival_seq, i.user_id
"""

INSTALL_SURVIVAL_SQL = """
WITH e AS (SELECT *, lag(behavior) OVER w AS before FROM (SELECT DISTINCT * FROM marketing_events)
           WHERE behavior IN ('INSTALL', 'UNINSTALL') WINDOW w AS (PARTITION BY user_id ORDER BY epoch_ms, arrival_seq)),
i AS (SELECT channel, behavior, lead(epoch_ms) OVER (PARTITION BY user_id ORDER BY epoch_ms, arrival_seq) AS removed, epoch_ms
      FROM e WHERE behavior = 'UNINSTALL' OR before IS DISTINCT FROM 'INSTALL'),
a AS (SELECT channel, removed, (coalesce(removed, (SELECT max(epoch_ms) FROM marketing_events)) - epoch_ms) // 3600000 AS age_hours FROM i WHERE behavior = 'INSTALL'),
n AS (SELECT channel, age_hours, count(*) AS n, count(removed) AS removed FROM a GROUP BY ALL),
r AS (SELECT channel, age_hours, sum(n) OVER (PARTITION BY channel ORDER BY age_hours DESC)::BIGINT AS at_risk, removed FROM n)
SELECT channel, age_hours, at_risk, removed, product(1 - removed / at_risk) OVER (PARTITION BY channel ORDER BY age_hours) AS kept_share FROM r WHERE removed > 0
"""
