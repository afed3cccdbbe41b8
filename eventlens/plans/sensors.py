"""Sensor jobs over ``sensor_readings``: window statistics, running values, alerts and routing.

Event time is ``epoch_ms`` (UTC milliseconds); per-sensor order is ``(epoch_ms, arrival_seq)``.
Running values and neighbour comparisons are split by event-time hour (see
:mod:`eventlens.operators.running`), so a very active sensor is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.time import millis_ts, utc_day_of_millis
from eventlens.operators import routing
from eventlens.operators.running import keyed_neighbors, prefix_aggregate, seq_bucket, time_bucket, with_stretch
from eventlens.operators.windows import window_aggregate
from eventlens.session import prepare, work_dir

HOUR_MS = 3_600_000
ORDER = ["epoch_ms", "arrival_seq"]
READING_COLS = ["sensor_id", "epoch_ms", "temperature", "arrival_seq"]


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read(spark, tables_dir, "sensor_readings")


def valued(df: DataFrame) -> DataFrame:
    """One delivery per arrival_seq, readings with a temperature only."""
    return tables.deliveries(df.where(F.col("temperature").isNotNull()))


def hour_bucket() -> F.Column:
    return time_bucket("epoch_ms", HOUR_MS)


# --- tumbling windows -------------------------------------------------------------------

def window_min(df: DataFrame, size_ms: int = 15_000) -> DataFrame:
    r = df.where(F.col("temperature").isNotNull())
    out = window_aggregate(r, "epoch_ms", size_ms, None, ["sensor_id"],
                           {"_m": F.min("temperature")}, {"min_temperature": F.min("_m")}, unit_ms=1)
    return out.select("sensor_id", "window_end", "min_temperature")


def window_min_last_ts(df: DataFrame, size_ms: int = 15_000) -> DataFrame:
    """Minimum temperature, with the event time of the last-arrived reading of the window."""
    r = df.where(F.col("temperature").isNotNull())
    out = window_aggregate(
        r, "epoch_ms", size_ms, None, ["sensor_id"],
        {"_m": F.min("temperature"), "_last": F.max(F.struct("arrival_seq", "epoch_ms"))},
        {"min_temperature": F.min("_m"), "_l": F.max("_last")}, unit_ms=1,
    )
    return out.select("sensor_id", "window_end", "min_temperature", F.col("_l.epoch_ms").alias("last_epoch_ms"))


def window_avg(df: DataFrame, size_ms: int = 15_000) -> DataFrame:
    r = valued(df.select(*READING_COLS))
    out = window_aggregate(
        r, "epoch_ms", size_ms, None, ["sensor_id"],
        {"_s": F.sum("temperature"), "_c": F.count("temperature")},
        {"_ss": F.sum("_s"), "n": F.sum("_c")}, unit_ms=1,
    )
    return out.select("sensor_id", "window_end", (F.col("_ss") / F.col("n")).alias("avg_temperature"), "n")


def window_min_max(df: DataFrame, size_ms: int = 5_000) -> DataFrame:
    r = df.where(F.col("temperature").isNotNull())
    out = window_aggregate(
        r, "epoch_ms", size_ms, None, ["sensor_id"],
        {"_lo": F.min("temperature"), "_hi": F.max("temperature")},
        {"min_temperature": F.min("_lo"), "max_temperature": F.max("_hi")}, unit_ms=1,
    )
    return out.select("sensor_id", "window_end", "min_temperature", "max_temperature")


def tumbling_count(df: DataFrame, size_ms: int = 5_000) -> DataFrame:
    r = tables.deliveries(df.select("sensor_id", "epoch_ms", "arrival_seq"))
    out = window_aggregate(r, "epoch_ms", size_ms, None, ["sensor_id"],
                           {"_c": F.count(F.lit(1))}, {"n": F.sum("_c")}, unit_ms=1)
    return out.select("sensor_id", "window_end", "n")


# --- running values -----------------------------------------------------------------------

def running_sum(df: DataFrame) -> DataFrame:
    """Running temperature total; other fields come from the sensor's first reading."""
    r = valued(df.select(*READING_COLS))
    out = prefix_aggregate(
        r, ["sensor_id"], ORDER, hour_bucket(),
        {"running_sum": ("sum", F.col("temperature")), "_first": ("min", F.struct(*ORDER))},
    )
    return out.select("sensor_id", "arrival_seq", F.col("_first.epoch_ms").alias("first_epoch_ms"), "running_sum")


def running_min_by(df: DataFrame) -> DataFrame:
    """After each reading, the whole reading with the lowest temperature so far (earliest on ties)."""
    r = valued(df.select(*READING_COLS))
    out = prefix_aggregate(
        r, ["sensor_id"], ORDER, hour_bucket(),
        {"_min": ("min", F.struct("temperature", "epoch_ms", "arrival_seq"))},
    )
    return out.select(
        "sensor_id", "arrival_seq",
        F.col("_min.temperature").alias("min_temperature"),
        F.col("_min.epoch_ms").alias("min_epoch_ms"),
        F.col("_min.arrival_seq").alias("min_arrival_seq"),
    )


def running_reduce(df: DataFrame, step_ms: int = 1, add: float = 10.0) -> DataFrame:
    """Fold per sensor: reading n > 1 becomes (first time + n - 1, its temperature + 10)."""
    r = valued(df.select(*READING_COLS))
    out = prefix_aggregate(
        r, ["sensor_id"], ORDER, hour_bucket(),
        {"_n": ("count", F.lit(1)), "_first": ("min", F.struct(*ORDER))},
    )
    first = F.col("_n") == 1
    return out.select(
        "sensor_id", "arrival_seq",
        F.when(first, F.col("epoch_ms")).otherwise(F.col("_first.epoch_ms") + (F.col("_n") - 1) * step_ms).alias("epoch_ms"),
        F.when(first, F.col("temperature")).otherwise(F.col("temperature") + F.lit(add)).alias("temperature"),
    )


def class_running_count(df: DataFrame, threshold: float = 37.0, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Label readings abnormal (above ``threshold``) or normal; running count per label in arrival order."""
    r = valued(df.select("temperature", "arrival_seq")).withColumn(
        "label", F.when(F.col("temperature") > threshold, "abnormal").otherwise("normal")
    )
    out = prefix_aggregate(r, ["label"], ["arrival_seq"], seq_bucket(r, "arrival_seq", rows_per_bucket),
                           {"n": ("count", F.lit(1))})
    return out.select("arrival_seq", "label", "n")


# --- alerts -----------------------------------------------------------------------------------

def jump_alerts(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Readings that differ from the sensor's previous reading by strictly more than ``threshold``."""
    r = valued(df.select(*READING_COLS))
    n = keyed_neighbors(r, ["sensor_id"], ORDER, hour_bucket(), ["temperature"], lags=1)
    prev = F.col("prev_1.temperature")
    return n.where(prev.isNotNull() & (F.abs(F.col("temperature") - prev) > threshold)).select(
        "sensor_id", prev.alias("previous"), F.col("temperature").alias("current"),
        millis_ts("epoch_ms").alias("at"), "arrival_seq",
    )


def _passages(times: Column, hold_ms: int) -> Column:
    """What an hour does to a pending alert, for each rise that could be the first to arm after it.

    Gives (that rise, the last rise of the hour that arms if it does), for the first rises only.
    """
    def add(found, t):
        following = F.get(F.filter(found, lambda x: x["t"] >= t + hold_ms), F.lit(0))
        return F.concat(F.array(F.struct(t.alias("t"), F.coalesce(following["last"], t).alias("last"))), F.filter(found, lambda x: x["t"] <= t + 2 * hold_ms))

    return F.aggregate(F.reverse(times), F.array().cast("array<struct<t:bigint,last:bigint>>"), add)


def _entries(hours: Column, start: Column, hold_ms: int) -> Column:
    """The first rise that arms in each hour of a climb, from the hours' passages in order."""
    def through(s, h):
        first = F.get(F.filter(h["passages"], lambda x: x["t"] >= s["free"]), F.lit(0))
        return F.struct(F.coalesce(first["last"] + hold_ms, s["free"]).alias("free"), F.concat(s["out"], F.array(F.struct(h["hour"].alias("hour"), first["t"].alias("entry")))).alias("out"))

    zero = F.struct(start.alias("free"), F.array().cast("array<struct<hour:bigint,entry:bigint>>").alias("out"))
    return F.aggregate(hours, zero, through)["out"]


def _armed(times: Column, entry: Column, hold_ms: int) -> Column:
    """The rises of one hour that arm: the entry, and each first one after a deadline."""
    def arm(s, t):
        return F.when(t >= s["free"], F.struct((t + hold_ms).alias("free"), F.concat(s["out"], F.array(t)).alias("out"))).otherwise(s)

    return F.aggregate(times, F.struct(entry.alias("free"), F.array().cast("array<bigint>").alias("out")), arm)["out"]


def rise_alerts(df: DataFrame, hold_ms: int = 10_000) -> DataFrame:
    """A rise arms a deadline ``hold_ms`` later unless one is pending; a fall cancels it.

    A *climb* is a row of rises without a fall or a pause of ``hold_ms`` between them, so its
    first rise always arms. Which later ones arm depends on those before. A climb is therefore
    cut by hour: each hour is summed up by what it does to a pending deadline, these few values
    are chained, and then every hour is worked out by itself. No list spans more than an hour.
    """
    r = valued(df.select(*READING_COLS))
    n = keyed_neighbors(r, ["sensor_id"], ORDER, hour_bucket(), ["temperature"])
    prev = F.col("prev_1.temperature")
    moves = n.where(F.col("temperature") != prev).select("sensor_id", *ORDER, (F.col("temperature") > prev).alias("rise"))
    moves = keyed_neighbors(moves, ["sensor_id"], ORDER, hour_bucket(), ["rise"])
    after_rise = F.coalesce("prev_1.rise", F.lit(False))
    goes_on = after_rise & (F.col("epoch_ms") - F.col("prev_1.epoch_ms") < hold_ms)
    moves = prefix_aggregate(moves, ["sensor_id"], ORDER, hour_bucket(), {"climb": ("max", F.when(F.col("rise") & ~goes_on, F.struct(*ORDER)))})
    moves = moves.select("sensor_id", "epoch_ms", "rise", after_rise.alias("after_rise"), "climb")
    # Stored, as several steps below start from it.
    stored = work_dir(df.sparkSession, "climbs")
    moves.write.parquet(stored)
    moves = df.sparkSession.read.schema(moves.schema).parquet(stored)

    climb = ["sensor_id", "climb"]
    hours = moves.where("rise").groupBy(*climb, hour_bucket().alias("hour")).agg(F.sort_array(F.collect_set("epoch_ms")).alias("times"))
    first_hour = F.col("hour") == time_bucket("climb.epoch_ms", HOUR_MS)
    long_ones = hours.join(hours.where(~first_hour).select(*climb).distinct(), climb, "left_semi")
    passed = long_ones.groupBy(*climb).agg(F.sort_array(F.collect_list(F.struct("hour", _passages(F.col("times"), hold_ms).alias("passages")))).alias("hours"))
    entries = passed.select(*climb, F.inline(_entries(F.col("hours"), F.col("climb.epoch_ms"), hold_ms)))

    entry = F.when(first_hour, F.col("climb.epoch_ms")).otherwise(F.col("entry"))
    armed = hours.join(entries, [*climb, "hour"], "left").select(*climb, F.explode(_armed(F.col("times"), entry, hold_ms)).alias("armed"))
    falls = moves.where(~F.col("rise") & F.col("after_rise")).select(*climb, F.col("epoch_ms").alias("fall"))
    deadline = F.col("armed") + hold_ms
    alerts = armed.join(falls, climb, "left").where(F.col("fall").isNull() | (deadline <= F.col("fall")))
    return alerts.select("sensor_id", millis_ts("armed").alias("armed_at"), millis_ts(deadline).alias("fired_at"))


# --- series and episodes ----------------------------------------------------------------------

def measured(df: DataFrame) -> DataFrame:
    """One delivery per arrival_seq, readings with a finite temperature only."""
    return valued(df.select(*READING_COLS).where(F.abs("temperature") < float("inf")))


def hourly_series(df: DataFrame) -> DataFrame:
    """Mean temperature of every hour from a sensor's first reading to its last, without gaps.

    A temperature holds until the next reading, the last one until its hour ends, and counts by
    the time that it held within the hour.
    """
    n = keyed_neighbors(measured(df), ["sensor_id"], ORDER, hour_bucket(), [], lags=0, leads=1)
    own = hour_bucket()
    until = F.coalesce("next_1.epoch_ms", (own + 1) * HOUR_MS)
    last = F.greatest(own, F.floor((until - 1) / HOUR_MS).cast("bigint"))
    held = n.select("sensor_id", "temperature", "epoch_ms", own.alias("own"), until.alias("until"), F.explode(F.sequence(own, last)).alias("hour"))
    ms = F.least("until", (F.col("hour") + 1) * HOUR_MS) - F.greatest("epoch_ms", F.col("hour") * HOUR_MS)
    out = held.groupBy("sensor_id", "hour").agg(
        F.count_if(F.col("hour") == F.col("own")).alias("readings"), (F.sum(F.col("temperature") * ms) / F.sum(ms)).alias("avg_temperature"))
    return out.select("sensor_id", millis_ts(F.col("hour") * HOUR_MS).alias("hour_start"), "readings", "avg_temperature")


def alarm_episodes(df: DataFrame, above: float = 37.0) -> DataFrame:
    """Unbroken runs of readings above ``above``, ended by the sensor's next other reading.

    Readings of exactly 0.0 come from dead probes and are left out.
    """
    alarm = F.col("temperature") > above
    r = with_stretch(measured(df).where(F.col("temperature") != 0.0), ["sensor_id"], ORDER, hour_bucket(), ~alarm)
    runs = r.groupBy("sensor_id", "stretch").agg(
        F.min(F.when(alarm, F.struct(*ORDER))).alias("first"), F.min(F.when(~alarm, F.col("epoch_ms"))).alias("ended"),
        F.count_if(alarm).alias("readings"), F.max("temperature").alias("peak_temperature"))
    return runs.where(F.col("readings") > 0).select(
        "sensor_id", F.col("first.arrival_seq").alias("first_seq"), millis_ts("first.epoch_ms").alias("started_at"),
        millis_ts("ended").alias("ended_at"), "readings", "peak_temperature")


# --- gate by control switch ------------------------------------------------------------------

def gate_by_switch(reads: DataFrame, switches: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Readings that arrive while their sensor's gate is open.

    A switch opens the gate at ``epoch_ms`` and closes it at ``epoch_ms + duration_ms``; at
    equal times closes apply before opens and both before readings. The events of each sensor
    become intervals ``[event, next event)`` in which the gate is open; readings are matched to
    intervals with an equi-join on (sensor, hour) plus a range test, so a busy sensor's
    readings spread over its hours.
    """
    events = (
        switches.select("sensor_id", F.col("epoch_ms").alias("t"), F.lit(1).alias("is_open"))
        .unionByName(switches.select("sensor_id", (F.col("epoch_ms") + F.col("duration_ms")).alias("t"), F.lit(0).alias("is_open")))
        .groupBy("sensor_id", "t").agg(F.max("is_open").alias("is_open"))
    )
    w = Window.partitionBy("sensor_id").orderBy("t")
    iv = events.select("sensor_id", "is_open", F.col("t").alias("_from"), F.lead("t").over(w).alias("_until"))
    open_iv = iv.where(F.col("is_open") == 1)
    r = tables.deliveries(reads.select(*READING_COLS))
    last_bucket = F.when(F.col("_until").isNull(), F.lit(None)).otherwise(F.floor((F.col("_until") - 1) / bucket_ms))
    max_bucket = r.agg(F.max(F.floor(F.col("epoch_ms") / bucket_ms))).first()[0]
    if max_bucket is None:
        return r.limit(0)
    open_iv = open_iv.withColumn(
        "_b", F.explode(F.sequence(F.floor(F.col("_from") / bucket_ms).cast("bigint"),
                                   F.coalesce(last_bucket, F.lit(max_bucket)).cast("bigint")))
    )
    rb = r.withColumn("_b", F.floor(F.col("epoch_ms") / bucket_ms).cast("bigint"))
    cond = (
        (rb["sensor_id"] == open_iv["sensor_id"]) & (rb["_b"] == open_iv["_b"])
        & (open_iv["_from"] <= rb["epoch_ms"]) & (open_iv["_until"].isNull() | (rb["epoch_ms"] < open_iv["_until"]))
    )
    return rb.join(open_iv, cond, "left_semi").select(*READING_COLS)


# --- counters and digest ----------------------------------------------------------------------

def quality_labels(df: DataFrame, lo: float = 36.0, hi: float = 37.0) -> DataFrame:
    t = F.col("temperature")
    return df.withColumn(
        "quality", F.when(t.isNull(), None).when((t > lo) & (t < hi), "normal").otherwise("abnormal")
    )


def daily_digest(df: DataFrame) -> DataFrame:
    """Per sensor and UTC day: reading statistics, jump alerts and freezing alarms."""
    r = tables.deliveries(df.select(*READING_COLS)).withColumn("day", utc_day_of_millis("epoch_ms"))
    stats = r.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("avg_temperature"),
    )
    jumps = jump_alerts(df).groupBy("sensor_id", F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("jumps"))
    freezing = r.where(F.col("temperature") < 32.0).groupBy("sensor_id", "day").agg(F.count(F.lit(1)).alias("freezing"))
    return (
        stats.join(jumps, ["sensor_id", "day"], "left").join(freezing, ["sensor_id", "day"], "left")
        .select("sensor_id", "day", "readings", "min_temperature", "max_temperature", "avg_temperature",
                F.coalesce("jumps", F.lit(0)).alias("jumps"), F.coalesce("freezing", F.lit(0)).alias("freezing"))
    )


# --- jobs: (spark, tables_dir) -> DataFrame -------------------------------------------------

def run_window_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_min(readings(prepare(spark), tables_dir))


def run_window_min_last_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_min_last_ts(readings(prepare(spark), tables_dir))


def run_window_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_avg(readings(prepare(spark), tables_dir))


def run_window_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_min_max(readings(prepare(spark), tables_dir))


def run_tumbling_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tumbling_count(readings(prepare(spark), tables_dir))


def run_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_sum(readings(prepare(spark), tables_dir))


def run_running_min_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_min_by(readings(prepare(spark), tables_dir))


def run_running_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_reduce(readings(prepare(spark), tables_dir))


def run_class_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_running_count(readings(prepare(spark), tables_dir))


def run_jump_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jump_alerts(readings(prepare(spark), tables_dir))


def run_rise_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rise_alerts(readings(prepare(spark), tables_dir))


def run_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_series(readings(prepare(spark), tables_dir))


def run_alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alarm_episodes(readings(prepare(spark), tables_dir))


def run_split_high_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = valued(readings(prepare(spark), tables_dir))
    return routing.split_select(r, "temperature", 30.0, ("high", "low")).select(*READING_COLS, "route")


def run_low_side_output(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Divert readings below 30 to a side output; write main and side in one pass."""
    r = valued(readings(prepare(spark), tables_dir))
    routed = routing.side_output_divert(
        r, F.col("temperature") < 30.0, F.concat(F.lit("low temperature on "), F.col("sensor_id"))
    )
    out = out_dir or work_dir(spark, "sensor_low_side_output")
    routed.write.mode("overwrite").partitionBy("output").parquet(out)
    return spark.read.parquet(out).select(*READING_COLS, "output", "warning")


def run_freezing_alarm(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every reading to the main output and freezing alarms to a side output, in one pass."""
    r = tables.deliveries(readings(prepare(spark), tables_dir).select(*READING_COLS))
    alarm = F.coalesce(F.col("temperature") < 32.0, F.lit(False))
    tagged = r.withColumn("_outputs", F.when(alarm, F.array(F.lit("main"), F.lit("alarm"))).otherwise(F.array(F.lit("main"))))
    both = tagged.select(*READING_COLS, F.explode("_outputs").alias("output")).withColumn(
        "message", F.when(F.col("output") == "alarm", F.concat(F.lit("Freezing Alarm for "), F.col("sensor_id")))
    )
    out = out_dir or work_dir(spark, "sensor_freezing_alarm")
    both.write.mode("overwrite").partitionBy("output").parquet(out)
    return spark.read.parquet(out).where(F.col("output") == "alarm").select(*READING_COLS, "message")


def run_prefix_filter(spark: SparkSession, tables_dir: str, prefix: str = "sensor_1") -> DataFrame:
    r = tables.deliveries(readings(prepare(spark), tables_dir))
    return routing.filter_prefix(r, "sensor_id", prefix).select(*READING_COLS)


def run_gate_by_switch(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return gate_by_switch(readings(spark, tables_dir), tables.read(spark, tables_dir, "sensor_switches"))


def run_quality_counters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write labelled readings and collect job-wide counters in the same pass (``observe``)."""
    from pyspark.sql.observation import Observation

    r = tables.deliveries(readings(prepare(spark), tables_dir).select(*READING_COLS))
    labelled = quality_labels(r)
    obs = Observation("sensor_quality")
    observed = labelled.observe(
        obs,
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("quality") == "normal").alias("normal"),
        F.count_if(F.col("quality") == "abnormal").alias("abnormal"),
    )
    out = out_dir or work_dir(spark, "sensor_quality_counters")
    observed.write.mode("overwrite").parquet(out)
    m = obs.get
    return spark.createDataFrame([(int(m["total"]), int(m["normal"]), int(m["abnormal"]))],
                                 "total BIGINT, normal BIGINT, abnormal BIGINT")


def run_daily_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_digest(readings(prepare(spark), tables_dir))


# --- reference SQL (DuckDB over the raw tables) --------------------------------------------

_READINGS = "(SELECT DISTINCT sensor_id, epoch_ms, temperature, arrival_seq FROM sensor_readings)"
_VALUED = f"(SELECT * FROM {_READINGS} WHERE temperature IS NOT NULL)"

SENSOR_WINDOW_MIN_SQL = """
SELECT sensor_id, epoch_ms((epoch_ms // 15000 + 1) * 15000) AS window_end, min(temperature) AS min_temperature
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id, epoch_ms // 15000
"""

SENSOR_WINDOW_MIN_LAST_TS_SQL = """
SELECT sensor_id, epoch_ms((epoch_ms // 15000 + 1) * 15000) AS window_end, min(temperature) AS min_temperature,
       arg_max(epoch_ms, arrival_seq) AS last_epoch_ms
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id, epoch_ms // 15000
"""

SENSOR_WINDOW_AVG_SQL = f"""
SELECT sensor_id, epoch_ms((epoch_ms // 15000 + 1) * 15000) AS window_end, avg(temperature) AS avg_temperature,
       count(*) AS n
FROM {_VALUED} GROUP BY sensor_id, epoch_ms // 15000
"""

SENSOR_WINDOW_MIN_MAX_SQL = """
SELECT sensor_id, epoch_ms((epoch_ms // 5000 + 1) * 5000) AS window_end, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id, epoch_ms // 5000
"""

SENSOR_TUMBLING_COUNT_SQL = f"""
SELECT sensor_id, epoch_ms((epoch_ms // 5000 + 1) * 5000) AS window_end, count(*) AS n
FROM {_READINGS} GROUP BY sensor_id, epoch_ms // 5000
"""

SENSOR_RUNNING_SUM_SQL = f"""
SELECT sensor_id, arrival_seq,
       first_value(epoch_ms) OVER (PARTITION BY sensor_id ORDER BY epoch_ms, arrival_seq) AS first_epoch_ms,
       sum(temperature) OVER (PARTITION BY sensor_id ORDER BY epoch_ms, arrival_seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM {_VALUED}
"""

SENSOR_RUNNING_MIN_BY_SQL = f"""
WITH r AS (SELECT sensor_id, arrival_seq,
       min({{'t': temperature, 'e': epoch_ms, 's': arrival_seq}}) OVER (PARTITION BY sensor_id ORDER BY epoch_ms, arrival_seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM {_VALUED})
SELECT sensor_id, arrival_seq, m.t AS min_temperature, m.e AS min_epoch_ms, m.s AS min_arrival_seq FROM r
"""

SENSOR_RUNNING_REDUCE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY epoch_ms, arrival_seq) AS n,
       first_value(epoch_ms) OVER (PARTITION BY sensor_id ORDER BY epoch_ms, arrival_seq) AS f FROM {_VALUED})
SELECT sensor_id, arrival_seq, CASE WHEN n = 1 THEN epoch_ms ELSE f + n - 1 END AS epoch_ms,
       CASE WHEN n = 1 THEN temperature ELSE temperature + 10 END AS temperature FROM r
"""

SENSOR_CLASS_RUNNING_COUNT_SQL = f"""
WITH r AS (SELECT arrival_seq, CASE WHEN temperature > 37.0 THEN 'abnormal' ELSE 'normal' END AS label FROM {_VALUED})
SELECT arrival_seq, label, row_number() OVER (PARTITION BY label ORDER BY arrival_seq) AS n FROM r
"""

SENSOR_JUMP_ALERTS_SQL = f"""
WITH r AS (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY epoch_ms, arrival_seq) AS previous
           FROM {_VALUED})
SELECT sensor_id, previous, temperature AS current, epoch_ms(epoch_ms) AS at, arrival_seq
FROM r WHERE previous IS NOT NULL AND abs(temperature - previous) > 10.0
"""

SENSOR_SPLIT_HIGH_LOW_SQL = f"""
SELECT *, CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END AS route FROM {_VALUED}
"""

SENSOR_LOW_SIDE_OUTPUT_SQL = f"""
SELECT *, CASE WHEN temperature < 30.0 THEN 'side' ELSE 'main' END AS output,
       CASE WHEN temperature < 30.0 THEN 'low temperature on ' || sensor_id END AS warning FROM {_VALUED}
"""

SENSOR_FREEZING_ALARM_SQL = f"""
SELECT *, 'Freezing Alarm for ' || sensor_id AS message FROM {_VALUED} WHERE temperature < 32.0
"""

SENSOR_PREFIX_FILTER_SQL = f"""
SELECT * FROM {_READINGS} WHERE starts_with(sensor_id, 'sensor_1')
"""

SENSOR_GATE_BY_SWITCH_SQL = f"""
WITH ev AS (
  SELECT sensor_id, t, max(is_open) AS is_open FROM (
    SELECT sensor_id, epoch_ms AS t, 1 AS is_open FROM sensor_switches
    UNION ALL SELECT sensor_id, epoch_ms + duration_ms, 0 FROM sensor_switches) GROUP BY ALL),
r AS (SELECT r.*, (SELECT arg_max(is_open, t) FROM ev WHERE ev.sensor_id = r.sensor_id AND ev.t <= r.epoch_ms) AS g
      FROM {_READINGS} r)
SELECT sensor_id, epoch_ms, temperature, arrival_seq FROM r WHERE g = 1
"""

SENSOR_QUALITY_COUNTERS_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE temperature > 36.0 AND temperature < 37.0) AS normal,
       count(*) FILTER (WHERE temperature IS NOT NULL AND NOT (temperature > 36.0 AND temperature < 37.0)) AS abnormal
FROM {_READINGS}
"""

SENSOR_DAILY_DIGEST_SQL = f"""
WITH r AS (SELECT *, CAST(epoch_ms(epoch_ms) AS DATE) AS day FROM {_READINGS}),
j AS (SELECT sensor_id, CAST(epoch_ms(epoch_ms) AS DATE) AS day, count(*) AS jumps FROM (
        SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY epoch_ms, arrival_seq) AS p FROM {_VALUED})
      WHERE p IS NOT NULL AND abs(temperature - p) > 10.0 GROUP BY ALL)
SELECT r.sensor_id, r.day, count(*) AS readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
       coalesce(any_value(j.jumps), 0) AS jumps, count(*) FILTER (WHERE temperature < 32.0) AS freezing
FROM r LEFT JOIN j USING (sensor_id, day) GROUP BY r.sensor_id, r.day
"""

SENSOR_HOURLY_SERIES_SQL = """
WITH r AS (SELECT *, epoch_ms // 3600000 AS own, lead(epoch_ms) OVER (PARTITION BY sensor_id ORDER BY epoch_ms, arrival_seq) AS nxt
           FROM (SELECT DISTINCT * FROM sensor_readings) WHERE isfinite(temperature)),
h AS (SELECT *, coalesce(nxt, (own + 1) * 3600000) AS until,
             unnest(range(own, greatest(own, (coalesce(nxt, (own + 1) * 3600000) - 1) // 3600000) + 1)) AS hour FROM r),
w AS (SELECT *, least(until, (hour + 1) * 3600000) - greatest(epoch_ms, hour * 3600000) AS ms FROM h)
SELECT sensor_id, epoch_ms(hour * 3600000) AS hour_start, count(*) FILTER (WHERE hour = own) AS readings, sum(temperature * ms) / sum(ms) AS avg_temperature
FROM w GROUP BY sensor_id, hour
"""

TEMPERATURE_ALARM_EPISODES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY epoch_ms, arrival_seq) AS n,
                  lead(epoch_ms) OVER (PARTITION BY sensor_id ORDER BY epoch_ms, arrival_seq) AS nxt
           FROM (SELECT DISTINCT * FROM sensor_readings) WHERE isfinite(temperature) AND temperature <> 0),
a AS (SELECT *, n - row_number() OVER (PARTITION BY sensor_id ORDER BY epoch_ms, arrival_seq) AS run FROM r WHERE temperature > 37)
SELECT sensor_id, arg_min(arrival_seq, n) AS first_seq, epoch_ms(min(epoch_ms)) AS started_at, epoch_ms(nullif(max_by(coalesce(nxt, -1), n), -1)) AS ended_at,
       count(*) AS readings, max(temperature) AS peak_temperature
FROM a GROUP BY sensor_id, run
"""
