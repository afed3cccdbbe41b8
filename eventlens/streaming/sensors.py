"""Continuous sensor jobs: alerts when a sensor falls silent or comes back, and when its temperature jumps."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventlens import tables
from eventlens.plans.sensors import jump_alerts
from eventlens.session import prepare, work_dir
from eventlens.streaming.folds import Fold, FoldRun, Tables, fed_in_parts, in_time_order, run_fold

VALUED = "sensor_id string, epoch_ms long, temperature double, arrival_seq long"
SILENCE_MS = 30 * 60_000
DISORDER_MS = 5_000
STEP_MS = 10 * 60_000
END_MS = 7_258_118_400_000  # the start of the year 2200
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def accepted_fold() -> Fold:
    """Readings in time, thinned out to the first and last of each sensor in every ten minutes.

    That keeps both ends of every silence, while a busy sensor costs no more than a slow one. The
    end of the feed adds a row without a sensor in the far future, which makes all timers due.
    """

    def step(readings: DataFrame | None, now: int | None, state: Tables) -> tuple[Tables, Tables]:
        if readings is None:
            ended = SparkSession.active().createDataFrame([(None, END_MS)], "sensor_id string, epoch_ms long")
            return {}, {"accepted": ended}
        kept = readings.where(F.col("seen").isNull() | (F.col("epoch_ms") >= F.col("seen") - DISORDER_MS))
        ends = kept.groupBy("sensor_id", F.floor(F.col("epoch_ms") / STEP_MS)).agg(F.array(F.min("epoch_ms"), F.max("epoch_ms")).alias("ends"))
        return {}, {"accepted": ends.select("sensor_id", F.explode(F.array_distinct("ends")).alias("epoch_ms"))}

    return Fold("epoch_ms", {}, {"accepted": "sensor_id string, epoch_ms long"}, step)


class SilenceAlerts(StatefulProcessor):
    """Keeps each sensor's last time, whether it is silent, and readings that others may still precede.

    Readings are taken in time order, once the watermark has passed them. One timer a sensor is
    set to the next moment at which something can happen.
    """

    def __init__(self, silence_ms: int = SILENCE_MS):
        self.silence_ms = silence_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.sensor = handle.getValueState("sensor", "last long, silent boolean, waiting array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = [int(t) for batch in rows for t in batch["epoch_ms"]]
        if key[0] is not None:
            yield self._advance(key[0], new, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._advance(key[0], [], timerValues.getCurrentWatermarkInMs())

    def _advance(self, sensor: str, new: list[int], watermark: int) -> pd.DataFrame:
        last, silent, waiting = self.sensor.get() if self.sensor.exists() else (None, False, [])
        waiting, events = sorted([*waiting, *new]), []
        while waiting and waiting[0] <= watermark:
            time = waiting.pop(0)
            if last is not None and time >= last + self.silence_ms:
                events += [] if silent else [(last + self.silence_ms, "silent")]
                events.append((time, "back"))
                silent = False
            last = time if last is None else max(last, time)
        if last is not None and not silent and last + self.silence_ms <= watermark:
            events.append((last + self.silence_ms, "silent"))
            silent = True
        self.sensor.update((last, silent, waiting))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        due = waiting[:1] + ([] if silent or last is None else [last + self.silence_ms])
        if due:
            self.handle.registerTimer(min(due))
        return pd.DataFrame([(sensor, t, e) for t, e in events], columns=["sensor_id", "happened_ms", "event"], dtype=object)


def silence_alerts(accepted: DataFrame, silence_ms: int = SILENCE_MS) -> DataFrame:
    """sensor_id, happened_ms and event ('silent' or 'back') from a stream of accepted readings."""
    # One more than the disorder, as a stream drops rows that are level with its watermark.
    timed = accepted.withColumn("at", F.timestamp_millis("epoch_ms")).withWatermark("at", f"{DISORDER_MS + 1} milliseconds")
    return timed.groupBy("sensor_id").transformWithStateInPandas(
        SilenceAlerts(silence_ms), "sensor_id string, happened_ms long, event string", "Append", "EventTime"
    )


def run_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silence alerts from a stream of readings that is stopped half-way and resumed."""
    readings = tables.read(prepare(spark), tables_dir, "sensor_readings").select("sensor_id", "epoch_ms", "arrival_seq")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    folder = work_dir(spark, "sensor_silence_alerts")
    fold = accepted_fold()

    def alert() -> None:
        accepted = spark.readStream.schema(fold.results["accepted"]).parquet(f"{folder}/results/accepted/*")
        alerts = silence_alerts(accepted).writeStream.option("checkpointLocation", f"{folder}/alerts_checkpoint")
        alerts.trigger(availableNow=True).start(path=f"{folder}/alerts", format="parquet").awaitTermination()

    def deliver(feed: DataFrame) -> None:
        FoldRun(spark, fold, folder).start(feed).awaitTermination()
        alert()

    fed_in_parts(readings, f"{folder}/landing", deliver)
    FoldRun(spark, fold, folder).finish()
    alert()
    found = spark.read.schema("sensor_id string, happened_ms long, event string").parquet(f"{folder}/alerts")
    return found.select("sensor_id", F.timestamp_millis("happened_ms").alias("happened_at"), "event")


def jump_fold(threshold: float = 10.0, disorder_ms: int = 8 * 3_600_000) -> Fold:
    """Readings that differ from the sensor's reading before them by more than ``threshold``.

    Readings wait until none from before them can follow, ``disorder_ms`` behind the newest, so a
    late one still finds its place. Later ones go to ``late``. Beyond these the state holds the
    last reading of each sensor.
    """

    def step(readings: DataFrame | None, now: int | None, state: Tables) -> tuple[Tables, Tables]:
        late, ready, waiting = in_time_order(readings, state["waiting"], "epoch_ms", now, disorder_ms)
        known = ready.unionByName(state["last"])
        newest = known.groupBy("sensor_id").agg(F.max(F.struct("epoch_ms", "arrival_seq", "temperature")).alias("r"))
        last = newest.select("sensor_id", "r.epoch_ms", "r.temperature", "r.arrival_seq")
        return {"waiting": waiting, "last": last}, {"alerts": jump_alerts(known, threshold), "late": late}

    alert = "sensor_id string, previous double, current double, at timestamp, arrival_seq long"
    return Fold("epoch_ms", {"waiting": VALUED, "last": VALUED}, {"alerts": alert, "late": VALUED}, step)


def run_jump_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature jumps from a stream of readings that is stopped half-way and resumed."""
    readings = tables.read(prepare(spark), tables_dir, "sensor_readings").where(F.col("temperature").isNotNull())
    return run_fold(readings, jump_fold(), work_dir(spark, "sensor_jump_alerts")).results("alerts")
