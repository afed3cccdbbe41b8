"""Continuous de-duplication: the first delivery of each event id per UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.plans.etl import first_per_day
from eventlens.session import prepare, work_dir
from eventlens.sources.ingest import parse_activity_lines
from eventlens.streaming.folds import Fold, Tables, run_fold

DAY_S = 86_400
KEPT = "event_minute timestamp, user_id long, view_type string, event_uuid string, arrival_seq long, payload string"


def first_per_day_fold(grace_s: int = DAY_S) -> Fold:
    """Passes an id once a day. Ids are forgotten ``grace_s`` after their day has ended.

    A delivery that comes later than that goes to the result ``late``, so no id can pass twice.
    """

    def step(events: DataFrame | None, now: int | None, state: Tables) -> tuple[Tables, Tables]:
        passed = state["passed"]
        if events is None:
            none = SparkSession.active().createDataFrame([], KEPT)
            return {"passed": passed.limit(0)}, {"kept": none, "late": none}
        day = (F.floor(F.col("t") / DAY_S)).cast("long")
        forgotten = F.coalesce((day + 1) * DAY_S + grace_s <= F.col("seen"), F.lit(False))
        kept = first_per_day(events.where(~forgotten)).withColumn("day", F.floor(F.unix_seconds("event_minute") / DAY_S))
        kept = kept.join(passed, ["event_uuid", "day"], "left_anti")
        both = passed.unionByName(kept.select("event_uuid", "day")).where((F.col("day") + 1) * DAY_S + grace_s > now)
        late = first_per_day(events.where(forgotten))
        return {"passed": both}, {"kept": kept.drop("day"), "late": late}

    return Fold("t", {"passed": "event_uuid string, day long"}, {"kept": KEPT, "late": KEPT}, step)


def run_first_per_day_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First deliveries from a stream of activity lines that is stopped half-way and resumed."""
    accepted, _ = parse_activity_lines(tables.read(prepare(spark), tables_dir, "activity_lines"))
    events = accepted.withColumn("t", F.unix_seconds("event_minute"))
    return run_fold(events, first_per_day_fold(), work_dir(spark, "dedup_first_per_day")).results("kept")
