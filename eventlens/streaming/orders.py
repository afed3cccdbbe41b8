"""Continuous order monitoring: orders that nothing follows in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.time import parse_whole_seconds
from eventlens.plans.orders import timeout_pattern
from eventlens.session import prepare, work_dir
from eventlens.streaming.folds import Fold, Tables, in_time_order, run_fold

EVENT = "order_id string, event_type string, t long, arrival_seq long"


def order_timeout_fold(within_s: int = 5) -> Fold:
    """Creates that no event of the order follows within ``within_s``, given out at their deadline.

    Events behind the largest time so far go to ``late``. Only orders whose newest event is a
    create with a deadline still to come stay in the state.
    """

    def step(events: DataFrame | None, now: int | None, state: Tables) -> tuple[Tables, Tables]:
        late, ready, waiting = in_time_order(events, state["waiting"], "t", now, 0)
        known = ready.unionByName(state["pending"])
        timeouts = timeout_pattern(known, within_s)
        newest = known.groupBy("order_id").agg(F.max(F.struct("t", "arrival_seq", "event_type")).alias("e")).select("order_id", "e.event_type", "e.t", "e.arrival_seq")
        if now is None:
            return {"waiting": waiting, "pending": newest.limit(0)}, {"timeouts": timeouts, "late": late}
        pending = newest.where((F.col("event_type") == "create") & (F.col("t") + within_s > now))
        return {"waiting": waiting, "pending": pending}, {"timeouts": timeouts.where(F.unix_seconds("deadline") <= now), "late": late}

    return Fold("t", {"waiting": EVENT, "pending": EVENT}, {"timeouts": "order_id string, created_at timestamp, deadline timestamp", "late": EVENT}, step)


def run_order_timeout_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order timeouts from a stream of order events that is stopped half-way and resumed."""
    log = tables.read(prepare(spark), tables_dir, "order_log")
    events = log.select("order_id", "event_type", parse_whole_seconds("epoch_s").alias("t"), "arrival_seq").where(F.col("t").isNotNull())
    return run_fold(events, order_timeout_fold(), work_dir(spark, "order_timeout_stream")).results("timeouts")
