"""User functions: maps with a per-task lifecycle, and aggregates with accumulators that merge.

They are for logic that Spark's own expressions can't state. Both run on batches inside the
executors.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def udf_with_lifecycle(df: DataFrame, setup: Callable[[dict], object], fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                       teardown: Callable[[object], None], schema: str) -> DataFrame:
    """Map batches with per-task setup and teardown; ``setup`` sees the task's partition index."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        state = setup({"partition_id": ctx.partitionId() if ctx else -1, "attempt": ctx.attemptNumber() if ctx else 0})
        try:
            for pdf in batches:
                yield fn(state, pdf)
        finally:
            teardown(state)

    return df.mapInPandas(run, schema)


def window_process(df: DataFrame, time_s: str, size_s: int, keys: list[str], fn: Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Call ``fn((start, end, *keys), batches)`` once for each tumbling window and key.

    ``start`` and ``end`` are epoch seconds, the end exclusive. Rows come in batches, so a large
    window need not fit in memory. Rows without a time are left out.
    """
    start = (F.floor(F.col(time_s) / size_s) * size_s).cast("long")

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin, *rest = (k.as_py() for k in key)
        return fn((begin, begin + size_s, *rest), batches)

    return df.where(F.col(time_s).isNotNull()).groupBy(start.alias("_start"), *keys).applyInArrow(run, schema)


OPEN_KEYS = 50_000  # accumulators that a task holds before it hands them on


def accumulate(df: DataFrame, keys: list[str], add: Callable[[object, np.recarray], object]) -> DataFrame:
    """``keys`` and ``state``: accumulators of each task's rows, several for a key at most.

    ``add(state, rows)`` returns the accumulator with the rows of one key added; it starts from
    None. Rows come as records, as most keys have few of them and a table for each would cost more
    than the work. They are folded before any shuffle, so a frequent key costs one accumulator a task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, object] = {}

        def handed_on() -> pd.DataFrame:
            out = pd.DataFrame(list(states), columns=keys)
            out["state"] = [pickle.dumps(s) for s in states.values()]
            states.clear()
            return out

        for batch in batches:
            if batch.empty:
                continue
            group = batch.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            names = batch[keys].iloc[order[starts]].itertuples(index=False, name=None)
            for key, rows in zip(names, np.split(batch.iloc[order].to_records(index=False), starts[1:]), strict=True):
                states[key] = add(states.get(key), rows)
            if len(states) >= OPEN_KEYS:
                yield handed_on()
        if states:
            yield handed_on()

    return df.mapInPandas(run, ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys) + ", state binary")


def merge_accumulators(states: DataFrame, keys: list[str], merge: Callable[[object, object], object], finish: Callable[[object], tuple] | None = None, schema: str = "state binary") -> DataFrame:
    """One row per key: the merged accumulator, or with ``finish`` the columns of ``schema`` made from it.

    ``merge`` must not depend on the order. Python gets many keys at a time.
    """
    found = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [reduce(merge, map(pickle.loads, group)) for group in batch["states"].to_pylist()]
            values = [finish(t) if finish else (pickle.dumps(t),) for t in totals]
            columns = [pa.array([v[i] for v in values], field.type) for i, field in enumerate(found)]
            yield pa.RecordBatch.from_arrays([*[batch[k] for k in keys], *columns], [*keys, *found.names])

    columns = ", ".join(f"{k} {states.schema[k].dataType.simpleString()}" for k in keys)
    return states.groupBy(*keys).agg(F.collect_list("state").alias("states")).mapInArrow(run, f"{columns}, {schema}")
