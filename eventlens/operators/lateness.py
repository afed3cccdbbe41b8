"""Watermarks and late data, replayed in arrival order over a table.

The watermark seen by a delivery is the largest event time among *earlier* deliveries (by
``arrival_seq``, over all keys) minus a delay. That is a global prefix maximum; it is computed
over arrival ranges with :func:`~eventlens.operators.running.prefix_aggregate`, so no step
orders the whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.running import prefix_aggregate, seq_bucket


def with_watermark(df: DataFrame, time_ms: str, delay_ms: int, seq: str = "arrival_seq",
                   keys: Sequence[str] = (), name: str = "wm_ms", rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Add the watermark before each row: max earlier ``time_ms`` minus ``delay_ms`` (null for the first)."""
    out = prefix_aggregate(df, list(keys), [seq], seq_bucket(df, seq, rows_per_bucket),
                           {"_prev_max": ("max", F.col(time_ms))}, inclusive=False)
    return out.withColumn(name, F.col("_prev_max") - F.lit(delay_ms)).drop("_prev_max")


def late_by_window(df: DataFrame, time_ms: str, size_ms: int, wm: str = "wm_ms") -> F.Column:
    """True when the row's tumbling window had closed at its arrival (``end - 1 <= wm``)."""
    end = (F.floor(F.col(time_ms) / size_ms) + 1) * size_ms
    return F.col(wm).isNotNull() & (end - 1 <= F.col(wm))


def late_by_time(time_ms: str, wm: str = "wm_ms") -> F.Column:
    """True when the row's own time is strictly below the watermark."""
    return F.col(wm).isNotNull() & (F.col(time_ms) < F.col(wm))
