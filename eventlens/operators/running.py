"""Running values per key in event order: prefix aggregates and neighbouring rows.

Analytic windows over a whole key put every row of that key into one task, which fails when
one key holds a large share of the data. Both operators here split each key's sequence into
*buckets* (coarse, order-preserving ranges such as event-time hours or arrival ranges):

* the heavy work is a window per (key, bucket), so a hot key spreads over many tasks;
* a small table with one row per (key, bucket) carries what crosses bucket borders
  (totals of earlier buckets, the last rows of the previous buckets);
* that table is joined back on (key, bucket). The big side is already hash-partitioned on
  those columns by its window, so only the small side moves.

``bucket`` must never decrease along the order (a function of the leading order column). Where a
key has few rows however much data comes, such as one for each half hour, ``bucket`` can be None:
each key then is one window, and the tables for the borders and their shuffles are not needed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

B = "_bucket"

# Aggregate used inside a bucket and to merge bucket totals, per measure kind.
_AGG = {
    "sum": (F.sum, F.sum),
    "count": (F.count, F.sum),
    "min": (F.min, F.min),
    "max": (F.max, F.max),
}


def _combine(kind: str, before: Column, within: Column) -> Column:
    if kind in ("sum", "count"):
        if kind == "count":
            return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
        return F.when(before.isNull(), within).when(within.isNull(), before).otherwise(before + within)
    if kind == "min":
        return F.least(before, within)
    return F.greatest(before, within)


def time_bucket(time_col: str | Column, width: int) -> Column:
    """Order-preserving bucket of an integer time: ``floor(time / width)``."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.floor(c / F.lit(width)).cast("bigint")


def seq_bucket(df: DataFrame, seq: str, rows_per_bucket: int = 2_000_000) -> Column:
    """Order-preserving bucket of a sequence column, sized from its range and row count.

    Runs one small aggregate (min, max, count of ``seq``) to size the buckets so that each
    holds about ``rows_per_bucket`` rows when sequence values are spread evenly.
    """
    lo, hi, n = df.agg(F.min(seq), F.max(seq), F.count(seq)).first()
    if n is None or n == 0 or lo is None:
        return F.lit(0).cast("bigint")
    buckets = max(1, math.ceil(n / rows_per_bucket))
    width = max(1, (int(hi) - int(lo)) // buckets + 1)
    return F.floor((F.col(seq) - F.lit(int(lo))) / F.lit(width)).cast("bigint")


def prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    measures: Mapping[str, tuple[str, Column]],
    inclusive: bool = True,
    totals_of: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key along ``order``.

    ``measures`` maps an output name to ``(kind, column)`` with kind ``sum``, ``count``,
    ``min`` or ``max`` (``min``/``max`` accept structs, giving first/last-by). ``inclusive``
    includes the current row; otherwise only strictly earlier rows count. ``totals_of`` gives the
    totals per bucket where other rows are cheaper to read than ``df``: they need the same keys,
    buckets and totals.
    """
    last = Window.currentRow if inclusive else -1
    if bucket is None:
        upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
        return df.select("*", *[_AGG[k][0](col).over(upto).alias(n) for n, (k, col) in measures.items()])
    d = df.withColumn(B, bucket)
    for name, (_, col) in measures.items():
        d = d.withColumn(f"_v_{name}", col)
    totals = d.groupBy(*keys, B).agg(*[_AGG[k][0](f"_v_{n}").alias(f"_t_{n}") for n, (k, _) in measures.items()])
    if totals_of is not None:
        totals = totals_of.groupBy(*keys, bucket.alias(B)).agg(*[_AGG[k][0](col).alias(f"_t_{n}") for n, (k, col) in measures.items()])
    earlier = Window.partitionBy(*keys).orderBy(B).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *keys, B, *[_AGG[k][1](f"_t_{n}").over(earlier).alias(f"_p_{n}") for n, (k, _) in measures.items()]
    )
    upto = Window.partitionBy(*keys, B).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    d = d.select(
        "*", *[_AGG[k][0](f"_v_{n}").over(upto).alias(f"_r_{n}") for n, (k, _) in measures.items()]
    )
    joined = d.join(before, on=[*keys, B], how="left")
    out = joined.select(
        *df.columns,
        *[_combine(k, F.col(f"_p_{n}"), F.col(f"_r_{n}")).alias(n) for n, (k, _) in measures.items()],
    )
    return out


def with_stretch(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, ends: Column) -> DataFrame:
    """Number the stretches of each key: a row for which ``ends`` holds is the last of its stretch."""
    return prefix_aggregate(df, keys, order, bucket, {"stretch": ("count", F.when(ends, 1))}, inclusive=False)


def keyed_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    fields: Sequence[str],
    lags: int = 1,
    leads: int = 0,
    prefix: str = "",
) -> DataFrame:
    """Add the previous ``lags`` and next ``leads`` rows of the same key as structs.

    Columns ``{prefix}prev_1`` ... and ``{prefix}next_1`` ... hold ``struct(fields)`` of the
    neighbouring rows along ``order`` (null where there is none), across bucket borders.
    """
    row = F.struct(*[F.col(c) for c in (*order, *fields)])
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        before = [F.lag(row, i).over(w).alias(f"{prefix}prev_{i}") for i in range(1, lags + 1)]
        return df.select("*", *before, *[F.lead(row, j).over(w).alias(f"{prefix}next_{j}") for j in range(1, leads + 1)])
    w = Window.partitionBy(*keys, B).orderBy(*order)
    whole = Window.partitionBy(*keys, B)
    d = df.withColumn(B, bucket).withColumn("_row", row)
    d = d.withColumn("_rn", F.row_number().over(w)).withColumn("_rows", F.count(F.lit(1)).over(whole))
    for i in range(1, lags + 1):
        d = d.withColumn(f"_lag{i}", F.lag("_row", i).over(w))
    for j in range(1, leads + 1):
        d = d.withColumn(f"_lead{j}", F.lead("_row", j).over(w))
    depth = max(lags, leads)
    edge_rows = d.where((F.col("_rn") <= leads) | (F.col("_rows") - F.col("_rn") < lags)).select(
        *keys, B, "_rn", "_rows", "_row"
    )
    edges = edge_rows.groupBy(*keys, B).agg(
        F.array_sort(F.collect_list(F.when(F.col("_rows") - F.col("_rn") < lags, F.struct("_rn", "_row")))).alias("_tail"),
        F.array_sort(F.collect_list(F.when(F.col("_rn") <= leads, F.struct("_rn", "_row")))).alias("_head"),
    )
    wb = Window.partitionBy(*keys).orderBy(B)
    small = edges.select(
        *keys,
        B,
        F.flatten(F.collect_list(F.transform("_tail", lambda x: x["_row"])).over(wb.rowsBetween(-max(lags, 1), -1))).alias("_prev_tail"),
        F.flatten(F.collect_list(F.transform("_head", lambda x: x["_row"])).over(wb.rowsBetween(1, max(leads, 1)))).alias("_next_head"),
    )
    del depth
    j = d.join(small, on=[*keys, B], how="left")
    cols = []
    for i in range(1, lags + 1):
        idx = F.size("_prev_tail") - F.lit(i) + F.col("_rn")
        from_prev = F.when(F.col("_prev_tail").isNotNull() & (idx >= 1), F.element_at("_prev_tail", idx.cast("int")))
        cols.append(F.coalesce(F.col(f"_lag{i}"), from_prev).alias(f"{prefix}prev_{i}"))
    for k in range(1, leads + 1):
        idx = F.lit(k) - (F.col("_rows") - F.col("_rn"))
        from_next = F.when(
            F.col("_next_head").isNotNull() & (idx >= 1) & (idx <= F.size("_next_head")),
            F.element_at("_next_head", idx.cast("int")),
        )
        cols.append(F.coalesce(F.col(f"_lead{k}"), from_next).alias(f"{prefix}next_{k}"))
    return j.select(*df.columns, *cols)
