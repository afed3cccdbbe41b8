"""Tumbling and sliding event-time window aggregations.

Windows are epoch-aligned and half-open, ``[start, end)``; results carry the exclusive end.
Empty windows emit nothing. Times are integers in one unit (seconds or milliseconds) so that
all window arithmetic is exact integer arithmetic inside generated code.

Sliding windows are computed in two steps when the slide divides the size: rows are first
aggregated per *pane* (one slide long, with map-side partial aggregation), and only the pane
results are merged into the ``size / slide`` windows that contain them. Raw rows are touched once
instead of ``size / slide`` times, and a hot key costs one row per pane, not one row per event.
Counts and sums come from running totals over the panes (:func:`sums_by_window`), so panes are
not repeated for each window either.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import col_

END = "_window_end_units"
SPAN_WINDOWS = 100  # lengths of a window that running totals cover in one go


def window_end_units(time_units: str | Column, size: int, slide: int | None = None) -> Column:
    """Array of the ends of all windows of ``size``/``slide`` that contain the time."""
    slide = slide or size
    t = col_(time_units)
    first_end = (F.floor(t / F.lit(slide)).cast("bigint") + 1) * F.lit(slide)
    if size % slide == 0:
        n = size // slide
        if n == 1:
            return F.array(first_end)
        return F.sequence(first_end, first_end + F.lit((n - 1) * slide), F.lit(slide).cast("bigint"))
    # General case: every aligned end e with e - size <= t < e.
    last_end = (F.floor((t + F.lit(size)) / F.lit(slide)).cast("bigint")) * F.lit(slide)
    last_end = F.when(last_end - F.lit(size) > t, last_end - F.lit(slide)).otherwise(last_end)
    return F.sequence(first_end, last_end, F.lit(slide).cast("bigint"))


def to_timestamp_units(units: str | Column, unit_ms: int) -> Column:
    """Integer time in units of ``unit_ms`` milliseconds as a timestamp."""
    c = col_(units)
    return F.timestamp_seconds(c) if unit_ms == 1000 else F.timestamp_millis(c * F.lit(unit_ms))


def window_aggregate(
    df: DataFrame,
    time_units: str | Column,
    size: int,
    slide: int | None,
    keys: Sequence[str],
    pane_aggs: Mapping[str, Column],
    merge_aggs: Mapping[str, Column],
    unit_ms: int = 1000,
    end_name: str = "window_end",
) -> DataFrame:
    """Aggregate per (window, keys).

    ``pane_aggs`` are evaluated over raw rows per (pane, keys); ``merge_aggs`` combine pane
    results per (window, keys) and refer to the ``pane_aggs`` names. For tumbling windows the
    pane is the window and ``merge_aggs`` run over single pane rows.
    """
    slide = slide or size
    t = col_(time_units)
    pane_end = (F.floor(t / F.lit(slide)).cast("bigint") + 1) * F.lit(slide)
    panes = (
        df.where(t.isNotNull())
        .groupBy(pane_end.alias(END), *keys)
        .agg(*[expr.alias(name) for name, expr in pane_aggs.items()])
    )
    if size == slide:
        # Tumbling: the pane is the window. Grouping again on the same keys adds no exchange.
        expanded = panes
    else:
        pane_time = F.col(END) - F.lit(slide)
        expanded = panes.select(
            F.explode(window_end_units(pane_time, size, slide)).alias(END), *keys, *pane_aggs.keys()
        )
    merged = expanded.groupBy(END, *keys).agg(*[expr.alias(name) for name, expr in merge_aggs.items()])
    return merged.withColumn(END, to_timestamp_units(END, unit_ms)).withColumnRenamed(END, end_name)


def window_count(
    df: DataFrame,
    time_units: str | Column,
    size: int,
    slide: int | None = None,
    keys: Sequence[str] = (),
    count_name: str = "n",
    unit_ms: int = 1000,
) -> DataFrame:
    """Rows per (window, keys)."""
    return window_sums(df, time_units, size, slide, keys, {}, count_name, unit_ms)


def window_sums(
    df: DataFrame,
    time_units: str | Column,
    size: int,
    slide: int | None,
    keys: Sequence[str],
    sums: Mapping[str, str | Column],
    count_name: str = "n",
    unit_ms: int = 1000,
) -> DataFrame:
    """Rows per (window, keys), and the sums of whole-number columns."""
    slide = slide or size
    totals = {count_name: F.count(F.lit(1)), **{name: F.sum(c) for name, c in sums.items()}}
    if size == slide or size % slide:
        return window_aggregate(df, time_units, size, slide, keys, {f"_{n}": c for n, c in totals.items()}, {n: F.sum(f"_{n}") for n in totals}, unit_ms)
    t = col_(time_units)
    pane_end = (F.floor(t / F.lit(slide)).cast("bigint") + 1) * F.lit(slide)
    panes = df.where(t.isNotNull()).groupBy(pane_end.alias("first_end"), *keys).agg(*[c.alias(n) for n, c in totals.items()])
    found = sums_by_window(panes.withColumn("stop_end", F.col("first_end") + size), keys, list(totals), size, slide)
    return found.select(to_timestamp_units("end_s", unit_ms).alias("window_end"), *keys, *totals)


def window_distinct_count(
    df: DataFrame,
    time_units: str | Column,
    size: int,
    slide: int | None,
    value: str,
    keys: Sequence[str] = (),
    count_name: str = "n",
    unit_ms: int = 1000,
) -> DataFrame:
    """Exact distinct ``value`` per (window, keys).

    Values are first made distinct per pane, so each window merges at most one row per
    (pane, value) instead of one per event.
    """
    slide = slide or size
    t = col_(time_units)
    pane_end = (F.floor(t / F.lit(slide)).cast("bigint") + 1) * F.lit(slide)
    panes = df.where(t.isNotNull() & F.col(value).isNotNull()).select(pane_end.alias(END), *keys, value).distinct()
    if size != slide:
        panes = panes.select(
            F.explode(window_end_units(F.col(END) - F.lit(slide), size, slide)).alias(END), *keys, value
        )
    out = panes.groupBy(END, *keys).agg(F.count_distinct(value).alias(count_name))
    return out.withColumn(END, to_timestamp_units(END, unit_ms)).withColumnRenamed(END, "window_end")


def open_parts(rows: DataFrame, time_s: str, keys: Sequence[str], size_s: int, slide_s: int, seen_s: str | None = None, seq: str = "arrival_seq", name: str = "views") -> DataFrame:
    """Rows counted per keys and per range of windows that were still open when they arrived.

    The windows of a part end at ``first_end`` and every slide after it, before ``stop_end``. A
    window closes when the first row at or past its end arrives. So the first arrival in each
    slide of event time, a small table, decides for all rows, and none have to be put in order.
    Windows up to the time ``seen_s`` had closed before.
    """
    after = lambda c: (F.floor(c / slide_s) * slide_s + slide_s).cast("bigint")
    cut = rows.select(*keys, F.col(seq).alias("_seq"), after(F.col(time_s)).alias("_pane"), (after(F.col(seen_s)) if seen_s else F.lit(None).cast("bigint")).alias("_open"))
    arrivals = cut.groupBy((-F.col("_pane")).alias("_back")).agg(F.min("_seq").alias("_at"))
    ends = range(size_s // slide_s)
    later = [Window.orderBy("_back").rangeBetween(Window.unboundedPreceding, -(i * slide_s + 1)) for i in ends]
    closings = arrivals.select((-F.col("_back")).alias("_pane"), *[F.min("_at").over(w).alias(f"_closed_{i}") for i, w in enumerate(later)])
    closed = sum((F.when(F.col(f"_closed_{i}") < F.col("_seq"), 1).otherwise(0) for i in ends), F.lit(0))
    # One row per slide of event time, so every task can have the table.
    parts = cut.join(F.broadcast(closings), "_pane").select(
        *keys, F.greatest(F.col("_pane") + closed * slide_s, "_open").alias("first_end"), (F.col("_pane") + size_s).alias("stop_end"))
    return parts.where("first_end < stop_end").groupBy(*keys, "first_end", "stop_end").agg(F.count(F.lit(1)).alias(name))


def sums_by_window(parts: DataFrame, keys: Sequence[str], totals: Sequence[str], size: int, slide: int) -> DataFrame:
    """Sums of ``totals`` per ``end_s`` and keys, over the parts whose range of windows holds that end.

    The first of ``totals`` counts rows. A part joins the running totals of its key at ``first_end``
    and leaves them at ``stop_end``. So it costs two rows, however many windows it is in. Time is cut
    into spans of many windows, so the history of a key is not in one task.
    """
    width = SPAN_WINDOWS * size
    span_of = lambda c: F.floor(c / width).cast("bigint")
    spans = parts.select("*", F.explode(F.sequence(span_of(F.col("first_end")), span_of(F.col("stop_end") - slide))).alias("_span"))
    stop = (F.col("_span") + 1) * width
    joins = F.struct(F.greatest("first_end", F.col("_span") * width).alias("at"), *totals)
    leaves = F.struct(F.col("stop_end").alias("at"), *[(-F.col(c)).alias(c) for c in totals])
    changes = spans.select(*keys, "_span", F.explode(F.array(joins, leaves)).alias("_c")).select(*keys, "_span", "_c.*").where(F.col("at") < stop)
    order = Window.partitionBy(*keys, "_span").orderBy("at")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = changes.select(*keys, "at", F.coalesce(F.lead("at").over(order), stop).alias("_next"), *[F.sum(c).over(upto).alias(c) for c in totals])
    lasting = held.where((F.col(totals[0]) > 0) & (F.col("_next") > F.col("at")))
    return lasting.select(F.explode(F.sequence("at", F.col("_next") - slide, F.lit(slide).cast("bigint"))).alias("end_s"), *keys, *totals)
