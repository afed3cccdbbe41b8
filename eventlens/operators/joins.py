"""Lookups and joins: broadcast dimensions, as-of (versioned) lookups, range gates.

Adaptive execution broadcasts a dimension when its measured size in bytes allows, and shuffles both
sides otherwise. As-of lookups turn the versions of each key into
validity intervals ``[from, until)``, so each fact row matches at most one version with an
equi-join on the key plus a range condition, and no fact row is ever multiplied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """One row per key: ``value`` of the row that is greatest by ``order`` (then by ``value``)."""
    best = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
    return df.groupBy(*keys).agg(best["_v"].alias(value))


def lookup(facts: DataFrame, dim: DataFrame, on: str, value: str, default: str | None) -> DataFrame:
    """Left lookup of ``value`` in a dimension that is unique per ``on``; misses get ``default``."""
    out = facts.join(dim, on=on, how="left")
    if default is not None:
        out = out.withColumn(value, F.coalesce(F.col(value), F.lit(default)))
    return out


def version_intervals(versions: DataFrame, key: str, since: str, value: str) -> DataFrame:
    """Turn versions ``(key, since, value)`` into ``(key, _from, _until, value)`` intervals.

    Versions sharing ``since`` collapse to the greatest value; ``_until`` is the next version's
    ``since`` (null for the last one).
    """
    collapsed = versions.groupBy(key, since).agg(F.max(value).alias(value))
    w = Window.partitionBy(key).orderBy(since)
    return collapsed.select(
        key, F.col(since).alias("_from"), F.lead(since).over(w).alias("_until"), value
    )


def asof_lookup(facts: DataFrame, versions: DataFrame, key: str, fact_time: Column, since: str, value: str) -> DataFrame:
    """Add ``value`` of the version of ``key`` in effect at ``fact_time`` (latest ``since <= time``)."""
    iv = version_intervals(versions, key, since, value)
    f = facts.withColumn("_t", fact_time)
    cond = (
        (f[key] == iv[key])
        & (iv["_from"] <= f["_t"])
        & (iv["_until"].isNull() | (f["_t"] < iv["_until"]))
    )
    return f.join(iv, cond, "left").select(*[f[c] for c in facts.columns], iv[value].alias(value))
