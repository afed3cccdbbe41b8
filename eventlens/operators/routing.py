"""Projections, filters and routing of rows to named outputs.

Routing adds a label column instead of splitting the DataFrame, so one pass over the input
serves every output: a writer partitions by the label, or callers filter on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix`` (case-sensitive, no trimming)."""
    return df.where(F.col(column).startswith(prefix))


def split_select(df: DataFrame, value: str, threshold: float, pick: Sequence[str] = ("high", "low"),
                 route: str = "route") -> DataFrame:
    """Label rows ``high`` (strictly above ``threshold``) or ``low`` and keep the picked labels."""
    labelled = df.withColumn(route, F.when(F.col(value) > F.lit(threshold), "high").otherwise("low"))
    return labelled.where(F.col(route).isin(list(pick)))


def side_output_divert(df: DataFrame, predicate: Column, warning: Column, output: str = "output",
                       warning_name: str = "warning") -> DataFrame:
    """Rows matching ``predicate`` go to ``side`` only, with a warning; the rest stay in ``main``."""
    side = F.coalesce(predicate, F.lit(False))
    return df.withColumn(output, F.when(side, "side").otherwise("main")).withColumn(
        warning_name, F.when(side, warning)
    )


def triage(df: DataFrame, value: str, lo: float = 36.0, hi: float = 37.0, route: str = "route") -> DataFrame:
    """Drop null and zero readings; ``alarm`` above ``hi``, ``normal`` strictly between, else ``exception``."""
    v = F.col(value)
    kept = df.where(v.isNotNull() & (v != 0.0))
    return kept.withColumn(
        route,
        F.when(v > F.lit(hi), "alarm").when((v > F.lit(lo)) & (v < F.lit(hi)), "normal").otherwise("exception"),
    )
