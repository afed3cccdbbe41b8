"""Event-time expressions. All results are instants (UTC); none depends on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.space import strip_space

MS_PER_S = 1000
S_PER_DAY = 86400


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_ts(epoch_s: str | Column) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(col_(epoch_s))


def millis_ts(epoch_ms: str | Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(col_(epoch_ms))


def utc_day_of_seconds(epoch_s: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(col_(epoch_s) / S_PER_DAY).cast("int"))


def utc_day_of_millis(epoch_ms: str | Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(col_(epoch_ms) / (S_PER_DAY * MS_PER_S)).cast("int"))


def parse_whole_seconds(text: str | Column) -> Column:
    """Decimal text of whole epoch seconds, trimmed; null when it does not parse."""
    t = strip_space(col_(text))
    return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("bigint"))
