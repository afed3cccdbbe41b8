"""Text expressions: number rendering and ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import col_

# ASCII white space as a regex class: space, tab, line feed, carriage return, form feed,
# vertical tab. Spelled out because the JVM's \s and other engines' differ.
ASCII_SPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def decimal_text(c: str | Column) -> Column:
    """A double as its shortest round-trip decimal text (``36.5``, ``20.0``)."""
    return col_(c).cast("string")


def decimal_text_or_empty(c: str | Column) -> Column:
    """As :func:`decimal_text`, with the empty string for null."""
    return F.coalesce(decimal_text(c), F.lit(""))


def csv_field(c: str | Column) -> Column:
    """A value as a comma-separated field: its text, or empty for null."""
    return F.coalesce(col_(c).cast("string"), F.lit(""))
