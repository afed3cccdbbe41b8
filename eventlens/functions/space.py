"""ASCII white space around text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACES = " \t\n\r\f\x0b"


def strip_space(c: str | Column) -> Column:
    """Text without spaces, tabs and line ends around it; SQL's ``trim`` takes off spaces only."""
    return F.btrim(c, F.lit(ASCII_SPACES))
