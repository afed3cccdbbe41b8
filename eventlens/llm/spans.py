"""Native expressions for all matches of a pattern in a text, with their positions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256  # matches that are placed one after the other; blocks of them are placed as wholes
NONE = "array<struct<start:int,end:int,value:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(at: Column, block: Column) -> Column:
    """The spans of a block's matches, the first of which follows the text up to ``at``."""

    def step(done: Column, m: Column) -> Column:
        begin = done["at"] + m["gap"]
        found = F.struct(begin.alias("start"), (begin + m["size"]).alias("end"), m["value"].alias("value"))
        return F.struct((begin + m["size"]).alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    return F.aggregate(block, F.struct(at.alias("at"), F.array().cast(NONE).alias("found")), step, lambda done: done["found"])


def _in_blocks(found: Column) -> Column:
    """Spans of (gap, size, value) matches. Work grows with their number, not with its square."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int"))
    blocks = F.transform(numbers, lambda i: F.slice(found, i * BLOCK + 1, BLOCK))
    sized = F.transform(blocks, lambda b: F.struct(F.aggregate(b, F.lit(0), lambda n, m: n + m["gap"] + m["size"]).alias("n"), b.alias("block")))

    def ends(sized: Column) -> Column:
        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        return F.aggregate(sized, none, lambda done, b: F.struct((done["at"] + b["n"]).alias("at"), F.concat(done["starts"], F.array(done["at"])).alias("starts")), lambda done: done["starts"])

    return bound(sized, lambda s: F.flatten(F.zip_with(ends(s), s, lambda at, b: _placed(at, b["block"]))))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """array<struct<start, end, value>> of the leftmost matches that do not overlap.

    Positions count code points; the end is exclusive. ``value`` is the text of ``group``. A null
    text has no matches. The pattern must not match the empty string.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    # One more stretch than matches lies between them; the last is dropped with the null match.
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("between"), whole.alias("whole"), values.alias("value"))
    found = F.transform(F.filter(rows, lambda r: r["whole"].isNotNull()), lambda r: F.struct(F.length(r["between"]).alias("gap"), F.length(r["whole"]).alias("size"), r["value"].alias("value")))
    return F.when(text.rlike(pattern), bound(found, _in_blocks)).otherwise(F.array().cast(NONE))
