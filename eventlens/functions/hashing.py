"""The one-hash visitor bitmap's hash, as a native higher-order expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import col_

# Multiplier of the polynomial string hash used by the visitor bitmap.
HASH_MULTIPLIER = 61
DEFAULT_BITS = 65536


def bitmap_position(user_id: str | Column, bits: int = DEFAULT_BITS) -> Column:
    """Bitmap position of an id: h = (h * 61 + code of c) mod bits over its decimal text.

    Reducing at every step keeps the same low bits as the wrapped arithmetic and cannot
    overflow. Runs inside whole-stage code generation; no Python.
    """
    text = col_(user_id).cast("string")
    chars = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, 1))
    return F.when(
        text.isNotNull(),
        F.aggregate(
            chars,
            F.lit(0).cast("long"),
            lambda h, c: F.pmod(h * F.lit(HASH_MULTIPLIER) + F.ascii(c).cast("long"), F.lit(bits).cast("long")),
        ),
    )
