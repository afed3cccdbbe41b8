"""Helpers shared by the corpus operators: byte-level words, row numbers, materialised steps."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import work_dir

# Bytes for ``bytes.translate``. Multi-byte UTF-8 characters only use bytes from 0x80 up, so
# ASCII rules can be applied to encoded text without decoding it.
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_WORD = bytes(_LOWER[b] if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
BATCH_BYTES = 16 << 20
SPACES = b" \t\n\x0b\x0c\r"
_held: dict[tuple[Callable[[str], Any], str], Any] = {}


def alnum_words(text: str) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and any non-ASCII characters."""
    return text.encode().translate(_WORD).split()


def spaced_words(text: str) -> list[bytes]:
    """Lower-cased (ASCII only) words between ASCII white space."""
    return text.encode().translate(_LOWER).split()


def hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def held(make: Callable[[str], Any], key: str) -> Any:
    """``make(key)``, held in this process for the next tasks of the same step."""
    if (make, key) not in _held:
        let_go()
        _held[make, key] = make(key)
    return _held[make, key]


def let_go() -> None:
    """Free what an earlier step holds in this process.

    Spark runs the tasks of many steps in one Python process. Without this, a tokenizer and its
    words, up to 200 MB, would stay while other steps need the memory.
    """
    _held.clear()
    pa.default_memory_pool().release_unused()


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text`` (null as empty), free of the input's other columns and their names."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once as a table in the shared checkpoint folder, and go on from there.

    Unlike a checkpoint it is compressed, and later plans don't inherit this one's constraints.
    """
    path = work_dir(df.sparkSession, "steps")
    df.write.parquet(f"{path}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it in either case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Add a row number. Another read may number differently: :func:`settle` the rows to refer to them."""
    return docs.withColumn(name, F.monotonically_increasing_id())


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder. Batches of rows sent to Python are limited in bytes, as texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
