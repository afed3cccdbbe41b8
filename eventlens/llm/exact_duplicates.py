"""Exact duplicates by chunk recipes.

A text is cut where its own content says so. The table of distinct chunks gives each one a short
identifier, the start of its SHA-256, and checks it: where two chunks share an identifier, the
whole SHA-256 stands in for it. Two texts are equal exactly when their ordered lists of
identifiers, their recipes, are equal. About 40 bytes for 1 KB of text are shuffled, and long
documents never move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import SPACES, free_name, let_go, numbered, read, settle

MIN_CHUNK, MEAN_BITS, MAX_CHUNK = 256, 10, 8192
ID_BYTES = 8
SALTS = 32  # parts that a large group of equal texts is dealt into
_MIX = np.uint64(0x9E3779B97F4A7C15)


def chunks(data: bytes) -> list[bytes]:
    """Cut after each run of eight bytes whose hash is small, within the size limits."""
    if len(data) <= MIN_CHUNK:
        return [data]
    padded = np.frombuffer(data + bytes(-len(data) % 8 + 8), np.uint8)
    marks = np.empty(len(data) - 7, bool)
    for shift in range(8):
        words = padded[shift : shift + (len(data) - shift) // 8 * 8].view("<u8")
        marks[shift::8] = (words * _MIX) >> np.uint64(64 - MEAN_BITS) == 0
    out, start = [], 0
    for cut in [*(np.flatnonzero(marks) + 8).tolist(), len(data)]:
        while cut - start > MAX_CHUNK:
            out.append(data[start : start + MAX_CHUNK])
            start += MAX_CHUNK
        if cut - start >= MIN_CHUNK or cut == len(data) > start:
            out.append(data[start:cut])
            start = cut
    return out


def cut_texts(docs: DataFrame, row_col: str, id_col: str, text_col: str, id_bytes: int = ID_BYTES) -> DataFrame:
    """row, id, n_chars, sha256, chunks (their SHA-256) and recipe (their identifiers) of each text.

    ASCII white space is left out, and null is empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            sizes, sums, lists = [], [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                data = text.encode().translate(None, SPACES)
                sizes.append(len(text))
                sums.append(hashlib.sha256(data).digest())
                parts = chunks(data)
                lists.append([hashlib.sha256(c).digest() for c in parts] if len(parts) > 1 else [sums[-1]])
            recipe = pa.array([b"".join([c[:id_bytes] for c in x]) for x in lists], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], pa.array(sizes, pa.int64()), pa.array(sums, pa.binary()), pa.array(lists, pa.list_(pa.binary())), recipe], ["row", "id", "n_chars", "sha256", "chunks", "recipe"])

    plain = docs.select(F.col(row_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return plain.mapInArrow(cut, "row long, id long, n_chars long, sha256 binary, chunks array<binary>, recipe binary")


def distinct_chunks(cut: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """chunk_id, sha256 and n_uses of each distinct chunk of :func:`cut_texts`."""
    used = cut.select(F.explode("chunks").alias("sha256"))
    return used.groupBy(F.substring("sha256", 1, id_bytes).alias("chunk_id"), "sha256").agg(F.count("*").alias("n_uses"))


def verified(cut: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """Add ``shared``: place and SHA-256 of the chunks whose identifier another chunk has too, or null."""
    shared_ids = settle(distinct_chunks(cut, id_bytes).groupBy("chunk_id").count().where("count > 1").select("chunk_id"))
    used = cut.select("row", F.posexplode("chunks").alias("at", "sha256")).withColumn("chunk_id", F.substring("sha256", 1, id_bytes))
    shared = used.join(shared_ids, "chunk_id").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "sha256"))).alias("shared"))
    return cut.drop("chunks").join(shared, "row", "left")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", id_bytes: int = ID_BYTES) -> DataFrame:
    """One row per row of ``docs``: row, id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they differ in ASCII white space only; a null text counts as empty. Of
    equal texts the longest original stays, then the smallest id (null first), then the first
    stored row, so exactly one row of each group is kept. An empty table gives no rows.
    """
    row = free_name(docs, "row")
    return copies_of(numbered(docs, row), row, id_col, text_col, id_bytes)


def copies_of(docs: DataFrame, row_col: str, id_col: str, text_col: str, id_bytes: int = ID_BYTES) -> DataFrame:
    """:func:`find_copies` for rows that have a number."""
    made = verified(settle(cut_texts(docs, row_col, id_col, text_col, id_bytes)), id_bytes).withColumn("salt", F.pmod("row", F.lit(SALTS)))
    best = F.min(F.struct((-F.col("n_chars")).alias("size"), F.col("id"), F.col("row"))).alias("best")
    parts = made.groupBy("recipe", "shared", "salt").agg(F.count("*").alias("n"), best)
    groups = parts.groupBy("recipe", "shared").agg(F.sum("n").alias("group_size"), F.min("best").alias("best"), F.collect_list("salt").alias("salts"))
    dealt = groups.withColumn("salt", F.explode("salts")).select("recipe", F.col("shared").alias("theirs"), "salt", "group_size", "best")
    return made.join(dealt, (made["recipe"] == dealt["recipe"]) & (made["salt"] == dealt["salt"]) & made["shared"].eqNullSafe(dealt["theirs"])).select(
        made["row"],
        "id",
        F.col("best.id").alias("keep_id"),
        "group_size",
        (made["row"] == F.col("best.row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but one of each group of equal texts."""
    row = free_name(docs, "row")
    stored = settle(numbered(docs, row))
    dropped = copies_of(stored, row, id_col, text_col).where(~F.col("kept")).select(F.col("row").alias(row))
    return stored.join(dropped, row, "left_anti").drop(row)


def run_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it stays."""
    found = find_copies(read(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
