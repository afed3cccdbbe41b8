"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Open sequences are kept in order of their free room. A document goes to the one with the least
room that still holds it and has no document of its source and no copy of it; each sequence
carries both as bitmaps. Longer documents fill whole sequences first, and their rest is packed.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import numbered, read
from eventlens.llm.token_shards import tokenizer_at

TOKENS = 4096
GROUP_ROWS = 4096  # documents that are packed together in one task
PACKED = "id long, first long, n_tokens long, sequence long, at long"


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], room: int) -> list[tuple[int, int]]:
    """(sequence, position in it) of each piece. Negative marks conflict with nothing.

    Pieces of the commonest source go first, as each needs a sequence of its own; within a source
    the largest go first.
    """
    order: list[tuple[int, int]] = []  # (free room, sequence)
    held: list[tuple[int, int]] = []  # bitmaps of sources and clusters
    placed = [(0, 0)] * len(sizes)
    often, used = Counter(sources), Counter()
    for i in sorted(range(len(sizes)), key=lambda i: (-often[sources[i]], sources[i], -sizes[i], i)):
        source, cluster = (1 << x if x >= 0 else 0 for x in (sources[i], clusters[i]))
        at = bisect_left(order, (sizes[i], 0)) if not source or used[source] < len(held) else len(order)
        while at < len(order) and (held[order[at][1]][0] & source or held[order[at][1]][1] & cluster):
            at += 1
        free, k = order.pop(at) if at < len(order) else (room, len(held))
        if k == len(held):
            held.append((0, 0))
        held[k] = (held[k][0] | source, held[k][1] | cluster)
        used[source] += 1
        placed[i] = (k, room - free)
        if free > sizes[i]:
            insort(order, (free - sizes[i], k))
    return placed


def measured(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """row, id, source, n (tokens and one end mark) and cluster (equal for texts of equal tokens)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer_at(tokenizer)
        for batch in batches:
            sizes, clusters = [], []
            for i in range(0, len(batch), 1024):
                for ids in words.encode(batch["text"].slice(i, 1024).fill_null("")):
                    sizes.append(len(ids) // words.width + 1)
                    clusters.append(zlib.crc32(ids) << 31 | zlib.adler32(ids) >> 1)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], batch["source"], pa.array(sizes, pa.int64()), pa.array(clusters, pa.int64())], ["row", "id", "source", "n", "cluster"])

    plain = numbered(docs, "row").select("row", F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    return plain.mapInArrow(measure, "row long, id long, source string, n long, cluster long")


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", tokens: int = TOKENS) -> DataFrame:
    """One row per piece of a document: id, first token, n_tokens, sequence and position in it.

    Every token of every document, with one end mark each, is in exactly one sequence. Null
    texts are one end mark. Rows without a source conflict with copies only. Documents are dealt
    by hash into groups of about ``GROUP_ROWS``, packed apart, so a hot source is spread too.
    """
    groups = -(-docs.count() // GROUP_ROWS) or 1

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        whole, rest = rows["n"] // tokens, rows["n"] % tokens
        left = rows[rest > 0]
        found = best_fit(rest[rest > 0].tolist(), pd.factorize(left["source"])[0].tolist(), pd.factorize(left["cluster"])[0].tolist(), tokens)
        packed = pd.DataFrame({"id": left["id"], "first": left["n"] - rest[rest > 0], "n_tokens": rest[rest > 0], "sequence": [k for k, _ in found], "at": [a for _, a in found]})
        full = rows.loc[rows.index.repeat(whole), ["id"]]
        full["first"] = full.groupby(level=0).cumcount() * tokens
        full["n_tokens"], full["at"] = tokens, 0
        full["sequence"] = range(packed["sequence"].max() + 1 if len(packed) else 0, (packed["sequence"].max() + 1 if len(packed) else 0) + len(full))
        out = pd.concat([packed, full[packed.columns]])
        out["sequence"] += int(rows["part"].iloc[0]) << 32
        return out.astype({"id": "Int64"})

    dealt = measured(docs, tokenizer, id_col, text_col, source_col).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(fill, PACKED)


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    packed = pack(read(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    return packed.withColumnRenamed("id", "doc_id")
