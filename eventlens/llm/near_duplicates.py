"""Near duplicates: one-permutation MinHash, banded buckets and star-shaped candidate edges.

Each text is hashed once into the bins of a single permutation. Empty bins borrow from a random
filled one (optimal densification), so short texts have full signatures. Texts that agree on
all bins of a band share a bucket. First each text meets the centres of its buckets, so pairs
grow with the texts, not with the square of a bucket. They are judged by sketches, one byte of
each bin, and the most alike centre is then compared in full.

A star misses a link between two members that are both unlike the centre. So a bucket whose
members are not all connected by then is compared in full: every member outside its leading
component meets every other member, first by sketches, and those that may be alike by their
texts. Large buckets are cut into blocks for that, and a task returns only the few links that
connect more of them. Links are decided on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import free_name, hashes, let_go, numbered, read, settle, spaced_words
from eventlens.llm.components import components

BANDS, ROWS = 30, 5  # a pair at a similarity of 0.8 is missed with a chance of 1 in 100,000
BINS = BANDS * ROWS
MIX = np.uint64(0x9E3779B97F4A7C15)
# For each empty bin, the order in which it asks the others for a value.
ORDER = np.random.default_rng(7).permuted(np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)
SKETCH_SLACK = 25  # sets as alike as asked agree on at most this many points less of their sketches
FILTER_WORDS = 1 << 18  # of 64 marks each, at most about 10 MB for each task
BLOCK_CHARS = 2 << 20  # of the texts that one comparison of a bucket holds on either side


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run."""
    words = hashes(spaced_words(text or ""))
    n = min(size, len(words))
    if not n:
        return words
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        runs = scrambled(runs + words[i : i + len(runs)] + np.uint64(i))
    return np.unique(runs)


def band_keys(found: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The bucket of a shingle set in each band, and the sketch of the set."""
    where = ((found >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.intp)
    first = np.flatnonzero(np.diff(where, prepend=-1))
    filled, values = where[first], np.zeros(BINS, np.uint64)
    values[filled] = found[first]
    if len(filled) < BINS:
        empty = np.ones(BINS, bool)
        empty[filled] = False
        empty = np.flatnonzero(empty)
        values[empty] = values[filled[ORDER[np.ix_(empty, filled)].argmin(1)]]
    keys = np.arange(BANDS, dtype=np.uint64) * MIX
    for column in values.reshape(BANDS, ROWS).T:
        keys = scrambled(keys + column)
    return keys.view(np.int64), values.astype(np.uint8).tobytes()


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """row, id, n_shingles, set_id (equal for equal sets; null for empty ones), bucket keys and sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            found = [shingles(t.as_py(), size) for t in batch["text"]]
            ids = [int(scrambled(x * np.uint64(3)).sum().view(np.int64)) if len(x) else None for x in found]
            keys, sketches = zip(*[band_keys(x) if len(x) else (None, None) for x in found], strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["id"], pa.array(map(len, found), pa.int64()), pa.array(ids, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["row", "id", "n_shingles", "set_id", "keys", "sketch"],
            )

    return docs.mapInArrow(sign, "row long, id long, n_shingles long, set_id long, keys array<long>, sketch binary")


def bins_of(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, BINS)


def likely_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """For each b the pair (a, b) whose sketches agree most, if they agree enough to be linked."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            same = (bins_of(batch["sketch_a"]) == bins_of(batch["sketch_b"])).sum(1)
            found = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(same.astype(np.int32))], ["a", "b", "same"])
            yield found.filter(pa.array(100 * same >= (percent - SKETCH_SLACK) * BINS))

    named = [sketches.select(F.col("set_id").alias(k), F.col("sketch").alias(f"sketch_{k}")) for k in "ab"]
    met = pairs.join(named[1], "b").join(named[0], "a").select("a", "b", "sketch_a", "sketch_b").mapInArrow(compare, "a long, b long, same int")
    return met.groupBy("b").agg(F.max(F.struct("same", "a"))["a"].alias("a")).select("a", "b")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share at least ``percent`` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        cached = lru_cache(64)(lambda text: shingles(text, size))
        for batch in batches:
            kept = []
            for left, right in zip(batch["text_a"], batch["text_b"], strict=True):
                x, y = cached(left.as_py()), shingles(right.as_py(), size)
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    named = [texts.select(F.col("set_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab"]
    return pairs.join(named[1], "b").join(named[0], "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def connecting(sets: list[np.ndarray], roots: np.ndarray, outside: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of roots that links from the ``outside`` sets to any of the sets connect, without circles."""
    sizes, edges = np.array(list(map(len, sets))), []
    starts = np.cumsum(sizes) - sizes
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), bool)
    for i in np.flatnonzero(outside):
        own = places[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        both = np.add.reduceat(marked[places], starts, dtype=np.int64)
        marked[own] = False
        met = np.unique(roots[100 * both >= percent * (sizes + sizes[i] - both)])
        if len(met) > 1:
            edges += [(int(met[0]), int(x)) for x in met[1:]]
            roots = np.where(np.isin(roots, met), met[0], roots)
    return edges


def may_connect(cells: DataFrame, percent: int) -> DataFrame:
    """The members of each cell whose sketches allow a link between an outside member and another root."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            for i, group in enumerate(batch["members"]):
                held = group.values
                bins, roots = bins_of(held.field("sketch")), held.field("root").to_numpy()
                needed = np.zeros(len(bins), bool)
                for j in np.flatnonzero(held.field("outside").to_numpy(zero_copy_only=False)):
                    alike = (100 * (bins == bins[j]).sum(1) >= (percent - SKETCH_SLACK) * BINS) & (roots != roots[j])
                    if alike.any():
                        needed |= alike
                        needed[j] = True
                at = np.flatnonzero(needed)
                if len(at):
                    rows = pa.RecordBatch.from_struct_array(held.take(pa.array(at)))
                    where = [pa.repeat(batch[c][i], len(at)) for c in ("key", "cell")]
                    yield pa.RecordBatch.from_arrays([*where, rows["set_id"], rows["root"], rows["outside"]], ["key", "cell", "set_id", "root", "outside"])

    return cells.mapInArrow(compare, "key long, cell struct<x:int,y:int>, set_id long, root long, outside boolean")


def unsettled_buckets(rows: DataFrame) -> DataFrame:
    """key, lead (the root of most members) and numbers of blocks, of buckets with several roots.

    ``rows`` has key, set_id, root and n_chars. Of buckets with the same members one is enough.
    """
    parts = rows.groupBy("key", "root").agg(F.count("*").alias("n"), F.sum("n_chars").alias("chars"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
    buckets = parts.groupBy("key").agg(F.max(F.struct("n", "root", "chars")).alias("top"), F.count("*").alias("roots"), F.sum("chars").alias("chars"), F.bit_xor("members").alias("members"))
    blocks = [F.ceil((x + 1) / BLOCK_CHARS).cast("int") for x in (F.col("chars") - F.col("top.chars"), F.col("chars"))]
    found = buckets.where("roots > 1").select("members", F.struct("key", F.col("top.root").alias("lead"), blocks[0].alias("n_outside"), blocks[1].alias("n_all")).alias("bucket"))
    return found.groupBy("members").agg(F.min("bucket").alias("bucket")).select("bucket.*")


def remaining_links(rows: DataFrame, texts: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of roots that are connected by a link inside a bucket of ``rows``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        cached = lru_cache(2048)(lambda text: shingles(text, size))
        for batch in batches:
            edges = []
            for group in batch["members"]:
                held = group.values
                sets = [cached(t.as_py()) for t in held.field("text")]
                edges += connecting(sets, held.field("root").to_numpy(), held.field("outside").to_numpy(zero_copy_only=False), percent)
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])

    # A cell is a block of the members outside the leading component against a block of all.
    place = {n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int") for n in ("n_outside", "n_all")}
    as_any = F.transform(F.sequence(F.lit(0), F.col("n_outside") - 1), lambda x: F.struct(x.alias("x"), place["n_all"].alias("y")))
    as_outside = F.transform(F.sequence(F.lit(0), F.col("n_all") - 1), lambda y: F.struct(place["n_outside"].alias("x"), y.alias("y")))
    dealt = rows.join(unsettled_buckets(rows), "key").withColumn("outside", F.col("root") != F.col("lead"))
    dealt = dealt.select("key", "set_id", "root", "outside", F.explode(F.when(F.col("outside"), F.array_union(as_any, as_outside)).otherwise(as_any)).alias("cell"))
    members = F.collect_list(F.struct("set_id", "root", "outside", "sketch")).alias("members")
    likely = may_connect(dealt.join(sketches, "set_id").groupBy("key", "cell").agg(members), percent)
    cells = likely.join(texts.select("set_id", "text"), "set_id").groupBy("key", "cell").agg(F.collect_list(F.struct("root", "outside", "text")).alias("members"))
    return cells.select("members").mapInArrow(compare, "a long, b long")


def likely_rows(table: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of ``table`` that :func:`marks_of` may have marked. A join then moves few others.

    Beyond some ten million marked rows the filter fills up and lets more pass, which costs
    at most one shuffle of the table and changes no result.
    """
    place = F.pmod(F.xxhash64("row"), F.lit(64 * FILTER_WORDS))
    placed = table.withColumn("word", F.shiftright(place, 6)).join(F.broadcast(marks), "word")
    return placed.where(F.getbit("bits", place % 64) == 1).drop("word", "bits")


def marks_of(rows: DataFrame) -> DataFrame:
    """A filter of fixed size that has a mark for each ``row``."""
    place = rows.select(F.pmod(F.xxhash64("row"), F.lit(64 * FILTER_WORDS)).alias("place"))
    return place.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))


def linked_sets(signed: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``set_id`` and ``root`` of the sets that are connected to a smaller one."""
    sets = signed.where("set_id is not null").groupBy("set_id").agg(F.min("row").alias("row"), F.first("keys").alias("keys"))
    members = sets.select("set_id", "row", F.explode("keys").alias("key"))
    stars = members.groupBy("key").agg(F.min("set_id").alias("centre"), F.max("set_id").alias("last")).where("centre < last")
    active = settle(members.join(stars.select("key", "centre"), "key"))
    nodes = settle(active.groupBy("set_id").agg(F.min("row").alias("row")))
    marks = settle(marks_of(nodes))
    sketches = settle(likely_rows(signed.select("row", "sketch"), marks).join(nodes, "row").select("set_id", "sketch"))
    texts = settle(likely_rows(docs.select("row", "text"), marks).join(nodes, "row").select("set_id", "text", F.length("text").alias("n_chars")))
    pairs = active.where("set_id != centre").select(F.col("centre").alias("a"), F.col("set_id").alias("b")).distinct()
    near = settle(components(confirmed(likely_pairs(pairs, sketches, percent), texts, size, percent)))
    rooted = settle(texts.select("set_id", "n_chars").join(near.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
    more = components(remaining_links(active.select("key", "set_id").join(rooted, "set_id"), texts, sketches, size, percent))
    last = rooted.join(more.select(F.col("node").alias("root"), F.col("root").alias("new")), "root", "left")
    return last.select("set_id", F.coalesce("new", "root").alias("root")).where("set_id != root")


def find_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """row, id, n_shingles, component_id (smallest id reachable) and first (the row that stays).

    Texts are linked when their sets of runs of ``size`` words, split at ASCII white space and
    lower-cased, share at least ``percent`` of their union. Texts without words, null ones
    included, are linked with nothing. A null id counts as larger than any other.
    """
    row = free_name(docs, "row")
    return groups_of(settle(numbered(docs.select(id_col, text_col), row)), row, id_col, text_col, size, percent)


def groups_of(stored: DataFrame, row_col: str, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """:func:`find_groups` for a stored table whose rows have a number."""
    docs = stored.select(F.col(row_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = settle(signatures(docs, size))
    linked = linked_sets(signed, docs, size, percent)
    rows = signed.select("row", "id", "n_shingles", "set_id").join(linked, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    whole = rows.where("root is not null")
    best = whole.groupBy("root").agg(F.min("id").alias("component_id"), F.min(F.struct(F.col("id").isNull(), "id", "row")).getField("row").alias("best"))
    grouped = whole.join(best, "root").select("row", "id", "n_shingles", "component_id", (F.col("row") == F.col("best")).alias("first"))
    return grouped.union(rows.where("root is null").select("row", "id", "n_shingles", F.col("id"), F.lit(True)))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one row left of each group of near duplicates."""
    row = free_name(docs, "row")
    stored = settle(numbered(docs, row))
    dropped = groups_of(stored, row, id_col, text_col, size, percent).where(~F.col("first")).select(F.col("row").alias(row))
    return stored.join(dropped, row, "left_anti").drop(row)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document whose sets of four-word runs are at least 80 % alike."""
    found = find_groups(read(spark, tables_dir, "documents"), size=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
