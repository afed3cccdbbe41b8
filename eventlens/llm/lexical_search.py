"""Ranked lexical search: the documents that match each query best, by an exact tree search.

A document's score is an inner product: what each term of the query weighs, times how much of
the term the document has. Tasks group their documents into ball trees. A ball has a centre and a
radius, so no document inside can score more than the centre does plus the radius times the
length of the query. Trees are searched best ball first, and balls whose bound lies below the
worst result so far are left out with all that they hold. Documents that remain are scored in
integers, so results don't depend on rounding or on how documents are spread over tasks.

Distances use scaled terms: a term counts for more if queries ask for it often and few documents
have it. That keeps common words from blowing up every radius.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import alnum_words, read, settle

RESULTS = 10
LEAF_DOCS = 64
TREE_ENTRIES = 2_000_000  # a tree is built when its documents have this many different terms in sum
BLOCK_WORDS = 500_000  # of the queries that one pass over the documents answers


def term_weight(n_docs: int, n_with: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_with + 1)))


class Queries:
    """Sparse queries: places in the vocabulary, integer weights, and the same for scaled terms."""

    def __init__(self, texts: list[list[int]], n_with: dict[int, int], n_docs: int, n_terms: int):
        counts = [Counter(t) for t in texts]
        self.terms = [np.fromiter(c, np.int64, len(c)) for c in counts]
        weight = np.array([term_weight(n_docs, n_with.get(t, 0)) for t in range(n_terms)], np.int64)
        self.weights = [np.fromiter(c.values(), np.int64, len(c)) * weight[t] for c, t in zip(counts, self.terms, strict=True)]
        asked = np.bincount(np.concatenate([*self.terms, np.empty(0, np.int64)]), minlength=n_terms)
        have = np.array([max(n_with.get(t, 0), 1) for t in range(n_terms)])
        self.scale = np.maximum(asked * weight.astype(float) ** 2 / have, 1e-9) ** 0.25
        self.flat = np.concatenate([*self.terms, np.empty(0, np.int64)])
        self.scaled = np.concatenate([*self.weights, np.empty(0, np.int64)]) / self.scale[self.flat]
        self.owner = np.repeat(np.arange(len(texts)), [len(t) for t in self.terms])
        self.length = np.sqrt(np.bincount(self.owner, self.scaled**2, len(texts)))

    def bounds(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """What no document of the ball can exceed, for each query; rounded up by far more than any rounding error."""
        best = np.bincount(self.owner, self.scaled * centre[self.flat], len(self.length)) + self.length * radius
        return best * (1 + 1e-9) + 1


class Rows:
    """Sparse vectors of documents, as flat arrays of terms and amounts; none is empty."""

    def __init__(self, terms: np.ndarray, amounts: np.ndarray, sizes: np.ndarray):
        self.terms, self.amounts, self.sizes = terms, amounts, sizes
        self.starts = np.cumsum(sizes) - sizes

    def taken(self, which: np.ndarray) -> Rows:
        sizes = self.sizes[which]
        at = np.repeat(self.starts[which] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return Rows(self.terms[at], self.amounts[at], sizes)

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.amounts * vector[self.terms], self.starts)


class BallTree:
    """Balls over documents, split in halves between two far-apart ones; bounds are kept per ball."""

    def __init__(self, rows: Rows, queries: Queries):
        self.queries = queries
        self.bounds: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple[np.ndarray, Rows]] = {}
        scaled = Rows(rows.terms, rows.amounts * queries.scale[rows.terms], rows.sizes)
        self._grow(np.arange(len(rows.sizes)), rows, scaled, np.add.reduceat(scaled.amounts**2, scaled.starts))

    def _grow(self, which: np.ndarray, rows: Rows, scaled: Rows, squares: np.ndarray) -> int:
        def dense(i: int) -> np.ndarray:
            vector = np.zeros(len(self.queries.scale))
            part = slice(scaled.starts[i], scaled.starts[i] + scaled.sizes[i])
            vector[scaled.terms[part]] = scaled.amounts[part]
            return vector

        centre = np.bincount(scaled.terms, scaled.amounts, len(self.queries.scale)) / len(which)
        apart = squares - 2 * scaled.dot(centre) + centre @ centre
        far = int(apart.argmax())
        # Squares lose digits when they cancel; the slack covers that.
        radius = math.sqrt(max(apart[far], 0.0) + 1e-9 * (squares.max() + centre @ centre))
        node = len(self.bounds)
        self.bounds.append(self.queries.bounds(centre, radius))
        self.children.append(None)
        if len(which) <= LEAF_DOCS:
            self.leaves[node] = which, rows
            return node
        to_far = scaled.dot(dense(far))
        other = int((squares - 2 * to_far).argmax())
        side = squares[far] - squares[other] - 2 * (to_far - scaled.dot(dense(other)))
        order = np.argsort(side, kind="stable")
        halves = [np.sort(order[: len(order) // 2]), np.sort(order[len(order) // 2 :])]
        self.children[node] = tuple(self._grow(which[h], rows.taken(h), scaled.taken(h), squares[h]) for h in halves)
        return node

    def search(self, query: int, best: list[tuple], ids: list, k: int) -> list[tuple]:
        """``best``, the query's best (-score, null id, id) so far, updated from this tree."""
        weights = np.zeros(len(self.queries.scale), np.int64)
        weights[self.queries.terms[query]] = self.queries.weights[query]
        heap = [(-self.bounds[0][query], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            worst = -best[-1][0] if len(best) == k else 1
            if -bound < worst:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (-self.bounds[child][query], child))
                continue
            which, rows = self.leaves[node]
            scores = rows.dot(weights)
            good = np.flatnonzero(scores >= worst)
            if len(good):
                new = [(-int(scores[i]), ids[which[i]] is None, ids[which[i]] or 0) for i in good]
                best = heapq.nsmallest(k, best + new)
        return best


def vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """id, n (terms with repeats) and the places and counts of the document's terms in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = shared.value.get
        for batch in batches:
            lengths, terms, times, ends = [], [], [], [0]
            for text in batch["text"].to_pylist():
                words = alnum_words(text or "")
                found = Counter(map(place, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms += found.keys()
                times += found.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lengths, pa.int64()), *lists], ["id", "n", "terms", "times"])

    return docs.mapInArrow(count, f"id {docs.schema['id'].dataType.simpleString()}, n long, terms array<int>, times array<int>")


def amounts_of(n: list[int], times: np.ndarray, sizes: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """How much of each term a document has: repeats count for less and less, and less in long documents."""
    lengths = np.repeat(np.array([25 + 75 * x * n_docs // n_words for x in n], np.int64), sizes)
    return 1_000_000_000 * times // (1000 * times + 8 * lengths)


def answered(docs: DataFrame, items: list[str], k: int) -> DataFrame:
    """item (its place in ``items``), id and score of the ``k`` best documents of each item."""
    vocabulary: dict[bytes, int] = {}
    texts = [[vocabulary.setdefault(w, len(vocabulary)) for w in alnum_words(t)] for t in items]
    stored = settle(vectors(docs, vocabulary))
    n_docs, n_words = stored.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each word of these queries at most.
    n_with = {r.term: r["count"] for r in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    shared, n_terms = docs.sparkSession.sparkContext.broadcast((texts, n_with)), len(vocabulary)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(*shared.value, n_docs, n_terms)
        best: list[list[tuple]] = [[] for _ in queries.terms]
        ids, parts, held = [], [], 0

        def finish() -> None:
            tree = BallTree(Rows(*(np.concatenate(x) for x in zip(*parts, strict=True))), queries)
            for i, found in enumerate(best):
                best[i] = tree.search(i, found, ids, k)

        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch["terms"]), 0))
            if len(batch):
                sizes = pc.list_value_length(batch["terms"]).to_numpy().astype(np.int64)
                terms, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                parts.append((terms, amounts_of(batch["n"].to_pylist(), times, sizes, n_docs, n_words), sizes))
                ids += batch["id"].to_pylist()
                held += len(terms)
            if held >= TREE_ENTRIES:
                finish()
                ids, parts, held = [], [], 0
        if parts:
            finish()
        rows = [(i, None if null else doc, -score) for i, found in enumerate(best) for score, null, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else ((), (), ()), kinds, strict=True)], ["item", "id", "score"])

    kinds = [pa.int32(), pa.string() if dict(docs.dtypes)["id"] == "string" else pa.int64(), pa.int64()]
    return stored.mapInArrow(search, f"item int, id {'string' if kinds[1] == pa.string() else 'long'}, score long")


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """item_id, rank, id and score of the ``k`` documents that match each item best.

    Words are runs of ASCII letters, digits and other characters beyond ASCII; only A to Z are
    lowered. Only scores above 0 count, so an item can have fewer results or none. Equal scores
    are ranked by id, null last. Null texts have no words. Repeated rows of ``docs`` are ranked
    each; repeated rows of ``items`` are one item, and an id with two texts is two. Ids of
    documents are integers or strings. Items are answered in blocks of bounded size.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    asked = settle(asked)
    letters = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-letters // (5 * BLOCK_WORDS)))
    results = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {dict(asked.dtypes)['item_id']}")
        best = answered(plain, [r.text for r in rows], k)
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last()))
        ranks = best.withColumn("rank", place).where(F.col("rank") <= k)
        results.append(ranks.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score"))
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found


def run_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).withColumnRenamed("id", "doc_id")
