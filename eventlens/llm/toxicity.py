"""Toxicity scores from two Kneser-Ney letter models, one per class.

Each model predicts a letter of a word from the letters before it. The counts of long letter
sequences are kept per class. Where a class has not seen a sequence, both classes fall back to
the same shorter sequences, counted over both. So a rare or inflected expression is judged by
its stem, and sequences that neither class has seen say nothing.

A word's weight is its log-likelihood under the toxic model less that under the ordinary one. A
small logistic model on length-normalised weights turns them into a score between 0 and 1.

The model is a stored table that grows with the labelled texts. New texts bring ever fewer new
letter sequences, so it is usually small: then every task gets it, and documents are scored where
they are read. A model of more than ``SHARED_KEYS`` sequences stays a table. Then documents are
scored in blocks: a block asks once for each letter sequence of its words, by a join, and its
documents meet the answers. So a common word costs no more than a rare one.

Labels come to the texts, not texts to the labels: long texts are read, counted and scored in the
same task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import let_go, read, settle, spaced_words

LETTERS = 6  # bytes of a sequence: the predicted one and those before it
DISCOUNT = 0.75
FIT_ROWS = 20_000  # documents that fit the final logistic model, at most
CONTEXT = 1 << 56  # marks a key that stands for any letter unseen after a context
EDGES = b"\"'().,;:!?[]{}<>*|"
FEATURES = 5
BLOCK_CHARS = 64 << 20  # a block ends with the batch that reaches this many
SHARED_KEYS = 4_000_000  # largest model that is sent to every task: 48 MB
CACHED_WORDS = 500_000
LABEL_WORDS = 1 << 19  # of 64 places each, in the table of labels that goes to every task: about 20 MB
SEVERAL = 2  # stands for a document with more than one label


def sequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The letter sequences of the words, each packed into one integer, and where each word starts.

    A space stands for the start and the end of a word. Sequences never reach into the word before.
    """
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    spaces = np.flatnonzero(data == 32)
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], spaces[:-1]]), np.diff(spaces, prepend=-1))
    packed = data.astype(np.int64)
    for back in range(1, LETTERS):
        packed[back:] |= np.where(place[back:] >= back, data[:-back].astype(np.int64) << (8 * back), 0)
    return packed[1:], spaces[:-1]


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words without the punctuation around them."""
    return [w for w in (x.strip(EDGES) for x in spaced_words(text or "")) if w]


def asked(words: list[bytes]) -> np.ndarray:
    """The keys that can give the words their weights: their sequences and the contexts of those."""
    packed, _ = sequences(words)
    return np.unique(np.concatenate([packed, packed >> 8 | CONTEXT]))


def word_weights(words: list[bytes], keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The weight of each word, from the fitted values of the keys that it asks for; keys are sorted."""
    if not words or not len(keys):
        return np.zeros(len(words))
    def look_up(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = keys[at] == wanted
        return np.where(found, values[at], 0.0), found

    packed, starts = sequences(words)
    known, found = look_up(packed)
    return np.add.reduceat(np.where(found, known, look_up(packed >> 8 | CONTEXT)[0]), starts)


def features(weights: np.ndarray, times: np.ndarray) -> list[float]:
    """Mean weight, mean of clearly toxic weights, the two largest weights, and log length.

    ``weights`` are those of a text's distinct words, which it uses ``times`` times.
    """
    if not len(weights):
        return [0.0] * FEATURES
    n, top = times.sum(), np.sort(weights)[-2:]
    return [float(weights @ times / n), float(np.maximum(weights - 2, 0) @ times / n), float(top[-1]) / 5, float(top[0]) / 5, float(np.log(n)) / 5]


def blocks(rows: DataFrame, carried: str) -> DataFrame:
    """Each row with its block, and its distinct words as places in the block's list of words.

    The first row of a batch also has the words that are new in the block, the place of the first
    of them, and the keys that they are the first to ask for.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        size = BLOCK_CHARS
        for batch in batches:
            if not len(batch):
                continue
            if size >= BLOCK_CHARS:
                block, size, places, known = batch["block"][0].as_py(), 0, {}, np.empty(0, np.int64)
            start, used, times = len(places), [], []
            for text in batch["text"].to_pylist():
                n = Counter(words_of(text))
                used.append(np.fromiter((places.setdefault(w, len(places)) for w in n), np.int32, len(n)).tobytes())
                times.append(np.fromiter(n.values(), np.int32, len(n)).tobytes())
                size += len(text or "")
            new = list(islice(places, start, None))
            keys = np.setdiff1d(asked(new), known, assume_unique=True) if new else known[:0]
            known, rest = np.concatenate([known, keys]), [None] * (len(batch) - 1)
            columns = {
                "block": pa.array(np.full(len(batch), block)),
                carried: batch[carried],
                "used": pa.array(used, pa.binary()),
                "times": pa.array(times, pa.binary()),
                "start": pa.array([start, *rest], pa.int64()),
                "words": pa.array([b" ".join(new), *rest], pa.binary()),
                "keys": pa.array([keys, *rest], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = rows.schema[carried].dataType.simpleString()
    plain = rows.select(F.monotonically_increasing_id().alias("block"), carried, "text")
    return plain.mapInArrow(encode, f"block long, `{carried}` {kind}, used binary, times binary, start long, words binary, keys array<long>")


def count_sequences(labelled: DataFrame) -> DataFrame:
    """sequence, toxic and ordinary: in how many word uses of each class it occurs, over all rows.

    A word counts once a document, so repeated lines do not outweigh the rest.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                seen[toxic].update(set(words_of(text)))
            for toxic, words in seen.items():
                if words:
                    packed, starts = sequences(list(words))
                    times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), np.diff(np.append(starts, len(packed))))
                    keys, at = np.unique(packed, return_inverse=True)
                    n = np.bincount(at, times).astype(np.int64)
                    zero = np.zeros(len(n), np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n if toxic else zero), pa.array(zero if toxic else n)], ["sequence", "toxic", "ordinary"])

    parts = labelled.mapInArrow(count, "sequence long, toxic long, ordinary long")
    return parts.groupBy("sequence").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def fit_weights(counts: DataFrame) -> DataFrame:
    """key and value: the log-likelihood ratio of each sequence, and of unseen letters by context."""
    seen = settle(counts.select("*", F.shiftright("sequence", 8).alias("context"), F.expr("sequence & 16777215").alias("short"), F.expr("sequence & 255").alias("letter")))
    # Shared backoff: a short sequence counts once for each long one that it ends.
    short = seen.groupBy("short", "letter").agg(F.count("*").alias("n")).withColumn("before", F.shiftright("short", 8))
    letter = short.groupBy("letter").agg(F.sum("n").alias("n_letter"))
    total = letter.agg(F.sum("n_letter").alias("n_all"))
    before = short.groupBy("before").agg(F.sum("n").alias("n_before"), F.count("*").alias("kinds"))
    # At most 256 letters and one total, so these two are sent to every task.
    backoff = short.join(F.broadcast(letter), "letter").join(before, "before").join(F.broadcast(total)).selectExpr(
        "short", f"(n - {DISCOUNT}) / n_before + {DISCOUNT} * kinds / n_before * n_letter / n_all as p_short"
    )
    sides = {"toxic": "t", "ordinary": "o"}
    contexts = seen.groupBy("context").agg(
        *[F.sum(c).alias(f"n_{s}") for c, s in sides.items()], *[F.sum(F.when(F.col(c) > 0, DISCOUNT).otherwise(0.0)).alias(f"spare_{s}") for c, s in sides.items()]
    )
    left = {s: f"(case when n_{s} > 0 then spare_{s} / n_{s} else 1.0 end)" for s in sides.values()}
    p = {s: f"(greatest({c} - {DISCOUNT}, 0) / greatest(n_{s}, 1) + {left[s]} * p_short)" for c, s in sides.items()}
    known = seen.join(contexts, "context").join(backoff, "short").selectExpr("sequence as key", f"float(ln({p['t']} / {p['o']})) as value")
    unseen = contexts.selectExpr(f"context | {CONTEXT} as key", f"float(ln({left['t']} / {left['o']})) as value")
    return known.unionAll(unseen)


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


class ToxicityModel:
    """Fitted on labelled rows; :meth:`score` adds ``score`` to the rows of any table.

    ``labelled`` has the columns text, toxic (0 or 1) and fold, an integer. Every row counts in
    the letter models but those of ``fit_fold``, from which at most ``FIT_ROWS`` fit the logistic
    model. Without labels of both classes every score is the share of toxic labels.
    """

    def __init__(self, labelled: DataFrame, fit_fold: int):
        labelled = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"), "fold")
        self.weights = settle(fit_weights(count_sequences(labelled.where(F.col("fold") != fit_fold))))
        self.shared = None
        if self.weights.count() <= SHARED_KEYS:
            model = self.weights.toArrow().sort_by("key")
            self.shared = labelled.sparkSession.sparkContext.broadcast((model["key"].to_numpy(), model["value"].to_numpy()))
        # Hashes alone choose the documents that fit the logistic model, so their texts stay where they are.
        fit = labelled.where(F.col("fold") == fit_fold).select(F.struct(F.xxhash64("text").alias("hash"), "toxic").alias("drawn"), "text")
        last = fit.select("drawn.hash").orderBy("hash").limit(FIT_ROWS).agg(F.max("hash")).first()[0]
        drawn = self._described(fit.where(F.col("drawn.hash") <= F.lit(last).cast("long")), "drawn")
        rows = drawn.select("drawn.*", "features").orderBy("hash", "toxic").limit(FIT_ROWS).toArrow()
        y = rows["toxic"].to_numpy().astype(float)
        if 0 < y.sum() < len(y):
            self.logistic = fit_logistic(np.array(rows["features"].to_pylist()), y)
        else:
            share = min(max(y.mean() if len(y) else 0.0, 1e-3), 1 - 1e-3)
            self.logistic = np.array([0.0] * FEATURES + [np.log(share / (1 - share))])

    def _described(self, rows: DataFrame, carried: str) -> DataFrame:
        return self._described_by_join(rows, carried) if self.shared is None else self._described_in_place(rows, carried)

    def _described_in_place(self, rows: DataFrame, carried: str) -> DataFrame:
        shared = self.shared

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            let_go()
            places: dict[bytes, int] = {}
            weights = np.empty(0)
            for batch in batches:
                if len(places) > CACHED_WORDS:
                    places, weights = {}, np.empty(0)
                counts = [Counter(words_of(text)) for text in batch["text"].to_pylist()]
                known = len(places)
                used = [[places.setdefault(w, len(places)) for w in n] for n in counts]
                weights = np.concatenate([weights, word_weights(list(islice(places, known, None)), *shared.value)])
                found = [features(weights[at], np.fromiter(n.values(), np.int64, len(n))) if at else features(weights[:0], weights[:0]) for at, n in zip(used, counts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch[carried], pa.array(found, pa.list_(pa.float64()))], [carried, "features"])

        return rows.select(carried, "text").mapInArrow(describe, f"`{carried}` {rows.schema[carried].dataType.simpleString()}, features array<double>")

    def _described_by_join(self, rows: DataFrame, carried: str) -> DataFrame:
        stored = settle(blocks(rows, carried))
        questions = stored.select(F.col("block").alias("block"), F.explode("keys").alias("key"))
        answers = questions.join(self.weights, "key").select("block", "key", "value")

        def describe(members: pa.Table, answers: pa.Table) -> pa.Table:
            lists = sorted((start, words) for start, words in zip(members["start"].to_pylist(), members["words"].to_pylist(), strict=True) if words)
            answers = answers.sort_by("key")
            weights = word_weights([w for _, words in lists for w in words.split(b" ")], answers["key"].to_numpy(), answers["value"].to_numpy())
            texts = zip(members["used"].to_pylist(), members["times"].to_pylist(), strict=True)
            found = [features(weights[np.frombuffer(used, np.int32)], np.frombuffer(times, np.int32)) for used, times in texts]
            return pa.table([members[carried], pa.array(found, pa.list_(pa.float64()))], [carried, "features"])

        kind = rows.schema[carried].dataType.simpleString()
        return stored.drop("keys").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(describe, f"`{carried}` {kind}, features array<double>")

    def score(self, docs: DataFrame, carried: list[str], text_col: str = "text") -> DataFrame:
        """``doc``, a struct of the ``carried`` columns, and ``score``; null and empty texts have one too."""
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("doc"), F.col(f"`{text_col}`").alias("text"))
        logit = sum((F.col("features")[i] * float(w) for i, w in enumerate(self.logistic[:-1])), F.lit(float(self.logistic[-1])))
        return self._described(rows, "doc").select("doc", (1 / (1 + F.exp(-logit))).alias("score"))


FOLDS, HELD_OUT, FIT_FOLD = 5, 0, 1


def labelled_texts(docs: DataFrame, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The join of ``docs`` with ``marked`` (doc_id and toxic, 0 or 1) in two parts: doc_id, text and toxic.

    Ids are hashed to places of a table of fixed size, which has the label of each place where all
    documents agree. The first part takes its labels from there, without a shuffle. The second part
    joins the documents of the other places, and those with several labels. Beyond some ten million
    documents more places are shared, which costs at most one shuffle of the texts and changes no row.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * LABEL_WORDS))
    label = marked.groupBy("doc_id").agg(F.when(F.count("*") == 1, F.max("toxic").cast("int")).otherwise(SEVERAL).alias("label"))
    held = docs.select("doc_id").join(label, "doc_id", "left").groupBy(place.alias("place")).agg(*[f(F.coalesce("label", F.lit(-1))).alias(n) for n, f in (("least", F.min), ("most", F.max))])
    # Both marks of a place are set where its documents differ, and none where they have no label.
    differ, bit = F.expr(f"least != most or most = {SEVERAL}"), F.expr("shiftleft(1L, cast(place % 64 as int))")
    marks = [F.bit_or(F.when(differ | (F.col("most") == value), bit).otherwise(F.lit(0))).alias(name) for value, name in enumerate(("ordinary", "toxic"))]
    table = settle(held.where("most >= 0").groupBy(F.shiftright("place", 6).alias("word")).agg(*marks))
    placed = docs.select("doc_id", "text", place.alias("place")).withColumn("word", F.shiftright("place", 6)).join(F.broadcast(table), "word")
    found = placed.select("doc_id", "text", *[F.getbit(n, F.col("place") % 64).cast("int").alias(n) for n in ("ordinary", "toxic")])
    shared = found.where("ordinary = 1 and toxic = 1").select("doc_id", "text")
    return found.where("ordinary != toxic").select("doc_id", "text", "toxic"), shared.join(marked.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of the labelled documents, without those whose CRC-32 of doc_id leaves 0 by 5."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    known, joined = labelled_texts(*[t.where("doc_id is not null").where(fold != HELD_OUT) for t in (docs, labels.where("toxic in (0, 1)"))])
    return ToxicityModel(known.unionAll(joined).withColumn("fold", fold), FIT_FOLD)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, as they are, that score below ``limit``."""
    return model.score(docs, docs.columns).where(F.col("score") < limit).select("doc.*")


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, by a model of the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_from_labels(docs, read(spark, tables_dir, "labels"))
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False)))
    return model.score(docs, ["doc_id", "held_out"]).select("doc.doc_id", "doc.held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
