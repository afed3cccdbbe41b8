"""Alignment of two tokenizers over a corpus, with how often each pair of tokens ends together.

Tokens of one tokenizer are lined up with those of the other by the bytes that they cover. Where
tokens of both end at the same byte, the two are linked. A link is strong if no other token of
the first tokenizer meets that token of the second one more often in the whole corpus.

Pairs are counted by an external sort. Tasks cut their documents into runs. A run holds records
(pair, document, times), sorted by the second tokenizer's token, split into parts by that token
and compressed. Parts are merged with a heap, a bounded number at a time, until one counted part
is left for each set of tokens. As the order is by the second tokenizer's token, the highest count
of a token is known when its pairs have passed. The counts then meet the records of each run where
they lie, and documents get their sums. So only pairs of a run move, however common a pair is.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read, settle

PARTS = 32  # parts of a run, by a hash of the second tokenizer's token
FAN_IN = 64  # runs that one heap merges
RUN_CHARS = 24 << 20  # a run ends with the batch that reaches this many
CACHED_PIECES = 400_000
RUN_PIECES = 1000  # new pieces that are encoded together
ID_BITS, DOC_BITS = 20, 24  # bits of a token id, and of a document's place in its run
ID_MASK, DOC_MASK = (1 << ID_BITS) - 1, (1 << DOC_BITS) - 1
GAP = re.compile(r"(?<=\S) ")
COUNTS = ("n_a", "n_b", "n_groups")


def byte_alphabet() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Aligned tokens of texts, worked out once for each distinct piece.

    Neither tokenizer joins a space to a visible character before it. So texts are cut there, and
    pieces keep their tokens wherever they stand: many new pieces are encoded in one go. The last
    piece of a text may end in white space; its key in ``known`` is a tuple.
    """

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_path)
        letters = byte_alphabet()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(map(letters.get, n)) if all(c in letters for c in n) else n.encode() for n in names]
        self.bytes_b = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.sizes = [np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b)]
        self.space = self.b.piece_to_id("▁")
        self.clear()

    def _piece(self, i: int) -> bytes:
        name = self.b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()

    def clear(self) -> None:
        self.known: dict[str | tuple[str], int] = {}
        self.written: list[bytes] = []
        self.links: list[bytes] = []
        self.counts = np.empty((0, 3), np.int64)

    def _learn(self, pieces: list[str]) -> Iterator[tuple[bytes, bytes, tuple[int, int, int]]]:
        """Groups, links and counts of each piece; counts of -1 if its tokens don't give back its text."""
        text = " ".join(pieces)
        a = self.a.encode(" " + text, add_special_tokens=False).ids
        # The second tokenizer puts a space before a text by itself, but not before an empty one.
        b = self.b.encode(text) if text else [self.space]
        whole = (" " + text).encode()
        if not b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == whole:
            if len(pieces) == 1:
                yield b"", b"", (-1, -1, -1)
            else:
                yield from self._learn(pieces[: len(pieces) // 2])
                yield from self._learn(pieces[len(pieces) // 2 :])
            return
        both, at_a, at_b = np.intersect1d(self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum(), assume_unique=True, return_indices=True)
        links = (np.array(b, np.uint64)[at_b] << np.uint64(ID_BITS) | np.array(a, np.uint64)[at_a]).tobytes()
        names_a, names_b, groups, i, j = list(map(str, a)), list(map(str, b)), [], 0, 0
        for x, y in zip((at_a + 1).tolist(), (at_b + 1).tolist(), strict=True):
            groups.append(f"{names_a[i] if x == i + 1 else ','.join(names_a[i:x])}|{names_b[j] if y == j + 1 else ','.join(names_b[j:y])}")
            i, j = x, y
        last = np.searchsorted(both, np.cumsum([len(p.encode()) + 1 for p in pieces]))
        counts = np.diff(np.stack([at_a[last] + 1, at_b[last] + 1, last + 1], 1), axis=0, prepend=0).tolist()
        start = 0
        for end, count in zip((last + 1).tolist(), counts, strict=True):
            yield ";".join(groups[start:end]).encode(), links[8 * start : 8 * end], count
            start = end

    def pieces(self, texts: list[str]) -> list[list[int]]:
        """For each text the places of its pieces in ``written``, ``links`` and ``counts``."""
        cut, new = [], {}
        for text in texts:
            words = text.split(" ") if text else []
            unknown = [w for w in words if w not in self.known]
            if any(not w or w[-1].isspace() for w in unknown):
                words = GAP.split(text)
                if not words[-1] or words[-1][-1].isspace():
                    words[-1] = (words[-1],)
                unknown = [w for w in words if w not in self.known]
            cut.append(words)
            new.update(dict.fromkeys(unknown))
        closed, ends = [w for w in new if isinstance(w, str)], [w for w in new if isinstance(w, tuple)]
        runs = [closed[i : i + RUN_PIECES] for i in range(0, len(closed), RUN_PIECES)] + [list(w) for w in ends]
        counts = []
        for word, (written, links, count) in zip(closed + ends, (found for run in runs for found in self._learn(run)), strict=True):
            self.known[word] = len(self.written)
            self.written.append(written)
            self.links.append(links)
            counts.append(count)
        if counts:
            self.counts = np.concatenate([self.counts, np.array(counts, np.int64)])
        return [list(map(self.known.__getitem__, words)) for words in cut]


@lru_cache(1)
def aligner_of(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def packed(*columns: np.ndarray) -> bytes:
    """Columns of one length as a zstd frame. Values lie byte by byte, so equal high bytes cost little."""
    data = [np.ascontiguousarray(c.view(np.uint8).reshape(len(c), -1).T).tobytes() for c in columns]
    return zstandard.compress(b"".join(data), 3)


def unpacked(frame: bytes, *kinds: type) -> list[np.ndarray]:
    data = np.frombuffer(zstandard.decompress(frame), np.uint8)
    widths = [np.dtype(k).itemsize for k in kinds]
    n, at, out = len(data) // sum(widths), 0, []
    for kind, width in zip(kinds, widths, strict=True):
        out.append(np.ascontiguousarray(data[at : at + n * width].reshape(width, n).T).view(kind).ravel())
        at += n * width
    return out


def part_of(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint64(ID_BITS)) % np.uint64(PARTS)


def runs_of(links: list[np.ndarray], docs: list[np.ndarray]) -> Iterator[tuple[int, bytes, bytes]]:
    """(part, its pairs with their totals, its records) of the links of a run's documents."""
    records = np.concatenate(links) << np.uint64(DOC_BITS) | np.concatenate(docs).astype(np.uint64)
    records, times = np.unique(records, return_counts=True)
    parts = part_of(records >> np.uint64(DOC_BITS))
    for part in np.unique(parts).tolist():
        mine = parts == part
        own, n = records[mine], times[mine]
        pairs, first = np.unique(own >> np.uint64(DOC_BITS), return_index=True)
        doc = (own & np.uint64(DOC_MASK)).astype(np.int32)
        pair = np.zeros(len(own), np.int32)
        pair[first[1:]] = 1
        yield part, packed(pairs, np.add.reduceat(n, first)), packed(pair, np.diff(doc, prepend=np.int32(0)), n.astype(np.int32))


def encoded(docs: DataFrame, byte_path: str, piece_path: str, keep_groups: bool) -> DataFrame:
    """Rows of documents (``part`` is null) and of the parts of runs, in one stored table."""
    carried = ["run", "place", "id", *COUNTS, "groups", "part", "pairs", "records"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner_of(byte_path, piece_path)
        run, size, place, links, owners = None, 0, 0, [], []

        def finish() -> Iterator[pa.RecordBatch]:
            for part, pairs, records in runs_of(links, owners) if links else ():
                yield pa.RecordBatch.from_pylist([{"run": run, "part": part, "pairs": pairs, "records": records}], schema=schema)

        for batch in batches:
            if not len(batch):
                continue
            schema = pa.schema([("run", pa.int64()), ("place", pa.int32()), ("id", batch.schema.field("id").type), *[(c, pa.int64()) for c in COUNTS], ("groups", pa.string()), ("part", pa.int32()), ("pairs", pa.binary()), ("records", pa.binary())])
            if run is None:
                run = batch["row"][0].as_py()
            if len(tool.known) > CACHED_PIECES:
                tool.clear()
            counts, groups, first = [], [], place
            texts = [t or "" for t in batch["text"].to_pylist()]
            for text, found in zip(texts, tool.pieces(texts), strict=True):
                sums = tool.counts[found]
                if found and sums.min() >= 0:
                    written = b";".join(map(tool.written.__getitem__, found))
                    groups.append(written.decode() if keep_groups else sha256(written).hexdigest())
                    own = np.frombuffer(b"".join(map(tool.links.__getitem__, found)), np.uint64)
                    links.append(own)
                    owners.append(np.full(len(own), place, np.int32))
                else:
                    sums = np.zeros((1, 3), np.int64)
                    groups.append("")
                counts.append(sums.sum(0))
                place += 1
                size += len(text)
            n = len(batch)
            table = np.array(counts, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([run] * n, pa.int64()), pa.array(range(first, place), pa.int32()), batch["id"], *[pa.array(c) for c in table.T], pa.array(groups, pa.string()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())], schema=schema)
            if size >= RUN_CHARS or place > DOC_MASK >> 1:
                yield from finish()
                run, size, place, links, owners = None, 0, 0, [], []
        yield from finish()

    kind = docs.schema["id"].dataType.simpleString()
    numbers = docs.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    columns = {"run": "long", "place": "int", "id": kind, **dict.fromkeys(COUNTS, "long"), "groups": "string", "part": "int", "pairs": "binary", "records": "binary"}
    return settle(numbers.mapInArrow(encode, ", ".join(f"{c} {columns[c]}" for c in carried)))


def merged(frames: list[bytes]) -> Iterator[tuple[int, int]]:
    """Each pair of the sorted runs with its total, in order."""
    runs = [zip(*(c.tolist() for c in unpacked(f, np.uint64, np.int64)), strict=True) for f in frames]
    for pair, same in groupby(heapq.merge(*runs), itemgetter(0)):
        yield pair, sum(n for _, n in same)


def counted_parts(runs: DataFrame) -> DataFrame:
    """``part`` and ``pairs``: for each part one run that counts its pairs over the whole corpus."""

    def merge(group: pa.Table) -> pa.Table:
        totals = list(merged(group["pairs"].to_pylist()))
        frame = packed(np.array([p for p, _ in totals], np.uint64), np.array([n for _, n in totals], np.int64))
        return pa.table({"part": group["part"][:1], "run": group["run"][:1], "pairs": pa.array([frame], pa.binary())})

    left = runs.select("run").distinct().count()
    while left > 1:
        left = -(-left // FAN_IN)
        runs = settle(runs.groupBy("part", F.pmod(F.xxhash64("run"), F.lit(left)).alias("heap")).applyInArrow(merge, "part int, run long, pairs binary"))
    return runs.select("part", "pairs")


def highest(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each pair has the highest count of its token of the second tokenizer."""
    first = np.flatnonzero(np.diff(pairs >> np.uint64(ID_BITS), prepend=np.uint64(1 << 40)))
    return counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(pairs)))) if len(pairs) else np.empty(0, bool)


def pair_counts(stored: DataFrame) -> DataFrame:
    """a, b, n and best: how often each pair of token ids ends together, from a table of :func:`encoded`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch["pairs"]:
                pairs, n = unpacked(frame.as_py(), np.uint64, np.int64)
                ids = [(x & np.uint64(ID_MASK)).astype(np.int32) for x in (pairs, pairs >> np.uint64(ID_BITS))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, ids), pa.array(n), pa.array(highest(pairs, n))], ["a", "b", "n", "best"])

    return counted_parts(stored.where("part is not null").select("part", "run", "pairs")).mapInArrow(rows, "a int, b int, n long, best boolean")


def contributions(runs: DataFrame) -> DataFrame:
    """run, place, n_best and count_sum of each document, from the counts of the pairs that it links."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, sums = None, np.zeros((2, 0), np.int64)

        def finished() -> Iterator[pa.RecordBatch]:
            place = np.flatnonzero(sums[1])
            if len(place):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), run)), pa.array(place.astype(np.int32)), *[pa.array(s[place]) for s in sums]], ["run", "place", "n_best", "count_sum"])

        for batch in batches:
            for row in range(len(batch)):
                if batch["run"][row].as_py() != run:
                    yield from finished()
                    run, sums = batch["run"][row].as_py(), np.zeros((2, 0), np.int64)
                known, counts = unpacked(batch["counted"][row].as_py(), np.uint64, np.int64)
                at = np.searchsorted(known, unpacked(batch["pairs"][row].as_py(), np.uint64, np.int64)[0])
                pair, doc, times = unpacked(batch["records"][row].as_py(), np.int32, np.int32, np.int32)
                pair, doc = at[np.cumsum(pair)], np.cumsum(doc, dtype=np.int32)
                more = int(doc.max()) + 1 - sums.shape[1]
                sums = np.pad(sums, ((0, 0), (0, max(0, more))))
                np.add.at(sums[0], doc, times * highest(known, counts)[pair])
                np.add.at(sums[1], doc, times * counts[pair])
        yield from finished()

    counted = counted_parts(runs.select("part", "run", "pairs")).withColumnRenamed("pairs", "counted")
    parts = runs.join(counted, "part").select("run", "counted", "pairs", "records").mapInArrow(add, "run long, place int, n_best long, count_sum long")
    return parts.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text", keep_groups: bool = True) -> DataFrame:
    """One row per row of ``docs``: id, n_a, n_b, n_groups, groups, n_links, n_best and count_sum.

    ``byte_path`` is a byte-level tokenizer file and ``piece_path`` a sentence-piece model; both
    read a space before the text. ``groups`` writes the aligned ids as ``a1,a2|b1;a3|b2,b3``, or
    only the SHA-256 of that without ``keep_groups``. Every group ends in one link. Null and empty
    texts, and texts that the tokens of either side do not give back byte for byte, have no
    tokens: zeros and empty groups. Repeated rows are aligned and counted each.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    stored = encoded(plain, byte_path, piece_path, keep_groups)
    sums = contributions(stored.where("part is not null").select("run", "part", "pairs", "records"))
    rows = stored.where("part is null").select("run", "place", "id", *COUNTS, "groups").join(sums, ["run", "place"], "left")
    return rows.select("id", *COUNTS, "groups", F.col("n_groups").alias("n_links"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")])


def run_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align(read(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", keep_groups=False)
    return found.withColumnRenamed("id", "doc_id").withColumnRenamed("groups", "groups_sha256")
