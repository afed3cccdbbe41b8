"""Tokenised corpora as shards of concatenated ids with Elias-Fano document boundaries.

A shard is one row of a Parquet folder: the ids of consecutive documents as one byte string,
and where each document ends. Boundaries rise, so they are stored as low bits packed tightly
and high bits in unary: about 2 + log2(ids / documents) bits each. A small table of every 64th
set bit lets :class:`Boundaries` find one document without decoding the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import held, numbered, read, texts_of
from eventlens.session import work_dir

END_ID = 1
SHARD_BYTES = 8 << 20
CACHED_WORDS = 600_000  # about 120 MB; a dict takes twice the room from 700,000 on
MARK = "<|endoftext|>"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN = re.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")  # without "<", which may begin a special token
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")  # SPLIT for such words in lower case
SAMPLED = 64
SHARD = "part int, seq int, first long, n_ids long, width int, ids binary, doc_ids array<long>, low_bits int, low binary, high binary"

SHARDS = pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary())])


class WordTokenizer:
    """A tokenizer whose pieces never cross a space, run once for each distinct word.

    ``encode`` gives the ids of a text as little-endian bytes, ``width`` bytes an id. It equals
    encoding the whole text, as such a tokenizer normalises and merges inside words only.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.merge = self.tokenizer.model.tokenize
        self.letters = {c: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.cuts_plainly = SPLIT in str(self.tokenizer.pre_tokenizer)
        self.known: dict[str, bytes] = {}

    def _learn_plain(self, words: list[str]) -> None:
        """Encode words of ASCII and Western letters, which need no normalising but lower case.

        Their parts, such as a name and the comma after it, stand in many words. So each part goes
        to the merges once.
        """
        known = self.known
        for word in words:
            parts = PARTS.findall(word.lower())
            for part in parts:
                if part not in known:
                    known[part] = b"".join([x.id.to_bytes(self.width, "little") for x in self.merge(part if part.isascii() else part.translate(self.letters))])
            if len(parts) > 1 or parts[0] != word:
                known[word] = b"".join([known[part] for part in parts])

    def _learn(self, new: list[str]) -> None:
        """Encode words, most of them in long runs, which costs far less than one call a word.

        A special token, which no other text can give, marks where each word ends.
        """
        if self.cuts_plainly:
            self._learn_plain([w for w in new if PLAIN.fullmatch(w)])
            new = [w for w in new if w not in self.known]
        mark, kind = self.tokenizer.token_to_id(MARK), np.dtype(f"<u{self.width}")
        alone = [w for w in new if MARK in w or mark is None]
        new = [w for w in new if MARK not in w] if mark is not None else []
        runs = [new[i : i + 2000] for i in range(0, len(new), 2000)]
        for run, found in zip(runs, self.tokenizer.encode_batch_fast([MARK.join(r) + MARK for r in runs], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, kind)
            ends, data, start = np.flatnonzero(ids == mark) * self.width, ids.tobytes(), 0
            for word, end in zip(run, ends.tolist(), strict=True):
                self.known[word] = data[start:end]
                start = end + self.width
        for word in alone:
            self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, kind).tobytes()

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """Only the distinct words of ``texts`` become Python objects; Arrow cuts and joins the rest."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        pa.default_memory_pool().release_unused()  # what the last call cut and joined
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        places = words.flatten().dictionary_encode()
        # Words hold no space. So one long string gives them all, faster than one by one.
        distinct = pc.binary_join(pa.ListArray.from_arrays([0, len(places.dictionary)], places.dictionary), " ")[0].as_py().split(" ")
        ids = list(map(self.known.get, distinct))
        self._learn([w for w, x in zip(distinct, ids, strict=True) if x is None])
        ids = pa.array([self.known[w] if x is None else x for w, x in zip(distinct, ids, strict=True)], pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(places.indices)), b"").to_pylist()


def tokenizer_at(path: str) -> WordTokenizer:
    return held(WordTokenizer, path)


def encode_boundaries(ends: np.ndarray) -> tuple[int, bytes, bytes]:
    """Rising end positions as (bits of each low part, packed low parts, unary high parts)."""
    ends = np.asarray(ends, np.uint64)
    n, top = len(ends), int(ends[-1]) if len(ends) else 0
    low_bits = max(0, (top // n).bit_length() - 1) if n else 0
    low = (ends[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    high = np.zeros((top >> low_bits) + n + 1, np.uint8)
    high[(ends >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
    return low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes()


class Boundaries:
    """Reads single end positions, or all of them, from what :func:`encode_boundaries` made."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits = n, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.weights = 1 << np.arange(low_bits, dtype=np.int64)
        self.sample = self._places()[::SAMPLED]

    def _places(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self.high, bitorder="little"))

    def end(self, i: int) -> int:
        """End of document ``i``: its bit, counted from the nearest sampled one, and its low part."""
        byte, bit = divmod(int(self.sample[i // SAMPLED]), 8)
        left, window = i % SAMPLED, int(self.high[byte]) >> bit << bit
        while window.bit_count() <= left:
            left -= window.bit_count()
            byte += 1
            window = int(self.high[byte])
        for _ in range(left):
            window &= window - 1
        place = byte * 8 + (window & -window).bit_length() - 1
        at = i * self.low_bits
        bits = np.unpackbits(self.low[at // 8 : (at + self.low_bits + 7) // 8], bitorder="little")[at % 8 :][: self.low_bits]
        return ((place - i) << self.low_bits) + int(bits @ self.weights)

    def all(self) -> np.ndarray:
        low = np.unpackbits(self.low, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        return ((self._places() - np.arange(self.n)) << self.low_bits) + low @ self.weights


def write_shards(docs: DataFrame, tokenizer: str, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode every text, add ``end_id``, and write the ids in ascending order of ``id_col``.

    Null ids come first, null texts count as empty, and rows with equal ids keep their stored
    order. Each task writes a range of ids as shards of about 8 MB, so a hot id is split too.
    """
    ordered = numbered(texts_of(docs, id_col, text_col), "row").repartitionByRange("id", "row").sortWithinPartitions("id", "row")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, part, seq, first = tokenizer_at(tokenizer), TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], f"<u{words.width}").tobytes()
        ids, doc_ids, size = [], [], 0

        def shard() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // words.width for x in ids])
            row = {"part": part, "seq": seq, "first": first, "n_ids": int(ends[-1]), "width": words.width, "ids": b"".join(ids), "doc_ids": doc_ids}
            return pa.RecordBatch.from_pylist([row | dict(zip(("low_bits", "low", "high"), encode_boundaries(ends), strict=True))], SHARDS)

        for batch in batches:
            for i in range(0, len(batch), 1024):
                some = batch.slice(i, 1024)
                for doc_id, found in zip(some["id"].to_pylist(), words.encode(some["text"]), strict=True):
                    ids.append(found + end)
                    doc_ids.append(doc_id)
                    size += len(ids[-1])
                    if size >= SHARD_BYTES:
                        yield shard()
                        seq, first, ids, doc_ids, size = seq + 1, first + size // words.width, [], [], 0
        if ids:
            yield shard()

    ordered.mapInArrow(encode, SHARD).write.parquet(path, compression="none")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards at ``path``: doc_id, start (ids before it), ids (bytes), width."""
    shards = spark.read.parquet(path)
    # One row for each writing task, so small at any size of the corpus.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select(F.col("part"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = shards.join(F.broadcast(before), "part").withColumn("first", F.col("first") + F.col("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                ends = Boundaries(len(x["doc_ids"]), x["low_bits"], x["low"], x["high"]).all()
                starts, width = np.concatenate([[0], ends[:-1]]), x["width"]
                ids = [x["ids"][a * width : b * width] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                for i in range(0, len(ids), 2000):
                    n = len(ids[i : i + 2000])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x["doc_ids"][i : i + n], pa.int64()), pa.array(starts[i : i + n] + x["first"]), pa.array(ids[i : i + n], pa.binary()), pa.array([width] * n, pa.int32())],
                        ["doc_id", "start", "ids", "width"],
                    )

    columns = placed.select("first", "width", "ids", "doc_ids", "low_bits", "low", "high")
    return columns.mapInArrow(decode, "doc_id long, start long, ids binary, width int")


def checksums(documents: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x, f"<u{w}").astype("<u4") for x, w in zip(batch["ids"].to_pylist(), batch["width"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], pa.array(map(len, ids), pa.int64()), pa.array((zlib.crc32(x) for x in ids), pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return documents.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards and describe each document as read back from them."""
    path = work_dir(spark, "token_shards")
    write_shards(read(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", f"{path}/shards")
    return checksums(read_documents(spark, f"{path}/shards"))
