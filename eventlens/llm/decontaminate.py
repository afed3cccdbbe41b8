"""Benchmark decontamination: find test items quoted in documents.

Test items are cut into windows of consecutive words. One Aho-Corasick automaton over whole
words holds every window, so a text is scanned once however many items there are. A match's
end is a word position, which maps back to character offsets in the original text. Each word
of the items is written there as a few letters of small alphabets, so no node has many children.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import alnum_words, read, settle

WINDOW_WORDS = 10
# One automaton takes about 3 KB a word of its items, so a block of items stays near 200 MB.
BLOCK_WORDS = 60_000
# A word's number is written with this many digits of this base; each place has its own letters.
PLACES, BASE = 4, 24
UNKNOWN = "\0" * PLACES

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # as alnum_words, with capitals lowered before
_HITS = "array<struct<first_word:int,end_word:int,start:int,end:int>>"
_CAPITALS = {c: c + 32 for c in range(0x41, 0x5B)}


class WindowIndex:
    """The automaton of a block of items, given as (item id, text) pairs."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.codes: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item, text in items:
            words = [self.codes.setdefault(w, self._code(len(self.codes))) for w in alnum_words(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault("".join(words[i : i + window]), set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for code, found in owners.items():
            self.automaton.add_word(code, (len(code), frozenset(found)))
        if owners:
            self.automaton.make_automaton()
        # Only stretches of known words, as long as the shortest window, can hold a match.
        self.stretch = re.compile("[^\0]{%d,}" % min(map(len, owners), default=1))

    @staticmethod
    def _code(number: int) -> str:
        return "".join(chr(1 + place * BASE + number // BASE**place % BASE) for place in range(PLACES))

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges inside any window, and the items that own the windows."""
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        coded = "".join(map(self.codes.get, words, repeat(UNKNOWN))) if self.codes else ""
        for part in self.stretch.finditer(coded):
            for last, (length, found) in self.automaton.iter(coded, part.start(), part.end()):
                ranges.append(((last + 1 - length) // PLACES, (last + 1) // PLACES))
                items |= found
        return merged(ranges), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching ranges as one, in order."""
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and out[-1][1] >= start:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def located(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges with their character offsets in the original ``text``; ends are exclusive."""
    at = [m.span() for m in _WORD.finditer(text.translate(_CAPITALS))] if ranges else []
    return [{"first_word": a, "end_word": b, "start": at[a][0], "end": at[b - 1][1]} for a, b in ranges]


def find_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS, keep_text: bool = False) -> DataFrame:
    """Each row of ``docs``: its other columns as the struct ``rest``, text, n_words, hits, items.

    ``hits`` are the merged stretches of the text inside any window, as word ranges and as
    character offsets in the original; ``items`` are the ids of the items quoted. Null texts
    have no words. An item of fewer words than a window is one window; an item without words or
    id is never found. Items go to the tasks in blocks of bounded size. With more than one
    block, the documents pass once for each, carrying what was found so far.
    ``text`` is null in the result unless ``keep_text``.
    """
    spark = docs.sparkSession
    sized = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("id is not null and text is not null").distinct()
    letters = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-letters // (4 * block_words)))
    found = docs.select(
        F.struct(F.lit(0).alias("_" * (1 + max(map(len, docs.columns)))), *[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("rest"),
        F.col(f"`{text_col}`").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr(f"cast(array() as {_HITS})").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for block in range(blocks):
        rows = sized.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([(r.id, r.text) for r in rows.toLocalIterator()])

        keep = keep_text or block + 1 < blocks

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, keep=keep) -> Iterator[pa.RecordBatch]:
            index = WindowIndex(shared.value, window)
            for batch in batches:
                count, hits, owners = [], batch["hits"].to_pylist(), batch["items"].to_pylist()
                for i, text in enumerate(batch["text"].to_pylist()):
                    words = alnum_words(text or "")
                    ranges, quoted = index.scan(words)
                    count.append(len(words))
                    if ranges:
                        before = [(h["first_word"], h["end_word"]) for h in hits[i]]
                        hits[i] = located(text, merged(before + ranges))
                        owners[i] = sorted({*owners[i], *quoted})
                columns = {"n_words": count, "hits": hits, "items": owners}
                yield pa.RecordBatch.from_arrays(
                    [batch["rest"], batch["text"] if keep else pa.nulls(len(batch), pa.string()), *(pa.array(v, batch.schema.field(k).type) for k, v in columns.items())],
                    schema=batch.schema,
                )

        found = found.mapInArrow(scan, found.schema)
        if block + 1 < blocks:
            found = settle(found)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, as they are, whose text quotes no window of any item."""
    clean = find_items(docs, items, text_col, keep_text=True).where(F.size("hits") == 0)
    return clean.select(*[(F.col("text") if c == text_col else F.col("rest")[c]).alias(c) for c in docs.columns])


def run_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies inside benchmark windows, and of which items."""
    found = find_items(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "rest.doc_id",
        "n_words",
        F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end_word"] - h["first_word"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
