"""Word counts over text: batch totals, running counts in document order, and per-window counts.

Tokens are runs of non-white-space characters, where white space is the six ASCII characters
(space, tab, line feed, carriage return, form feed, vertical tab); tokens keep case,
punctuation and all other Unicode exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.text import ASCII_SPACE_CLASS
from eventlens.operators.running import prefix_aggregate, seq_bucket
from eventlens.session import prepare

TOKEN_SPLIT = ASCII_SPACE_CLASS + "+"


def explode_tokens(df: DataFrame, column: str, pattern: str = TOKEN_SPLIT, drop_empty: bool = True,
                   with_position: bool = False) -> DataFrame:
    """One row per token of ``column`` (``word``; and ``pos`` from 1 when asked)."""
    parts = F.split(F.col(column), pattern, -1)
    tokens = F.filter(parts, lambda t: t != "") if drop_empty else parts
    if with_position:
        return df.select("*", F.posexplode(tokens).alias("pos", "word")).withColumn("pos", (F.col("pos") + 1).cast("int"))
    return df.select("*", F.explode(tokens).alias("word"))


def word_count(docs: DataFrame) -> DataFrame:
    return explode_tokens(docs.select("text").where(F.col("text").isNotNull()), "text").groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))


def running_word_count(docs: DataFrame, docs_per_bucket: int = 50_000) -> DataFrame:
    """After every token (by doc_id, row, position), how many times its word has occurred.

    Frequent words are split by ranges of ``doc_id`` so one word never lands in one task.
    """
    # The row number tells documents of one id apart, so tokens need not carry their text.
    row = F.row_number().over(Window.partitionBy("doc_id").orderBy("text", "lang", "source"))
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", row.alias("row"), "text")
    toks = explode_tokens(rows, "text", with_position=True).drop("text")
    out = prefix_aggregate(
        toks, ["word"], ["doc_id", "row", "pos"], seq_bucket(docs.where(F.col("text").isNotNull()), "doc_id", docs_per_bucket),
        {"n": ("count", F.lit(1))},
    )
    return out.select("doc_id", "pos", "word", "n")


def run_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(tables.read(prepare(spark), tables_dir, "documents"))


def run_running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_word_count(tables.read(prepare(spark), tables_dir, "documents"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_TOKENS = """(SELECT doc_id, text, lang, source, unnest(list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\f\\v]+'), lambda t: t <> '')) AS word
  FROM documents WHERE text IS NOT NULL)"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {_TOKENS} GROUP BY word"
