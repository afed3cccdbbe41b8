"""A corpus made ready for training: filtered, free of copies and test items, and packed.

Each stage takes (spark, docs, tables folder) and returns the documents that it keeps, with their
columns; the last returns packed sequences. Between stages the documents are stored as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import decontaminate, exact_duplicates, near_duplicates, packing, toxicity
from eventlens.llm.common import read, settle


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.fit_from_labels(docs, read(spark, tables_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_duplicates.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.drop_near_copies(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack(docs, os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json").withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_test_items),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stage(spark, docs, tables_dir)
        if name != STAGES[-1][0]:
            docs = settle(docs)
    return docs
