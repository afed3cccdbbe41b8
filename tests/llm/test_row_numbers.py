"""Copies are dropped rightly when files are split differently from one read to the next."""

import pytest

from eventlens.llm import exact_duplicates, near_duplicates


@pytest.mark.parametrize("drop", [exact_duplicates.drop_copies, near_duplicates.drop_near_copies])
def test_split_changes_between_reads(spark, tmp_path, drop):
    texts = [f"text {i % 6} of " + " ".join(f"w{i % 6}x{j}" for j in range(30)) for i in range(12)]
    path = str(tmp_path / "docs")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4, "doc_id").write.parquet(path)
    kept = drop(spark.read.parquet(path))
    changed = {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        assert sorted(r.text for r in kept.collect()) == sorted(set(texts))
    finally:
        for name in changed:
            spark.conf.unset(name)


def test_row_filter_keeps_every_marked_row(spark):
    marked = spark.range(0, 200_000, 7).withColumnRenamed("id", "row")
    kept = near_duplicates.likely_rows(spark.range(200_000).withColumnRenamed("id", "row"), near_duplicates.marks_of(marked))
    assert kept.columns == ["row"] and kept.join(marked, "row").count() == marked.count() and kept.count() < 1.05 * marked.count()
