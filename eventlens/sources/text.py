"""Text files that land in a folder, read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_text_lines(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of lines (column ``line``) from the text files at ``location``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(location).withColumnRenamed("value", "line")
