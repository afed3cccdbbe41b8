"""Streaming file sinks: one folder per key, and rolling text part files, exactly once.

Both read a landing folder of Parquet files as a stream, keep one row per ``arrival_seq``
(streaming de-duplication in the state store), and write through Spark's file sink. The sink
records every committed file in its ``_spark_metadata`` log, and readers of the output folder
see only committed files; with the checkpoint, a stopped job resumes where it left off without
losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.text import csv_field, decimal_text_or_empty
from eventlens.operators.running import seq_bucket

MAX_LINES_PER_FILE = 1_000_000


def files_by_key(stream: DataFrame, key: str, value, out: str, checkpoint: str, available_now: bool = True):
    """Write each row's ``value`` text under ``out/<key>=<k>/``; returns the started query.

    The rows of a key come together first, so a batch adds one file per key, not one per key and task.
    """
    rows = stream.dropDuplicates(["arrival_seq"]).select(F.col(key), value.alias("value")).repartition(key)
    writer = (
        rows.writeStream.format("text").partitionBy(key).option("path", out)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def rolling_text(stream: DataFrame, line, out: str, checkpoint: str, max_lines: int = MAX_LINES_PER_FILE,
                 roll_interval: str = "2 minutes", available_now: bool = True):
    """Write lines as text part files of at most ``max_lines``; a new part at least every interval."""
    rows = stream.dropDuplicates(["arrival_seq"]).select(line.alias("value"))
    writer = (
        rows.writeStream.format("text").option("path", out).option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", str(max_lines)).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=roll_interval)
    return writer.start()


def run_in_two_phases(spark: SparkSession, table: DataFrame, landing: str, schema: str, start_query) -> None:
    """Land the first half of the feed, run, stop; land the rest and resume from the checkpoint."""
    b = seq_bucket(table, "arrival_seq", max(1, table.count() // 4 + 1))
    staged = table.withColumn("_chunk", b)
    chunks = sorted(r[0] for r in staged.select("_chunk").distinct().collect())
    half = max(1, len(chunks) // 2)
    for phase in (chunks[:half], chunks[half:]):
        if not phase:
            continue
        for c in phase:
            staged.where(F.col("_chunk") == c).drop("_chunk").write.mode("overwrite").parquet(f"{landing}/chunk={c:05d}")
        stream = spark.readStream.schema(schema + ", chunk INT").parquet(landing).drop("chunk")
        q = start_query(stream)
        q.awaitTermination()


def run_files_by_key_exactly_once(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    table = tables.read(spark, tables_dir, "sensor_readings")
    out, cp = f"{work}/out", f"{work}/checkpoint"
    run_in_two_phases(spark, table, f"{work}/landing", tables.SCHEMAS["sensor_readings"],
                      lambda s: files_by_key(s, "sensor_id", decimal_text_or_empty("temperature"), out, cp))
    back = spark.read.schema("value STRING, sensor_id STRING").text(out)
    return back.select("sensor_id", "value")


def run_files_rolling(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    table = tables.read(spark, tables_dir, "user_behavior")
    out, cp = f"{work}/out", f"{work}/checkpoint"
    line = F.concat_ws(",", *[csv_field(c) for c in ["user_id", "item_id", "category_id", "behavior", "epoch_s"]])
    run_in_two_phases(spark, table, f"{work}/landing", tables.SCHEMAS["user_behavior"],
                      lambda s: rolling_text(s, line, out, cp))
    return spark.read.text(out).select(F.col("value").alias("line"))

