"""Words of incoming text lines, counted per window of processing time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.plans.text import explode_tokens
from eventlens.session import prepare, work_dir
from eventlens.sources.text import stream_text_lines

WORD = "window_end timestamp, word string"


def stamped_words(lines: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Each word with the end of the window in which its line is read."""
    window = F.window(F.current_timestamp(), size)
    return explode_tokens(lines.where(F.col("line").isNotNull()), "line").select(window["end"].alias("window_end"), "word")


def count_arriving_words(spark: SparkSession, landing: str, folder: str, deliveries: Iterable[None], size: str = "5 seconds") -> DataFrame:
    """Counts per window and word of the lines that land at ``landing``.

    ``deliveries`` brings new files each time it is advanced; the job then runs over them and
    stops. Words are written exactly once, so a window that spans two runs is counted as one.
    """
    for _ in deliveries:
        words = stamped_words(stream_text_lines(spark, landing), size).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        words.trigger(availableNow=True).start(path=f"{folder}/words", format="parquet").awaitTermination()
    return spark.read.schema(WORD).parquet(f"{folder}/words").groupBy("window_end", "word").agg(F.count("*").alias("n"))


def run_tumbling_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the activity feed, whose lines arrive in two deliveries."""
    lines = tables.deliveries(tables.read(prepare(spark), tables_dir, "activity_lines"))
    folder = work_dir(spark, "tumbling_word_count")

    def deliveries():
        for half in (0, 1):
            lines.where(F.pmod(F.xxhash64("arrival_seq"), F.lit(2)) == half).select("line").write.text(f"{folder}/landing/part-{half}")
            yield

    return count_arriving_words(spark, f"{folder}/landing/part-*", folder, deliveries())
