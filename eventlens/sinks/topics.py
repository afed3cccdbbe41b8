"""Topic sinks and sources.

With ``bootstrap_servers`` set, records go to Kafka through Spark's Kafka data source (which
must be on the classpath). Without it, a *topic* is a folder of Parquet record batches, an
append-only log with the same record shape (``key``, ``value``, ``record_id``), used where no
broker exists. Kafka delivery is at-least-once, so every record carries a stable
``record_id`` and readers keep one record per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def records(df: DataFrame, value: Column, record_id: Column, key: Column | None = None,
            topic: Column | None = None) -> DataFrame:
    """Shape rows as topic records: binary ``key``/``value``, a ``record_id`` and an optional ``topic``."""
    cols = [
        (key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
        value.cast("binary").alias("value"),
        record_id.cast("bigint").alias("record_id"),
    ]
    if topic is not None:
        cols.append(topic.alias("topic"))
    return df.select(*cols)


def publish(recs: DataFrame, destination: str, bootstrap_servers: str | None = None) -> None:
    """Append records to a topic (or, with a ``topic`` column, to one topic per record)."""
    if bootstrap_servers:
        out = recs.withColumn("headers", F.array(F.struct(F.lit("record_id").alias("key"),
                                                           F.col("record_id").cast("string").cast("binary").alias("value"))))
        writer = out.drop("record_id").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
        if "topic" not in recs.columns:
            writer = writer.option("topic", destination)
        writer.save()
        return
    writer = recs.write.mode("append")
    if "topic" in recs.columns:
        writer = writer.partitionBy("topic")
    writer.parquet(destination)


def consume(spark: SparkSession, source: str, topic: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Read a topic back, one record per ``record_id`` (consumers drop redeliveries)."""
    if bootstrap_servers:
        raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", topic or source).option("includeHeaders", "true")
               .option("startingOffsets", "earliest").load())
        rid = F.expr("CAST(CAST(filter(headers, h -> h.key = 'record_id')[0].value AS STRING) AS BIGINT)")
        recs = raw.select("key", "value", rid.alias("record_id"))
    else:
        recs = spark.read.parquet(source)
        if topic is not None:
            recs = recs.where(F.col("topic") == topic)
        recs = recs.select("key", "value", "record_id")
    return recs.dropDuplicates(["record_id"])
