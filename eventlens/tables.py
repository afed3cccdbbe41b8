"""Declared schemas of the raw feeds and the readers that apply them.

Schemas are never inferred. ``deliveries`` keeps one row per ``arrival_seq``: rows that
share it are the same delivery repeated, so every job that counts events first drops the
copies. That is one shuffle keyed by ``arrival_seq``, whose values are nearly unique, so it
spreads evenly whatever the skew of the business keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "user_behavior": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, epoch_s BIGINT, arrival_seq BIGINT",
    "access_log_lines": "line STRING, arrival_seq BIGINT",
    "ad_click_log": "user_id BIGINT, ad_id BIGINT, province STRING, city STRING, epoch_s BIGINT, arrival_seq BIGINT",
    "marketing_events": "user_id STRING, behavior STRING, channel STRING, epoch_ms BIGINT, arrival_seq BIGINT",
    "login_log": "user_id BIGINT, ip STRING, event_type STRING, epoch_s BIGINT, arrival_seq BIGINT",
    "order_log": "order_id STRING, event_type STRING, epoch_s STRING, arrival_seq BIGINT",
    "pay_log": "order_id STRING, channel STRING, epoch_s STRING, arrival_seq BIGINT",
    "sensor_readings": "sensor_id STRING, epoch_ms BIGINT, temperature DOUBLE, arrival_seq BIGINT",
    "sensor_switches": "sensor_id STRING, duration_ms BIGINT, epoch_ms BIGINT",
    "activity_lines": "line STRING, arrival_seq BIGINT",
    "category_labels": "category_id INT, label STRING, updated_ms BIGINT",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def deliveries(df: DataFrame, seq: str = "arrival_seq") -> DataFrame:
    """One row per delivery: drop repeated copies that share ``seq``."""
    return df.dropDuplicates([seq])
