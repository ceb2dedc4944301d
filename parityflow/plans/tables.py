"""Locating the stored tables a report reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parityflow.schema import INPUT_TOPIC
from parityflow.sources.topic import read_topic_table

# The day reports take ages on unless told otherwise, so that a rerun gives
# the same routes (the live jobs use the day they run on).
DEFAULT_AS_OF = "2025-03-10"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


# The columns the message reports read.
MESSAGE_COLUMNS = ["partition", "offset", "timestamp", "key", "value"]


def topic_records(
    spark: SparkSession, tables_dir: str, topic: str | None = INPUT_TOPIC, columns: list[str] | None = None
) -> DataFrame:
    """Distinct stored records of the input topic (all topics when None),
    narrowed to ``columns``."""
    return read_topic_table(spark, table_path(tables_dir, "topic_records"), topic, columns)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
