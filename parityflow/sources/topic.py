"""The input topic as a batch table or a stream, and the keyed topic sink.

Offline, a topic is a Parquet table with the columns of Spark's Kafka
source; online it is Kafka itself.  Both readers return the same schema, so
everything downstream is the same code.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parityflow.operators.records import distinct_records
from parityflow.schema import INPUT_TOPIC, TOPIC_SCHEMA
from parityflow.sources.positions import RANGES_SCHEMA, plan_reads, read_share
from parityflow.sources.text_files import exists, mark

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]

# What one micro-batch takes at most.
MAX_RECORDS = 20_000_000
# Files of a stored table whose record positions are read at a time.
MAX_FILES = 1_000

# A published message and where it came from.
DELIVERED = ["partition", "offset", "route", "topic", "key", "value", "folder", "window_start"]
DELIVERED_SCHEMA = (
    "partition INT, offset BIGINT, route STRING, topic STRING, key STRING, value STRING, folder STRING, window_start TIMESTAMP"
)


def read_topic_table(
    spark: SparkSession,
    path: str,
    topic: str | None = INPUT_TOPIC,
    columns: list[str] | None = None,
) -> DataFrame:
    """The stored records of one topic (all topics when ``topic`` is None),
    each (topic, partition, offset) once, with only ``columns`` (all source
    columns by default).  The topic filter and the column selection reach
    the Parquet scan, and only the selected columns are shuffled."""
    df = spark.read.parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    cols = list(columns or TOPIC_COLUMNS)
    if topic is None and "topic" not in cols:
        cols = ["topic"] + cols
    return distinct_records(df.select(*cols))


@dataclass(frozen=True)
class TopicInput:
    """What a stream reads: the stored table ``path`` (one file or a folder to
    which files are added), or Kafka at ``bootstrap_servers``.

    A micro-batch takes at most ``max_records`` records.  ``wanted`` narrows a
    stored topic by ``partition`` and ``offset`` before any record is read; Kafka
    starts at ``starting_offsets``.
    """

    path: str | None = None
    bootstrap_servers: str | None = None
    topic: str = INPUT_TOPIC
    max_records: int = MAX_RECORDS
    starting_offsets: str = "earliest"
    wanted: Callable[[DataFrame], DataFrame] | None = None


def read_topic_stream(spark: SparkSession, source: TopicInput) -> DataFrame:
    """The topic as an unbounded stream with the fixed source schema.

    Progress is recorded in the query's checkpoint, so a restart resumes after
    the last processed offset or file.  Lost Kafka offsets stop the stream.  A
    stored table comes file by file, with the copies that it has.
    """
    if source.bootstrap_servers is not None:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", source.starting_offsets)
            .option("maxOffsetsPerTrigger", source.max_records)
            .load()
            .select(*TOPIC_COLUMNS)
        )
    return _stored_stream(spark, source.path, [F.col(c) for c in TOPIC_COLUMNS]).where(F.col("topic") == source.topic)


def _stored_stream(spark: SparkSession, path: str, columns: list[Column]) -> DataFrame:
    # A stream of files takes a folder or a pattern, not one file's name.
    path = path.rstrip("/")
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", MAX_FILES)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]").select(*columns)


class Run:
    """Streaming queries that work together, the last on what the others feed."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def awaitTermination(self, seconds: float | None = None) -> bool:
        """Wait for the end; raises what ended a query.  Whether it has ended."""
        if seconds is None:
            self.queries[-1].awaitTermination()
            return True
        for query in self.queries[:-1]:
            query.awaitTermination(0.001)  # Spark takes no wait of zero
        return self.queries[-1].awaitTermination(seconds)

    def drain(self) -> None:
        """Wait until all input that has arrived by now is delivered."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_stream(
    spark: SparkSession,
    source: TopicInput,
    root: str,
    deliver: Callable[[DataFrame, int], None],
    available_now: bool = True,
    processing_time: str = "10 seconds",
    name: str | None = None,
) -> Run:
    """Hand the topic to ``deliver`` in micro-batches of a bounded number of
    records, each record position once.

    Progress is kept below ``root``.  With ``available_now`` this returns when
    all input has been delivered.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}

    def start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, label: str) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(root, checkpoint))
        query = (writer.queryName(f"{name}{label}") if name else writer).trigger(**trigger).start()
        if available_now:
            query.awaitTermination()
        return query

    if source.bootstrap_servers is not None:
        return Run([start(read_topic_stream(spark, source), deliver, "checkpoint", "")])
    reads = os.path.join(root, "reads")
    mark(spark, reads)
    positions = _stored_stream(
        spark, source.path, [F.col("topic"), F.col("partition"), F.col("offset"), F.col("_metadata.file_path").alias("file")]
    )
    positions = positions.where(F.col("topic") == source.topic).drop("topic")
    if source.wanted is not None:
        positions = source.wanted(positions)
    planned = start(positions, lambda found, _: plan_reads(found, reads, source.max_records), "checkpoint-positions", "_positions")
    # A share is one file, and so is a micro-batch.
    shares = spark.readStream.schema(RANGES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(reads)
    return Run([planned, start(shares, lambda ranges, n: deliver(read_share(ranges, source.topic), n), "checkpoint", "")])


def batch_path(path: str, batch_id: int) -> str:
    """Where a table written by micro-batch keeps one of them."""
    return os.path.join(path, f"batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by micro-batch, with the column ``batch``.  Without any
    micro-batch it is empty."""
    schema = f"{schema}, batch BIGINT"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_topic(routed: DataFrame, bootstrap_servers: str | None, path: str, batch_id: int) -> None:
    """Publish each row's ``value`` to its ``topic`` keyed by ``key``.

    With ``bootstrap_servers`` this is Kafka's at-least-once writer.  Without,
    the rows go to a Parquet stand-in, where a replayed micro-batch replaces
    what it wrote before; it keeps where each message came from.
    """
    if bootstrap_servers is not None:
        messages = routed.select("topic", "key", "value").write.format("kafka")
        messages.option("kafka.bootstrap.servers", bootstrap_servers).save()
    else:
        routed.select(*DELIVERED).write.mode("overwrite").parquet(batch_path(path, batch_id))
