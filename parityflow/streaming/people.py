"""A table of each person's current record, kept up to date by a stream.

Every micro-batch stores one row per person it mentions, the latest of its
records; a replay replaces it.  From time to time these changes are merged with
the last snapshot into a new one.  People are looked up in the newest snapshot and
the changes since, whatever order they came in and however old the table is.

Layout under ``root``::

    changes/batch=<n>/     the people that micro-batch n mentions
    snapshots/<n>/         everyone's current record up to micro-batch n
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.operators.people import classified_messages, enriched
from parityflow.schema import INPUT_TOPIC
from parityflow.sources.text_files import children, exists
from parityflow.sources.topic import MAX_RECORDS, Run, TopicInput, batch_path, start_stream

# Micro-batches between two snapshots.
SNAPSHOT_EVERY = 50

_PERSON = "name STRING, address STRING, dob STRING, age INT"
_CHANGES = f"uid STRING, position STRUCT<timestamp: TIMESTAMP, offset: BIGINT, partition: INT>, {_PERSON}"


def latest(changes: DataFrame) -> DataFrame:
    """One row per uid: the one with the latest time, then the largest offset,
    then the largest partition."""
    person = F.max_by(F.struct("position", "name", "address", "dob", "age"), "position")
    return changes.groupBy("uid").agg(person.alias("person")).select("uid", "person.*")


def _current(spark: SparkSession, root: str, through: int | None = None) -> DataFrame:
    """Everyone's current record up to a micro-batch, by default the last one."""
    known = [int(n) for n in children(spark, os.path.join(root, "snapshots")) if through is None or int(n) < through]
    complete = (n for n in sorted(known, reverse=True) if exists(spark, os.path.join(root, f"snapshots/{n}/_SUCCESS")))
    last = next(complete, -1)
    paths = [os.path.join(root, f"snapshots/{last}")] if last >= 0 else []
    # Changes are read by name, so older ones aren't even listed.
    while through is None or last < through:
        last += 1
        path = batch_path(os.path.join(root, "changes"), last)
        if not exists(spark, f"{path}/_SUCCESS"):
            break
        paths.append(path)
    return latest(spark.read.schema(_CHANGES).parquet(*paths)) if paths else spark.createDataFrame([], _CHANGES)


def run_people(
    spark: SparkSession,
    root: str,
    source_path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = INPUT_TOPIC,
    as_of: _dt.date | str | None = None,
    available_now: bool = True,
    max_records: int = MAX_RECORDS,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> Run:
    """Start keeping the table below ``root``."""

    def store(records: DataFrame, batch_id: int) -> None:
        people = enriched(classified_messages(records), as_of if as_of is not None else F.current_date())
        people = people.withColumn("position", F.struct("timestamp", "offset", "partition"))
        latest(people).write.mode("overwrite").parquet(batch_path(os.path.join(root, "changes"), batch_id))
        if (batch_id + 1) % snapshot_every == 0:
            _current(spark, root, batch_id).write.mode("overwrite").parquet(os.path.join(root, f"snapshots/{batch_id}"))

    return start_stream(spark, TopicInput(source_path, bootstrap_servers, topic, max_records), root, store, available_now)


def read_people(spark: SparkSession, root: str) -> DataFrame:
    """Each person's current record: ``uid``, ``name``, ``address``, ``dob``,
    ``age`` and ``updated_at``."""
    return _current(spark, root).select("uid", "name", "address", "dob", "age", F.col("position.timestamp").alias("updated_at"))
