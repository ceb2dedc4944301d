"""Resume positions of a stopped consumer, from its offset commit log.

A partition resumes at the ``next_offset`` of its latest commit (largest
``batch_id``); a partition that was never committed resumes at its earliest
stored offset.  Everything at or above the resume offset is still owed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parityflow.operators.joins import join_small

PARTITION_ID = ["topic", "partition"]

# Offsets that are matched with commits together.
STRETCH = 1000


def last_commits(commits: DataFrame) -> DataFrame:
    """Per (topic, partition): ``next_offset`` of the commit with the largest
    ``batch_id``.  Repeated commit rows are copies and change nothing."""
    return commits.groupBy(*PARTITION_ID).agg(
        F.max_by("next_offset", "batch_id").alias("committed_offset")
    )


def resume_offsets(commits: DataFrame, records: DataFrame) -> DataFrame:
    """One row per (topic, partition) in the records or the commits:
    ``resume_offset`` and ``committed``.  One row per partition, so the
    table stays small whatever the volume of records."""
    firsts = records.groupBy(*PARTITION_ID).agg(F.min("offset").alias("first_offset"))
    both = last_commits(commits).join(firsts, on=PARTITION_ID, how="full_outer")
    return both.select(
        *PARTITION_ID,
        F.coalesce("committed_offset", "first_offset").alias("resume_offset"),
        F.col("committed_offset").isNotNull().alias("committed"),
    )


def with_commit(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Add ``committed_at`` of the first commit beyond each record, by
    ``batch_id``, or null while the record is pending.

    A commit is the first beyond the offsets between its own and the furthest
    before it.  Records find that range by partition and stretch of ``STRETCH``
    offsets, so a crowded partition is spread over many tasks.
    """
    ahead = Window.partitionBy(*PARTITION_ID).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    steps = commits.select(*PARTITION_ID, "batch_id", "next_offset", "committed_at").distinct()
    # A commit that gets no further than an earlier one is the first for none.
    steps = steps.withColumn("from", F.max("next_offset").over(ahead)).where(F.col("from").isNull() | (F.col("next_offset") > F.col("from")))
    low, high = F.coalesce("from", F.lit(0)), F.col("next_offset") - 1
    stretches = F.sequence(F.floor(low / STRETCH), F.floor(F.greatest(low, high) / STRETCH))
    steps = steps.select(*PARTITION_ID, F.explode(stretches).alias("stretch"), low.alias("from"), "next_offset", "committed_at")
    dealt = records.withColumn("stretch", F.floor(F.col("offset") / STRETCH)).alias("r")
    same = [F.col(f"r.{c}") == F.col(f"s.{c}") for c in (*PARTITION_ID, "stretch")]
    within = (F.col("r.offset") >= F.col("s.from")) & (F.col("r.offset") < F.col("s.next_offset"))
    return dealt.join(steps.alias("s"), [*same, within], "left").select("r.*", "s.committed_at").drop("stretch")


def owed(records: DataFrame, positions: DataFrame, rows: int | None = None) -> DataFrame:
    """The records at or above their partition's resume offset.

    ``positions`` has one row per partition and is joined as a lookup, so
    a partition holding most of the records is not gathered in one task.
    """
    pos = positions.select(*PARTITION_ID, "resume_offset")
    joined = join_small(records, pos, on=PARTITION_ID, how="inner", rows=rows)
    return joined.where(F.col("offset") >= F.col("resume_offset")).drop("resume_offset")


def resume_positions(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Resume offset, pending record count and commit flag per partition.

    ``pending`` counts distinct offsets at or above the resume offset.  The
    distinct count is planned as a grouping on (topic, partition, offset)
    first, which spreads a crowded partition across tasks.
    """
    positions = resume_offsets(commits, records).cache()
    n = positions.count()
    waiting = owed(records.select(*PARTITION_ID, "offset"), positions, rows=n)
    pending = waiting.groupBy(*PARTITION_ID).agg(F.countDistinct("offset").alias("pending"))
    result = join_small(positions, pending, on=PARTITION_ID, how="left", rows=n)
    return result.select(
        *PARTITION_ID,
        "resume_offset",
        F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
        "committed",
    )


def starting_offsets_json(positions: DataFrame, topic: str) -> str:
    """Kafka ``startingOffsets`` that resume each partition of ``topic`` at
    its resume offset.  The table has one row per partition, so collecting
    it to build the option is bounded by the partition count."""
    rows = positions.where(F.col("topic") == topic).select("partition", "resume_offset").collect()
    return json.dumps({topic: {str(r["partition"]): int(r["resume_offset"]) for r in rows}})
