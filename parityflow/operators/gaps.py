"""Stretches of offsets that a stored topic lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets looked at together; a partition of a topic can hold any number.
STRETCH = 1_000_000

_PARTITION = ["topic", "partition"]


def missing_stretches(positions: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per longest stretch of offsets missing between two stored ones:
    ``first_missing``, ``last_missing``, ``missing``, and the times of the records
    around it, ``before_gap`` and ``after_gap``.

    ``positions`` has ``topic``, ``partition``, ``offset`` and ``timestamp``;
    copies count once.  Offsets are compared within parts of a partition, and the
    parts then by their ends alone, so that no task holds a whole partition.
    """
    here = F.struct("offset", "timestamp")
    part = F.floor(F.col("offset") / stretch)
    stored = positions.select(*_PARTITION, "offset", "timestamp").distinct().withColumn("part", part)
    inside = stored.withColumn("before", F.lag(here).over(Window.partitionBy(*_PARTITION, "part").orderBy("offset")))
    ends = stored.groupBy(*_PARTITION, "part").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    before = F.lag("last").over(Window.partitionBy(*_PARTITION).orderBy("part"))
    between = ends.select(*_PARTITION, "first.*", before.alias("before"))
    pairs = inside.select(*between.columns).unionByName(between)
    first, last = F.col("before.offset") + 1, F.col("offset") - 1
    return pairs.where(first <= last).select(
        *_PARTITION,
        first.alias("first_missing"),
        last.alias("last_missing"),
        (last - first + 1).alias("missing"),
        F.col("before.timestamp").alias("before_gap"),
        F.col("timestamp").alias("after_gap"),
    )
