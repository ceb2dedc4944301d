"""Comparing all members of a group with each other, whatever its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parityflow.operators.joins import join_small

WITHIN, LOWER, UPPER = 0, 1, 2


def pair_blocks(rows: DataFrame, key: str, member: str, block_rows: int) -> DataFrame:
    """Add ``block`` and ``side``, so that every two rows with an equal
    ``key`` meet in exactly one block of about ``2 * block_rows`` rows at most.

    A small group is one block, whose rows are compared with each other
    (``side`` is ``WITHIN``).  A larger one is cut into parts by a hash of
    ``member``; each part is a block, and so is each pair of parts, where only
    ``LOWER`` rows are compared with ``UPPER`` ones.
    """
    large = rows.groupBy(key).count().where(F.col("count") > block_rows)
    large = large.select(key, F.ceil(F.col("count") / block_rows).cast("int").alias("parts"))
    dealt = join_small(rows, large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    side = F.when(F.col("part") == F.col("other"), WITHIN).when(F.col("part") < F.col("other"), LOWER).otherwise(UPPER)
    block = F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))
    return dealt.withColumn("block", block).withColumn("side", side).drop("parts", "part", "other")
