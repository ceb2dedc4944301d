"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parityflow.sources.workdir import shared_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest identifier reachable, for each
    node that has a link.  ``links`` has two columns of identifiers.

    Large-star and small-star rounds turn every component into a star around
    its smallest node, in a number of rounds that grows with the logarithm of
    the component's size.  Every round's links go to the shared checkpoint
    folder, so that a lost executor costs no earlier round.  Links with a null
    end and links of a node to itself are ignored.
    """
    shared_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull() & (a != b))
    stars = stars.distinct().checkpoint()
    before, now = None, _fingerprint(stars)
    while before != now:
        stars = _small_star(_large_star(stars)).checkpoint()
        before, now = now, _fingerprint(stars)
    smallest = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.withColumnRenamed("low", "component").unionByName(smallest)


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the node's smallest one."""
    both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.min("low").alias("best"))
    linked = both.join(smallest, "node").where("low > node")
    return linked.select(F.col("low").alias("node"), F.least("node", "best").alias("low")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link each smaller neighbour of a node, and the node, to its smallest."""
    smallest = stars.groupBy("node").agg(F.min("low").alias("best"))
    moved = stars.join(smallest, "node").where("low != best").select(F.col("low").alias("node"), F.col("best").alias("low"))
    return smallest.withColumnRenamed("best", "low").unionByName(moved).distinct()
