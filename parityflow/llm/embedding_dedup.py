"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are scaled to length one and projected on random directions.  The
projections, cut into steps of equal width, form a vector's bucket in each of
several tables.  Vectors as close as the least cosine asks for share a bucket
in some table almost surely; those that share one are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.llm.blocks import WITHIN, pair_blocks
from parityflow.llm.components import components
from parityflow.llm.words import mix
from parityflow.operators.joins import join_small
from parityflow.plans.tables import table

# With these, a pair at cosine 0.93 is missed once in about 600 times, and a
# closer one less often.
TABLES = 20
PROJECTIONS = 8
STEP = 2.0
SEED = 11
# Vectors compared in one block.
BLOCK_ROWS = 1024
# Vectors of small blocks that one call takes together.
CALL_ROWS = 4096


def buckets(vectors: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS, step: float = STEP) -> np.ndarray:
    """The 64-bit bucket of each vector of length one, a column per table.
    Vectors of different widths share none."""
    random = np.random.default_rng(SEED)
    directions = random.standard_normal((vectors.shape[1], tables * projections))
    steps = np.floor(vectors @ directions / step + random.random(tables * projections)).astype(np.int64)
    steps = steps.view(np.uint64).reshape(len(vectors), tables, projections)
    # Steps are small numbers: mixed first, no two tables' buckets coincide.
    salts = np.arange(1, tables + 1, dtype=np.uint64) + np.uint64(vectors.shape[1] << 32)
    found = np.broadcast_to(mix(salts), steps.shape[:2])
    for i in range(projections):
        found = mix(found + steps[:, :, i])
    return found.view(np.int64)


def _lists(column: pa.Array) -> list[np.ndarray]:
    """The vectors of a column of lists without nulls, scaled to length one."""
    ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).astype(float)
    found = [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    # Scaled by the largest component first, so that no square overflows.
    found = [v / np.abs(v).max() for v in found]
    return [v / np.sqrt(v @ v) for v in found]


def _hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = _lists(batch.column("embedding"))
        codes: list = [None] * len(vectors)
        widths = np.array([len(v) for v in vectors])
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            for row, code in zip(rows, buckets(np.stack([vectors[r] for r in rows])), strict=True):
                codes[row] = code
        yield batch.append_column("codes", pa.array(codes, pa.list_(pa.int64())))


def _spanning(linked: np.ndarray) -> np.ndarray:
    """The first row that each row is joined with, given who is linked."""
    linked = linked | linked.T | np.eye(len(linked), dtype=bool)
    best = np.arange(len(linked))
    while True:
        lower = np.where(linked, best, len(best)).min(1)
        if (lower == best).all():
            return best
        best = lower


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    least_cosine: float = 0.93,
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, the number of other vectors
    linked to it, ``component_id``, the smallest identifier a chain of links
    reaches, and ``kept``, whether that is its own.

    Two vectors are linked when their labels are equal and their cosine, in
    double precision, is at least ``least_cosine``.  Only vectors of equal
    width are compared.  A vector that is null, empty or zero, or holds a null
    or non-finite component, has no links, nor has one without a label or
    identifier.  Rows that repeat an identifier are counted one by one and
    share the result of the best linked.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("embedding"),
        F.col(label_col).cast("string").alias("label"),
    )
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)

    # Equal vectors are one; so many stand behind it.
    content = ["label", "embedding"]
    distinct = usable.groupBy(*content).agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    hashed = distinct.mapInArrow(
        _hash_batches, "label string, embedding array<double>, first long, copies long, codes array<long>"
    ).checkpoint()

    # Buckets travel without vectors until it is known which hold several.
    placed = hashed.select("first", F.posexplode("codes").alias("table", "code"), "label")
    placed = placed.select("first", "table", F.xxhash64("label", "code").alias("bucket"))
    shared = placed.groupBy("bucket").count().where("count > 1").select("bucket")
    placed = pair_blocks(placed.join(shared, "bucket").checkpoint(), "bucket", "first", BLOCK_ROWS)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        names = ("first", "copies", "table", "block", "side")
        ids, copies, tables, blocks, sides = (rows.column(c).to_numpy() for c in names)
        vectors = _lists(rows.column("embedding").chunk(0))
        codes = rows.column("codes").chunk(0).flatten().to_numpy().reshape(len(ids), -1)
        order = np.lexsort([ids, blocks])
        found = []
        for block in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            if len(block) < 2:
                continue
            unit = np.stack([vectors[i] for i in block])
            linked = np.triu(unit @ unit.T >= least_cosine, 1)
            linked &= (sides[block][:, None] != sides[block][None]) | (sides[block] == WITHIN)[:, None]
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            # A pair counts in the first table where it shares a bucket.
            fresh = np.ones(len(a), bool)
            for earlier in range(tables[block[0]]):
                fresh &= codes[block[a], earlier] != codes[block[b], earlier]
            more = np.bincount(a[fresh], copies[block[b[fresh]]], len(block))
            more += np.bincount(b[fresh], copies[block[a[fresh]]], len(block))
            first = _spanning(linked)
            kept = (more > 0) | (first != np.arange(len(block)))
            found.append(np.stack([ids[block], more.astype(np.int64), ids[block[first]]])[:, kept])
        found = np.concatenate([np.zeros((3, 0), np.int64), *found], 1)
        return pa.table({"first": found[0], "links": found[1], "other": found[2]})

    size = placed.count()
    compared = join_small(placed, hashed.drop("label"), "first")
    compared = compared.withColumn("call", F.pmod("block", F.lit(size // CALL_ROWS + 1)))
    links = compared.groupBy("call").applyInArrow(compare, "first long, links long, other long").checkpoint()

    counted = links.groupBy("first").agg(F.sum("links").alias("links"))
    joined = components(links.select("first", "other")).withColumnRenamed("node", "first")
    classes = hashed.select(*content, "first", "copies").join(counted, "first", "left").join(joined, "first", "left")
    classes = classes.select(
        *content,
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    linked = usable.join(classes, content).groupBy("vec_id")
    linked = linked.agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    result = rows.select("vec_id").join(linked, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        F.col("vec_id").alias(id_col),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near copies of the same label and
    the group they form."""
    return similar_vectors(table(spark, tables_dir, "embeddings"))
