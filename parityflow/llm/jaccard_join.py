"""Documents whose sets of word n-grams (shingles) are nearly equal.

Shingles are hashed into groups, and a document's number of shingles per
group is a point.  Two documents share at most the sum, over the groups, of
the smaller count, so a tree of bounding boxes over the points skips whole
branches of pairs that can't be similar enough.  What is left is compared
shingle by shingle.

Which documents share a tree is decided before that: a pair within the
threshold differs in at most ``d`` shingles, so of more than ``d`` ranges of
hash values some hold the very same shingles in both.  Documents meet where the
content of such a range agrees, and are joined if their counts of shingles in
small groups allow that they are similar.  Passages that many documents have
therefore don't chain these into ever larger clusters.  No pair that is similar
enough is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parityflow.llm.blocks import WITHIN, pair_blocks
from parityflow.llm.components import components
from parityflow.llm.words import byte_table, hashed_words, mix, parts, phrase_hashes, text_bytes
from parityflow.operators.joins import join_small
from parityflow.plans.tables import table

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Coordinates of a point.
COORDINATES = 32
# Points in a leaf of the tree.
LEAF = 32
# Documents whose shingles are held together while they are summarised.
SUMMARY_ROWS = 500
# Documents compared in one block.
BLOCK_ROWS = 1024
# Documents of small blocks that one call takes together.
CALL_ROWS = 128
# The same where only their counts are compared.
COUNTED_ROWS = 4096
# Shingles for each count, on average; the fewer, the more a count tells.
COUNTED_SHINGLES = 8

_SUMMARY = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("low", pa.int64()),
        ("high", pa.int64()),
        ("keys", pa.list_(pa.int64())),
        ("counts", pa.binary()),
    ]
)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text its distinct shingles, hashed and in order."""
    data, starts = text_bytes(texts)
    hashes, _, first = hashed_words(data, starts, byte_table(WHITE_SPACE))
    shingles = phrase_hashes(hashes, words)
    found = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= words:
            found.append(np.unique(shingles[begin : end - words + 1]))
        else:
            found.append(phrase_hashes(hashes[begin:end], end - begin) if end > begin else hashes[:0])
    return found


@cache
def _ranges(level: int, percent: int) -> np.ndarray:
    """Bounds of the ranges of hash values for sets of 2**(level-1) up to
    2**level shingles: more ranges than such a set can have differences."""
    count = int(1.4 * (100 - percent) / percent * (1 << level)) + 2
    return np.array([i * (1 << 64) // count for i in range(count)] + [(1 << 64) - 1], np.uint64)


def meeting_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashed keys, at least one of which any set as similar as ``percent``
    has too.

    Ranges with fewer than two shingles give no key.  If so many do that a
    similar set might agree in those alone, the smallest hash values are keys
    as well: similar sets always share one of them.
    """
    n = len(shingles)
    if not n:
        return shingles
    # The smaller set of a pair decides its number of ranges.
    levels = {n.bit_length(), max(1, -(-n * percent // 100)).bit_length()}
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    found, sparse = [], False
    for level in sorted(levels):
        bounds = _ranges(level, percent)
        at = np.searchsorted(shingles, bounds)
        at[-1] = n
        full = np.flatnonzero(np.diff(at) > 1)
        salt = np.uint64(level << 32) + full.astype(np.uint64)
        found.append(mix(sums[at[full + 1]] - sums[at[full]] + mix(salt)))
        sparse |= len(full) <= n * (100 - percent) // percent
    if sparse:
        found.append(shingles[: n - -(-n * percent // 100) + 1])
    return np.concatenate(found)


def shingle_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles have each value of their last bits; a larger set is
    counted by more bits."""
    width = 1 << max(3, (len(shingles) // COUNTED_SHINGLES).bit_length())
    return np.bincount((shingles & np.uint64(width - 1)).astype(np.intp), minlength=width).astype(np.uint32)


def _summaries(words: int, percent: int):
    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few documents at a time: their shingles take more room than their text.
        for batch in (b.slice(at, SUMMARY_ROWS) for b in batches for at in range(0, b.num_rows, SUMMARY_ROWS)):
            sets = [s for part in parts(batch) for s in shingle_sets(part.column(1), words)]
            keys = [meeting_keys(s, percent) for s in sets]
            offsets = np.cumsum([0, *map(len, keys)])
            with np.errstate(over="ignore"):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([mix(s).sum() for s in sets], np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(keys).view(np.int64))),
                        pa.array([shingle_counts(s).tobytes() for s in sets], pa.binary()),
                    ],
                    schema=_SUMMARY,
                )

    return summarise


class Groups:
    """Which numbers are joined, directly or through others."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)


def maybe_similar(counts: list[np.ndarray], sizes: np.ndarray, sides: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sets whose :func:`shingle_counts` allow that they are similar
    enough, as many as join all such sets.  ``sides`` as in :func:`similar_sets`."""
    widths, joined = np.array([len(c) for c in counts]), np.arange(len(counts))
    for width in np.unique(widths).tolist():
        own = widths == width
        # Much larger sets can't be similar; counts of somewhat larger ones are added up.
        rows = np.flatnonzero((widths >= width) & (sizes * percent <= sizes[own].max() * 100))
        table = np.stack([counts[i].reshape(-1, width).sum(0) for i in rows.tolist()])
        for at in np.flatnonzero(own[rows]).tolist():
            x = rows[at]
            apart = (joined[rows] != joined[x]) & (~own[rows] | (rows > x)) & ((sides[rows] != sides[x]) | (sides[x] == WITHIN))
            others = np.flatnonzero(apart)
            if len(others):
                shared = np.minimum(table[at], table[others]).sum(1)
                found = rows[others[(100 + percent) * shared >= percent * (sizes[x] + sizes[rows[others]])]]
                groups, first = np.unique(joined[found], return_index=True)
                yield from ((int(x), int(y)) for y in found[first])
                joined[np.isin(joined, groups)] = joined[x]


class CountTree:
    """Bounding boxes over points, split at the median of the widest side."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, rows: np.ndarray):
        self.rows, self.top, self.least = rows, points[rows].max(0), int(sizes[rows].min())
        self.halves: list[CountTree] = []
        if len(rows) > LEAF:
            spread = np.ptp(points[rows], 0)
            order = rows[np.argsort(points[rows, spread.argmax()], kind="stable")]
            self.halves = [CountTree(points, sizes, half) for half in np.array_split(order, 2)]


def similar_sets(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that are similar enough, as many as join all such sets.

    Sets of different sides are compared, or all if their side is WITHIN.
    """
    sizes = np.array([len(s) for s in sets])
    points = np.stack([np.bincount((s & np.uint64(COORDINATES - 1)).astype(np.intp), minlength=COORDINATES) for s in sets])
    points = points.astype(np.int32)
    joined = Groups(len(sets))
    root = CountTree(points, sizes, np.arange(len(sets)))
    enough = lambda shared, total: (100 + percent) * shared >= percent * total
    pending = [(root, root)]
    while pending:
        a, b = pending.pop()
        if not enough(int(np.minimum(a.top, b.top).sum()), a.least + b.least):
            continue
        if a.halves or b.halves:
            if a is b:
                left, right = a.halves
                pending += [(left, right), (right, right), (left, left)]
            elif len(a.rows) >= len(b.rows):
                pending += [(half, b) for half in a.halves]
            else:
                pending += [(a, half) for half in b.halves]
            continue
        bound = np.minimum(points[a.rows][:, None], points[b.rows][None]).sum(2)
        found = enough(bound, sizes[a.rows][:, None] + sizes[b.rows][None])
        found &= (sides[a.rows][:, None] != sides[b.rows][None]) | (sides[a.rows] == WITHIN)[:, None]
        if a is b:
            found = np.triu(found, 1)
        for i, j in zip(*np.nonzero(found), strict=True):
            x, y = int(a.rows[i]), int(b.rows[j])
            if joined.find(x) != joined.find(y):
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if enough(both, len(sets[x]) + len(sets[y])):
                    joined.join(x, y)
                    yield x, y


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest identifier that a chain of links reaches.

    Two documents are linked when their shared shingles are at least
    ``percent`` hundredths of all their shingles.  Words are separated by
    ASCII white space and compared with A-Z in lower case.  A text of fewer
    words is one shingle; a text without words, or null, has none and no
    links.  Rows that repeat an identifier count as one document.  A row
    without an identifier has a null component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, low long, high long, keys array<long>, counts binary"
    summary = texts.mapInArrow(_summaries(words, percent), schema).checkpoint()

    filled = summary.where("n_shingles > 0 and doc_id is not null")
    content = ["n_shingles", "low", "high"]
    equal = filled.groupBy(*content).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = join_small(filled.select("doc_id", *content), equal, content).where("doc_id != first").select("doc_id", "first").checkpoint()

    # Copies of a set are linked already; one of them stands for all.
    single = join_small(filled, copies.select("doc_id").distinct(), "doc_id", "left_anti")
    of_key = Window.partitionBy("key")
    met = single.select("doc_id", F.explode("keys").alias("key")).select(
        "doc_id", F.count(F.lit(1)).over(of_key).alias("size"), F.bit_xor(F.xxhash64("doc_id")).over(of_key).alias("among")
    )
    # The same documents often share many keys, but need to meet once.
    met = pair_blocks(met.where("size > 1").select("doc_id", "among").distinct().checkpoint(), "among", "doc_id", COUNTED_ROWS)
    met = met.drop("among").checkpoint()

    def meet(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, blocks, sides, sizes = (rows.column(c).to_numpy() for c in ("doc_id", "block", "side", "n_shingles"))
        order, counts = np.lexsort([ids, blocks]), rows.column("counts")
        links = []
        for block in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            found = [np.frombuffer(counts[int(i)].as_py(), np.uint32) for i in block]
            links += [(ids[block[x]], ids[block[y]]) for x, y in maybe_similar(found, sizes[block], sides[block], percent)]
        links = np.unique(np.array(links, np.int64).reshape(-1, 2), axis=0)
        return pa.table({"doc_id": links[:, 0], "first": links[:, 1]})

    counted = met.join(single.select("doc_id", "n_shingles", "counts"), "doc_id")
    counted = counted.withColumn("call", F.pmod("block", F.lit(met.count() // COUNTED_ROWS + 1)))
    clusters = components(counted.groupBy("call").applyInArrow(meet, "doc_id long, first long"))
    members = pair_blocks(clusters.withColumnRenamed("node", "doc_id"), "component", "doc_id", BLOCK_ROWS)
    members = members.drop("component").checkpoint()

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                found = pa.array([s.tobytes() for s in shingle_sets(part.column(1), words)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "shingles"]).drop_columns("text")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, blocks, sides = (rows.column(c).to_numpy() for c in ("doc_id", "block", "side"))
        order = np.lexsort([ids, blocks])
        links = []
        for block in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            if len(block) > 1:
                found = [np.frombuffer(rows.column("shingles")[int(i)].as_py(), np.uint64) for i in block]
                links += [(ids[block[x]], ids[block[y]]) for x, y in similar_sets(found, sides[block], percent)]
        links = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"doc_id": links[:, 0], "first": links[:, 1]})

    compared = join_small(texts, members, "doc_id")
    compared = compared.mapInArrow(sets, "doc_id long, block long, side int, shingles binary")
    # Many small blocks share a call.
    calls = F.pmod("block", F.lit(members.count() // CALL_ROWS + 1))
    links = compared.withColumn("call", calls).groupBy("call").applyInArrow(compare, "doc_id long, first long")

    linked = components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    result = summary.select("doc_id", "n_shingles").join(linked, "doc_id", "left")
    return result.select(F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The document with the smallest identifier of each group of linked
    ones, with all columns unchanged.  Rows without an identifier stay."""
    found = similar_documents(docs, id_col, text_col, **options)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return join_small(docs, dropped, id_col, "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to: those that
    share 85 hundredths of their four-word shingles."""
    return similar_documents(table(spark, tables_dir, "documents"), words=4, percent=85)
