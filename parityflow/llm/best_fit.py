"""Packing whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut.  How sequences are filled is
decided for lengths, not for documents: Spark counts how many pieces there are
of each length, and a plan says how many sequences hold which lengths.  Each
piece then takes its place from its number among those of its length.  The plan
has one entry per kind of sequence, so it stays small however many documents
there are.

The plan takes the longest piece left and looks for one, two or three lengths
that fill the gap exactly.  Singles, pairs and triples are indexed by their sum.
What has no exact complement is packed by best fit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parityflow.llm.tokens import byte_merges, tokenizer_path
from parityflow.llm.words import parts
from parityflow.operators.joins import join_small
from parityflow.plans.tables import table
from parityflow.sources.workdir import fresh_dir

TOKENIZER = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048
END_ID = 0
# Text tokenized at a time.
PART_BYTES = 512 << 10

_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("task", pa.int32()),
        ("place", pa.int64()),
    ]
)
_STORED = "doc_id long, piece int, start long, length long, ids binary, task int, place long"

# So many sequences, and the lengths they hold with how often.
Fill = tuple[int, list[tuple[int, int]]]


class SumIndex:
    """The available lengths, and how many pairs and triples of different
    available lengths have each sum."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.single, self.pairs, self.triples = np.zeros((3, len(counts)), np.int64)
        for length in np.flatnonzero(counts):
            self._change(length, 1)

    def _change(self, length: int, by: int) -> None:
        """Add a length that isn't indexed, or take one away."""
        if by < 0:
            self.single[length] = 0
            self.pairs[length:] -= self.single[: len(self.single) - length]
        self.triples[length:] += by * self.pairs[: len(self.pairs) - length]
        if by > 0:
            self.pairs[length:] += self.single[: len(self.single) - length]
            self.single[length] = 1

    def take(self, lengths: list[tuple[int, int]], times: int) -> None:
        for length, often in lengths:
            self.counts[length] -= often * times
            if not self.counts[length]:
                self._change(length, -1)

    def _pair(self, total: int) -> tuple[int, int] | None:
        """Two available lengths with this sum, the larger as long as possible."""
        if self.pairs[total]:
            larger = np.arange(total - 1, total // 2, -1)
            larger = int(larger[(self.single[larger] & self.single[total - larger]).argmax()])
            return larger, total - larger
        half = total // 2
        return (half, half) if total % 2 == 0 and self.counts[half] > 1 else None

    def complement(self, gap: int) -> list[int] | None:
        """One, two or three available lengths that fill the gap exactly."""
        if self.single[gap]:
            return [gap]
        if pair := self._pair(gap):
            return list(pair)
        if self.triples[gap]:
            for first in np.flatnonzero(self.single[:gap] & (self.pairs[gap:0:-1] > 0))[::-1]:
                pair = self._pair(gap - int(first))
                if pair and int(first) not in pair:
                    return [int(first), *pair]
        return None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Fill]:
    """How to fill sequences with ``counts[n]`` pieces of each length ``n`` up to
    ``capacity``; every piece is used once.

    Where few lengths have a complement, best fit alone can need fewer
    sequences; then its plan is taken.
    """
    return min(fill_exactly(counts, capacity), best_fit(counts, capacity), key=lambda fills: sum(times for times, _ in fills))


def fill_exactly(counts: np.ndarray, capacity: int) -> list[Fill]:
    """Exact complements first, best fit for what has none."""
    index = SumIndex(counts.astype(np.int64))
    fills: list[Fill] = []
    rest = np.zeros(capacity + 1, np.int64)
    for length in range(capacity, 0, -1):
        while left := int(index.counts[length]):
            found = [] if length == capacity else index.complement(capacity - length)
            if found is None:
                rest[length] += left
                index.take([(length, 1)], left)
                break
            held = sorted(Counter([length, *found]).items(), reverse=True)
            times = min(int(index.counts[n]) // often for n, often in held)
            if not times:  # the last one of its length would be needed twice
                rest[length] += 1
                index.take([(length, 1)], 1)
                continue
            index.take(held, times)
            fills.append((times, held))
    return fills + best_fit(rest, capacity)


def best_fit(counts: np.ndarray, capacity: int) -> list[Fill]:
    """The longest piece first, each into the sequence where it leaves least
    room.  Equal sequences are filled together."""
    gaps: dict[int, list[Fill]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                often = min(left, capacity // length)
                times, held = left // often, []
            else:
                times, held = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
                often = min(gap // length, max(1, left // times))
                if left < times:
                    gaps.setdefault(gap, []).append((times - left, held))
                    times = left
            room = (capacity if gap is None else gap) - often * length
            gaps.setdefault(room, []).append((times, [*held, (length, often)]))
            left -= times * often
    return [fill for group in gaps.values() for fill in group]


def place_pieces(stored: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces, which are
    numbered by task and length (``task``, ``place``)."""
    spark = stored.sparkSession
    per_task = stored.groupBy("task", "length").count()
    # One row per length: the plan's input doesn't grow with the documents.
    counts = np.zeros(capacity + 1, np.int64)
    for r in per_task.groupBy("length").agg(F.sum("count").alias("pieces")).collect():
        counts[r.length] = r.pieces
    slots, sequence, used = [], 0, np.zeros(capacity + 1, np.int64)
    for times, held in plan_sequences(counts, capacity):
        offset = 0
        for length, often in held:
            slots.append((length, int(used[length]), int(used[length]) + times * often, often, sequence, offset))
            used[length] += times * often
            offset += length * often
        sequence += times
    slots = spark.createDataFrame(slots, "length long, since long, until long, often long, first long, slot_offset long")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = join_small(stored, before, ["task", "length"]).withColumn("number", F.col("before") + F.col("place"))
    # A few entries for each length at most, see above.
    placed = numbered.join(F.broadcast(slots), "length").where("number >= since and number < until")
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        F.expr("first + (number - since) div often").alias("sequence_id"),
        F.expr("slot_offset + (number - since) % often * length").alias("offset"),
    )


def pack_whole_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    tokenizer: str = TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids`` as little-endian unsigned 32-bit
    integers, ``sequence_id`` and ``offset`` in the sequence.

    ``end_id`` closes every document; a null or empty text is that id alone.  A
    document longer than a sequence is cut into full sequences, of which only
    the first piece may be shorter.  Rows that repeat an identifier, or have
    none, are packed as documents of their own.  Which of equally long pieces
    goes where is open.  An empty table gives no rows.
    """

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = byte_merges(tokenizer_path(tokenizer, tokenizer_dir))
        task, places = TaskContext.get().partitionId(), [0] * (sequence_tokens + 1)
        for part in (p for batch in batches for p in parts(batch, size=PART_BYTES)):
            ids, starts = known.texts(part.column(1))
            raw, rows = ids.astype("<u4").tobytes(), []
            for doc_id, begin, end in zip(part.column(0).to_pylist(), starts.tolist(), starts[1:].tolist(), strict=False):
                own = raw[4 * begin : 4 * end] + end_id.to_bytes(4, "little")
                start, stop = 0, (end - begin) % sequence_tokens + 1
                for piece in range((end - begin) // sequence_tokens + 1):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, own[4 * start : 4 * stop], task, places[length]))
                    places[length] += 1
                    start, stop = stop, stop + sequence_tokens
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES, strict=True)], schema=_PIECES)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # Stored, so that a piece keeps its number when an executor is lost.
    path = fresh_dir(docs.sparkSession, "pieces")
    texts.mapInArrow(tokenize, _STORED).write.option("compression", "zstd").parquet(path)
    return place_pieces(docs.sparkSession.read.schema(_STORED).parquet(path), sequence_tokens)


def whole_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in sequences that hold whole documents, with a
    checksum of each piece's ids."""
    packed = pack_whole_documents(table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
