"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized and cut into pieces no longer than a sequence.  The
pieces are dealt at random into groups of about equal size, and each group is
packed on its own by first-fit decreasing: the longest piece first, each into
the first sequence with room.  A tournament tree over the sequences' free
space finds that sequence in logarithmic time.  What the last, emptiest
sequences hold is then cut to fill the gaps of the others, so that a group
wastes less than one sequence.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.llm.kept import give_back, let_go
from parityflow.llm.tokens import tokenizer_path, word_merges
from parityflow.llm.words import parts
from parityflow.plans.tables import table

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2
# Text per group: enough pieces of every length to fill sequences well, and
# little enough for one task's memory.
GROUP_BYTES = 4 << 20
# Text tokenized at a time.
PART_BYTES = 128 << 10

_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]
)
_PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Tournament:
    """The free space of up to ``size`` bins, each ``capacity`` at first."""

    def __init__(self, size: int, capacity: int):
        self.leaves = 1 << max(0, size - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Take ``length`` from the first bin with room; return its number."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < length:
                node += 1
        free[node] -= length
        found = node - self.leaves
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return found


def pack(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Pack pieces, given longest first, into sequences.

    Each sequence is a list of (piece, start in the piece, length).
    """
    tree = Tournament(len(lengths), capacity)
    bins: list[list[tuple[int, int, int]]] = []
    for piece, length in enumerate(lengths):
        at = tree.place(length)
        if at == len(bins):
            bins.append([])
        bins[at].append((piece, 0, length))
    spare = len(bins) - math.ceil(sum(lengths) / capacity)
    if not spare:
        return bins
    filled = sorted(range(len(bins)), key=lambda b: (tree.free[tree.leaves + b], b))
    kept, dissolved = sorted(filled[:-spare]), filled[-spare:]
    loose = [part for b in dissolved for part in bins[b]]
    for b in kept:
        room = tree.free[tree.leaves + b]
        while room and loose:
            piece, start, length = loose.pop()
            taken = min(room, length)
            bins[b].append((piece, start, taken))
            if taken < length:
                loose.append((piece, start + taken, length - taken))
            room -= taken
    return [bins[b] for b in kept]


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    tokenizer: str = TOKENIZER,
    tokenizer_dir: str | None = None,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` as little-endian unsigned 32-bit integers.

    ``end_id`` closes every document.  A null or empty text is that id alone.
    Rows that repeat an identifier are packed as documents of their own.  Of
    pieces of equal length the smaller identifier goes first.  An empty table
    gives no rows.
    """
    size = docs.agg(F.sum(F.octet_length(text_col) + F.lit(8))).first()[0] or 0
    groups = math.ceil(size / group_bytes) or 1
    end = end_id.to_bytes(4, "little")

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_merges(tokenizer_path(tokenizer, tokenizer_dir))
        give_back()
        step = 4 * sequence_tokens
        # Little text at a time: the ids take more room than the text.
        for part in (p for batch in batches for p in parts(batch, size=PART_BYTES)):
            ids, starts = known.texts(part.column(1))
            raw, rows = ids.astype("<u4").tobytes(), []
            for doc_id, begin, stop in zip(part.column(0).to_pylist(), starts.tolist(), starts[1:].tolist(), strict=False):
                own = raw[4 * begin : 4 * stop] + end
                rows += [(doc_id, i // 4, len(own) // 4, own[i : i + step]) for i in range(0, len(own), step)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECES, strict=True)], schema=_PIECES)

    def pack_group(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        # All texts are tokenized by now, and the sorted pieces take room too.
        let_go()
        rows = list(zip(*(pieces.column(c).to_pylist() for c in _PIECES.names), strict=True))
        rows.sort(key=lambda r: (-len(r[3]), r[0] is None, r[0] or 0, r[1], r[3]))
        first = key[0].as_py() << 32
        out = []
        for number, parts in enumerate(pack([len(r[3]) // 4 for r in rows], sequence_tokens)):
            offset = 0
            for piece, start, length in parts:
                doc_id, before, total, ids = rows[piece]
                cut = ids[4 * start : 4 * (start + length)]
                out.append((doc_id, before + start, length, total, first + number, offset, cut))
                offset += length
        columns = list(zip(*out, strict=True))
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.table({n: pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns, strict=True)})

    pieces = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = pieces.mapInArrow(tokenize, "doc_id long, start long, doc_tokens long, ids binary")
    # Pieces, not documents, are dealt out, so a very long text is spread too.
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(pack_group, _PACKED)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences,
    with a checksum of its ids."""
    packed = pack_documents(table(spark, tables_dir, "documents"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
