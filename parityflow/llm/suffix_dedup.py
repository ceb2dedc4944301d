"""Removing passages that an earlier document has too, with suffix arrays.

A passage repeats where a string of a fixed number of bytes also starts in a
document with a smaller identifier.  Suffix arrays sort all such strings.  No
array spans the corpus: of every string, one short piece, its anchor, is chosen
by content alone, so that equal strings have equal anchors, and a shard holds
the strings around its own anchors.

1. Anchors are dealt over the shards, which tell each document which of its
   anchors other documents have too.  Most text ends here.
2. The text around those anchors goes to their shards.  There, suffixes are
   sorted by Larsson-Sadakane refinement: ranks by a prefix double the prefix's
   length, and only suffixes that are still tied take part.  Common prefixes of
   neighbours follow Kasai's rule.  A shard with much text sorts it in slices
   and merges their strings by binary search.
3. The places that repeat are joined per document and cut out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parityflow.llm.words import hashed_spans, mix, parts, text_bytes
from parityflow.operators.joins import join_small
from parityflow.plans.tables import table

# Bytes of a string that counts as repeated, and of an anchor.
STRING_BYTES = 50
ANCHOR_BYTES = 16
# Text per shard.  What travels to a shard goes together, which compresses well;
# there, anchors are dealt over so many suffix arrays, which keeps memory low.
SHARD_BYTES = 8 << 20
ARRAYS = 32
# Text that one suffix array sorts at most.
SLICE_BYTES = 2 << 20
# Strings whose anchors are chosen at a time; places take so many bits.
_STEP, _PLACE_BITS = 1 << 21, 22


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed integers; cheap if they ascend."""
    return zstandard.compress(np.diff(values.astype(np.int64), prepend=0).tobytes(), 1)


def _expand(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), ">u8", padded, 0, (1,)).astype(np.uint64)


def anchored(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same anchor: where the first string begins, how
    many there are, where the anchor is, and its hash.

    ``data`` holds texts, each followed by a line feed, that begin at
    ``starts``.  The anchor is the piece with the smallest hash.
    """
    # Strings that would leave their text don't count.
    inside = np.ones(len(data), bool)
    for end in starts[1:].tolist():
        inside[max(0, end - size) : end] = False
    pieces = size - ANCHOR_BYTES + 1
    found = []
    for base in range(0, max(0, len(data) - size + 1), _STEP):
        some = data[base : base + _STEP + size - 1]
        words = _words(some)
        hashes = mix(words[: len(some) - ANCHOR_BYTES + 1] * np.uint64(0x9E3779B97F4A7C15) + words[8 : 8 + len(some) - ANCHOR_BYTES + 1])
        least = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < pieces:
            step = min(span, pieces - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        place = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        place[~inside[base : base + len(place)]] = -1
        first = np.flatnonzero(np.diff(place, prepend=-2))
        count = np.diff(first, append=len(place))
        kept = place[first] >= 0
        at = place[first[kept]]
        found.append((first[kept] + base, count[kept], at + base, hashes[at]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else tuple(np.zeros((4, 0), np.int64))


def suffix_ranks(data: np.ndarray, size: int) -> np.ndarray:
    """The rank of each suffix by its first ``size`` bytes; equal ones tie."""
    def dense(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind="stable")
        fresh = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        return order, np.repeat(fresh, np.diff(fresh, append=len(keys)))

    order, group = dense(_words(data))
    ranks = np.empty(len(data), np.int64)
    ranks[order] = group
    length = 8
    while length < size:
        # Only suffixes in a group with others are refined, by the rank of
        # what follows; the last step overlaps to end at ``size``.
        tied = order[np.bincount(ranks, minlength=len(data))[ranks[order]] > 1]
        if not len(tied):
            break
        step = min(length, size - length)
        follows = np.where(tied + step < len(data), ranks[np.minimum(tied + step, len(data) - 1)] + 1, 0)
        place, fresh = dense((ranks[tied].astype(np.uint64) << np.uint64(32)) | follows.astype(np.uint64))
        order = tied[place]
        old = ranks[order]
        # A group's members move up by their place within the group.
        begin = np.flatnonzero(np.diff(old, prepend=-1))
        ranks[order] = old + fresh - np.repeat(begin, np.diff(begin, append=len(old)))
        length += step
    return ranks


def common_prefixes(data: np.ndarray, order: np.ndarray, compared: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each suffix of ``order`` shares with the one before it,
    up to ``most``.

    By Kasai's rule, the suffix one place on in the text shares one byte less,
    if the suffix before it moved on by one place too.  Others are compared,
    and so are those in ``compared``, at most ``most`` places apart.
    """
    before = np.full(len(data), -1, np.int64)
    before[order[1:]] = order[:-1]
    follows = np.zeros(len(data), bool)
    follows[1:] = (before[:-1] >= 0) & (before[1:] == before[:-1] + 1)
    follows[compared] = False
    places = np.flatnonzero((before >= 0) & ~follows)
    others = before[places]
    words = _words(data)
    shared = np.zeros(len(places), np.int64)
    active = np.arange(len(places))
    while len(active):
        a, b = places[active] + shared[active], others[active] + shared[active]
        same = np.maximum(a, b) + 8 <= len(data)
        same[same] = words[a[same]] == words[b[same]]
        ended, active = active[~same], active[same]
        shared[active] += 8
        active = active[shared[active] < 2 * most]
        for _ in range(7):
            a, b = places[ended] + shared[ended], others[ended] + shared[ended]
            same = np.maximum(a, b) < len(data)
            same[same] = data[a[same]] == data[b[same]]
            ended = ended[same]
            shared[ended] += 1
    nearest = np.zeros(len(data), np.int64)
    nearest[places] = places
    nearest = np.maximum.accumulate(nearest)
    known = np.zeros(len(data), np.int64)
    known[places] = shared
    length = known[nearest[order]] - (order - nearest[order])
    return np.minimum(np.where(before[order] >= 0, length, 0), most)


def _ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers from each ``begin`` on, ``count`` each."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - count), count)


def first_documents(data: np.ndarray, begin: np.ndarray, count: np.ndarray, docs: np.ndarray, size: int, slice_bytes: int) -> np.ndarray:
    """For each of the ``count`` strings from each ``begin`` on, the smallest
    document that holds the same string."""
    data = np.where(data == 0, np.uint8(255), data)  # a byte that UTF-8 never has
    lengths = count + size - 1
    part = np.cumsum(lengths) // slice_bytes
    bounds = np.flatnonzero(np.diff(part, prepend=-1, append=part[-1] + 1 if len(part) else 0))
    sorted_slices, found = [], []
    for low, high in zip(bounds, bounds[1:], strict=False):
        text = data[begin[low] : begin[high - 1] + lengths[high - 1]]
        starts = begin[low:high] - begin[low]
        places, owner = _ranges(starts, count[low:high]), np.repeat(docs[low:high], count[low:high])
        by_rank = np.argsort(suffix_ranks(text, size)[places], kind="stable")
        order = places[by_rank]
        fresh = np.flatnonzero(common_prefixes(text, order, starts, size) < size)
        least = np.minimum.reduceat(owner[by_rank], fresh)
        group = np.empty(len(places), np.int64)
        group[by_rank] = np.repeat(np.arange(len(fresh)), np.diff(fresh, append=len(order)))
        strings = np.lib.stride_tricks.sliding_window_view(text, size)[order[fresh]].view(f"S{size}").ravel() if len(bounds) > 2 else None
        # Merge with the slices before: look up each string in theirs.
        for other, other_least, _ in sorted_slices:
            at = np.minimum(np.searchsorted(other, strings), len(other) - 1)
            same = other[at] == strings
            least[same] = other_least[at[same]] = np.minimum(least[same], other_least[at[same]])
        sorted_slices.append((strings, least, group))
    # A later slice may have lowered what an earlier one holds, and a slice
    # between them must learn of it too.
    for i in range(len(sorted_slices) - 1, 0, -1):
        strings, least, _ = sorted_slices[i]
        for other, other_least, _ in sorted_slices[:i]:
            at = np.minimum(np.searchsorted(other, strings), len(other) - 1)
            same = other[at] == strings
            other_least[at[same]] = np.minimum(least[same], other_least[at[same]])
    for _, least, group in sorted_slices:
        found.append(least[group])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _copied(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which rows have the hash of a row of a smaller document."""
    order = np.argsort(hashes, kind="stable")
    fresh = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    copied = np.zeros(len(docs), bool)
    if len(fresh):
        copied[order] = docs[order] > np.repeat(np.minimum.reduceat(docs[order], fresh), np.diff(fresh, append=len(order)))
    return copied


def _repeats(data: np.ndarray, ids: np.ndarray, at: np.ndarray, count: np.ndarray, size: int) -> list:
    """The spans of documents that repeat an earlier one, given stretches of
    text: their document, place in it, number of strings and bytes."""
    end = np.cumsum(count + size - 1)
    begin = end - (count + size - 1)
    copied = _copied(hashed_spans(data + np.uint64(1), begin, end) + count.astype(np.uint64), ids)
    found = [(ids[copied], at[copied], (at + end - begin)[copied])]
    data = data[np.repeat(~copied, end - begin)]
    ids, at, count = ids[~copied], at[~copied], count[~copied]
    begin = np.cumsum(count + size - 1) - (count + size - 1)
    first = first_documents(data, begin, count, ids, size, SLICE_BYTES)
    owner, place = np.repeat(ids, count), _ranges(at, count)
    repeated = first < owner
    return [*found, _joined(owner[repeated], place[repeated], place[repeated] + size)]


def _joined(docs: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans in order of place, joined where they touch in one document."""
    fresh = np.ones(len(docs), bool)
    fresh[1:] = (docs[1:] != docs[:-1]) | (begin[1:] > end[:-1]) | (begin[1:] < begin[:-1])
    last = np.append(np.flatnonzero(fresh)[1:], len(docs)) - 1 if len(docs) else np.zeros(0, int)
    return docs[fresh], begin[fresh], end[last]


def _by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shards, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
        if len(rows):
            yield int(shards[rows[0]]), rows


def _table(rows: list[tuple], names: str, types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names.split())


def _all(rows: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([_expand(x) for x in rows.column(column).to_pylist()])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = STRING_BYTES) -> DataFrame:
    """``doc_id`` and ``spans``, an ascending array of the byte spans ``begin``
    to ``end`` to remove, for each document that repeats an earlier one."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= size))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = np.uint64(math.ceil(total / SHARD_BYTES) or 1)
    number, binary = pa.int64(), pa.binary()

    def deal_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            data, starts = text_bytes(part.column(1))
            _, _, place, hashes = anchored(data, starts, size)
            owner = np.searchsorted(starts, place, "right") - 1
            ids, place = part.column(0).to_numpy()[owner], place - starts[owner]
            high = (hashes >> np.uint64(32)).astype(np.uint32)
            rows = [(k, _squeeze(ids[r]), _squeeze(place[r]), high[r].tobytes()) for k, r in _by_shard((hashes % shards).astype(np.int64))]
            yield _table(rows, "shard ids places anchors", [number, binary, binary, binary])

    def find_shared(rows: pa.Table) -> pa.Table:
        ids, places = _all(rows, "ids"), _all(rows, "places")
        anchors = np.frombuffer(b"".join(rows.column("anchors").to_pylist()), np.uint32)
        order = np.argsort(anchors, kind="stable")
        fresh = np.flatnonzero(np.diff(anchors[order].astype(np.int64), prepend=-1))
        several = np.minimum.reduceat(ids[order], fresh) != np.maximum.reduceat(ids[order], fresh)
        kept = np.sort(order[np.repeat(several, np.diff(fresh, append=len(order)))])
        ids, places = ids[kept], places[kept]
        to = (mix(ids.view(np.uint64)) % shards).astype(np.int64)
        found = [(k, _squeeze(ids[r]), _squeeze(places[r])) for k, r in _by_shard(to)]
        return pa.Table.from_batches([_table(found, "shard ids places", [number, binary, binary])])

    def gather(rows: pa.Table) -> pa.Table:
        ids, places = _all(rows, "ids"), _all(rows, "places")
        order = np.lexsort([places, ids])
        bounds = np.flatnonzero(np.diff(ids[order])) + 1
        found = [(int(ids[r[0]]), _squeeze(places[r])) for r in np.split(order, bounds)]
        return pa.Table.from_batches([_table(found, "doc_id places", [number, binary])])

    columns = "shard long, ids binary, places binary"
    shared = texts.mapInArrow(deal_anchors, f"{columns}, anchors binary").groupBy("shard").applyInArrow(find_shared, columns)
    shared = shared.groupBy("shard").applyInArrow(gather, "doc_id long, places binary").checkpoint()

    def deal_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            data, starts = text_bytes(part.column(1))
            begin, count, place, hashes = anchored(data, starts, size)
            wanted = np.zeros(len(data), bool)
            for start, places in zip(starts.tolist(), part.column(2).to_pylist(), strict=False):
                wanted[start + _expand(places)] = True
            kept = wanted[place]
            begin, count, hashes = begin[kept], count[kept], hashes[kept]
            end = begin + count + size - 1
            owner = np.searchsorted(starts, begin, "right") - 1
            ids, at = part.column(0).to_numpy()[owner], begin - starts[owner]
            # Of equal stretches, only those of the first document go on; the
            # others are known to repeat it.
            copied = _copied(hashed_spans(data + np.uint64(1), begin, end) + count.astype(np.uint64), ids)
            rows = []
            if copied.any():
                spans = _joined(ids[copied], at[copied], (at + end - begin)[copied])
                rows.append((int(hashes[0] % shards), *map(_squeeze, spans), None, None))
            array = (hashes // shards % np.uint64(ARRAYS)).astype(np.int64)
            ids, at, count, begin, end, array = (x[~copied] for x in (ids, at, count, begin, end, array))
            whole = data.tobytes()
            for k, r in _by_shard((hashes[~copied] % shards).astype(np.int64)):
                r = r[np.argsort(array[r], kind="stable")]
                text = b"".join([whole[a:b] for a, b in zip(begin[r].tolist(), end[r].tolist(), strict=True)])
                rows.append((k, *(_squeeze(x[r]) for x in (ids, at, count, array)), zstandard.compress(text, 1)))
            yield _table(rows, "shard ids begins ends arrays text", [number, binary, binary, binary, binary, binary])

    def find_repeats(rows: pa.Table) -> pa.Table:
        known = [s is None for s in rows.column("text").to_pylist()]
        done, rows = rows.filter(pa.array(known)), rows.filter(pa.array([not k for k in known]))
        found = [[_all(done, c) for c in ("ids", "begins", "ends")]] if done.num_rows else []
        if rows.num_rows:
            ids, at, count, array = (_all(rows, c) for c in ("ids", "begins", "ends", "arrays"))
            data = np.frombuffer(b"".join(map(zstandard.decompress, rows.column("text").to_pylist())), np.uint8)
            for part in range(ARRAYS):
                own = array == part
                if own.any():
                    text = data[np.repeat(own, count + size - 1)]
                    found += _repeats(text, ids[own], at[own], count[own], size)
        return pa.table(dict(zip(("doc_id", "begin", "end"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    around = join_small(texts, shared, "doc_id")
    around = around.mapInArrow(deal_text, "shard long, ids binary, begins binary, ends binary, arrays binary, text binary")
    spans = around.groupBy("shard").applyInArrow(find_repeats, "doc_id long, begin long, end long")

    # Join spans that overlap or touch.
    earlier = Window.partitionBy("doc_id").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.coalesce(F.col("begin") > F.max("end").over(earlier), F.lit(True)).cast("int")
    spans = spans.withColumn("fresh", fresh)
    spans = spans.withColumn("span", F.sum("fresh").over(Window.partitionBy("doc_id").orderBy("begin", "end")))
    spans = spans.groupBy("doc_id", "span").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    return spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"))


def _kept_bytes(text: str, spans: str):
    """The bytes of ``text`` outside ``spans``."""
    content = F.col(text).cast("binary")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").cast("binary").alias("kept"))

    def cut(done, span):
        piece = F.substr(content, (done["at"] + 1).cast("int"), (span["begin"] - done["at"]).cast("int"))
        return F.struct(span["end"].alias("at"), F.concat(done["kept"], piece).alias("kept"))

    rest = lambda done: F.concat(done["kept"], F.substr(content, (done["at"] + 1).cast("int"), F.octet_length(content)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(content)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = STRING_BYTES) -> DataFrame:
    """One row per document: ``id``, ``kept``, the bytes that stay, ``spans``,
    what was removed, and ``row``, a struct of all columns of ``docs``.

    A byte is removed if a string of ``size`` bytes that covers it also starts
    in a document with a smaller identifier, as the texts are given.  A null
    text counts as empty.  Texts shorter than ``size`` bytes and rows without
    an identifier stay whole and remove nothing.  Rows that repeat an
    identifier count as one document.  An empty table gives no rows.
    """
    spans = repeated_spans(docs, id_col, text_col, size).checkpoint()
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), F.struct("*").alias("row")
    )
    rows = join_small(rows, spans, "doc_id", "left")
    none = F.array().cast("array<struct<begin:long,end:long>>")
    rows = rows.withColumn("spans", F.coalesce("spans", none))
    return rows.select(F.col("doc_id").alias("id"), "text", _kept_bytes("text", "spans").alias("kept"), "spans", "row")


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = STRING_BYTES) -> DataFrame:
    """``docs`` without repeated passages.  A character of which some bytes
    repeat becomes U+FFFD; texts that repeat nothing are unchanged."""
    cut = cut_repeats(docs, id_col, text_col, size)
    text = F.when(F.size("spans") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("row")[text_col])
    return cut.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when passages that an earlier one has too are
    removed, and a SHA-256 of what stays."""
    cut = cut_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return cut.select(
        F.col("id").alias("doc_id"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
