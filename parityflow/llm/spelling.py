"""Grouping spelling variants of words.

Two words are near if they differ by one inserted, deleted or replaced code
point.  A word's form is its most frequent near word, if that is much more
frequent, and its root is where the forms lead.

Near words agree in all but one of a few segments, so words meet in groups that
share the rest.  Inside a group, words lie in dense matrices of code points, one
row each, and tiles of rows are compared at once: two words are near if their
common prefix and common suffix together are as long as the longer word less one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.llm.blocks import LOWER, UPPER, WITHIN, pair_blocks
from parityflow.llm.words import hashed_spans, parts, text_bytes
from parityflow.operators.joins import join_small
from parityflow.plans.tables import table
from parityflow.sources.workdir import fresh_dir, shared_root

LEAST_CHARS = 5
LEAST_COUNT = 3
# A form is at least so many times as frequent as the word.
FORM_RATIO = 2
# Text whose words are counted together before they leave a task.
PART_BYTES = 2 << 20
# Parts of a word of which near words share all but one.
SEGMENTS = 4
# Rows of a larger group are compared in parts of this size.
BLOCK_ROWS = 2048
# Rows that one call compares, of as many groups as it takes.
CALL_ROWS = 100_000
# Code points that one tile compares.
TILE_CHARS = 2 << 20
# One in so many words of a document loses a letter when misspellings are made.
TYPO_RATE = 97


@cache
def _shift(length: int) -> np.ndarray:
    """Tables that carry a CRC-32 over ``length`` more bytes, by its four bytes."""
    zeros = bytes(length)
    return np.array([[zlib.crc32(zeros, v << at) ^ zlib.crc32(zeros) for v in range(256)] for at in (0, 8, 16, 24)], np.uint32)


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of texts joined in pairs, from the CRC-32 of both parts and
    the second part's length in bytes."""
    out = second.copy()
    for n in np.unique(length).tolist():
        own, tables = length == n, _shift(n)
        crc = first[own]
        out[own] ^= tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]
    return out


def misspell(word: str, crc: int, rate: int = TYPO_RATE) -> str:
    """``word`` without one code point, if ``rate`` divides ``crc``."""
    at = crc % len(word)
    return word if crc % rate else word[:at] + word[at + 1 :]


def _letter_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes in lower case (A-Z only) with 0 outside of runs of A-Z, a-z and
    U+00C0 to U+00FF, and where each run begins and ends."""
    lower = data | ((data >= 65) & (data <= 90)).astype(np.uint8) << 5
    # All of U+00C0 to U+00FF begin with the byte C3, and nothing else does.
    inside = (lower >= 97) & (lower <= 122) | (data == 0xC3)
    inside[1:] |= data[:-1] == 0xC3
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    return np.where(inside, lower, 0), edges[::2], edges[1::2]


def word_counts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS, typo_rate: int | None = None
) -> DataFrame:
    """``word`` and ``n``, how often all texts have it, for words of at least
    ``least_chars`` code points.

    With ``typo_rate``, one in so many words of a document is misspelled first,
    the same each time: which one follows from the word and the identifier.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch, size=PART_BYTES)):
            data, starts = text_bytes(part.column(1))
            data, begin, end = _letter_runs(data)
            if not len(begin):
                continue
            _, example, which = np.unique(hashed_spans(data, begin, end), return_index=True, return_inverse=True)
            raw = data.tobytes()
            words = [raw[b:e] for b, e in zip(begin[example].tolist(), end[example].tolist(), strict=True)]
            spelled = [w.decode() for w in words]
            left, changed = which, {}
            if typo_rate is not None:
                own = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in part.column(0).to_pylist()], np.uint32)
                text = np.searchsorted(starts, begin, "right") - 1
                crc = joined_crc(own[text], np.array(list(map(zlib.crc32, words)), np.uint32)[which], end - begin)
                typo = crc % typo_rate == 0
                left = which[~typo]
                for i, c in zip(which[typo].tolist(), crc[typo].tolist(), strict=True):
                    word = misspell(spelled[i], c, typo_rate)
                    changed[word] = changed.get(word, 0) + 1
            found = np.bincount(left, minlength=len(words)).tolist()
            rows = [(w, n) for w, n in [*zip(spelled, found, strict=True), *changed.items()] if n and len(w) >= least_chars]
            if rows:
                names, numbers = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(numbers, pa.int64())], ["word", "n"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _matrix(words: list[str], width: int) -> np.ndarray:
    """One row of code points per word, filled up with zeros."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many leading columns agree, for each row of ``left`` with each of
    ``right``, in each of several groups."""
    differ = left[:, :, None, :] != right[:, None, :, :]
    return np.where(differ.any(-1), differ.argmax(-1), left.shape[-1])


def near_in_groups(words: list[str], groups: np.ndarray, shorter: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (by number) of near words in the same group, the shorter of which
    has ``shorter`` code points.  Row ``i`` of ``groups`` lists a group's words."""
    n, size = groups.shape
    forward, backward = _matrix(words, shorter + 1), _matrix([w[::-1] for w in words], shorter + 1)
    length = np.array(list(map(len, words)))
    left, right = [], []
    rows = max(1, min(size, TILE_CHARS // (size * (shorter + 1))))
    many = max(1, TILE_CHARS // (rows * size * (shorter + 1)))
    for at in range(0, n, many):
        for row in range(0, size, rows):
            a, b = groups[at : at + many, row : row + rows], groups[at : at + many, row:]
            alike = _common(forward[a], forward[b]) + _common(backward[a], backward[b])
            longer = np.maximum(length[a][:, :, None], length[b][:, None, :])
            # Two words of the longer length meet in groups of their own.
            fits = np.minimum(length[a][:, :, None], length[b][:, None, :]) == shorter
            near = fits & (alike >= longer - 1) & (np.arange(b.shape[1]) > np.arange(a.shape[1])[:, None])
            g, i, j = np.nonzero(near)
            left.append(a[g, i])
            right.append(b[g, j])
    return np.concatenate(left), np.concatenate(right)


def _first_difference(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def near_words(words: DataFrame, n_words: int, segments: int = SEGMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Every pair of near words, in both orders: ``word``, ``near`` and
    ``near_n``, the second one's number of occurrences.  ``words`` has distinct
    words in ``word``, and ``n``.
    """
    size = F.length("word")
    # A word is the shorter or as long in one group, and the longer in the other.
    keyed = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter")).where(F.col("shorter") >= least_chars)
    keyed = keyed.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))))
    keyed = keyed.withColumn("since", F.expr(f"segment * shorter div {segments}")).withColumn(
        "until", F.expr(f"(segment + 1) * shorter div {segments}")
    )
    rest = F.concat(F.expr("left(word, since)"), F.lit(" "), F.expr("right(word, shorter - until)"))
    keyed = keyed.where("since < until").withColumn("key", F.xxhash64("shorter", "segment", rest))
    blocks = pair_blocks(keyed.select("word", "n", "shorter", "since", "until", "key"), "key", "word", BLOCK_ROWS)
    calls = 2 * segments * n_words // CALL_ROWS + 1

    def compare(_: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        spelled, n = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
        shorter, since, until, side = (rows[c].to_numpy() for c in ("shorter", "since", "until", "side"))
        first = np.flatnonzero(np.diff(rows["block"].to_numpy(), prepend=rows["block"][0].as_py() ^ 1))
        sizes = np.diff(np.append(first, len(rows)))
        found = []
        for chars, size in sorted({(c, s) for c, s in zip(shorter[first].tolist(), sizes.tolist(), strict=True) if s > 1}):
            groups = first[(shorter[first] == chars) & (sizes == size)][:, None] + np.arange(size)
            own = groups.ravel()
            a, b = near_in_groups(spelled[own].tolist(), np.arange(len(own)).reshape(groups.shape), chars)
            found += zip(own[a].tolist(), own[b].tolist(), strict=True)
        pairs = []
        for a, b in found:
            # A pair belongs to the segment of its first difference, and counts there alone.
            differ = min(_first_difference(spelled[a], spelled[b]), int(shorter[a]) - 1)
            met = side[a] == side[b] == WITHIN or {side[a], side[b]} == {LOWER, UPPER}
            if met and since[a] <= differ < until[a] and spelled[a] != spelled[b]:
                pairs += [(spelled[a], spelled[b], n[b]), (spelled[b], spelled[a], n[a])]
        columns = list(zip(*pairs, strict=True)) or [[], [], []]
        return pa.table({"word": pa.array(columns[0], pa.string()), "near": pa.array(columns[1], pa.string()), "near_n": pa.array(columns[2], pa.int64())})

    dealt = blocks.withColumn("call", F.pmod(F.xxhash64("block"), F.lit(calls)))
    return dealt.groupBy("call").applyInArrow(compare, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the column ``form`` leads from each word.

    Every step doubles the distance, so the number of steps is the logarithm of
    the longest way.  Forms must not lead in a circle.
    """
    shared_root(forms.sparkSession)
    ways = forms.select("word", F.col("form").alias("root")).checkpoint()
    size = ways.count()
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = join_small(ways, on, "root", "left", rows=size).select("word", F.coalesce("further", "root").alias("root"), "further")
        joined = joined.checkpoint()
        ways = joined.drop("further")
        if joined.where("further is not null").isEmpty():
            return ways


def group_variants(words: DataFrame, ratio: int = FORM_RATIO, least_chars: int = LEAST_CHARS) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and
    ``form_n``.

    ``words`` has distinct words in ``word`` and their occurrences in ``n``; null
    words and those of fewer than ``least_chars`` code points are left out.  Of
    equally frequent near words the first in code-point order is the form.  A
    word without a form is its own root.  An empty table gives no rows.
    """
    path = fresh_dir(words.sparkSession, "words")
    words.where(F.length("word") >= least_chars).select("word", "n").write.parquet(path)
    stored = words.sparkSession.read.schema("word string, n long").parquet(path)
    size = stored.count()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(stored, size, least_chars=least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    fits = -F.col("best.order") >= ratio * F.col("n")
    found = stored.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("best.form")).alias("form"),
        F.when(fits, -F.col("best.order")).alias("form_n"),
    )
    found = found.checkpoint()
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents, some of them misspelled on purpose, with the
    more frequent spelling that each is a variant of."""
    counts = word_counts(table(spark, tables_dir, "documents"), typo_rate=TYPO_RATE)
    return group_variants(counts.where(F.col("n") >= LEAST_COUNT))
