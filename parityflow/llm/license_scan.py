"""Licence notices in texts, also misspelled ones.

Names of licences are found as words that follow each other.  Short notices
are found with a few edits: a notice with at most ``k`` edits, cut into
``k + 1`` pieces, holds one piece unchanged, so an exact search for the pieces
finds every place worth a look, and there the regex library's bounded-error
matching decides and reports the span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.llm.words import byte_table, hashed_words, parts, text_bytes
from parityflow.plans.tables import table

# Bytes that separate words: all of ASCII but letters and digits.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

# The names of licences, as words, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Short notices, as words in lower case, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-text",
    "redistribution and use in source and binary forms": "bsd-text",
    "this program is free software you can redistribute it": "gpl-text",
    "licensed under the gnu general public license version": "gpl-notice",
    "released under the mit license": "mit-notice",
    "licensed under cc by": "cc-by-notice",
    "this source code form is subject to the terms of the mozilla public license": "mpl-notice",
}
# One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 10


@dataclass(frozen=True)
class Notice:
    """A notice to search for, with its pieces and where each begins."""

    words: bytes
    label: str
    edits: int

    @property
    def pieces(self) -> list[tuple[int, bytes]]:
        bounds = [len(self.words) * i // (self.edits + 1) for i in range(self.edits + 2)]
        return [(a, self.words[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]

    def search(self, text: bytes, begin: int, end: int):
        """The best match with at most ``edits`` edits, as whole words."""
        return _pattern(self).search(text, begin, end)


@cache
def _pattern(notice: Notice):
    import regex

    return regex.compile(rb"(?b)(?<![^ \n])(?:" + regex.escape(notice.words) + rb"){e<=%d}(?![^ ])" % notice.edits)


def notices(texts: dict[str, str] = NOTICES, chars_per_edit: int = CHARS_PER_EDIT) -> list[Notice]:
    return [Notice(t.encode(), label, len(t) // chars_per_edit) for t, label in texts.items()]


def find_notices(words: bytes, wanted: list[Notice]) -> Iterator[tuple[Notice, int, int, int]]:
    """Each notice that ``words`` holds, with its span and edits.  ``words``
    has single spaces between words and a line feed after every text."""
    for notice in wanted:
        begins = set()
        for offset, piece in notice.pieces:
            at = words.find(piece)
            while at >= 0:
                begins.add(at - offset)
                at = words.find(piece, at + 1)
        done = -len(notice.words)
        for begin in sorted(begins):
            # The first letters of a notice may be missing.
            if begin + notice.edits < done:
                continue
            # A match may begin earlier or end later by as many characters as
            # it has edits, but never leaves its text.
            low = max(0, begin - 2 * notice.edits, done)
            low = max(low, words.rfind(b"\n", low, max(low, begin + notice.edits)) + 1)
            high = words.find(b"\n", low, begin + len(notice.words) + 3 * notice.edits)
            high = high if high >= 0 else begin + len(notice.words) + 3 * notice.edits
            if found := notice.search(words, low, high):
                yield notice, found.start(), found.end(), sum(found.fuzzy_counts)
                done = found.end()


def _phrase_places(hashes: np.ndarray, first: np.ndarray, phrases: dict[str, str]) -> Iterator[tuple[str, np.ndarray]]:
    """For each phrase its label and the words at which it begins."""
    values = byte_table(SEPARATORS)
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for phrase, label in phrases.items():
        wanted, _, _ = hashed_words(*text_bytes(pa.array([phrase])), values)
        places = np.flatnonzero(hashes == wanted[0])
        places = places[places + len(wanted) <= len(hashes)]
        for i, word in enumerate(wanted[1:], 1):
            places = places[hashes[places + i] == word]
        yield label, places[text_of[places] == text_of[places + len(wanted) - 1]]


_FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
        ("notices", pa.list_(pa.struct([("label", pa.string()), *((n, pa.int64()) for n in ("word", "words", "edits", "chars"))]))),
    ]
)
_FOUND_DDL = (
    "doc_id long, n_words long, phrases array<struct<label string, word long>>, "
    "notices array<struct<label string, word long, words long, edits long, chars long>>"
)


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES, notice_texts: dict[str, str] = NOTICES
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``phrases``, every place
    of a licence's name (``label`` and first ``word``, from 0), and
    ``notices``, every short notice found (``label``, first ``word``, number
    of ``words``, ``edits`` against the notice, and its ``chars``).

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z count as lower case.  A null or empty text has no words and no
    places.  Rows that repeat an identifier are scanned one by one.
    """
    wanted = notices(notice_texts)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_table(SEPARATORS)
        for part in (p for batch in batches for p in parts(batch)):
            data, starts = text_bytes(part.column(1))
            hashes, begin, first = hashed_words(data, starts, values)
            rows = [(doc_id, n, [], []) for doc_id, n in zip(part.column(0).to_pylist(), np.diff(first).tolist(), strict=True)]
            owner = lambda word: int(np.searchsorted(first, word, "right")) - 1
            for label, places in _phrase_places(hashes, first, phrases):
                for word in places.tolist():
                    rows[doc := owner(word)][2].append((label, word - int(first[doc])))
            # Words with one space between them, to search for notices.
            inside = values[data]
            inside[starts[1:] - 1] = 10
            inside[inside == 0] = 32
            kept = (inside != 32) | (np.roll(inside, 1) > 32)
            squeezed = inside[kept]
            begins = np.flatnonzero((squeezed > 32) & (np.roll(squeezed, 1) <= 32))
            for notice, low, high, edits in find_notices(squeezed.tobytes(), wanted):
                word, end = np.searchsorted(begins, (low, high)).tolist()
                if word < end:
                    rows[doc := owner(word)][3].append((notice.label, word - int(first[doc]), end - word, edits, len(notice.words)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([r[1] for r in rows], pa.int64()),
                    *(
                        pa.array([[dict(zip(names, x, strict=True)) for x in r[i]] for r in rows], _FOUND.types[i])
                        for i, names in ((2, ("label", "word")), (3, ("label", "word", "words", "edits", "chars")))
                    ),
                ],
                schema=_FOUND,
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(scan, _FOUND_DDL).withColumnRenamed("doc_id", id_col)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences it names, where, and how sure that is:
    1 for a licence's exact name, less for a notice with edits, 0 for none."""
    found = scan_licenses(table(spark, tables_dir, "documents"))
    exact, loose = F.col("phrases.label"), F.col("notices.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    closeness = F.array_max(F.transform("notices", lambda n: 1 - n["edits"] / n["chars"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(F.concat(exact, loose)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(closeness, F.lit(0.0))).alias("score"),
    )
