"""Byte-to-text decoding of message keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8 text without ever failing.

    Each maximal invalid byte sequence becomes one U+FFFD replacement
    character (the Unicode recommendation, also what Java's string decoder
    does); valid bytes are kept unchanged.  Null stays null and empty stays
    empty.  ``decode`` would raise on bad bytes, a plain cast would keep them.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))
