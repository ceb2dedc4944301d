"""A plain-Python model of message decoding, dates, ages and encoding.

It reads records one at a time with Python's strict ``json`` module and is
used only to check the Spark jobs on small tables.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import math
import re

FIELDS = ("uid", "name", "address", "dob", "age")
DOB_RE = re.compile(r"(0[1-9]|[12][0-9]|3[01])-(0[1-9]|1[0-2])-(?!0000)[0-9]{4}")
WHOLE_RE = re.compile(r"[+-]?[0-9]+")
JSON_WS = " \t\n\r"


class _Obj(list):
    """A JSON object kept as its key/value pairs."""


class _Int(int):
    """A number that remembers how it was spelled."""

    def __new__(cls, text):
        self = super().__new__(cls, text)
        self.text = text
        return self


class _Float(float):
    """A number that remembers how it was spelled."""

    def __new__(cls, text):
        self = super().__new__(cls, text)
        self.text = text
        return self


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(
    object_pairs_hook=_Obj, parse_constant=_reject_constant, parse_int=_Int, parse_float=_Float, strict=True
)


def text_of(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", "replace")


def _fits_int(v) -> bool:
    try:
        t = math.trunc(v)
    except (OverflowError, ValueError):
        return False
    return -(2**31) <= t <= 2**31 - 1


def _field_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v.text if isinstance(v, (int, float)) else v


def decode(value: str | None):
    """(reason, fields) where fields maps the five names to text and
    ``age_in`` to the carried integer age."""
    if value is None:
        return "null_value", None
    i = 0
    while i < len(value) and value[i] in JSON_WS:
        i += 1
    if i >= len(value) or value[i] != "{":
        return "malformed_json", None
    try:
        pairs, _ = _DECODER.raw_decode(value, i)
    except ValueError:
        return "malformed_json", None
    keys = [k for k, _ in pairs]
    if any(k not in FIELDS for k in keys):
        return "unknown_field", None
    d = dict(pairs)
    for v in d.values():
        if isinstance(v, list):
            return "wrong_type", None
    age = d.get("age")
    if age is not None:
        if isinstance(age, bool):
            return "wrong_type", None
        if isinstance(age, (int, float)):
            if not _fits_int(age):
                return "wrong_type", None
        elif isinstance(age, str):
            if not (WHOLE_RE.fullmatch(age) and _fits_int(int(age))):
                return "wrong_type", None
    fields = {f: _field_text(d.get(f)) for f in ("uid", "name", "address", "dob")}
    fields["age_in"] = math.trunc(age) if isinstance(age, (int, float)) and not isinstance(age, bool) else None
    if fields["dob"] is None:
        return "missing_dob", fields
    if not DOB_RE.fullmatch(fields["dob"]):
        return "bad_dob", fields
    if fields["uid"] is None:
        return "missing_uid", fields
    return None, fields


def born_of(dob: str) -> dt.date:
    day, month, year = int(dob[0:2]), int(dob[3:5]), int(dob[6:10])
    return dt.date(year, month, min(day, calendar.monthrange(year, month)[1]))


def age_of(born: dt.date, as_of: dt.date) -> int:
    a = as_of.year * 10000 + as_of.month * 100 + as_of.day
    b = born.year * 10000 + born.month * 100 + born.day
    return int((a - b) / 10000)


def encode(fields: dict, age: int) -> str:
    rec = {f: fields[f] for f in ("uid", "name", "address", "dob")}
    rec["age"] = age
    return json.dumps(rec, ensure_ascii=False, separators=(",", ":"))


def distinct_records(rows, topic="Test"):
    seen = {}
    for r in rows:
        if topic is not None and r["topic"] != topic:
            continue
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())
