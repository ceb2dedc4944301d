"""Strict JSON binding of person messages, and compact JSON encoding.

A message becomes a person only when its value is one strict JSON object
whose keys are among the five record fields, none holding an object or an
array, with an ``age`` that an integer field can take and a usable ``dob``
and ``uid``.  Spark's ``from_json`` alone is lenient where a strict binder
is not (single quotes, unknown keys, objects in text fields, booleans for
numbers), so the parse is made strict with three built-in checks:

* ``from_json`` with single quotes and ``NaN`` disallowed and a corrupt-record
  column, which flags anything that is not a complete JSON object;
* ``json_object_keys`` for the set of top-level keys, case-sensitive;
* every field read as ``VARIANT``, so ``schema_of_variant`` tells an object,
  an array, a number, a boolean or a string apart.

Everything is a JVM-side expression; no row reaches Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parityflow.functions.dates import DOB_PATTERN
from parityflow.schema import PERSON_FIELDS, TEXT_FIELDS

CORRUPT = "_corrupt"

# Each record field as VARIANT, plus the corrupt-record column.
_VARIANT_SCHEMA = ", ".join(f"{f} VARIANT" for f in PERSON_FIELDS) + f", {CORRUPT} STRING"

# The same fields as text, to tell what the parse above refuses.
_TEXT_SCHEMA = ", ".join(f"{f} STRING" for f in PERSON_FIELDS) + f", {CORRUPT} STRING"

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNumericLeadingZeros": "false",
}

# Variant types a 32-bit integer field accepts from a JSON number.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
# The first JSON object of a text, if it holds no other, and a number in it.
_FLAT_OBJECT = r'(?s)\A\s*+\{(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+\}'
_SPELLED = r'(?s).*"%s"\s*:\s*(-?[0-9][0-9.eE+-]*)'
# A string an integer field accepts: a whole number with an optional sign.
_WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"


def parse_person(value: Column | str) -> Column:
    """One struct with the parse results of a JSON message text.

    Fields: ``v`` (the five fields as VARIANT plus the corrupt text) and
    ``keys`` (top-level keys, repeated keys included; null unless the text
    starts with one JSON object).
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.struct(
        F.from_json(v, _VARIANT_SCHEMA, _PARSE_OPTIONS).alias("v"),
        F.json_object_keys(v).alias("keys"),
    )


def field_text(fields: Column, name: str, value: Column) -> Column:
    """Text of a variant field: strings as they are, numbers as the message
    ``value`` spells them, booleans by name, null when absent or null.

    The parse keeps no spelling, so numbers, which are rare, are looked up in
    the message; the last one counts if a field is repeated."""
    text = F.try_variant_get(fields[name], "$", "string")
    spelled = F.regexp_extract(F.regexp_extract(value, _FLAT_OBJECT, 0), _SPELLED % name, 1)
    is_number = F.schema_of_variant(fields[name]).rlike(_NUMBER_TYPES)
    return F.when(is_number, F.when(spelled != "", spelled).otherwise(text)).otherwise(text)


def field_columns(parsed: Column, value: Column) -> list[Column]:
    """Per-row facts about the parsed fields, each computed once: the text
    of every field (``uid`` ... ``dob``, ``_age_text``), the variant type of
    every field (``_kind_<field>``), the age as an integer (``_age_int``),
    and the parse flags ``_malformed``, ``_unknown`` and ``_repeats_inside``.

    The parse refuses an object in a field that repeats one of its own keys,
    though a later value of the field may replace it.  Only messages it refused
    are read again, as text, to tell those whose last value is such an object."""
    v = parsed["v"]
    keys = parsed["keys"]
    cols = [field_text(v, f, value).alias(f) for f in TEXT_FIELDS]
    cols.append(F.try_variant_get(v["age"], "$", "string").alias("_age_text"))
    cols += [F.schema_of_variant(v[f]).alias(f"_kind_{f}") for f in PERSON_FIELDS]
    cols.append(F.try_variant_get(v["age"], "$", "int").alias("_age_int"))
    refused = v.isNull() | v[CORRUPT].isNotNull() | keys.isNull()
    again = F.from_json(value, _TEXT_SCHEMA, _PARSE_OPTIONS)
    complete = refused & keys.isNotNull() & again.isNotNull() & again[CORRUPT].isNull()
    nested = F.lit(False)
    for f in PERSON_FIELDS:
        read = F.try_variant_get(v[f], "$", "string")
        nested = nested | (F.coalesce(again[f].rlike(r"\A[{\[]"), F.lit(False)) & ~again[f].eqNullSafe(read))
    cols.append(F.when(refused, ~F.coalesce(complete, F.lit(False))).otherwise(False).alias("_malformed"))
    cols.append(F.when(refused, F.coalesce(complete & nested, F.lit(False))).otherwise(False).alias("_repeats_inside"))
    known = F.array(*[F.lit(f) for f in PERSON_FIELDS])
    cols.append(F.coalesce(F.size(F.array_except(keys, known)) > 0, F.lit(False)).alias("_unknown"))
    return cols


def _nested(kind: Column) -> Column:
    return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))


def age_in() -> Column:
    """The age a message carries, truncated to an integer; null when absent,
    null or text.  Reads the columns of :func:`field_columns`."""
    return F.when(F.col("_kind_age").rlike(_NUMBER_TYPES), F.col("_age_int"))


def reject_reason(value: Column) -> Column:
    """The first reason a message cannot become a person, or null.

    ``value`` is the message text; the other inputs are the columns of
    :func:`field_columns`.  Repeated keys resolve to the last occurrence.
    """
    kind = {f: F.col(f"_kind_{f}") for f in PERSON_FIELDS}
    wrong_type = F.lit(False)
    for f in PERSON_FIELDS:
        wrong_type = wrong_type | _nested(kind[f])
    age_kind, age_text = kind["age"], F.col("_age_text")
    number_ok = age_kind.rlike(_NUMBER_TYPES) & F.col("_age_int").isNotNull()
    string_ok = (age_kind == "STRING") & age_text.rlike(_WHOLE_NUMBER) & age_text.try_cast("int").isNotNull()
    age_absent = age_kind.isNull() | (age_kind == "VOID")
    wrong_type = wrong_type | ~(age_absent | F.coalesce(number_ok | string_ok, F.lit(False)))
    dob_absent = kind["dob"].isNull() | (kind["dob"] == "VOID")
    uid_absent = kind["uid"].isNull() | (kind["uid"] == "VOID")
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.col("_malformed"), F.lit("malformed_json"))
        .when(F.col("_unknown"), F.lit("unknown_field"))
        .when(F.col("_repeats_inside") | wrong_type, F.lit("wrong_type"))
        .when(dob_absent, F.lit("missing_dob"))
        .when(~F.coalesce(F.col("dob").rlike(DOB_PATTERN), F.lit(False)), F.lit("bad_dob"))
        .when(uid_absent, F.lit("missing_uid"))
    )


def encode_person(
    uid: Column | str = "uid",
    name: Column | str = "name",
    address: Column | str = "address",
    dob: Column | str = "dob",
    age: Column | str = "age",
) -> Column:
    """Compact JSON of a person: the five fields in declaration order, no
    whitespace, nulls written as ``null``, non-ASCII characters as they are."""
    parts = []
    for name_, c in zip(PERSON_FIELDS, (uid, name, address, dob, age)):
        col = F.col(c) if isinstance(c, str) else c
        parts.append(col.alias(name_))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
