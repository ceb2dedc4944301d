"""Message projection, strict decoding, valid records and rejects.

All transforms are row-wise projections and filters, so they work unchanged
on a batch or a streaming DataFrame and add no exchange to the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parityflow.functions.json_record import age_in, field_columns, parse_person, reject_reason
from parityflow.schema import TEXT_FIELDS
from parityflow.functions.text import utf8_text


def distinct_records(records: DataFrame) -> DataFrame:
    """Count each stored record once.

    Rows equal in (topic, partition, offset) are copies of one record in
    every column, so a repeated position is kept once by dropping repeated
    rows; producer retries sit at other offsets and stay separate.  The
    input should already be narrowed to the columns the caller needs (with
    the position among them): the rows are then shuffled by their hash,
    which spreads evenly however skewed the message keys are, and copies are
    dropped by a hash aggregation (map side first), with no sort.
    """
    missing = [c for c in ("partition", "offset") if c not in records.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record position, missing {missing}")
    return records.distinct()


def message_strings(records: DataFrame) -> DataFrame:
    """Decode key and value bytes to UTF-8 text and keep the position and
    record time; topic metadata other than that is dropped."""
    keep = [c for c in ("partition", "offset", "timestamp") if c in records.columns]
    return records.select(
        *keep,
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )


def classify(messages: DataFrame) -> DataFrame:
    """Bind each message to the person schema and give the first reason it
    fails, if any.

    Adds ``uid``, ``name``, ``address``, ``dob`` (field text, null when
    absent or null), ``age_in`` (the carried age) and ``reason`` (null for a
    valid record).  The JSON is parsed exactly once per row: the parse sits
    behind a generator, so the optimizer cannot copy it into each predicate
    that later filters on the reason; the type of each field is then taken
    once and shared by every check.
    """
    parsed = messages.select(
        "*", F.explode(F.array(parse_person(F.col("value")))).alias("_parsed")
    )
    facts = parsed.select(*messages.columns, *field_columns(F.col("_parsed"), F.col("value")))
    return facts.select(
        *messages.columns,
        *TEXT_FIELDS,
        age_in().alias("age_in"),
        reject_reason(F.col("value")).alias("reason"),
    )


def decoded(classified: DataFrame) -> DataFrame:
    """Records whose JSON bound to the schema, whatever their dob and uid."""
    return classified.where(
        F.col("reason").isNull() | F.col("reason").isin("missing_dob", "bad_dob", "missing_uid")
    )


def valid(classified: DataFrame) -> DataFrame:
    """Records with no reason to reject them."""
    return classified.where(F.col("reason").isNull())


def rejects(classified: DataFrame) -> DataFrame:
    """Rejected messages with their raw text and first reason."""
    cols = [c for c in ("partition", "offset") if c in classified.columns]
    return classified.where(F.col("reason").isNotNull()).select(*cols, "key", "value", "reason")
