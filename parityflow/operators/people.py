"""The shared core of both jobs: decode, validate, age, route and encode.

``routed`` is the batch and streaming core: a chain of projections and
filters with no exchange, so Catalyst pipelines it inside the scan's stage.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from parityflow.operators.enrich import with_age, with_birth_date
from parityflow.operators.records import classify, message_strings, valid
from parityflow.operators.routing import rekey_by_uid, split, with_encoded


def classified_messages(records: DataFrame) -> DataFrame:
    """Raw topic rows as text messages, bound and given a reject reason."""
    return classify(message_strings(records))


def enriched(classified: DataFrame, as_of: Column | str | _dt.date) -> DataFrame:
    """Valid records with their birth date and their age on ``as_of``."""
    return with_age(with_birth_date(valid(classified)), as_of)


def routed(
    classified: DataFrame,
    as_of: Column | str | _dt.date,
    cases: Sequence[tuple[str, Column]] | None = None,
    default: str = "odd",
) -> DataFrame:
    """Valid records routed by age, re-keyed by uid and encoded.

    Keeps the input key as ``input_key``; ``key`` becomes the uid and
    ``value`` the compact JSON of the enriched record.
    """
    df = enriched(classified, as_of).withColumnRenamed("key", "input_key").drop("value")
    df = split(df, cases, default)
    df = with_encoded(df)
    return rekey_by_uid(df)
