"""Birth dates and age enrichment."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame

from parityflow.functions.dates import birth_date, completed_years


def with_birth_date(df: DataFrame, dob: str = "dob", out: str = "born") -> DataFrame:
    """Add the calendar date of the ``dd-MM-yyyy`` text in ``dob``."""
    return df.withColumn(out, birth_date(dob))


def with_age(
    df: DataFrame,
    as_of: Column | str | _dt.date,
    born: str = "born",
    out: str = "age",
) -> DataFrame:
    """Set ``age`` to the completed years from ``born`` to ``as_of``.

    ``as_of`` is a date, an ISO date text, or a column (for instance the
    UTC date each record was processed on).  Any age the message carried is
    ignored.
    """
    return df.withColumn(out, completed_years(born, as_of))
