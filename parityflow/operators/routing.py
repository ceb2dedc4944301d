"""Routing by predicate or by one tagged split, re-keying and encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parityflow.functions.json_record import encode_person


def is_even(age: Column | str = "age") -> Column:
    """Even ages, zero and negative even ages included."""
    a = F.col(age) if isinstance(age, str) else age
    return a % 2 == 0


def is_odd(age: Column | str = "age") -> Column:
    """Odd ages, negative ones included (``-1 % 2`` is ``-1``, not ``1``)."""
    a = F.col(age) if isinstance(age, str) else age
    return a % 2 != 0


def parity_predicates(age: Column | str = "age") -> dict[str, Column]:
    """The two route predicates of the filter job."""
    return {"even": is_even(age), "odd": is_odd(age)}


def filter_routes(df: DataFrame, predicates: Mapping[str, Column] | None = None) -> dict[str, DataFrame]:
    """One filtered DataFrame per route, each with its own predicate."""
    preds = parity_predicates() if predicates is None else predicates
    return {name: df.where(pred) for name, pred in preds.items()}


def split(
    df: DataFrame,
    cases: Sequence[tuple[str, Column]] | None = None,
    default: str = "odd",
    out: str = "route",
) -> DataFrame:
    """Tag each row with exactly one route in one pass.

    ``cases`` are tested in order and the first that holds wins; rows that
    match none get ``default``.  By default even ages go to ``even`` and the
    rest to ``odd``.
    """
    cs = [("even", is_even())] if cases is None else list(cases)
    expr = None
    for name, pred in cs:
        expr = F.when(pred, F.lit(name)) if expr is None else expr.when(pred, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, expr)


def with_encoded(df: DataFrame, out: str = "value") -> DataFrame:
    """Encode the five record fields as the compact JSON message value."""
    return df.withColumn(out, encode_person())


def rekey_by_uid(df: DataFrame, key: str = "key") -> DataFrame:
    """Replace the message key with the record's uid text; no shuffle."""
    return df.withColumn(key, F.col("uid"))
