"""A join that broadcasts its small side only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What a lookup side may hold to be broadcast: every executor and Spark's driver
# keep a copy, with some bytes for each row besides its content.
MAX_BROADCAST_BYTES = 128 << 20
ROW_BYTES = 32


def _content_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, T.StructType):
        size = F.lit(0)
        for field in kind:
            size = size + _content_bytes(value.getField(field.name), field.dataType)
    elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.NumericType):
        size = F.size(value) * 8
    elif isinstance(kind, (T.ArrayType, T.MapType, T.VariantType)):
        size = F.octet_length(F.to_json(value))
    else:
        return F.lit(8).cast("long")
    return F.coalesce(size, F.lit(0)).cast("long") + 8


def measured_bytes(small: DataFrame) -> int:
    """About how many bytes all rows of ``small`` take."""
    row = F.lit(ROW_BYTES).cast("long")
    for i, field in enumerate(small.schema):
        row = row + _content_bytes(F.col(f"c{i}"), field.dataType)
    return small.toDF(*[f"c{i}" for i in range(len(small.columns))]).agg(F.sum(row)).first()[0] or 0


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    rows: int | None = None,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``big`` with a lookup side that is usually small.

    The lookup's bytes are measured, or taken from ``rows`` where the caller
    knows how many short rows there are.  It is broadcast only up to
    ``max_bytes``; above that a shuffled join is planned, where adaptive
    execution can still split skewed keys.  Broadcasting also keeps a hot key of
    ``big`` from landing in one task.
    """
    size = measured_bytes(small) if rows is None else rows * (ROW_BYTES + 16 * len(small.columns))
    side = F.broadcast(small) if size <= max_bytes else small
    return big.join(side, on=on, how=how)
