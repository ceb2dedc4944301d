"""Tumbling windows and the emit-on-close rule, over lines by micro-batch.

Windows are UTC, epoch-aligned and half-open: ``[start, start + length)``.
The emit-on-close rule is the one Structured Streaming applies with a zero
watermark delay: the watermark of micro-batch ``b`` is the largest event
time among lines of earlier micro-batches; a line is late, and dropped, when
its window ends at or before that watermark; a window is emitted once its
end is at or before the watermark, and at the end of input the watermark is
the largest event time of all lines.

The batch functions here reproduce that outcome from a recorded log of
lines with their ``batch_id``, so it can be audited after the fact.  Only a
one-row-per-micro-batch table is ever ordered in a single task; lines are
never gathered by window or batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parityflow.operators.joins import join_small
from parityflow.schema import WINDOW_LENGTH


def with_window(df: DataFrame, time_col: str = "ts", length: str = WINDOW_LENGTH) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of
    ``time_col``.  Stateless; works on a stream."""
    w = F.window(F.col(time_col), length)
    return df.withColumn("window_start", w["start"]).withColumn("window_end", w["end"])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each line once: a redelivered micro-batch repeats its line ids, and
    rows equal in ``line_id`` are equal in every column, so repeated rows are
    dropped (a hash aggregation over the columns selected so far)."""
    return lines.distinct()


def batch_watermarks(lines: DataFrame) -> DataFrame:
    """One row per micro-batch: ``batch_id`` and its ``watermark``, the
    largest ``ts`` of lines in earlier micro-batches (null for the first).

    Lines are reduced to one row per micro-batch before anything is
    ordered, so the running maximum runs over micro-batches, not lines.
    """
    per_batch = lines.groupBy("batch_id").agg(F.max("ts").alias("batch_max"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch_id", F.max("batch_max").over(earlier).alias("watermark"))


def with_batch_watermark(lines: DataFrame, length: str = WINDOW_LENGTH) -> DataFrame:
    """Distinct lines with their window, their batch's watermark and
    ``late`` (true when the window ended at or before it)."""
    dl = with_window(distinct_lines(lines), "ts", length)
    # Redelivered lines repeat the batch id and time of their first
    # delivery, so the per-batch maxima need no dedup.
    marks = batch_watermarks(lines.select("batch_id", "ts"))
    joined = join_small(dl, marks, on="batch_id", how="left")
    late = F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))
    return joined.withColumn("late", late)


def late_lines(lines: DataFrame, length: str = WINDOW_LENGTH) -> DataFrame:
    """Lines an emit-on-close window drops as late, with the watermark they
    missed."""
    return (
        with_batch_watermark(lines, length)
        .where(F.col("late"))
        .select("line_id", "route", "ts", "batch_id", "watermark")
    )


def closed_window_lines(lines: DataFrame, length: str = WINDOW_LENGTH) -> DataFrame:
    """Kept lines of the windows that close by the end of input.

    The final watermark is one scalar, read from the per-micro-batch table.
    """
    marked = with_batch_watermark(lines, length)
    final = lines.agg(F.max(F.unix_micros("ts")).alias("m")).first()["m"]
    kept = marked.where(~F.col("late"))
    if final is None:
        return kept.where(F.lit(False)).select("route", "window_start", "line_id", "value")
    closed = kept.where(F.unix_micros("window_end") <= F.lit(final))
    return closed.select("route", "window_start", "line_id", "value")


def window_manifest(lines: DataFrame, length: str = WINDOW_LENGTH) -> DataFrame:
    """Per route and window: distinct lines and the micro-batches that
    delivered them (the files a stateless sink writes before compaction).
    Partial aggregation runs before the shuffle, so a hot window costs one
    row per task and micro-batch, not one per line."""
    dl = with_window(distinct_lines(lines), "ts", length)
    return dl.groupBy("route", "window_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("batch_id").alias("batches"),
    )
