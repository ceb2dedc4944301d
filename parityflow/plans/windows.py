"""Reports over the lines that reach the windowed file sink, by micro-batch.

The lines table is the sink's delivery log: each line with the micro-batch
that delivered it.  A redelivered micro-batch repeats its line ids and counts
once.  The reports replay the stream from the log: its one-minute tumbling
windows, what the stateless sink writes, one file per window after
compaction, and what emit-on-close windows keep and drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.operators import windows as W
from parityflow.plans.tables import table
from parityflow.sources.text_files import compact_windows, read_window_lines, write_window_files, write_window_lines
from parityflow.sources.workdir import fresh_dir


def _lines(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ("line_id", "batch_id", "ts", "route", "value")) -> DataFrame:
    return table(spark, tables_dir, "line_batches").select(*columns)


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line with its one-minute window."""
    df = W.with_window(W.distinct_lines(_lines(spark, tables_dir, ("line_id", "ts", "route"))))
    return df.select("line_id", "route", "window_start", "window_end")


def _stateless_sink(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Write the whole delivery log as the sink's micro-batches would have:
    each distinct line into ``route=/window=/batch=`` of a fresh root."""
    lines = W.with_window(W.distinct_lines(_lines(spark, tables_dir)))
    write_window_lines(lines.withColumnRenamed("batch_id", "batch"), root)


def windowed_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every line into its route and window folder, one sub-folder per
    micro-batch, and read the files back."""
    root = fresh_dir(spark, "window-sink")
    _stateless_sink(spark, tables_dir, root)
    return read_window_lines(spark, root).select("route", "window_start", "value")


def window_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the files in each route and window folder of the sink by one,
    then report files and lines per folder."""
    root = fresh_dir(spark, "window-sink")
    _stateless_sink(spark, tables_dir, root)
    compact_windows(spark, root, fresh_dir(spark, "window-lines"))
    return read_window_lines(spark, root).groupBy("route", "window_start").agg(
        F.countDistinct("file").cast("int").alias("files"),
        F.count(F.lit(1)).alias("lines"),
    )


def closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the one-minute windows an emit-on-close stream emits, each
    window written as one file; late lines are dropped."""
    root = fresh_dir(spark, "closed-windows")
    W.closed_window_lines(_lines(spark, tables_dir)).write.parquet(f"{root}/lines")
    kept = spark.read.parquet(f"{root}/lines")
    write_window_files(kept, f"{root}/files")
    return kept


def late_dropped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines an emit-on-close window drops, with the watermark they missed."""
    return W.late_lines(_lines(spark, tables_dir, ("line_id", "batch_id", "ts", "route")))


def window_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and delivering micro-batches per route and window."""
    return W.window_manifest(_lines(spark, tables_dir, ("line_id", "batch_id", "ts", "route")))


# SQL (DuckDB dialect, tables as views under their names) stating
# what the line reports return; the tests compare the Spark reports with it.
# Window starts are computed on epoch microseconds so they are UTC minutes.

TUMBLING_WINDOW_SQL = """
SELECT DISTINCT line_id, route,
  to_timestamp((epoch_us(ts) - epoch_us(ts) % 60000000) // 1000000) AS window_start,
  to_timestamp((epoch_us(ts) - epoch_us(ts) % 60000000) // 1000000 + 60) AS window_end
FROM line_batches
"""

WINDOW_MANIFEST_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, batch_id, route, epoch_us(ts) - epoch_us(ts) % 60000000 AS w
  FROM line_batches)
SELECT route, to_timestamp(w // 1000000) AS window_start,
  count(*) AS lines, count(DISTINCT batch_id) AS batches
FROM l GROUP BY route, w
"""

_MARKED_LINES_SQL = """
WITH l AS (SELECT DISTINCT line_id, batch_id, ts, route, value FROM line_batches),
b AS (SELECT batch_id, max(ts) AS m FROM l GROUP BY batch_id),
wm AS (SELECT batch_id,
         max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
       FROM b),
marked AS (
  SELECT l.*, wm.watermark,
    epoch_us(l.ts) - epoch_us(l.ts) % 60000000 AS w,
    coalesce(epoch_us(l.ts) - epoch_us(l.ts) % 60000000 + 60000000 <= epoch_us(wm.watermark), false) AS late
  FROM l JOIN wm USING (batch_id))
"""

LATE_DROPPED_LINES_SQL = _MARKED_LINES_SQL + """
SELECT line_id, route, ts, batch_id, watermark FROM marked WHERE late
"""

CLOSED_WINDOWS_SQL = _MARKED_LINES_SQL + """
SELECT route, to_timestamp(w // 1000000) AS window_start, line_id, value
FROM marked
WHERE NOT late AND w + 60000000 <= (SELECT max(epoch_us(ts)) FROM line_batches)
"""
