"""Text files per route folder and window, from the lines of a stream.

:class:`WindowFiles` writes windows that late lines are added to.  Micro-batches
keep their lines in a table by hour of the window, and then note which windows
they touched.  From there each window is written as one text file once it has
closed.  A window that gains lines later is written again from the table, so its
file always holds each of its lines once.  A write looks at the windows that new
micro-batches touched and at the hours that these lie in, however long the job
has been running.

:func:`start_closing` writes windows that are final once written: Spark's
watermark releases them and drops what comes later.

Layout under ``root``::

    lines/hour=<yyyyMMdd'T'HH>/batch=<n>/   lines of one micro-batch
    touched/batch=<n>/                      its windows, written last
    written/<number>_<n>_<time>/            windows still open after micro-batch n
    files/<folder>/window=<yyyyMMdd'T'HHmm>/part-....txt
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from parityflow.operators.joins import join_small
from parityflow.sources.text_files import children, exists, setting, window_label, write_window_files

MINUTE = 60_000_000
# Later than any window: everything that was kept is written.
END_OF_INPUT = 2**62
_BEGINNING = -(2**62)

_LINES = "folder STRING, window_start TIMESTAMP, value STRING"
_WINDOWS = "folder STRING, window_start TIMESTAMP"


# Lines that leave the state at a time.
_RELEASED = 10_000
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class WindowFiles:
    """The window files below ``root``.  One process at a time writes them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        # Number of the write, last micro-batch whose lines it wrote, latest window start up to that.
        self.state = (0, -1, _BEGINNING)
        for state in sorted((tuple(map(int, name.split("_"))) for name in children(spark, self.path("written"))), reverse=True):
            if self._complete(self._state_name(state)):
                self.state = state
                break

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def latest(self) -> int:
        """The latest start of a window, in epoch microseconds, when files were
        last written."""
        return self.state[2]

    @staticmethod
    def _state_name(state: tuple[int, int, int]) -> str:
        return "written/" + "_".join(map(str, state))

    def _complete(self, name: str) -> bool:
        return exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def stage(self, lines: DataFrame, batch_id: int) -> None:
        """Keep a micro-batch's ``folder``, ``window_start`` and ``value``.
        Staging it again replaces it."""
        kept = lines.select("folder", "window_start", "value", _hour().alias("hour"), F.lit(batch_id).alias("batch"))
        writer = kept.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("hour", "batch").parquet(self.path("lines"))
        lines.select("folder", "window_start").distinct().write.mode("overwrite").parquet(self.path(f"touched/batch={batch_id}"))

    def write(self, until: int | None = None) -> None:
        """Write the file of each window that has closed, or gained lines after
        it had, since files were last written.

        A window has closed when it ended by ``until`` (epoch microseconds), by
        default when a line of a later window has come.
        """
        number, through, latest = self.state
        names = [self._state_name(self.state)] if number else []
        # A micro-batch that is still being kept has no complete note yet.
        while self._complete(f"touched/batch={through + 1}"):
            through += 1
            names.append(f"touched/batch={through}")
        if not names:
            return
        # Read by name: what else the job has kept isn't even listed.
        windows = self.spark.read.schema(_WINDOWS).parquet(*map(self.path, names)).distinct().persist()
        try:
            last = windows.agg(F.unix_micros(F.max("window_start"))).first()[0]
            latest = max(latest, _BEGINNING if last is None else last)
            closed = F.unix_micros("window_start") + MINUTE <= (latest if until is None else until)
            due = windows.where(closed)
            hours = [r.hour for r in due.select(_hour().alias("hour")).distinct().collect()]
            if hours:
                self._write_files(due, hours, through)
            if hours or through > self.state[1]:
                state = (number + 1, through, latest)
                windows.where(~closed).write.mode("overwrite").parquet(self.path(self._state_name(state)))
                self.state = state
        finally:
            windows.unpersist()

    def _write_files(self, due: DataFrame, hours: list[str], through: int) -> None:
        reader = self.spark.read.schema(f"{_LINES}, hour STRING, batch BIGINT").option("basePath", self.path("lines"))
        lines = reader.parquet(*(self.path(f"lines/hour={hour}") for hour in hours)).where(F.col("batch") <= through)
        folders = [r.folder for r in due.select("folder").distinct().collect()]
        write_window_files(join_small(lines, due, ["folder", "window_start"]), self.path("files"), sorted(folders))


def _hour() -> Column:
    return F.substring(window_label("window_start"), 1, 11)


class _ClosingWindow(StatefulProcessor):
    """Keeps a window's lines until the watermark passes its end."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.lines = handle.getListState("lines", "partition INT, offset BIGINT, value STRING")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for part in rows:
            self.lines.appendList(list(part[["partition", "offset", "value"]].itertuples(index=False, name=None)))
        self.handle.registerTimer((key[1] + MINUTE) // 1000)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        # A stored topic can repeat a record; its copies are in the same window.
        seen = set()
        lines = self.lines.get()
        while part := list(islice(lines, _RELEASED)):
            values = [value for *position, value in part if (at := tuple(position)) not in seen and not seen.add(at)]
            yield pd.DataFrame({"folder": key[0], "since": key[1], "value": values})
        self.lines.clear()

    def close(self) -> None:
        pass


def start_closing(lines: DataFrame, root: str, folders: list[str], name: str | None = None, **trigger) -> StreamingQuery:
    """Write each window of a stream of lines once, when it closes.

    ``lines`` has ``folder``, ``window_start``, ``value``, ``partition`` and
    ``offset``.  A window closes when a line of a later window has come; lines that
    come after that are dropped.  A micro-batch that is repeated writes the same
    files again.  The windows that the last lines fall into stay open.
    """
    spark = lines.sparkSession
    rows = lines.select(
        "folder",
        F.unix_micros("window_start").alias("since"),
        "partition",
        "offset",
        "value",
        (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
    )
    # The watermark is then the start of the latest window that has a line.
    # One state for each window: every state costs its task some calls, however few lines it has.
    kept = rows.withWatermark("window_end", "1 minute").groupBy("folder", "since")
    released = kept.transformWithStateInPandas(_ClosingWindow(), "folder STRING, since BIGINT, value STRING", "Append", "EventTime")

    def write(closed: DataFrame, _: int) -> None:
        if not closed.isEmpty():
            write_window_files(closed.withColumn("window_start", F.timestamp_micros("since")), os.path.join(root, "files"), folders)

    writer = released.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(root, "checkpoint-windows"))
    writer = writer.queryName(name) if name else writer
    # A query takes this setting from the session when it starts; timers need this store.
    with setting(spark, _STATE_STORE, _ROCKSDB):
        return writer.trigger(**trigger).start()
