"""Windowed text files: one folder per route and window, one JSON line each.

Layout under a root folder::

    <root>/<folder>/window=<yyyyMMdd'T'HHmm>/part-....txt                one file per window
    <root>/route=<route>/window=<yyyyMMdd'T'HHmm>/batch=<id>/part-....txt  stateless sink

Window names are UTC and carry no colons.  The stateless sink writes one
sub-folder per micro-batch and replaces it when that micro-batch is replayed,
so a restart never adds lines twice.  Compaction replaces the files of a window
by one.

In a local or mounted root, the tasks make the files themselves.  Hadoop starts a
process for every file and folder that it makes there, and Spark moves each folder
into place one after another, which takes far longer than writing the lines.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parityflow.functions.dates import utc_date

WINDOW_PATTERN = r"window=([0-9]{8}T[0-9]{4})"
# The file of a folder that a task made itself.
_FILE = "part-0.txt"
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def window_label(ts: Column | str) -> Column:
    """``yyyyMMdd'T'HHmm`` of a timestamp in UTC, whatever the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    of_day = F.pmod(micros, F.lit(86_400_000_000))
    minute = ((of_day - F.pmod(of_day, F.lit(60_000_000))) / F.lit(60_000_000)).cast("int")
    hour = ((minute - F.pmod(minute, F.lit(60))) / F.lit(60)).cast("int")
    return F.concat(
        F.date_format(utc_date(t), "yyyyMMdd"),
        F.lit("T"),
        F.lpad(hour.cast("string"), 2, "0"),
        F.lpad(F.pmod(minute, F.lit(60)).cast("string"), 2, "0"),
    )


def label_start(label: Column | str) -> Column:
    """The UTC window start that a ``yyyyMMdd'T'HHmm`` label names."""
    s = F.col(label) if isinstance(label, str) else label

    def part(pos: int, n: int) -> Column:
        return F.substring(s, pos, n).try_cast("int")

    return F.make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), F.lit(0), F.lit("UTC"))


def _folder_path(root: str, folder: str) -> str:
    return os.path.join(root, *folder.split("/"))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def mark(spark: SparkSession, path: str) -> None:
    """Make an empty folder, all at once or not at all."""
    fs, p = _fs_path(spark, path)
    if not fs.mkdirs(p):
        raise OSError(f"can't make {path}")


def children(spark: SparkSession, path: str) -> list[str]:
    """The names of what is in a folder, which may be missing."""
    fs, p = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _tasks(df: DataFrame) -> int:
    """Writer tasks for a many-folder write: one per core of the cluster.
    An explicit count keeps adaptive execution from folding a small input
    into one task that would create every folder alone."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


def _start_file(folder: str) -> str | None:
    """Where to write a folder's new file, hidden until it is complete.  None if
    the folder holds anything but a file that a task made."""
    os.makedirs(folder, exist_ok=True)
    return os.path.join(folder, f".{uuid.uuid4().hex}") if set(os.listdir(folder)) <= {_FILE} else None


def _write_folders(parts: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    """Write lines that are sorted by ``folder`` into one file each, and return
    those of folders that have to be replaced as a whole."""
    at = path = file = None

    def finish() -> None:
        if file is not None:
            file.close()
            os.replace(path, os.path.join(root, at, _FILE))

    for part in parts:
        folders, values = part.column("folder").to_pylist(), part.column("value").to_pylist()
        left = []
        for folder, rows in groupby(range(len(folders)), folders.__getitem__):
            if folder != at:
                finish()
                at, path = folder, _start_file(os.path.join(root, folder))
                file = open(path, "wb") if path else None
            if file is None:
                left.extend(rows)
            else:
                file.writelines((values[i] or b"") + b"\n" for i in rows)
        if left:
            yield part.take(pa.array(left))
    finish()


def _write(df: DataFrame, path: str, parts: list[str]) -> None:
    """Write partitioned text, replacing the partitions that ``df`` has.  All rows
    of a partition are in one task."""
    fs, p = _fs_path(df.sparkSession, path)
    root = fs.makeQualified(p).toUri()
    if root.getScheme() == "file":
        # Spark spells other values in a way of its own.
        plain = [F.when(F.col(c).cast("string").rlike(r"\A[A-Za-z0-9_.-]+\z"), F.concat(F.lit(f"{c}="), F.col(c))) for c in parts]
        rows = df.withColumns({"value": F.col("value").cast("binary"), "folder": F.concat(*(x for c in plain for x in (c, F.lit("/"))))})
        rows = rows.sortWithinPartitions("folder")
        df = rows.mapInArrow(partial(_write_folders, root=root.getPath()), rows.schema)
        df = df.withColumn("value", F.col("value").cast("string")).drop("folder")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("maxRecordsPerFile", 0).partitionBy(*parts).text(path)


def write_window_lines(lines: DataFrame, root: str, batch_id: int | None = None) -> None:
    """The stateless sink: write each line into its route's and window's folder.

    ``lines`` has ``route``, ``window_start``, ``value``, and ``batch`` when
    ``batch_id`` is None (a recorded log of several micro-batches).  Each
    micro-batch has a sub-folder of its own in a window, which writing it again
    replaces.
    """
    df = lines.withColumn("window", window_label("window_start"))
    if batch_id is not None:
        df = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
    out = df.select("value", "route", "window", "batch").repartition(_tasks(lines), "route", "window", "batch")
    _write(out, root, ["route", "window", "batch"])


def write_window_files(lines: DataFrame, root: str, folders: Iterable[str] | None = None) -> None:
    """Write each route folder and window as exactly one file.

    Rows are hash-partitioned by route and window first, so every window is
    written by a single task; only the windows present are replaced, others
    are left untouched.  ``lines`` has ``window_start``, ``value`` and, when
    ``folders`` names the route folders, ``folder``; otherwise ``route``, and
    each route gets a ``route=`` folder.
    """
    df = lines.withColumn("window", window_label("window_start"))
    if folders is None:
        out = df.select("value", "route", "window").repartition(_tasks(df), "route", "window")
        _write(out, root, ["route", "window"])
        return
    for folder in folders:
        sub = df.where(F.col("folder") == folder).select("value", "window").repartition(_tasks(df), "window")
        _write(sub, _folder_path(root, folder), ["window"])


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """All ``.txt`` files below ``path``, without what unfinished writes left."""
    # By default, Spark lists many folders in up to 10,000 tasks, which take longer to start than to list.
    with setting(spark, _LISTING, str(4 * spark.sparkContext.defaultParallelism)):
        lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), "value")


_EMPTY = "folder STRING, route STRING, file STRING, value STRING, window_start TIMESTAMP"


def read_window_lines(spark: SparkSession, root: str, folders: Iterable[str] | None = None) -> DataFrame:
    """Every line under the route folders, with ``folder`` (or ``route``
    when the folders are ``route=`` partitions), ``window_start`` and the
    ``file`` it was read from."""
    if folders is None:
        if not exists(spark, root):
            return spark.createDataFrame([], _EMPTY).drop("folder")
        out = _read_text(spark, root).withColumn("route", F.regexp_extract("file", r"/route=([^/]+)/", 1))
    else:
        parts = []
        for folder in folders:
            path = _folder_path(root, folder)
            if exists(spark, path):
                parts.append(_read_text(spark, path).withColumn("folder", F.lit(folder)))
        if not parts:
            return spark.createDataFrame([], _EMPTY).drop("route")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
    return out.withColumn("window_start", label_start(F.regexp_extract("file", WINDOW_PATTERN, 1)))


def compact_windows(spark: SparkSession, root: str, copy: str) -> None:
    """Replace the files of each route and window of the stateless sink by one
    file with the same lines, in the same folder.

    Windows that have one file already are left alone, so running it again
    changes nothing.  Lines are first copied to the folder ``copy``.  If a run
    is interrupted while it replaces files, one with the same ``copy`` ends it.
    """
    if not exists(spark, f"{copy}/_SUCCESS"):
        lines = read_window_lines(spark, root)
        window = Window.partitionBy("route", "window_start")
        lines = lines.withColumn("several", F.min("file").over(window) != F.max("file").over(window)).where("several")
        lines.select("route", "window_start", "value").write.mode("overwrite").parquet(copy)
    write_window_files(spark.read.parquet(copy), root)
