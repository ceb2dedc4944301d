"""Window reports against the SQL that states them, and the window rules on a
real stream of small files."""

import datetime as dt
import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from parityflow.plans import windows as PW
from parityflow.sources.text_files import compact_windows, read_window_lines, write_window_lines
from parityflow.streaming.windows import END_OF_INPUT, WindowFiles, start_closing


def _utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows, cols):
    return sorted(tuple(_utc(r[c]) for c in cols) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    if request.param == "odd":
        d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
        if not os.path.isdir(d):
            pytest.skip("no odd tables")
    else:
        d = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW line_batches AS SELECT * FROM read_parquet('{d}/line_batches.parquet')")
    con.execute(f"CREATE VIEW offset_commits AS SELECT * FROM read_parquet('{d}/offset_commits.parquet')")
    con.execute(f"CREATE VIEW topic_records AS SELECT * FROM read_parquet('{d}/topic_records.parquet')")
    return d, con


@pytest.mark.parametrize(
    "name,sql",
    [
        ("tumbling_window", PW.TUMBLING_WINDOW_SQL),
        ("window_manifest", PW.WINDOW_MANIFEST_SQL),
        ("late_dropped_lines", PW.LATE_DROPPED_LINES_SQL),
        ("closed_windows", PW.CLOSED_WINDOWS_SQL),
    ],
)
def test_line_reports_match_sql(spark, tables, name, sql):
    d, con = tables
    df = getattr(PW, name)(spark, d)
    cols = df.columns
    got = _rows(df.collect(), cols)
    cur = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})")
    exp = sorted(tuple(_utc(v) for v in r) for r in cur.fetchall())
    assert got == exp


def test_resume_positions_match_sql(spark, tables):
    from parityflow.plans import messages as M

    d, con = tables
    df = M.resume_positions(spark, d)
    cols = df.columns
    exp = sorted(con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({M.RESUME_POSITIONS_SQL})").fetchall())
    assert _rows(df.collect(), cols) == exp


def test_missing_offsets_match_sql(spark, tables):
    from parityflow.plans import messages as M

    d, con = tables
    df = M.missing_offsets(spark, d)
    cur = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in df.columns)} FROM ({M.MISSING_OFFSETS_SQL})")
    assert _rows(df.collect(), df.columns) == sorted(tuple(_utc(v) for v in r) for r in cur.fetchall())


def test_sink_and_compaction_reports(spark):
    d = data_dir("sf0.001")
    stored = {r.line_id: r for r in spark.read.parquet(os.path.join(d, "line_batches.parquet")).collect()}
    expected = sorted((r.route, _utc(r.ts).replace(second=0, microsecond=0), r.value) for r in stored.values())
    assert _rows(PW.windowed_text_sink(spark, d).collect(), ["route", "window_start", "value"]) == expected
    lines = {}
    for route, window, _ in expected:
        lines[route, window] = lines.get((route, window), 0) + 1
    compacted = PW.window_compaction(spark, d).collect()
    assert {(r["route"], _utc(r["window_start"])): r["lines"] for r in compacted} == lines
    assert {r["files"] for r in compacted} == {1}


def test_closed_windows_are_written(spark):
    kept = PW.closed_windows(spark, data_dir("sf0.001"))
    root = kept.inputFiles()[0].partition("/lines/")[0]
    files = read_window_lines(spark, f"{root}/files")
    columns = ["route", "window_start", "value"]
    assert _rows(files.collect(), columns) == _rows(kept.collect(), columns)


# The micro-batches of a small made-up stream, one file each.
BATCHES = [
    [("a", "00:00:00"), ("b", "00:00:30")],
    [("c", "00:00:59.999"), ("d", "00:01:00")],
    [("e", "00:02:10")],
    [("f", "00:02:15")],
    [("late", "00:00:10")],
]


def _stream_source(spark):
    src = tempfile.mkdtemp(prefix="run-stream-src-")
    for i, batch in enumerate(BATCHES):
        ts = [dt.datetime.fromisoformat(f"2025-01-01T{t}+00:00") for _, t in batch]
        table = pa.table({"value": [v for v, _ in batch], "ts": pa.array(ts, pa.timestamp("us", tz="UTC"))})
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return src


def _lines_stream(spark, src):
    return (
        spark.readStream.schema("value STRING, ts TIMESTAMP")
        .option("maxFilesPerTrigger", 1)
        .parquet(src)
        .withColumn("route", F.lit("r"))
        .withColumn("folder", F.lit("r"))
    )


def _by_window(df):
    out = {}
    for r in df.collect():
        k = _utc(r["window_start"]).strftime("%H:%M")
        out.setdefault(k, []).append(r["value"])
    return {k: sorted(v) for k, v in out.items()}


def test_stateless_sink_writes_every_line_and_restarts_cleanly(spark):
    src = _stream_source(spark)
    out = tempfile.mkdtemp(prefix="run-stateless-")

    def write(batch, batch_id):
        lines = batch.withColumn("window_start", F.window("ts", "1 minute")["start"])
        write_window_lines(lines, os.path.join(out, "files"), batch_id=batch_id)

    def run():
        q = (
            _lines_stream(spark, src).writeStream.foreachBatch(write)
            .option("checkpointLocation", os.path.join(out, "ck")).trigger(availableNow=True).start()
        )
        q.awaitTermination()

    run()
    back = read_window_lines(spark, os.path.join(out, "files"))
    assert _by_window(back) == {"00:00": ["a", "b", "c", "late"], "00:01": ["d"], "00:02": ["e", "f"]}
    files = {r["file"] for r in back.collect()}
    per_window = {}
    for f in files:
        w = f.split("window=")[1][:13]
        per_window[w] = per_window.get(w, 0) + 1
    assert per_window == {"20250101T0000": 3, "20250101T0001": 1, "20250101T0002": 2}
    run()
    again = read_window_lines(spark, os.path.join(out, "files"))
    assert {r["file"] for r in again.collect()} == files


def _start(stream):
    return stream.withColumn("window_start", F.window("ts", "1 minute")["start"])


def test_window_files_wait_for_close_and_gain_late_lines(spark):
    files = WindowFiles(spark, tempfile.mkdtemp(prefix="run-close-"))

    def deliver(batch, batch_id):
        files.stage(_start(batch), batch_id)
        files.stage(_start(batch), batch_id)  # as a replay does
        files.write()

    query = _lines_stream(spark, _stream_source(spark)).writeStream.foreachBatch(deliver).option("checkpointLocation", files.path("checkpoint"))
    query.trigger(availableNow=True).start().awaitTermination()
    read = lambda: _by_window(read_window_lines(spark, files.path("files"), ["r"]))
    first = ["a", "b", "c", "late"]
    assert read() == {"00:00": first, "00:01": ["d"]}
    # A new writer goes on where the last one stopped.
    WindowFiles(spark, files.root).write(END_OF_INPUT)
    assert read() == {"00:00": first, "00:01": ["d"], "00:02": ["e", "f"]}


def test_lines_of_a_half_kept_micro_batch_are_written_later(spark):
    files = WindowFiles(spark, tempfile.mkdtemp(prefix="run-half-"))
    at = dt.datetime(2025, 1, 1)
    lines = lambda *rows: spark.createDataFrame([("r", at + dt.timedelta(minutes=m), v) for m, v in rows], "folder STRING, window_start TIMESTAMP, value STRING")
    files.stage(lines((0, "a"), (5, "b")), 0)
    files.stage(lines((0, "c"), (1, "d"), (5, "e")), 1)
    files.stage(lines((0, "f")), 2)
    done = files.path("touched/batch=1/_SUCCESS")
    os.rename(done, files.path("held-back"))
    files.write(END_OF_INPUT)
    read = lambda: _by_window(read_window_lines(spark, files.path("files"), ["r"]))
    assert read() == {"00:00": ["a"], "00:05": ["b"]}
    os.rename(files.path("held-back"), done)
    files.write(END_OF_INPUT)
    assert read() == {"00:00": ["a", "c", "f"], "00:01": ["d"], "00:05": ["b", "e"]}


def test_closed_windows_are_final(spark):
    root, src = tempfile.mkdtemp(prefix="run-final-"), tempfile.mkdtemp(prefix="run-final-src-")
    # Made-up files of (second of the hour, line).  In the last one, a line is late,
    # and another comes just as its window is released.
    batches = [[(5, "a"), (59, "b")], [(30, "c"), (125, "d"), (125, "d")], [(200, "e")], [(10, "late"), (130, "just in time"), (195, "f"), (400, "g")]]
    for i, rows in enumerate(batches):
        ts = pa.array([dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s) for s, _ in rows], pa.timestamp("us", tz="UTC"))
        columns = {"ts": ts, "value": [v for _, v in rows], "offset": pa.array([s for s, _ in rows], pa.int64())}
        pq.write_table(pa.table(columns), f"{src}/{i}.parquet")
        os.utime(f"{src}/{i}.parquet", (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))

    def run():
        stream = spark.readStream.schema("ts TIMESTAMP, value STRING, offset BIGINT").option("maxFilesPerTrigger", 1).parquet(src)
        lines = _start(stream).withColumns({"folder": F.lit("r"), "partition": F.lit(0)})
        start_closing(lines, root, ["r"], availableNow=True).awaitTermination()
        return _by_window(read_window_lines(spark, f"{root}/files", ["r"]))

    # The line that is stored twice counts once; the last window stays open.
    expected = {"00:00": ["a", "b", "c"], "00:02": ["d", "just in time"], "00:03": ["e", "f"]}
    assert run() == expected
    assert run() == expected


def test_compaction_replaces_files_in_place(spark):
    root = tempfile.mkdtemp(prefix="run-compact-")
    rows = [("a", dt.datetime(2025, 1, 1, 0, m), f"v{m}{i}", b) for m in range(3) for i in range(2) for b in range(1 + (m > 0))]
    lines = spark.createDataFrame(rows, "route STRING, window_start TIMESTAMP, value STRING, batch BIGINT")
    sink = os.path.join(root, "sink")
    write_window_lines(lines, sink)
    read = lambda: sorted((r.file, r.value) for r in read_window_lines(spark, sink).collect())
    before = read()
    compact_windows(spark, sink, os.path.join(root, "copy"))
    after = read()
    assert [v for _, v in sorted(after, key=lambda r: r[1])] == sorted(v for _, v in before)
    assert len({f for f, _ in after}) == 3
    # The first window had one file, which stays.
    assert {f for f, v in after if v[1] == "0"} == {f for f, v in before if v[1] == "0"}
    compact_windows(spark, sink, os.path.join(root, "copy2"))
    assert read() == after
    # A run that stopped after it had removed a window's files is ended.
    lost = os.path.join(sink, "route=a", "window=20250101T0001")
    os.rename(lost, os.path.join(root, "lost"))
    compact_windows(spark, sink, os.path.join(root, "copy"))
    assert sorted(v for _, v in read()) == sorted(v for _, v in before)
