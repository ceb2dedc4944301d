"""How the windowed text files are written, replaced and found again."""

import datetime as dt
import tempfile
from pathlib import Path

from parityflow.sources.text_files import read_window_lines, write_window_files, write_window_lines

SCHEMA = "route STRING, window_start TIMESTAMP, value STRING, batch BIGINT"
START = dt.datetime(2025, 1, 1)


def _lines(spark, *rows):
    return spark.createDataFrame([(route, START + dt.timedelta(minutes=m), value, batch) for route, m, value, batch in rows], SCHEMA)


def _files(root):
    """The text of every file below the windows, hidden ones too."""
    return {str(p.relative_to(root)): p.read_text() for p in Path(root).glob("route=*/**/*") if p.is_file()}


def test_tasks_make_one_file_for_each_folder_and_replace_it(spark):
    root = tempfile.mkdtemp(prefix="run-folders-")
    write_window_lines(_lines(spark, ("a", 0, "x", 1), ("a", 0, "x", 1), ("a", 0, "é", 2), ("b", 1, None, 1)), root)
    first, second = "route=a/window=20250101T0000", "route=b/window=20250101T0001"
    written = {f"{first}/batch=1/part-0.txt": "x\nx\n", f"{first}/batch=2/part-0.txt": "é\n", f"{second}/batch=1/part-0.txt": "\n"}
    assert _files(root) == written
    write_window_lines(_lines(spark, ("a", 0, "y", 0)), root, batch_id=1)
    assert _files(root) == written | {f"{first}/batch=1/part-0.txt": "y\n"}


def test_folders_with_other_files_are_replaced_as_a_whole(spark):
    root = tempfile.mkdtemp(prefix="run-others-")
    old = _lines(spark, ("a", 0, "old", 1)).selectExpr("value", "route", "'20250101T0000' AS window")
    old.write.mode("append").partitionBy("route", "window").text(root)
    # Neither can be written in a folder's name as it is.
    odd = [("a:b", 0, "colon", 1), (None, 0, "none", 1)]
    write_window_files(_lines(spark, ("a", 0, "new", 1), ("a", 1, "next", 1), *odd), root)
    assert sorted(r.value for r in read_window_lines(spark, root).collect()) == ["colon", "new", "next", "none"]


def test_lines_of_a_folder_may_come_in_many_parts(spark):
    root = tempfile.mkdtemp(prefix="run-parts-")
    lines = spark.range(25_000).selectExpr("IF(id % 5 = 0, 'a', 'b') AS route", "TIMESTAMP'2025-01-01' AS window_start", "string(id) AS value")
    write_window_files(lines, root)
    found = {name.partition("/")[0]: sorted(map(int, text.split())) for name, text in _files(root).items()}
    assert found == {"route=a": list(range(0, 25_000, 5)), "route=b": [i for i in range(25_000) if i % 5]}


def test_many_folders_are_listed_in_few_tasks(spark):
    root = tempfile.mkdtemp(prefix="run-listing-")
    write_window_files(_lines(spark, *(("a", m, str(m), 0) for m in range(200))), root)
    sc = spark.sparkContext
    sc.setJobGroup("listing", "list window folders")
    try:
        lines = read_window_lines(spark, root)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * sc.defaultParallelism
    assert lines.count() == 200
