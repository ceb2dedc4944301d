"""Reading a stored topic as a stream, each record position once."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from parityflow.sources.topic import TopicInput, batch_path, read_batches, start_stream

T0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)

# Three made-up files of (partition, offset, minutes after T0); the positions
# (0, 2) and (1, 1) are stored twice, also in a later file, and the last record is
# much older than those before it.
FILES = [
    [(0, 1, 0), (0, 2, 1), (1, 1, 1)],
    [(0, 2, 1), (0, 3, 5), (1, 2, 6), (0, 2, 1)],
    [(1, 1, 1), (0, 4, 9000), (1, 3, 31), (1, 4, -9000), (0, 3_000_000, 2)],
]


def _add(src, i, rows):
    table = pa.table(
        {
            "key": pa.array([f"k{o}".encode() for _, o, _ in rows], pa.binary()),
            "value": pa.array([b'{"uid":"u","dob":"01-01-2000"}' for _ in rows], pa.binary()),
            "topic": ["Test"] * len(rows),
            "partition": pa.array([p for p, _, _ in rows], pa.int32()),
            "offset": pa.array([o for _, o, _ in rows], pa.int64()),
            "timestamp": pa.array([T0 + dt.timedelta(minutes=m) for _, _, m in rows], pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * len(rows), pa.int32()),
        }
    )
    path = os.path.join(src, f"part {i}.parquet")
    pq.write_table(table, path)
    return path


def _positions(rows):
    return sorted((r["partition"], r["offset"]) for r in rows)


def _keep(root):
    return lambda records, n: records.write.mode("overwrite").parquet(batch_path(os.path.join(root, "rows"), n))


def _kept(spark, root):
    return read_batches(spark, os.path.join(root, "rows"), "partition INT, offset BIGINT").collect()


@pytest.mark.parametrize("most", [1, 3, 100])
def test_each_position_once_in_bounded_micro_batches(spark, most):
    src, root = tempfile.mkdtemp(prefix="run-src-"), tempfile.mkdtemp(prefix="run-out-")
    for i, rows in enumerate(FILES):
        _add(src, i, rows)
    start_stream(spark, TopicInput(src, max_records=most), root, _keep(root))
    rows = _kept(spark, root)
    expected = sorted({(p, o) for rows in FILES for p, o, _ in rows})
    assert _positions(rows) == expected
    sizes = [sum(r["batch"] == b for r in rows) for b in {r["batch"] for r in rows}]
    assert max(sizes) <= most and len(sizes) == -(-len(expected) // most)


def test_a_table_may_be_one_file_and_be_narrowed(spark):
    path, root = _add(tempfile.mkdtemp(prefix="run-src-"), 1, FILES[2]), tempfile.mkdtemp(prefix="run-out-")
    start_stream(spark, TopicInput(path, wanted=lambda positions: positions.where("partition = 1")), root, _keep(root))
    assert _positions(_kept(spark, root)) == [(1, 1), (1, 3), (1, 4)]


def test_a_run_tells_whether_it_has_ended(spark):
    path, root = _add(tempfile.mkdtemp(prefix="run-src-"), 1, FILES[0]), tempfile.mkdtemp(prefix="run-out-")
    assert start_stream(spark, TopicInput(path), root, _keep(root)).awaitTermination(5)
