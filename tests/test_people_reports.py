"""What was known of people over time, and the gaps of a stored topic, against
plain Python models."""

import datetime as dt
from collections import defaultdict

import brute_force as bf
import pytest
from pyspark.sql import functions as F
from test_topic_reports import model

from parityflow.operators.gaps import missing_stretches
from parityflow.operators.history import versions
from parityflow.plans import messages, people


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _records(m):
    """Each person's valid records in order of time, offset and partition."""
    found = defaultdict(list)
    for (partition, offset), v in m.items():
        if v["reason"] is None:
            found[v["fields"]["uid"]].append((_utc(v["ts"]), offset, partition, v["fields"]))
    return {uid: sorted(rows, key=lambda r: r[:3]) for uid, rows in found.items()}


def _history(rows):
    last = {r[0]: tuple(r[3][f] for f in ("name", "address", "dob")) for r in rows}
    out = []
    for ts, details in sorted(last.items(), key=lambda x: x[0]):
        if not out or out[-1][0] != details:
            out.append((details, ts))
    ends = [ts for _, ts in out[1:]] + [None]
    return [(*details, ts, end) for (details, ts), end in zip(out, ends)]


def test_people_history(spark, model):
    d, _, m = model
    want = {(uid, *v) for uid, rows in _records(m).items() for v in _history(rows)}
    got = [tuple(r) for r in people.people_history(spark, d).collect()]
    assert len(got) == len(want) and set(got) == want


def test_versions_go_on_over_hours(spark):
    # Made-up people: details that stay, return, or are null, over many hours.
    rows = [(u, dt.datetime(2025, 3, 3) + dt.timedelta(minutes=17 * i), i, 0, [None, "a", "b"][(i * u // 7) % 3]) for u in range(1, 6) for i in range(60)]
    df = spark.createDataFrame(rows, "uid long, timestamp timestamp, offset long, partition int, name string")
    df = df.withColumn("address", F.lit(None).cast("string")).withColumn("dob", F.lit("01-01-2000"))
    want = set()
    for u in range(1, 6):
        own = [(ts, o, p, {"name": n, "address": None, "dob": "01-01-2000"}) for x, ts, o, p, n in rows if x == u]
        want |= {(u, *v) for v in _history(own)}
    assert {tuple(r) for r in versions(df).collect()} == want


def test_birthday_job(spark, model):
    d, _, m = model
    want = set()
    for uid, rows in _records(m).items():
        for day in (dt.date(2025, 3, 4) + dt.timedelta(days=i) for i in range(7)):
            known = [r for r in rows if r[0].date() < day]
            if known:
                born = bf.born_of(known[-1][3]["dob"])
                age = bf.age_of(born, day)
                if age != bf.age_of(born, day - dt.timedelta(days=1)):
                    want.add((day, uid, age, "odd" if age % 2 else "even", bf.encode(known[-1][3], age)))
    got = [tuple(r) for r in people.birthday_job(spark, d).collect()]
    assert len(got) == len(want) and set(got) == want


def _gaps(raw):
    stored = defaultdict(dict)
    for r in raw:
        stored[r["topic"], r["partition"]][r["offset"]] = _utc(r["timestamp"])
    for key, times in stored.items():
        offsets = sorted(times)
        for a, b in zip(offsets, offsets[1:]):
            if b > a + 1:
                yield (*key, a + 1, b - 1, b - a - 1, times[a], times[b])


@pytest.mark.parametrize("stretch", [7, 1_000_000])
def test_missing_offsets(spark, model, stretch):
    d, raw, _ = model
    got = [tuple(r) for r in missing_stretches(messages.table(spark, d, "topic_records"), stretch).collect()]
    want = set(_gaps(raw))
    assert len(got) == len(want) and set(got) == want


def test_history_broadcasts_no_table_of_people(spark, capsys):
    details = [f"string(id) AS {c}" for c in ("uid", "name", "address", "dob")]
    versions(spark.range(9).selectExpr(*details, "timestamp_seconds(id) AS timestamp", "id AS offset", "0 AS partition")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
