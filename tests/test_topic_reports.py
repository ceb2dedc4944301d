"""The topic reports against a record-at-a-time Python model, on the
smallest stored tables and on the copy with nulls and repeated keys."""

import datetime as dt
import os

import brute_force as bf
import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from parityflow.plans import messages as M

AS_OF = dt.date(2025, 3, 10)


def _dirs():
    out = [data_dir("sf0.001")]
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=_dirs(), ids=os.path.basename)
def model(request):
    d = request.param
    raw = pq.read_table(os.path.join(d, "topic_records.parquet")).to_pylist()
    records = bf.distinct_records(raw)
    out = {}
    for r in records:
        k = (r["partition"], r["offset"])
        value = bf.text_of(r["value"])
        reason, fields = bf.decode(value)
        m = {"key": bf.text_of(r["key"]), "value": value, "reason": reason, "fields": fields, "ts": r["timestamp"]}
        if reason is None:
            born = bf.born_of(fields["dob"])
            age = bf.age_of(born, AS_OF)
            m.update(born=born, age=age, route="even" if age % 2 == 0 else "odd", encoded=bf.encode(fields, age))
        out[k] = m
    return d, raw, out


def _by_key(df):
    rows = df.collect()
    got = {(r["partition"], r["offset"]): r for r in rows}
    assert len(got) == len(rows), "one row per record"
    return got


def test_message_projection(spark, model):
    d, _, m = model
    got = _by_key(M.message_projection(spark, d))
    assert set(got) == set(m)
    for k, r in got.items():
        assert (r["key"], r["value"]) == (m[k]["key"], m[k]["value"])


def test_rejected_messages(spark, model):
    d, _, m = model
    got = _by_key(M.rejected_messages(spark, d))
    exp = {k: v for k, v in m.items() if v["reason"] is not None}
    assert set(got) == set(exp)
    for k, r in got.items():
        assert r["reason"] == exp[k]["reason"], exp[k]["value"]
        assert (r["key"], r["value"]) == (exp[k]["key"], exp[k]["value"])


def test_decode_and_valid_records(spark, model):
    d, _, m = model
    decoded = _by_key(M.decode_records(spark, d))
    exp = {k: v for k, v in m.items() if v["reason"] in (None, "missing_dob", "bad_dob", "missing_uid")}
    assert set(decoded) == set(exp)
    for k, r in decoded.items():
        f = exp[k]["fields"]
        assert (r["uid"], r["name"], r["address"], r["dob"], r["age_in"]) == (
            f["uid"], f["name"], f["address"], f["dob"], f["age_in"]
        )
    valid = _by_key(M.valid_records(spark, d))
    assert set(valid) == {k for k, v in m.items() if v["reason"] is None}
    rejected = _by_key(M.rejected_messages(spark, d))
    assert set(valid) | set(rejected) == set(m) and not (set(valid) & set(rejected))


def test_birth_dates(spark, model):
    d, _, m = model
    got = _by_key(M.birth_dates(spark, d))
    exp = {
        k: v for k, v in m.items()
        if v["reason"] in (None, "bad_dob", "missing_uid") and v["fields"]["dob"] is not None
    }
    assert set(got) == set(exp)
    for k, r in got.items():
        dob = exp[k]["fields"]["dob"]
        want = bf.born_of(dob) if bf.DOB_RE.fullmatch(dob) else None
        assert r["born"] == want, dob


def test_age_encode_and_routes(spark, model):
    d, _, m = model
    valid = {k: v for k, v in m.items() if v["reason"] is None}
    ages = _by_key(M.age_enrichment(spark, d))
    assert {k: (r["born"], r["age"]) for k, r in ages.items()} == {k: (v["born"], v["age"]) for k, v in valid.items()}
    enc = _by_key(M.encode_records(spark, d))
    assert {k: r["value"] for k, r in enc.items()} == {k: v["encoded"] for k, v in valid.items()}
    split = _by_key(M.tagged_split(spark, d))
    assert {k: r["route"] for k, r in split.items()} == {k: v["route"] for k, v in valid.items()}
    even = _by_key(M.filter_even(spark, d))
    odd = _by_key(M.filter_odd(spark, d))
    assert set(even) == {k for k, v in valid.items() if v["route"] == "even"}
    assert set(odd) == {k for k, v in valid.items() if v["route"] == "odd"}
    for k, r in {**even, **odd}.items():
        assert (r["key"], r["value"]) == (valid[k]["fields"]["uid"], valid[k]["encoded"])


def test_routed_messages_rekey_and_values(spark, model):
    d, _, m = model
    valid = {k: v for k, v in m.items() if v["reason"] is None}
    got = _by_key(M.routed_messages(spark, d))
    assert set(got) == set(valid)
    for k, r in got.items():
        v = valid[k]
        ts = v["ts"].astimezone(dt.timezone.utc).replace(second=0, microsecond=0, tzinfo=None)
        assert (r["route"], r["key"], r["value"]) == (v["route"], v["fields"]["uid"], v["encoded"])
        assert r["window_start"].replace(tzinfo=None) == ts
    rekeyed = _by_key(M.rekey_by_uid(spark, d))
    assert {k: (r["input_key"], r["key"]) for k, r in rekeyed.items()} == {
        k: (v["key"], v["fields"]["uid"]) for k, v in valid.items()
    }
    lines = _by_key(M.value_projection(spark, d))
    assert {k: (r["route"], r["value"]) for k, r in lines.items()} == {
        k: (v["route"], v["encoded"]) for k, v in valid.items()
    }


def test_live_routing_and_drift(spark, model):
    d, _, m = model
    valid = {k: v for k, v in m.items() if v["reason"] is None}
    live = _by_key(M.routed_as_processed(spark, d))
    drift = _by_key(M.replay_route_drift(spark, d))
    exp_drift = set()
    for k, v in valid.items():
        day = v["ts"].astimezone(dt.timezone.utc).date()
        age = bf.age_of(v["born"], day)
        route = "even" if age % 2 == 0 else "odd"
        assert (live[k]["as_of"], live[k]["age"], live[k]["route"]) == (day, age, route)
        if route != v["route"]:
            exp_drift.add(k)
            assert (drift[k]["live_route"], drift[k]["replay_route"]) == (route, v["route"])
    assert set(drift) == exp_drift


def test_resume_from_commits(spark, model):
    d, raw, m = model
    commits = pq.read_table(os.path.join(d, "offset_commits.parquet")).to_pylist()
    last = {}
    for c in commits:
        k = (c["topic"], c["partition"])
        if k not in last or c["batch_id"] > last[k][0]:
            last[k] = (c["batch_id"], c["next_offset"])
    first = {}
    for r in raw:
        k = (r["topic"], r["partition"])
        first[k] = min(first.get(k, r["offset"]), r["offset"])
    resume = {k: last[k][1] if k in last else first[k] for k in set(last) | set(first)}
    got = _by_key(M.resume_from_commits(spark, d))
    exp = {k: v for k, v in m.items() if k[1] >= resume[("Test", k[0])]}
    assert set(got) == set(exp)
    for k, r in got.items():
        assert (r["route"], r["reason"]) == (exp[k].get("route"), exp[k]["reason"])


def test_reject_reasons_by_day(spark, model):
    d, _, m = model
    per_day, per_reason = {}, {}
    for v in m.values():
        day = v["ts"].astimezone(dt.timezone.utc).date()
        per_day[day] = per_day.get(day, 0) + 1
        if v["reason"] is not None:
            per_reason[(day, v["reason"])] = per_reason.get((day, v["reason"]), 0) + 1
    got = {(r["day"], r["reason"]): (r["rejected"], r["records"]) for r in M.reject_reasons_by_day(spark, d).collect()}
    assert got == {k: (n, per_day[k[0]]) for k, n in per_reason.items()}


def test_live_route_counts_and_leftovers(spark, model):
    d, _, m = model
    counts, people = {}, {}
    for (partition, offset), v in m.items():
        if v["reason"] is None:
            day = v["ts"].astimezone(dt.timezone.utc).date()
            route = "even" if bf.age_of(v["born"], day) % 2 == 0 else "odd"
            counts[day, route] = counts.get((day, route), 0) + 1
            people.setdefault(v["fields"]["uid"], []).append(((v["ts"], offset, partition), route))
    assert {(r["day"], r["route"]): r["records"] for r in M.live_route_counts(spark, d).collect()} == counts
    expected = {}
    for uid, records in people.items():
        current = max(records)[1]
        left = [place[0] for place, route in records if route != current]
        if left:
            other = "odd" if current == "even" else "even"
            expected[uid] = (current, other, len(left), max(left).astimezone(dt.timezone.utc).replace(tzinfo=None))
    assert {r["uid"]: tuple(r)[1:] for r in M.route_leftovers(spark, d).collect()} == expected


def test_commit_delay(spark, model):
    d, raw, _ = model
    commits = {}
    for c in pq.read_table(os.path.join(d, "offset_commits.parquet")).to_pylist():
        commits.setdefault((c["topic"], c["partition"]), {})[c["batch_id"]] = (c["next_offset"], c["committed_at"])
    delays = {}
    for r in bf.distinct_records(raw, topic=None):
        log = sorted(commits.get((r["topic"], r["partition"]), {}).items())
        at = next((at for _, (offset, at) in log if offset > r["offset"]), None)
        day = r["timestamp"].astimezone(dt.timezone.utc).date()
        seconds = None if at is None else (at - r["timestamp"]) // dt.timedelta(seconds=1)
        delays.setdefault((r["topic"], day), []).append(seconds)
    expected = {}
    for key, found in delays.items():
        known = sorted(s for s in found if s is not None)
        at = lambda percent: known[-(-percent * len(known) // 100) - 1] if known else None
        expected[key] = (len(known), len(found) - len(known), at(50), at(95), at(100))
    assert {(r["topic"], r["day"]): tuple(r)[2:] for r in M.commit_delay(spark, d).collect()} == expected
