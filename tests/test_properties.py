"""Properties that hold for any input text."""

import json

import brute_force as bf
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parityflow.operators.people import routed
from parityflow.operators.records import classify, rejects

FIELD = st.sampled_from(["uid", "name", "address", "dob", "age", "UID", "email"])
SCALAR = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=12),
    st.sampled_from(["15-06-1990", "29-02-2001", "31-04-1990", "01-01-0000", "5-6-1990", "12"]),
)
OBJECT = st.dictionaries(FIELD, st.one_of(SCALAR, st.lists(SCALAR, max_size=2)), max_size=5)
TEXT = st.one_of(
    OBJECT.map(lambda d: json.dumps(d, ensure_ascii=False)),
    OBJECT.map(lambda d: json.dumps(d)[:-1]),
    st.text(max_size=30),
    st.none(),
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_every_message_is_routed_or_rejected_as_the_model_says(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "offset BIGINT, value STRING").select(
        F.lit(0).alias("partition"), "offset", F.lit(None).cast("string").alias("key"), "value"
    )
    c = classify(df).cache()
    got = {r["offset"]: r["reason"] for r in rejects(c).collect()}
    for r in routed(c, "2025-03-10").collect():
        assert r["offset"] not in got
        got[r["offset"]] = None
        assert json.loads(r["value"])["uid"] == r["key"]
        assert list(json.loads(r["value"])) == ["uid", "name", "address", "dob", "age"]
    assert set(got) == set(range(len(values)))
    for i, v in enumerate(values):
        assert got[i] == bf.decode(v)[0], v


def test_encoded_records_decode_to_the_same_fields(spark):
    # Made-up records with characters that need escaping.
    values = [
        '{"uid":"u1","name":"a\\"b\\\\c\\u0001","address":"l\\nm","dob":"15-06-1990"}',
        '{"uid":"ü","name":"🙂","dob":"29-02-2000"}',
    ]
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], "partition INT, offset BIGINT, key STRING, value STRING")
    out = routed(classify(df), "2025-03-10")
    first = {r["offset"]: r["value"] for r in out.collect()}
    again = spark.createDataFrame([(0, k, None, v) for k, v in first.items()], "partition INT, offset BIGINT, key STRING, value STRING")
    # The encoded record carries an age, which is overwritten on the way in.
    second = {r["offset"]: r["value"] for r in routed(classify(again), "2025-03-10").collect()}
    assert first == second
