import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from parityflow.llm.resampling import gram_buckets, resample

SCHEMA = "doc_id long, text string, score string"
WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def features_of(text, longest):
    words = words_of(text)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, longest, percent, least, buckets=10_000):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    source = Counter(bucket(f) for _, text, _ in docs for f in features_of(text, longest))
    aim = Counter(bucket(f) for text in target for f in features_of(text, longest))
    s, t = sum(source.values()), sum(aim.values())
    rows = []
    for doc_id, text, _ in docs:
        found = [bucket(f) for f in features_of(text, longest)]
        gains = [math.floor(1000 * math.log((aim[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r, d in zip(rows, docs, strict=True) if len(words_of(d[1])) >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


DOCS = [(1, None, "x"), (2, "", "x"), (3, " ... ", None), (4, "Éa éa ÉA a\0b 😀 x", "x"), (5, "word " * 5000, "x")] + [
    (10 + i, f"The cat {i % 7} sat, on the MAT{i % 3}; naïve\tand {'red ' * (i % 5)}end", "x") for i in range(300)
]
TARGET = ["the cat sat", None, "red red mat1 end", ""]


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_brute_force(spark, longest):
    docs, target = spark.createDataFrame(DOCS, SCHEMA).repartition(4), spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = resample(docs, target, percent=30, least_words=8, longest=longest)
    rows = sorted(tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect())
    assert rows == brute_force(DOCS, TARGET, longest, 30, 8)


def test_buckets_of_runs_stay_inside_their_text():
    texts = pa.array(["Other É", "a b", None, "c", "B c d", "É"]).slice(1, 4)
    buckets, text, words = gram_buckets(texts, 2, 1 << 32)
    expected = [(zlib.crc32(f.encode()), i) for i, t in enumerate(["a b", "", "c", "b c d"]) for f in features_of(t, 2)]
    assert sorted(zip(buckets.tolist(), text.tolist(), strict=True)) == sorted(expected)
    assert words.tolist() == [2, 0, 1, 3]


def test_repeated_rows_and_empty_tables(spark):
    target = spark.createDataFrame([], "text string")
    assert resample(spark.createDataFrame([], SCHEMA), target).count() == 0
    rows = [(None, "one two three", "x"), (None, "one two three", "x"), (7, "one two three", "x"), (7, "four", "x")]
    found = resample(spark.createDataFrame(rows, SCHEMA), target, percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
