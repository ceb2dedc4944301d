import random

import numpy as np
import pytest

from parityflow.llm import suffix_dedup
from parityflow.llm.suffix_dedup import anchored, common_prefixes, cut_repeats, drop_repeats, first_documents, suffix_ranks

SCHEMA = "doc_id long, text string, spans string"


def brute_force(rows, size=50):
    """Each document's bytes that stay, and the number of removed runs."""
    first = {}
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            if doc_id is not None:
                first[data[i : i + size]] = min(doc_id, first.get(data[i : i + size], doc_id))
    found = {}
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - size + 1):
            if doc_id is not None and first[data[i : i + size]] < doc_id:
                gone[i : i + size] = [True] * size
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found[doc_id] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), runs)
    return found


def made_up_texts():
    """Random texts that share passages, some repeating themselves."""
    random.seed(9)
    words = lambda n: " ".join(random.choice(("été", "and", "rain", "of", "x\x00y", "tower", "ß")) + random.choice("abcdef") for _ in range(n))
    passages = [words(n) for n in (6, 9, 12, 15, 40, 200)]
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 51, "a" * 400, "ab" * 300, "\n" * 120]
    for i in range(60):
        text = " ".join(random.choice((words(random.randrange(1, 60)), random.choice(passages))) for _ in range(random.randrange(1, 6)))
        texts += [text] * (1 + (i % 9 == 0))
        cut = random.randrange(len(text))
        texts.append(text[:cut] + "é" + text[cut + random.randrange(3) :])
    order = list(range(len(texts)))
    random.shuffle(order)
    return [(i * 3, t, "x") for i, t in zip(order, texts, strict=True)] + [(None, texts[-1], "x")]


def test_ranks_and_prefixes_equal_sorted_strings():
    random.seed(4)
    data = np.frombuffer(("".join(random.choice("ab") for _ in range(700)) + "abcab" * 60).encode(), np.uint8)
    raw = data.tobytes()
    ranks = suffix_ranks(data, 50)
    strings = [raw[i : i + 50] for i in range(len(raw) - 49)]
    ordered = sorted(strings)
    assert [s for _, s in sorted(zip(ranks.tolist(), strings, strict=False))] == ordered
    order = np.argsort(ranks[: len(strings)], kind="stable")
    shared = common_prefixes(data, order, np.arange(0, len(data), 20), 50)
    for i in range(1, len(order)):
        a, b = strings[order[i - 1]], strings[order[i]]
        assert shared[i] == next((n for n in range(50) if a[n] != b[n]), 50)


def test_equal_strings_have_equal_anchors():
    texts = [t.encode() + b"\n" for _, t, _ in made_up_texts() if t]
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.cumsum([0, *map(len, texts)])
    begin, count, place, hashes = anchored(data, starts, 50)
    anchors = {}
    for b, n, p, h in zip(begin.tolist(), count.tolist(), place.tolist(), hashes.tolist(), strict=True):
        for i in range(b, b + n):
            assert i <= p <= i + 34
            assert anchors.setdefault(data[i : i + 50].tobytes(), (p - i, h)) == (p - i, h)
    assert count.sum() == sum(max(0, len(t) - 50) for t in texts)


@pytest.mark.parametrize("slice_bytes", [1 << 20, 300])
def test_slices_are_merged(slice_bytes):
    random.seed(6)
    pieces = ["".join(random.choice("ab") for _ in range(4)) * 30 for _ in range(30)]
    data = np.frombuffer("".join(p[:60] for p in pieces).encode(), np.uint8)
    docs = np.array(random.sample(range(100), 30))
    found = first_documents(data, np.arange(30) * 60, np.full(30, 11), docs, 50, slice_bytes)
    first = {}
    for p, d in zip(pieces, docs.tolist(), strict=True):
        for i in range(11):
            first[p[i : i + 50]] = min(d, first.get(p[i : i + 50], d))
    assert found.tolist() == [first[p[i : i + 50]] for p in pieces for i in range(11)]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_equals_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    rows = made_up_texts()
    found = {r.id: (bytes(r.kept), len(r.spans)) for r in cut_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == brute_force(rows)


def test_columns_stay(spark):
    passage = "A passage that is long enough to count as repeated here."
    rows = [(2, f"é {passage} end", "x"), (1, passage, None), (3, None, "y"), (1, passage, None)]
    kept = drop_repeats(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "spans"]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(2, "é  end", "x"), *rows[1:]], key=repr)


def test_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
