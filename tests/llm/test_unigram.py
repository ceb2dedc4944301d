import math
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parityflow.llm.unigram import MODEL, DoubleArrayTrie, decode_pieces, encode_pieces, unigram


@pytest.fixture(scope="module")
def model():
    return unigram(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def _ids(found):
    return memoryview(found).cast("I").tolist()


@given(st.lists(st.text()))
@settings(max_examples=100, deadline=None)
def test_texts_together_equal_each_alone(model, texts):
    data = [t.encode() for t in texts]
    assert model.segment(data) == [model.segment([d])[0] for d in data]
    assert model.encode_all(texts) == [model.encode(t) for t in texts]


def test_trie_finds_every_prefix():
    random.seed(1)
    keys = {bytes(random.choice(b"\x00ab\xff") for _ in range(random.randrange(1, 7))): i for i in range(300)}
    trie = DoubleArrayTrie(keys)
    for _ in range(500):
        text = bytes(random.choice(b"\x00ab\xff") for _ in range(9))
        assert list(trie.prefixes(text, 1)) == [(e, keys[text[1:e]]) for e in range(2, 10) if text[1:e] in keys]


@given(st.text())
@settings(max_examples=300, deadline=None)
def test_round_trip(model, text):
    assert model.decode(model.encode(text)) == text


def test_best_pieces_equal_an_exhaustive_search(model):
    known = {p: s for p, s in zip(model.pieces, model.scores, strict=True) if p}
    known |= {model.pieces[i]: model.scores[i] for i in model.trie.value if i >= 0}

    def best(text):
        return max((known[text[:i]] + best(text[i:]) for i in range(1, len(text) + 1) if text[:i] in known), default=-math.inf) if text else 0.0

    for text in (" the", " thinking", "été", " a▁b", "  two", "世界𝄞"):
        ids = _ids(model.segment([text.encode()])[0])
        assert b"".join(model.pieces[i] for i in ids) == text.encode()
        assert math.isclose(sum(model.scores[i] for i in ids), best(text.encode()))


def test_words_are_separate(model):
    for text in ("one  two\n three   ", "\n\n", " ", "a\n b", "x" * 50):
        whole = _ids(model.segment([(" " + text).encode()])[0])
        assert math.isclose(sum(model.scores[i] for i in whole), sum(model.scores[i] for i in _ids(model.encode(text))))


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "𝄞 tabs\t\x00 " * 3000, None), (None, "a", "x")]
    decoded = decode_pieces(encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids string"))).collect()
    assert [(r.doc_id, r.text) for r in decoded] == [(i, t or "") for i, t, _ in rows]
    assert decoded[2].byte_pieces >= 4 * 3000
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string")).count() == 0
