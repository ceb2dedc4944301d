import random

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from parityflow.llm.toxicity import (
    FUZZY_LETTERS, Automaton, ToxicityModel, drop_toxic, fit_toxicity, hit_features, is_held_out, score_toxicity,
)


def distance(a, b):
    """The Levenshtein distance of two words."""
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_equals_edit_distances():
    random.seed(1)
    terms = ("abca", "abcab", "bcabcb", "été", "cccccc")
    words = {"".join(random.choice("abcé") for _ in range(random.randrange(1, 9))) for _ in range(4000)}
    for term in terms:  # and words close to the terms
        for i in range(len(term) + 1):
            words |= {term[:i] + c + term[i:] for c in "abx"} | {term[:i] + term[i + 1 :], term[:i] + "z" + term[i + 1 :]}
    words = sorted(words - {""})
    codes = np.frombuffer(" ".join(words).upper().encode("utf-32-le"), np.uint32)
    begin, _, edits = Automaton.of(terms).hits(codes)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
    found = {words[starts.index(b)]: e for b, e in zip(begin.tolist(), edits.tolist(), strict=True)}
    expected = {}
    for word in words:
        if any(word.startswith(t) for t in terms):
            expected[word] = 0
        elif any(len(t) >= FUZZY_LETTERS and distance(word, t) == 1 for t in terms):
            expected[word] = 1
    assert found == expected


def test_terms_of_any_script_are_found():
    texts = pa.array(["너는 바보야", "그는 학생", "この 馬鹿者 が", "plain"])
    assert hit_features(texts, ("바보", "馬鹿"))[:, 0].astype(bool).tolist() == [True, False, True, False]


def test_quotation_is_told_from_abuse():
    texts = pa.array(["you foobar", 'the note "foobar" was read', "she called him a foobar", "a fobar!", None, "", "foobar " * 9000])
    found = hit_features(texts, ("foobar",))
    assert [tuple(row > 0) for row in found] == [
        (True, False, False, True), (False, False, True, False), (False, False, True, False), (False, True, False, False),
        (False,) * 4, (False,) * 4, (True, False, False, True),
    ]


def test_held_out_accuracy(spark):
    read = lambda name: spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet")
    docs, labels = read("documents"), read("labels")
    scored = score_toxicity(docs.drop("lang", "source"), fit_toxicity(docs, labels)).join(labels, "doc_id").where(is_held_out("doc_id"))
    right = scored.groupBy("toxic").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int")).alias("share"))
    share = {r.toxic: r.share for r in right.collect() if r.toxic is not None}
    assert share[0] > 0.98 and share[1] > 0.8


def test_terms_of_a_rare_language_are_learned(spark):
    """Made-up texts: few toxic ones are in another language, and near copies
    of one toxic text have a word of their own."""
    random.seed(2)
    some = lambda begin: " ".join(begin + "".join(random.choices("abcdefgh", k=2)) for _ in range(12))
    texts = [(some("word"), 0) for _ in range(1200)] + [(some("word") + " blockhead", 1) for _ in range(500)]
    texts += [(some("parola"), 0) for _ in range(60)] + [(some("parola") + " zuccone", 1) for _ in range(10)]
    copied = " ".join("word" + "".join(random.choices("abcdefgh", k=2)) for _ in range(60))
    texts += [(f"{copied} innocent {copied[::-1]} blockhead {i}", 1) for i in range(12)]
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.drop("text"))
    assert model.terms == ("blockhead", "zuccone")
    assert (model.score(pa.array(["parola zuccone", "parola", "word innocent"])) >= 0.5).tolist() == [True, False, False]


@pytest.mark.parametrize("labelled", [[], [(1, 1), (2, None), (None, 0)]])
def test_without_both_classes_all_documents_stay(spark, labelled):
    docs = spark.createDataFrame([(1, "a", "x"), (2, None, "x"), (None, "", None), (1, "a", "x")], "doc_id long, text string, toxicity string")
    kept = drop_toxic(docs, spark.createDataFrame(labelled, "doc_id long, toxic int"))
    assert kept.columns == docs.columns
    assert kept.count() == 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_toxicity(docs, ToxicityModel(("term",))).count() == 0
