import random
import re

import pytest

from parityflow.llm import jaccard_join
from parityflow.llm.jaccard_join import drop_similar, similar_documents

from test_components import smallest_reachable

SCHEMA = "doc_id long, text string, component string"


def shingles(text, n):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def made_up_texts():
    """Random texts with copies that differ in zero to many words."""
    random.seed(7)
    texts = [None, "", " \n\t", "one", "One", "two words", "TWO  words", "é Ä", "é ä", "same " * 300, "same " * 40]
    passage = " ".join(f"p{i}" for i in range(60))
    for length in (3, 5, 9, 20, 45, 90, 200, 700):
        for _ in range(4):
            words = [f"w{random.randrange(4000)}" for _ in range(length)]
            texts.append(" ".join(words))
            for edits in range(0, 1 + length // 12):
                copy = words[:]
                for _ in range(edits):
                    copy[random.randrange(length)] = f"x{random.randrange(10**6)}"
                if random.random() < 0.4:
                    copy = copy[random.randrange(1 + length // 15) :]
                texts.append("\n".join(copy))
    texts += [f"{passage} {' '.join(str(random.random()) for _ in range(i * 7))}" for i in range(12)]
    return [(i, t, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
@pytest.mark.parametrize("block_rows", [1024, 5])
def test_equals_brute_force(spark, monkeypatch, words, percent, block_rows):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block_rows)
    rows = made_up_texts()
    sets = {i: shingles(t, words) for i, t, _ in rows}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    best = smallest_reachable(links)
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), words=words, percent=percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), best.get(i, i)) for i, s in sets.items()}


def test_a_common_passage_joins_no_cluster(spark, monkeypatch):
    """Made-up texts that share a fifth of their words are never compared in full."""
    random.seed(3)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, f"{passage} {' '.join(f'w{random.randrange(10**9)}' for _ in range(240))}", "x") for i in range(300)]
    rows += [(1000 + i, f"{t} more", "x") for i, t, _ in rows[:5]]
    clusters = []
    pair_blocks = jaccard_join.pair_blocks

    def noted(found, key, *rest):
        clusters.append([r["count"] for r in found.groupBy(key).count().collect()])
        return pair_blocks(found, key, *rest)

    monkeypatch.setattr(jaccard_join, "pair_blocks", noted)
    found = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: i % 1000 for i, _, _ in rows}
    assert max(clusters[0]) > 2 and clusters[-1] == [2] * 5


def test_one_of_each_group_stays_with_its_columns(spark):
    rows = [(3, "a b c d e f", "x"), (1, "a b c d e f", None), (2, "other words", "y"), (None, "a b c d e f", "z"), (4, None, "x")]
    kept = drop_similar(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[1], rows[2], rows[3], rows[4]], key=repr)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
