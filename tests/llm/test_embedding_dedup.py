import math

import numpy as np
import pytest

from parityflow.llm import embedding_dedup
from parityflow.llm.embedding_dedup import similar_vectors

from test_components import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def made_up_vectors():
    """Random vectors with near copies, and some that can't be compared."""
    random = np.random.default_rng(5)
    rows = []
    for label in (0, 1, None):
        for _ in range(12):
            center = random.standard_normal(24)
            for noise in (0, 0, 0.05, 0.1, 0.2, 0.3, 0.4):
                rows.append(((center + noise * random.standard_normal(24)) * random.uniform(0.1, 9), label))
    rows = [(i, [float(np.float32(x)) for x in v], label, "x") for i, (v, label) in enumerate(rows)]
    twin = rows[0][1]
    odd = [None, [], [0.0] * 24, [None, *twin[1:]], [math.nan, *twin[1:]], [math.inf, *twin[1:]], twin, twin[:12], twin[:12]]
    return rows + [(1000 + i, v, 0, None) for i, v in enumerate(odd)]


def brute_force(rows):
    def unit(v):
        if not v or None in v or not all(map(math.isfinite, v)) or not any(v):
            return None
        v = np.array(v)
        return v / np.linalg.norm(v)

    units = {i: (unit(v), label) for i, v, label, _ in rows if label is not None and unit(v) is not None}
    return [
        (a, b) for a, (v, x) in units.items() for b, (w, y) in units.items()
        if a < b and x == y and len(v) == len(w) and v @ w >= 0.93
    ]


@pytest.mark.parametrize("block_rows", [1024, 3])
def test_finds_the_links_of_a_brute_force_search(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    rows = made_up_vectors()
    links = brute_force(rows)
    best = smallest_reachable(links)
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    expected = {i: sum(i in link for link in links) for i in found}
    assert {i: r.n_links for i, r in found.items()} == expected
    assert {i: r.component_id for i, r in found.items()} == {i: best.get(i, i) for i in found}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_vectors_of_other_widths_hide_no_links(spark):
    random = np.random.default_rng(6)
    rows = []
    for width, pairs in ((16, 150), (8, 300)):
        for center in random.standard_normal((pairs, width)):
            rows += [center.tolist(), (center + 0.02 * random.standard_normal(width)).tolist()]
    rows = [(i, [float(np.float32(x)) for x in v], 0, None) for i, v in enumerate(rows)]
    links = brute_force(rows)
    found = {r.vec_id: r.n_links for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: sum(i in link for link in links) for i in found}


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
