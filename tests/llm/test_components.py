import random

from parityflow.llm.components import components


def smallest_reachable(links):
    best = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(best[a], best[b])
            changed |= best[a] != low or best[b] != low
            best[a] = best[b] = low
    return best


def test_equals_brute_force(spark):
    random.seed(3)
    links = [(random.randrange(80), random.randrange(80)) for _ in range(45)]
    links += [(200 + i, 201 + i) for i in range(40)] + [(300, 300 + i) for i in range(1, 30)]
    found = components(spark.createDataFrame([*links, (5, None), (None, None), (900, 900)], "a long, b long"))
    expected = {n: c for n, c in smallest_reachable([x for x in links if x[0] != x[1]]).items()}
    assert {r.node: r.component for r in found.collect()} == expected


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
