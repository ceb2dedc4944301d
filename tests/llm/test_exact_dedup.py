import hashlib

from parityflow.llm.exact_dedup import FEW_COPIES, drop_copies, label_copies

SCHEMA = "doc_id long, text string, kept string"


def brute_force(rows, best):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    found = []
    for doc_id, text, _ in rows:
        same = groups[text or ""]
        keep = best((i for i in same if i is not None), default=None)
        found.append((doc_id, keep, len(same), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(found, key=repr)


def odd_rows():
    return [
        (1, "a", "x"),
        (2, "a", None),
        (3, None, "x"),
        (4, "", "x"),
        (5, "A", "x"),
        (6, "long " * 5000, "x"),
        (7, "long " * 5000, "x"),
        (8, "long " * 5000 + "!", "x"),
        (9, "é", "x"),
        (9, "é", "x"),
        (None, "only", "x"),
        *((100 + i, "many", "x") for i in range(FEW_COPIES + 5)),
    ]


def test_equals_brute_force(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    for keep, best in (("smallest", min), ("largest", max)):
        got = label_copies(docs, keep=keep).collect()
        assert sorted((tuple(r) for r in got), key=repr) == brute_force(rows, best)


def test_kept_rows_have_their_columns_unchanged(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 6, 8, 9, 9, 100]


def test_empty_table(spark):
    assert label_copies(spark.createDataFrame([], SCHEMA)).count() == 0
