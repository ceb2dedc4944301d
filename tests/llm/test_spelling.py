import random
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from parityflow.llm import spelling
from parityflow.llm.spelling import group_variants, joined_crc, word_counts


def one_edit(a, b):
    """Whether one code point inserted, deleted or replaced makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def brute_force(counts):
    rows, forms = {}, {}
    for word, n in counts.items():
        near = sorted(((-counts[x], x) for x in counts if one_edit(word, x)))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        forms[word] = form
        rows[word] = (form, n, len(near), counts[form] if form else None)
    found = []
    for word, (form, n, n_near, form_n) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.append((word, form, root, n, n_near, form_n))
    return sorted(found)


def rows_of(df):
    return sorted(tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect())


def made_up_words(seed, size):
    random.seed(seed)
    letters = "abéÿ"
    words = {"".join(random.choices(letters, k=random.choice([5, 5, 6, 7, 8, 9, 13]))) for _ in range(size)}
    for word in sorted(words)[: size // 2]:
        at = random.randrange(len(word) + 1)
        words |= {word[:at] + random.choice(letters) + word[at:], word[:at] + random.choice(letters) + word[at + 1 :]}
    return {w: random.choice([3, 3, 4, 7, 9, 20, 50, 300]) for w in sorted(words) if len(w) >= 5}


def test_variants_equal_brute_force(spark):
    counts = made_up_words(1, 500) | {"a" * 400: 3, "a" * 401: 9, "aaaaa": 100, "aaaaaa": 4}
    words = spark.createDataFrame([*counts.items(), (None, 5), ("abc", 9)], "word string, n long")
    assert rows_of(group_variants(words)) == brute_force(counts)


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_ROWS", 4)
    monkeypatch.setattr(spelling, "CALL_ROWS", 300)
    monkeypatch.setattr(spelling, "TILE_CHARS", 100)
    counts = made_up_words(2, 300)
    assert rows_of(group_variants(spark.createDataFrame([*counts.items()], "word string, n long"))) == brute_force(counts)


def test_counts_equal_a_plain_count_with_misspellings(spark):
    random.seed(4)
    texts = ["Hello hello, WORLD worlds Été été×x naïveté 漢字abcde don't", None, "", "123 ...", "x" * 9000 + " tail"]
    texts += [" ".join(random.choices(["spelling", "Mistakes", "étaient", "words", "of", "Straße"], k=60)) for _ in range(80)]
    expected = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            expected[word if h % 7 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string").repartition(3)
    found = {r.word: r.n for r in word_counts(docs, typo_rate=7).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 5}


@given(st.lists(st.tuples(st.binary(max_size=9), st.binary(max_size=40)), min_size=1))
@settings(max_examples=100, deadline=None)
def test_joined_crc(pairs):
    first, second = (np.array([zlib.crc32(p[i]) for p in pairs], np.uint32) for i in (0, 1))
    found = joined_crc(first, second, np.array([len(p[1]) for p in pairs]))
    assert found.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_empty_tables(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert word_counts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
