import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parityflow.llm.best_fit import END_ID, SumIndex, pack_whole_documents, plan_sequences
from parityflow.llm.tokens import StretchIds, byte_merges, tokenizer_path

SCHEMA = "doc_id long, text string, length string"


def fewest(lengths, capacity):
    """The least number of sequences, by trying every assignment."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + lengths[i] <= capacity:
                place(i + 1, [*bins[:b], bins[b] + lengths[i], *bins[b + 1 :]])
        place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best


@given(st.lists(st.integers(1, 12), min_size=1, max_size=9))
@settings(max_examples=200, deadline=None)
def test_plan_uses_every_piece_once_and_at_most_one_sequence_too_many(lengths):
    fills = plan_sequences(np.bincount(lengths, minlength=13), 12)
    held = [n for times, lengths in fills for n, often in lengths for _ in range(times * often)]
    assert sorted(held) == sorted(lengths)
    assert all(sum(n * often for n, often in h) <= 12 for _, h in fills)
    assert sum(times for times, _ in fills) <= fewest(sorted(lengths, reverse=True), 12) + 1


@given(st.lists(st.integers(0, 3), min_size=15, max_size=15), st.integers(1, 14))
@settings(max_examples=300, deadline=None)
def test_complement_fills_the_gap_exactly(counts, gap):
    counts[0] = 0
    index = SumIndex(np.array(counts))
    found = index.complement(gap)
    several = [(a,) for a in range(1, 15)] + [(a, b) for a in range(1, 15) for b in range(a + 1, 15)]
    several += [(a, b, c) for a in range(1, 15) for b in range(a + 1, 15) for c in range(b + 1, 15)]
    if any(sum(s) == gap and all(counts[n] for n in s) for s in several):
        assert found
    if found:
        assert sum(found) == gap and len(found) <= 3 and all(counts[n] >= found.count(n) for n in found)


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def test_ids_equal_the_tokenizers_also_when_few_words_are_remembered(tokenizer):
    import pyarrow as pa

    random.seed(5)
    # Made-up texts of signs that make cutting at white space hard.
    signs = ["a", "B", " ", "  ", "\n", "\t", "é", "ß", " ", "　", " ", "1", ".", "'s", "漢字", "한", "😀", "\0", "\x1f", "\x85", "é", "नम", "\r\n"]
    texts = ["".join(random.choices(signs, k=random.randrange(25))) for _ in range(4000)] + ["<|endoftext|> x", "word " * 5000]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    few = StretchIds(byte_merges(tokenizer_path("byte_bpe_50k.tiktoken")).encode, remembered=50)
    for known in (few, byte_merges(tokenizer_path("byte_bpe_50k.tiktoken"))):
        for at in range(0, len(texts), 500):
            ids, starts = known.texts(pa.array([*texts[at : at + 500], None]))
            found = [ids[a:b].tolist() for a, b in zip(starts, starts[1:], strict=False)]
            assert found == [*expected[at : at + 500], []]


def test_pieces_rebuild_the_documents_and_sequences_are_gapless(spark, tokenizer):
    rows = [(1, "Hello, world's BEST naïve café... 123 don't", "x"), (2, None, "x"), (3, "", None), (4, "word " * 900, "x")]
    rows += [(5, "the same text", "x")] * 40 + [(None, "no id", "x"), (6, "a" * 3000, "x")] + [(10 + i, f"text {i} " * i, "x") for i in range(90)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = pack_whole_documents(docs, sequence_tokens=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id in {r[0] for r in rows}:
        copies = [r for r in rows if r[0] == doc_id]
        ids = [*tokenizer.encode(copies[0][1] or "", add_special_tokens=False).ids, END_ID]
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        if len(copies) > 1:
            assert len(own) == len(copies) and {r.length for r in own} == {len(ids)}
            continue
        assert zlib.crc32(b"".join(r.ids for r in own)) == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert all(r.length == 256 for r in own[1:]) and (len(own) == 1) == (len(ids) <= 256)
    for parts in sequences.values():
        end = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 256 + 1


def test_empty_table(spark):
    assert pack_whole_documents(spark.createDataFrame([], SCHEMA)).count() == 0
