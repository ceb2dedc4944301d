import os
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parityflow.llm.packing import END_ID, TOKENIZER, pack, pack_documents

SCHEMA = "doc_id long, text string, start string"


@given(st.lists(st.integers(1, 50), max_size=80))
@settings(max_examples=200, deadline=None)
def test_pack_places_every_token_once_and_wastes_less_than_a_sequence(lengths):
    lengths.sort(reverse=True)
    bins = pack(lengths, 50)
    seen = defaultdict(set)
    for parts in bins:
        assert 0 < sum(p[2] for p in parts) <= 50
        for piece, start, length in parts:
            span = set(range(start, start + length))
            assert span and not span & seen[piece]
            seen[piece] |= span
    assert [len(seen[i]) for i in range(len(lengths))] == lengths
    assert len(bins) * 50 - sum(lengths) < 50


@pytest.fixture(scope="module")
def rows():
    return [
        (1, "Hello, world's BEST naïve café... 123 don't", "x"),
        (2, None, "x"),
        (3, "", "x"),
        (4, "tabs\tand\r\nlines  and   spaces   é ́x <|endoftext|> ÉCOLE straße; İ ΣΑΣ", None),
        (5, "word " * 9000, "x"),
        (None, "no id", "x"),
        *((10 + i, f"text {i} " * i, "x") for i in range(60)),
    ]


def test_pieces_rebuild_the_tokenizers_ids(spark, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    tokenizer.encode_special_tokens = True
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), sequence_tokens=512, group_bytes=20_000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        found = b"".join(bytes(r.ids) for r in sorted(pieces[doc_id], key=lambda r: r.start))
        assert zlib.crc32(found) == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)), text[:50]
        assert {r.doc_tokens for r in pieces[doc_id]} == {len(ids)}
    for parts in sequences.values():
        end = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == end and len(r.ids) == 4 * r.length
            end += r.length
        assert end <= 512


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
