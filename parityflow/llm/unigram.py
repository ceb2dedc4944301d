"""Encoding texts into SentencePiece pieces, and decoding them again.

A text is cut into the pieces whose log scores add up to the most, by Viterbi's
algorithm over a double-array trie of the pieces.  Characters that no piece
covers become pieces for their bytes.  Pieces mark a space by U+2581; inside
the trie the marker is the space itself, so that a text that holds the marker's
own character comes back unchanged, too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.llm.tokens import REMEMBERED_WORDS, tokenizer_path
from parityflow.llm.words import parts
from parityflow.plans.tables import table

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
_STRETCHES = re.compile(r" *+[^ \n]+| +|\n")


class DoubleArrayTrie:
    """A trie of byte strings in two arrays.

    The child of node ``n`` for byte ``c`` is at ``base[n] + c + 1`` if
    ``check`` there names ``n``; the child for 0 holds a string's value.
    """

    def __init__(self, values: dict[bytes, int]):
        nodes: list[dict[int, int]] = [{}]
        found = {0: -1}
        for key, value in values.items():
            node = 0
            for c in key:
                if c not in nodes[node]:
                    nodes[node][c] = len(nodes)
                    nodes.append({})
                node = nodes[node][c]
            found[node] = value
        self.base, self.check, self.value = [0], [-1], [found.get(0, -1)]
        free, pending = 1, [(0, 0)]  # places in the arrays, and in ``nodes``
        for place, node in pending:
            children = sorted(nodes[node])
            if not children:
                continue
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            base = max(0, free - children[0] - 1)
            while any(base + c + 1 < len(self.check) and self.check[base + c + 1] >= 0 or base + c + 1 == 0 for c in children):
                base += 1
            more = base + children[-1] + 2 - len(self.check)
            if more > 0:
                self.base += [0] * more
                self.check += [-1] * more
                self.value += [-1] * more
            self.base[place] = base
            for c in children:
                self.check[base + c + 1] = place
                self.value[base + c + 1] = found.get(nodes[node][c], -1)
                pending.append((base + c + 1, nodes[node][c]))

    def prefixes(self, text: bytes, at: int) -> Iterator[tuple[int, int]]:
        """End and value of every string that ``text`` has from ``at`` on."""
        base, check, value, node, size = self.base, self.check, self.value, 0, len(self.check)
        for end in range(at, len(text)):
            child = base[node] + text[end] + 1
            if child >= size or check[child] != node:
                return
            node = child
            if value[node] >= 0:
                yield end + 1, value[node]


class Unigram(dict):
    """A model's pieces and log scores; maps a stretch of text to its ids, as
    little-endian unsigned 32-bit integers.

    Files of merges score a piece by its rank; its log probability is then
    taken from Zipf's law.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        scores = [model.get_score(i) for i in ids]
        self.pieces, known, single = [b""] * len(scores), {}, {}
        ranked = min(scores) < -1000
        for i in ids:
            if model.is_byte(i):
                self.pieces[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
                single[self.pieces[i]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.pieces[i] = model.id_to_piece(i).replace(MARKER, " ").encode()
                if b" " in self.pieces[i].lstrip(b" ") or b"\n" in self.pieces[i]:
                    raise ValueError(f"piece {i} joins words")
                known[self.pieces[i]] = i
        self.scores = [-math.log(2 - s) if ranked else s for s in scores]
        least = min(self.scores[i] for i in known.values()) - 10
        self.is_byte = np.isin(np.arange(len(scores)), list(single.values()))
        for piece, i in single.items():
            self.scores[i] = least
            known.setdefault(piece, i)
        self.trie = DoubleArrayTrie(known)
        self.base, self.check, self.value = (np.array(x, np.int64) for x in (self.trie.base, self.trie.check, self.trie.value))
        self.gains = np.array(self.scores)

    def segment(self, texts: list[bytes]) -> list[bytes]:
        """The ids of the best pieces for each of ``texts``, as bytes.

        All texts advance together: first down the trie, a byte at a time, then
        over their places, from each of which the best way so far goes on.
        """
        lengths = np.array([len(t) for t in texts], np.int64)
        data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
        # Each text has one place more than bytes, for its end.
        last = np.cumsum(lengths + 1) - 1
        first = last - lengths
        owner = np.repeat(np.arange(len(texts)), lengths)
        at = np.arange(len(owner)) + owner
        ends, node, begin, found = last[owner], np.zeros(len(at), np.int64), at, []
        byte = np.arange(len(owner))
        while len(at):
            child = self.base[node] + data[byte] + 1
            inside = np.flatnonzero(child < len(self.check))
            inside = inside[self.check[child[inside]] == node[inside]]
            node, begin, at, byte, ends = child[inside], begin[inside], at[inside] + 1, byte[inside] + 1, ends[inside]
            piece = self.value[node]
            known = np.flatnonzero(piece >= 0)
            found.append((begin[known], at[known], piece[known]))
            more = np.flatnonzero(at < ends)
            node, begin, at, byte, ends = node[more], begin[more], at[more], byte[more], ends[more]
        if not found:
            return [b""] * len(texts)
        begin, end, piece = map(np.concatenate, zip(*found, strict=True))
        # By place within the text; there, no two pieces end at the same place.
        place = begin - first[np.searchsorted(last, begin)]
        order = np.argsort(place, kind="stable")
        begin, end, piece = begin[order], end[order], piece[order]
        gain = self.gains[piece]
        size = int(last[-1]) + 1
        best, back, by = np.full(size, -np.inf), np.zeros(size, np.int64), np.zeros(size, np.int64)
        best[first], started = 0, np.zeros(size, bool)
        started[first] = True
        bounds = np.flatnonzero(np.diff(place[order], prepend=-1, append=-1)).tolist()
        for low, high in zip(bounds, bounds[1:], strict=False):
            to = end[low:high]
            score = best[begin[low:high]] + gain[low:high]
            better = score > best[to]
            to = to[better]
            best[to], back[to], by[to] = score[better], begin[low:high][better], piece[low:high][better]
        # Back from the ends; a text's pieces lie in order of their places.
        used, here = np.zeros(size, bool), last[lengths > 0]
        while len(here):
            used[here] = True
            here = back[here]
            here = here[~started[here]]
        ids = by[used].astype("<u4").tobytes()
        count = np.append(0, np.cumsum(used))
        cuts = (4 * count[np.append(first, size)]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each of ``texts``; an empty one has none."""
        # Words with the spaces before them: no piece reaches further.
        stretches = [_STRETCHES.findall(" " + text) if text else [] for text in texts]
        new = list({s for found in stretches for s in found if s not in self})
        self.update(zip(new, self.segment([s.encode("utf-8", "replace") for s in new]), strict=True))
        ids = [b"".join(map(self.__getitem__, found)) for found in stretches]
        if len(self) > REMEMBERED_WORDS:
            for stretch in new:
                del self[stretch]
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: bytes) -> str:
        """The text that was encoded.  Ids cut out of a text's may begin or end
        inside a character, which then becomes U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")[1:]


_models: dict[str, Unigram] = {}


def unigram(path: str) -> Unigram:
    """The worker's own model of the file ``path``."""
    if path not in _models:
        _models[path] = Unigram(path)
    return _models[path]


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str = MODEL, model_dir: str | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and ``ids``, its pieces as little-endian
    unsigned 32-bit integers.  A null or empty text has no pieces.  Rows that
    repeat an identifier are encoded one by one."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = unigram(tokenizer_path(model, model_dir))
        for part in (p for batch in batches for p in parts(batch)):
            ids = pieces.encode_all([text or "" for text in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary").withColumnRenamed("doc_id", id_col)


def decode_pieces(encoded: DataFrame, model: str = MODEL, model_dir: str | None = None) -> DataFrame:
    """``encoded`` with its column ``ids`` turned into ``text``, and
    ``byte_pieces``, how many of them stand for single bytes.  Null ids give an
    empty text."""
    at = encoded.columns.index("ids")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = unigram(tokenizer_path(model, model_dir))
        for part in (p for batch in batches for p in parts(batch, at)):
            ids = [i or b"" for i in part.column(at).to_pylist()]
            texts = pa.array([pieces.decode(i) for i in ids], pa.string())
            single = [int(pieces.is_byte[np.frombuffer(i, np.uint32)].sum()) for i in ids]
            yield part.append_column("text", texts).append_column("byte_pieces", pa.array(single, pa.int64()))

    schema = encoded.select("*", F.lit("").alias("text"), F.lit(0).cast("long").alias("byte_pieces")).schema
    return encoded.mapInArrow(decode, schema)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of pieces, a checksum of their ids, how many
    stand for single bytes, and a SHA-256 of the text decoded from them."""
    decoded = decode_pieces(encode_pieces(table(spark, tables_dir, "documents")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        "byte_pieces",
        F.crc32("ids").alias("ids_crc32"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
