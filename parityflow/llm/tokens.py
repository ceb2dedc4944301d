"""Token ids of whole texts, looked up word by word.

Natural text repeats its words, and the tokenizers used here never join two
words, so each worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from parityflow.llm.kept import kept
from parityflow.llm.words import hashed_spans, text_bytes

# Words a worker remembers; later ones are tokenized each time.
REMEMBERED_WORDS = 150_000
# The same for words with the space before them, which take 30 bytes each.
REMEMBERED_STRETCHES = 1_200_000

# How byte-level merges cut a text before they join its bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_ENDS = frozenset(".,;:!?")
_SPACES = b" \t\n\v\f\r"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, else in ``$TOKENIZER_DIR`` of the
    process that calls this."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Maps the text between two spaces to its ids, as little-endian unsigned
    32-bit integers, for a lower-casing tokenizer with ends of words."""

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer, pre_tokenizers

        self.remembered = remembered

        self.tokenizer = Tokenizer.from_file(path)
        # A text that spells a control token is ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelled = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def __missing__(self, word: str) -> bytes:
        if _LETTERS.fullmatch(word):
            # One word of precomposed letters goes straight to the merges.
            ids = [t.id for t in self.model.tokenize(word.lower().translate(self.spelled))]
            found = array("I", ids).tobytes()
        elif word and word[-1] in _ENDS and _LETTERS.fullmatch(word, 0, len(word) - 1):
            found = self[word[:-1]] + self[word[-1]]
        else:
            found = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < self.remembered:
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def stretch_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that a tokenizer which joins no two words gives
    the parts the ids that they have in the whole.

    That is at every text's start, and before white space that follows anything
    but white space.  Characters of which one byte doesn't tell whether they are
    white space aren't cut behind.
    """
    space = (data == 0x20) | ((data >= 9) & (data <= 13))
    solid = (data > 0x20) & (data < 0x7F)
    # Letters of two bytes, and those of three that don't begin as white space does.
    tail = (data >= 0x80) & (data < 0xC0)
    solid[1:] |= tail[1:] & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    solid[2:] |= tail[2:] & tail[1:-1] & ((data[:-2] == 0xE0) | ((data[:-2] >= 0xE4) & (data[:-2] < 0xF0)))
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & solid[:-1]
    # Each text is followed by a line feed that isn't its own.
    cut[starts[1:] - 1] = True
    cut[starts[:-1]] = True
    return np.flatnonzero(cut)


class StretchIds:
    """The ids of stretches of text, in a hash table of numpy arrays.

    ``encode`` gets new stretches as bytes and returns ids in one array, where
    those of each stretch begin, and how many it has.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]], remembered: int = REMEMBERED_STRETCHES):
        self.encode, self.room = encode, remembered
        size = 1 << (remembered * 3 // 2).bit_length()
        self.mask = np.uint64(size - 1)
        self.keys = np.zeros(size, np.uint64)
        self.first, self.count = np.zeros(size, np.uint32), np.zeros(size, np.uint32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or the empty one where it would go."""
        at = hashes & self.mask
        wrong = np.arange(len(at))
        while len(wrong):
            there = self.keys[at[wrong]]
            wrong = wrong[(there != hashes[wrong]) & (there != 0)]
            at[wrong] = (at[wrong] + np.uint64(1)) & self.mask
        return at

    def _add(self, hashes: np.ndarray, first: np.ndarray, count: np.ndarray) -> None:
        while len(hashes):
            at = self._places(hashes)
            self.keys[at] = hashes
            # Of several for one empty place the last stays; the others go on.
            own = self.keys[at] == hashes
            self.first[at[own]], self.count[at[own]] = first[own], count[own]
            hashes, first, count = hashes[~own], first[~own], count[~own]

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin, with
        the total last.  Null texts are empty."""
        data, starts = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        begin = stretch_starts(data, starts)
        end = np.append(begin[1:], len(data))
        own = np.ones(len(begin), bool)
        own[np.searchsorted(begin, starts[1:] - 1)] = False  # the added line feeds
        begin, end = begin[own], end[own]
        hashes = hashed_spans(data + np.uint16(1), begin, end) | np.uint64(1)
        at = self._places(hashes)
        first, count = self.first[at].astype(np.int64), self.count[at].astype(np.int64)
        new = np.flatnonzero(self.keys[at] == 0)
        if len(new):
            distinct, example, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            raw, example = data.tobytes(), new[example]
            ids, places, sizes = self.encode([raw[b:e] for b, e in zip(begin[example].tolist(), end[example].tolist(), strict=True)])
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used // 2 + 2 * len(ids), np.uint32)])
            self.ids[self.used : self.used + len(ids)] = ids
            places += self.used
            first[new], count[new] = places[which], sizes[which]
            if len(distinct) <= self.room:
                self._add(distinct, places, sizes)
                self.room -= len(distinct)
                self.used += len(ids)
        ends = np.cumsum(count)
        found = self.ids[np.repeat(first - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]
        return found, np.append(0, ends)[np.searchsorted(begin, starts)]


class ByteMerges:
    """Encodes stretches by a file of byte-level merges, given as ranks.  A text
    that spells a control token is ordinary text."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.model = Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def __call__(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # From white space to a letter or sign: these can stand in a row and keep their ids.
        joined = np.array([s[0] in _SPACES and (0x20 < s[-1] < 0x7F or s[-1] >= 0x80 and 0xC3 <= s[-2] < 0xE0) for s in stretches])
        row = [s for s, j in zip(stretches, joined, strict=True) if j]
        ids = self.model.encode_to_numpy(b"".join(row).decode())
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(list(map(len, row))), "left") + 1 if row else []
        alone = [self.model.encode_to_numpy(s.decode()) for s, j in zip(stretches, joined, strict=True) if not j]
        sizes = np.empty(len(stretches), np.int64)
        sizes[joined], sizes[~joined] = np.diff(ends, prepend=0), list(map(len, alone))
        first = np.empty(len(stretches), np.int64)
        first[np.argsort(~joined, kind="stable")] = np.cumsum(np.append(sizes[joined], sizes[~joined])) - np.append(sizes[joined], sizes[~joined])
        return np.concatenate([ids, *alone]), first, sizes


class WordMerges:
    """Encodes stretches with :class:`WordIds`."""

    def __init__(self, path: str):
        # Words recur before a comma or full stop; the table remembers the rest.
        self.words = WordIds(path, remembered=20_000)

    def __call__(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [self.words.encode(s.decode()) for s in stretches]
        sizes = np.array(list(map(len, found)), np.int64) // 4
        return np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes, sizes


def _word_table(path: str) -> StretchIds:
    return StretchIds(WordMerges(path))


def word_merges(path: str) -> StretchIds:
    """The worker's own table for the tokenizer file ``path``."""
    return kept(_word_table, path)


def _byte_table(path: str) -> StretchIds:
    return StretchIds(ByteMerges(path))


def byte_merges(path: str) -> StretchIds:
    """The worker's own table for the file of ranks ``path``."""
    return kept(_byte_table, path)
