"""Toxicity of texts, from a lexicon that is learned and matched with edits.

Labelled texts show which words, or beginnings of words where endings vary,
are far more frequent in toxic texts, and too often so to be chance.  They form
a trie.  Levenshtein automata
intersected with it make one table-driven automaton that reads every word of a
text once and accepts the terms also where they are misspelled.  Around each
hit, a window of text tells abuse from quotation.  A logistic model of a text's
hits gives its score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.llm.kept import kept
from parityflow.llm.words import parts
from parityflow.operators.joins import join_small
from parityflow.plans.tables import table

# Labelled texts of each class that the model is fitted on, at most.
SAMPLE_ROWS = 4_000
# A term is this many times as frequent in toxic texts as in others.  Of the
# terms, this share may be expected to be so by chance.
LEAST_RATIO, CHANCE_SHARE = 8, 0.01
# Texts are near copies if the smallest hash of so many words in a row is equal.
COPY_WORDS = 3
# Letters of a beginning of a word, and of a term that may be misspelled.
STEM_LETTERS, FUZZY_LETTERS = 4, 5
LONGEST_TERM = 14
# Characters before and after a hit that show whether it is quoted.
CONTEXT = 60

_QUOTES = "\"“”„«»‹›"
_REPORTED = re.compile(
    r"\b(?:said|says|wrote|called|quote|quoted|word|term|dit|disait|écrit|mot|sagte|schrieb|nannte|wort|dijo|escribió|llamó|palabra)\W+(?:\w+\W+){0,2}$",
    re.IGNORECASE,
)
# No script has letters from here on.
_LAST_LETTER = 0x323B0


@cache
def _is_word() -> np.ndarray:
    return np.array([chr(c).isalnum() for c in range(_LAST_LETTER)] + [True])


@dataclass(frozen=True)
class Automaton:
    """Levenshtein automata of one edit intersected with the trie of ``terms``.

    ``step[state, letter]`` is the next state and 0 a dead end.  A state in
    ``exact`` has read a whole term, whatever follows; one in ``near`` has read
    one up to an edit, if the word ends there.
    """

    letters: np.ndarray
    step: np.ndarray
    exact: np.ndarray
    near: np.ndarray

    @classmethod
    def of(cls, terms: tuple[str, ...]) -> Automaton:
        alphabet = sorted(set("".join(terms)))
        code = {c: i + 1 for i, c in enumerate(alphabet)}
        other = len(alphabet) + 1
        letters = np.array([code.get(chr(c).lower(), other) for c in range(_LAST_LETTER)] + [other], np.int32)
        children: list[dict[int, int]] = [{}]
        ends = [0]  # letters of the term that ends here
        fuzzy = [False]  # whether a term from here on may be misspelled
        for term in terms:
            node = 0
            for letter in term:
                fuzzy[node] |= len(term) >= FUZZY_LETTERS
                if code[letter] not in children[node]:
                    children[node][code[letter]] = len(children)
                    children.append({})
                    ends.append(0)
                    fuzzy.append(False)
                node = children[node][code[letter]]
            ends[node] = len(term)
            fuzzy[node] |= len(term) >= FUZZY_LETTERS

        def closed(positions: set[tuple[int, int]]) -> frozenset:
            """With those reached by leaving out a letter of a term."""
            left_out = {(n, 1) for p, edits in positions if not edits for n in children[p].values() if fuzzy[n]}
            return frozenset(positions | left_out)

        def after(positions: frozenset, letter: int) -> set[tuple[int, int]]:
            found = set()
            for node, edits in positions:
                if letter in children[node]:
                    found.add((children[node][letter], edits))
                if not edits and fuzzy[node]:
                    found.add((node, 1))  # one letter too many
                    found |= {(n, 1) for n in children[node].values() if fuzzy[n]}
            return found

        states: dict[frozenset, int] = {frozenset(): 0, closed({(0, 0)}): 1}
        step, exact, near = [[0] * (other + 1)], [False], [False]
        pending = list(states)[1:]
        while pending:
            positions = pending.pop(0)
            exact.append(any(ends[p] and not e for p, e in positions))
            near.append(any(ends[p] >= FUZZY_LETTERS for p, _ in positions))
            row = [0] * (other + 1)
            # Letters that no position goes on with lead to the same state.
            for letter in {other}.union(*(children[p] for p, _ in positions)) if not exact[-1] else ():
                nxt = closed(after(positions, letter))
                if nxt not in states:
                    states[nxt] = len(states)
                    pending.append(nxt)
                row[letter] = states[nxt]
            step.append([0] + [to or row[other] for to in row[1:]])
        return cls(letters, np.array(step, np.int32), np.array(exact), np.array(near))

    def hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and number of edits of each word of ``codes``, the code
        points of a text, that is a term."""
        codes = np.minimum(codes, _LAST_LETTER)
        edges = np.flatnonzero(np.diff(_is_word()[codes], prepend=False, append=False))
        begin, end = edges[::2], edges[1::2]
        letters = self.letters[codes]
        word, state, found = np.arange(len(begin)), np.ones(len(begin), np.int32), []
        for place in range(LONGEST_TERM + 2):
            exact = self.exact[state]
            found.append((word[exact], np.zeros(exact.sum(), np.int64)))
            word, state = word[~exact], state[~exact]
            over = end[word] - begin[word] == place
            near = over & self.near[state]
            found.append((word[near], np.ones(near.sum(), np.int64)))
            word, state = word[~over], state[~over]
            state = self.step[state, letters[begin[word] + place]]
            word, state = word[state > 0], state[state > 0]
        hit, edits = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(hit)
        return begin[hit[order]], end[hit[order]], edits[order]


def _automaton(terms: tuple[str, ...]) -> Automaton:
    return Automaton.of(terms)


def is_quoted(text: str, begin: int, end: int) -> bool:
    """Whether the text around a hit quotes or reports it."""
    left, right = text[max(0, begin - CONTEXT) : begin], text[end : end + CONTEXT]
    left, right = left.rpartition("\n")[2], right.partition("\n")[0]
    return (any(q in left for q in _QUOTES) and any(q in right for q in _QUOTES)) or bool(_REPORTED.search(left))


def hit_features(texts: pa.Array, terms: tuple[str, ...]) -> np.ndarray:
    """Per text how many terms are abuse, misspelled abuse, and quoted, each
    as a logarithm, and whether there is any abuse."""
    texts = [t or "" for t in texts.to_pylist()]
    whole = "\n".join(texts) + "\n"
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    begin, end, edits = kept(_automaton, terms).hits(np.frombuffer(whole.encode("utf-32-le", "replace"), np.uint32))
    quoted = np.array([is_quoted(whole, b, e) for b, e in zip(begin.tolist(), end.tolist(), strict=True)], bool)
    owner = np.searchsorted(starts, begin, "right") - 1
    count = lambda which: np.bincount(owner[which], minlength=len(texts))
    abuse = count((edits == 0) & ~quoted)
    return np.stack([np.log1p(abuse), np.log1p(count((edits > 0) & ~quoted)), np.log1p(count(quoted)), abuse > 0], 1).astype(float)


@dataclass(frozen=True)
class ToxicityModel:
    """Terms and the weights of a text's hits; the first is the bias."""

    terms: tuple[str, ...] = ()
    weights: list[float] = field(default_factory=lambda: [-3.0, 0.0, 0.0, 0.0, 0.0])

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(hit_features(texts, self.terms) @ self.weights[1:] + self.weights[0])))


def telling_counts(counts: list[tuple[int, int, int]], tested: int, toxic: int, clean: int) -> list[tuple[int, int]]:
    """Which numbers of toxic and clean texts are too uneven to be chance.

    ``counts`` has them with the number of terms that they hold for, out of
    ``tested`` terms.  The binomial test of each is held against the false
    discovery rate (Benjamini and Hochberg), so that a term of few texts is
    kept if hardly any of them is clean.
    """
    logs = np.concatenate([np.zeros(1), np.cumsum(np.log(np.arange(1, toxic + clean + 1)))])
    q = toxic / (toxic + clean)
    tests = []
    for t, c, terms in counts:
        k = np.arange(t, t + c + 1)
        chance = np.exp(logs[t + c] - logs[k] - logs[t + c - k] + k * math.log(q) + (t + c - k) * math.log(1 - q)).sum()
        tests.append((chance, t, c, terms))
    tests.sort()
    ranks = np.cumsum([terms for *_, terms in tests])
    passed = [i for i, (chance, *_) in enumerate(tests) if chance * tested <= CHANCE_SHARE * ranks[i]]
    return [(t, c) for _, t, c, _ in tests[: max(passed, default=-1) + 1]]


def choose_terms(counts: dict[str, int]) -> tuple[str, ...]:
    """The terms among telling beginnings of words, given in how many toxic
    texts each occurs: the shortest, made longer as long as that loses hardly
    any text.  What it loses is covered by terms of its own."""
    stems = sorted(counts)
    chosen, covered = set(), set()
    for stem in sorted(stems, key=len):
        if stem in covered or any(stem[:n] in chosen for n in range(STEM_LETTERS, len(stem))):
            continue
        longest = stem
        same = stems[bisect_left(stems, stem) : bisect_left(stems, stem + chr(0x10FFFF))]
        for longer in sorted(same, key=len):
            if longer.startswith(longest) and counts[longer] >= 0.95 * counts[stem]:
                longest = longer
        chosen.add(longest)
        covered |= {longest[:n] for n in range(STEM_LETTERS, len(longest) + 1)}
    return tuple(sorted(chosen))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> list[float]:
    """Weights of a logistic model, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w.tolist()


def is_held_out(id_col: Column | str, folds: int = 5) -> Column:
    """Whether a document is one of every ``folds`` that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn terms and weights from labelled documents that are not held out.

    ``labels`` has the identifier and ``toxic``, 0 or 1.  Of each class the
    ``SAMPLE_ROWS`` documents that a hash of the identifier puts first are
    used.  Without documents of both classes no text is found toxic.
    """
    known = labels.where(~is_held_out(id_col)).select(F.col(id_col).alias("id"), "toxic").join(
        docs.select(F.col(id_col).alias("id")).distinct(), "id"
    )
    first = lambda toxic: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    chosen = first(0).unionByName(first(1)).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sample = join_small(texts, chosen, "id", rows=2 * SAMPLE_ROWS).select("id", "text", "toxic").checkpoint()
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]{%d,})" % STEM_LETTERS))
    # Near copies are no evidence of their own: they count as one text.
    begins = F.sequence(F.lit(1), F.greatest(F.size("words") - (COPY_WORDS - 1), F.lit(1)))
    origin = F.array_min(F.transform(begins, lambda i: F.xxhash64(F.slice("words", i, COPY_WORDS))))
    read = sample.select("toxic", words.alias("words")).select("toxic", "words", origin.alias("origin")).checkpoint()
    size = dict(read.groupBy("toxic").agg(F.countDistinct("origin")).collect())
    if len(size) < 2:
        return ToxicityModel()

    lengths = lambda w: F.sequence(F.lit(STEM_LETTERS), F.least(F.length(w), F.lit(LONGEST_TERM)))
    stems = F.flatten(F.transform(F.array_distinct("words"), lambda w: F.transform(lengths(w), lambda n: F.substring(w, 1, n))))
    counts = read.select("toxic", "origin", F.explode(F.array_distinct(stems)).alias("stem")).distinct().groupBy("stem")
    counts = counts.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).checkpoint()
    share = F.col("t") / size[1] / ((F.col("c") + 0.5) / size[0])
    frequent = counts.where(share >= LEAST_RATIO)
    telling = telling_counts([tuple(r) for r in frequent.groupBy("t", "c").count().collect()], counts.count(), size[1], size[0])
    # Rows given as a list would go through Python workers of their own, which stay.
    telling = pa.table({"t": pa.array((t for t, _ in telling), pa.int64()), "c": pa.array((c for _, c in telling), pa.int64())})
    telling = docs.sparkSession.createDataFrame(telling)
    terms = choose_terms({r.stem: r.t for r in join_small(frequent, telling, ["t", "c"]).collect()})

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            found = hit_features(part.column(1), terms)
            yield pa.RecordBatch.from_arrays([part.column(2).cast(pa.int64()), pa.array(list(found))], ["toxic", "x"])

    rows = sample.mapInArrow(features, "toxic long, x array<double>").collect()
    return ToxicityModel(terms, _logistic(np.array([r.x for r in rows]), np.array([r.toxic for r in rows])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the column ``score_col``, between 0 and 1.  Only the text
    counts.  A null text is scored as an empty one."""
    at = docs.columns.index(text_col)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch, at)):
            yield part.append_column(score_col, pa.array(model.score(part.column(at))))

    schema = docs.select("*", F.lit(0.0).alias(score_col)).schema
    return docs.mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that a model fitted on the labelled ones among them does
    not find toxic, with their columns unchanged."""
    model = fit_toxicity(docs, labels, id_col, text_col)
    score = "toxicity"
    while score in docs.columns:
        score += "_"
    return score_toxicity(docs, model, text_col, score).where(F.col(score) < 0.5).drop(score)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, and whether it was kept from the model."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
