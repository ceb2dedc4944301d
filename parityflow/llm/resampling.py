"""Drawing documents that resemble a target collection.

Word n-grams are hashed into buckets.  A bucket's gain is the logarithm of how
much more often the target uses it than the documents do, and a document's
weight is the mean gain of its n-grams.  With noise from a Gumbel distribution
added to the weights, the highest scores are a draw without replacement in
proportion to the exponential of the weights.

Texts are split and coded by Arrow's kernels; no Python string is made but for
distinct words.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parityflow.llm.words import parts
from parityflow.plans.tables import table
from parityflow.sources.workdir import fresh_dir

# Whatever is no ASCII letter or digit and no character beyond ASCII.  Texts are
# in lower case by then.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
# Gains, weights and noise are counted in thousandths.
UNIT = 1000

_SCORED = "doc_id long, n_words long, n_features long, weight long, score long"


def gram_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of up to ``longest`` words, the number of the text
    that it is in, in no order, and how many words each text has."""
    # In this order: the kernel for lower case misreads a slice that was cast.
    lists = pc.split_pattern_regex(pc.ascii_lower(texts).fill_null("").cast(pa.large_string()), SEPARATORS)
    words, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.not_equal(words, "")
    coded = words.filter(filled).dictionary_encode()
    text = text.filter(filled).to_numpy().astype(np.int64)
    codes = coded.indices.to_numpy().astype(np.int64)
    spelled = [w.encode() for w in coded.dictionary.to_pylist()]
    sums = np.array([zlib.crc32(w) for w in spelled], np.int64)
    grams, found, at = codes, [sums[codes]], [text]
    for more in range(1, longest):
        # A longer run is the run from the same word on and one word more.
        inside = text[more:] == text[: len(text) - more]
        runs = pa.array(grams[: len(inside)][inside] * len(spelled) + codes[more:][inside]).dictionary_encode()
        distinct = runs.dictionary.to_numpy()
        before, last = distinct // max(1, len(spelled)), distinct % max(1, len(spelled))
        sums = np.array([zlib.crc32(b" " + spelled[w], s) for s, w in zip(sums[before].tolist(), last.tolist(), strict=True)], np.int64)
        grams = np.zeros(len(inside), np.int64)
        grams[inside] = runs.indices.to_numpy()
        found.append(sums[grams[inside]])
        at.append(text[: len(inside)][inside])
    return np.concatenate(found) % buckets, np.concatenate(at), np.bincount(text, minlength=len(texts))


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket.  Each task returns
    one row per bucket at most."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in (p for batch in batches for p in parts(batch, 0)):
            total += np.bincount(gram_buckets(part.column(0), longest, buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    counted = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r.bucket] = r.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket, with one n-gram added to each on both sides."""
    s, t, size = float(source.sum() + len(source)), float(target.sum() + len(target)), zip(source.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(UNIT * math.log((b + 1) * s / ((a + 1) * t))) for a, b in size], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """A draw from the standard Gumbel distribution that depends on the seed and
    the identifier alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-UNIT * math.log(-math.log((h + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int, longest: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score``."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            buckets, text, words = gram_buckets(part.column(1), longest, len(gains))
            features = np.bincount(text, minlength=len(words))
            total = np.zeros(len(words), np.int64)
            # Runs come by length; with this order each text's are one segment.
            order = np.argsort(text, kind="stable") if longest > 1 else slice(None)
            filled = features > 0
            if filled.any():
                total[filled] = np.add.reduceat(gains.take(buckets[order]), (np.cumsum(features) - features)[filled])
            weight = total // np.maximum(features, 1)
            drawn = [noise(seed, i) for i in part.column(0).to_pylist()]
            columns = [words, features, weight, weight + np.array(drawn, np.int64)]
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(score, _SCORED)


def rank_scores(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank``, from 1 for the highest score, to the drawn share of the
    documents with at least ``least_words`` words; the others have none."""
    fits = F.col("n_words") >= least_words
    # Scores are whole thousandths of logarithms, so there are never more than
    # some ten thousand different ones, and each holds a small part of all rows.
    levels = scored.where(fits).groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = levels.select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("before"))
    drawn = percent * scored.where(fits).count() // 100
    same = Window.partitionBy("score", fits).orderBy("doc_id", "weight", "n_features")
    place = F.row_number().over(same) + F.col("before")
    ranked = scored.join(F.broadcast(before), "score", "left").withColumn("rank", F.when(fits, place))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_features`` (n-grams of
    up to ``longest`` words), ``weight``, ``score`` and ``rank``, from 1 for the
    highest score, of the ``percent`` drawn; null for all others.

    Only documents of at least ``least_words`` words are drawn; of equal scores
    the smaller identifier is first.  A null or empty text has no n-grams and
    weight 0.  Rows that repeat an identifier are scored and drawn one by one.
    With an empty target, rare n-grams count for more.  An empty table gives no
    rows.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_text_col, longest, buckets))
    path = fresh_dir(docs.sparkSession, "scores")
    score_documents(docs, gains, seed, longest, id_col, text_col).write.parquet(path)
    return rank_scores(docs.sparkSession.read.schema(_SCORED).parquet(path), percent, least_words)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score by how much its words resemble the benchmark's, and
    its rank among the tenth that is drawn."""
    ranked = resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
