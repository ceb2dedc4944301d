"""Exact deduplication by sorting content.

Sampled splitters deal the texts over range partitions, each partition is
sorted externally so that equal texts are neighbours, and neighbours are
compared in full.  Of equal texts the row with the smallest (or largest)
identifier stays.

Only built-in Spark functions are used.  A text that a large share of all
rows repeats would fill one range partition; the most repeated texts are
therefore collapsed inside each task first, which again compares whole texts,
and their copies never travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parityflow.plans.tables import table

# So many of the most repeated texts are collapsed before the sort.  The bound
# keeps the list that every task holds small; it decides only the route a text
# takes, never the result.
MOST_REPEATED = 1_000
# Fewer copies than this never burden a range partition.
FEW_COPIES = 100
# Leading characters by which the splitters order texts.
SPLITTER_CHARS = 24


def label_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise=None,
    extra: list[str] | None = None,
) -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``, then the columns named in ``extra``
    together in one struct column ``row``.

    ``keep`` is ``smallest`` or ``largest``: which identifier of equal texts
    stays.  ``normalise`` maps the text column to the column that is
    compared; by default texts are compared as they are.

    A null text counts as empty, so null and empty texts are copies of each
    other.  Rows that repeat an identifier share its fate.  A null identifier
    stays only in a group without any other.  An empty table gives an empty
    result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    content = F.coalesce(F.col(text_col), F.lit(""))
    if normalise is not None:
        content = normalise(content)
    rows = docs.select(
        F.col(id_col).alias("id"),
        content.alias("content"),
        *([F.struct(*[F.col(c) for c in extra]).alias("row")] if extra else []),
    ).withColumn("digest", F.xxhash64("content"))
    repeated = _most_repeated(rows)
    result = _sorted_copies(rows.where(~F.col("digest").isin(repeated)) if repeated else rows, best)
    if repeated:
        result = result.unionByName(_collapsed_copies(rows.where(F.col("digest").isin(repeated)), best))
    return result.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        *(["row"] if extra else []),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that stay, with all their columns unchanged."""
    labelled = label_copies(docs, id_col, text_col, extra=docs.columns, **options)
    return labelled.where("kept").select("row.*")


def _sha256(content: Column | str) -> Column:
    return F.sha2(F.encode(content, "UTF-8"), 256)


def _most_repeated(rows: DataFrame) -> list[int]:
    """Digests of the most repeated texts, ``MOST_REPEATED`` at most."""
    counts = rows.groupBy("digest").count().where(F.col("count") > FEW_COPIES)
    return [r.digest for r in counts.orderBy(F.desc("count"), "digest").limit(MOST_REPEATED).collect()]


def _sorted_copies(rows: DataFrame, best) -> DataFrame:
    """Sort by content over range partitions and compare neighbours.

    The splitters are drawn from a short prefix and a digest, so that the
    sample stays small whatever the texts' lengths; the window then groups
    neighbours whose whole texts are equal, within the range partitions.
    """
    prefix = F.substring("content", 1, SPLITTER_CHARS)
    dealt = rows.withColumn("prefix", prefix).repartitionByRange("prefix", "digest")
    equal = Window.partitionBy("prefix", "digest", "content")
    return dealt.select(
        *[c for c in rows.columns if c not in ("content", "digest")],
        best("id").over(equal).alias("keep_id"),
        F.count(F.lit(1)).over(equal).alias("group_size"),
        _sha256("content").alias("text_sha256"),
    )


def _collapsed_copies(rows: DataFrame, best) -> DataFrame:
    """The same for the most repeated texts: copies are collapsed in each
    task by their whole text, and one row per text is shared with all rows."""
    texts = (
        rows.groupBy("digest", "content")
        .agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("keep_id", "group_size", _sha256("content").alias("text_sha256"))
    )
    # At most MOST_REPEATED digests, so this side is small.
    return (
        rows.withColumn("text_sha256", _sha256("content"))
        .drop("content", "digest")
        .join(F.broadcast(texts), "text_sha256")
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stands for it, the one with the
    largest identifier, the number of copies and the text's SHA-256."""
    return label_copies(table(spark, tables_dir, "documents"), keep="largest")
