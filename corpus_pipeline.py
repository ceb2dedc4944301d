"""From raw documents to training sequences.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, with the same columns; the last returns the packed pieces.
Between stages the documents are stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.llm.exact_dedup import drop_copies
from parityflow.llm.jaccard_join import drop_similar
from parityflow.llm.packing import pack_documents
from parityflow.llm.suffix_dedup import drop_repeats
from parityflow.llm.toxicity import drop_toxic
from parityflow.plans.tables import table
from parityflow.sources.workdir import fresh_dir


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model learned from the labelled ones finds toxic."""
    return drop_toxic(docs, table(spark, tables_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest identifier."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by shared five-word shingles."""
    return drop_similar(docs, words=5, percent=80)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too, and count characters anew."""
    return drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
