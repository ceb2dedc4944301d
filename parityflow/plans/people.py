"""Reports and daily runs about people, from all messages stored so far."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.functions.dates import minute_start
from parityflow.operators.enrich import with_birth_date
from parityflow.operators.history import age_changes, versions
from parityflow.operators.people import classified_messages
from parityflow.operators.records import valid
from parityflow.operators.routing import rekey_by_uid, split, with_encoded
from parityflow.operators.targets import job_targets, with_targets
from parityflow.plans.tables import DEFAULT_AS_OF, MESSAGE_COLUMNS, table
from parityflow.schema import INPUT_TOPIC
from parityflow.sources.topic import DELIVERED_SCHEMA, read_batches, write_topic
from parityflow.sources.workdir import fresh_dir


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records; copies of stored ones don't change what is known."""
    stored = table(spark, tables_dir, "topic_records").where(F.col("topic") == INPUT_TOPIC)
    return valid(classified_messages(stored.select(*MESSAGE_COLUMNS))).drop("key", "value")


def people_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each person's details with the period in which it held,
    so that any past state can be looked up."""
    return versions(_people(spark, tables_dir))


def birthday_job(spark: SparkSession, tables_dir: str, first_day: str = "2025-03-04", last_day: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish everyone anew whose age changes on a day of the period, so that
    the topics of both routes hold current ages, and report who that was."""
    people = with_birth_date(_people(spark, tables_dir))
    changed = rekey_by_uid(with_encoded(split(age_changes(people, first_day, last_day))))
    changed = changed.withColumn("window_start", minute_start(F.col("day").cast("timestamp")))
    targets = job_targets(table(spark, tables_dir, "route_targets"), "filter")
    topics = os.path.join(fresh_dir(spark, "birthdays"), "topics")
    write_topic(with_targets(changed, targets), None, topics, 0)
    sent = read_batches(spark, topics, DELIVERED_SCHEMA)
    age = F.get_json_object("value", "$.age").cast("int")
    return sent.select(F.to_date("window_start").alias("day"), F.col("key").alias("uid"), age.alias("age"), "route", "value")
