"""Reports over the stored input topic: what each message decodes to, why it
is rejected, its age, its route and what is published for it.

Each function takes the folder holding the stored tables and returns a
DataFrame; nothing is collected.  The core is one narrow chain (decode,
validate, age, route, encode), followed by a single shuffle that drops copies of
stored records: they are equal in every column, so they still are in the few
that a report returns, and only those travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parityflow.functions.dates import birth_date, completed_years, minute_start, utc_date
from parityflow.operators.commits import resume_offsets, with_commit
from parityflow.operators.commits import resume_positions as positions_report
from parityflow.operators.gaps import missing_stretches
from parityflow.operators.people import classified_messages, enriched, routed
from parityflow.operators.records import decoded, message_strings, rejects, valid
from parityflow.operators.routing import filter_routes, is_even, with_encoded
from parityflow.operators.routing import rekey_by_uid as rekey
from parityflow.plans.tables import DEFAULT_AS_OF, MESSAGE_COLUMNS, table, table_path, topic_records
from parityflow.schema import INPUT_TOPIC
from parityflow.sources.topic import read_batches
from parityflow.sources.workdir import fresh_dir
from parityflow.streaming.jobs import run_resume


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored messages, copies included."""
    stored = table(spark, tables_dir, "topic_records").where(F.col("topic") == INPUT_TOPIC)
    return classified_messages(stored.select(*MESSAGE_COLUMNS))


def message_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value bytes of each distinct input record as UTF-8 text."""
    records = topic_records(spark, tables_dir, columns=["partition", "offset", "key", "value"])
    return message_strings(records).select("partition", "offset", "key", "value").distinct()


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that cannot become a person, with the first reason."""
    return rejects(_classified(spark, tables_dir)).distinct()


def reject_reasons_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality summary of the input topic: per UTC day of the record
    time and reject reason, how many distinct records were set aside, and
    how many records that day held in all.  Records are counted once per day
    and reason; a day's total is the sum of those few counts."""
    records = _classified(spark, tables_dir).select("partition", "offset", utc_date("timestamp").alias("day"), "reason")
    counts = records.distinct().groupBy("day", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    total = F.sum("rejected").over(Window.partitionBy("day"))
    return counts.withColumn("records", total).where(F.col("reason").isNotNull()).select("day", "reason", "rejected", "records")


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose JSON binds to the person schema, with the field texts
    and the carried age."""
    return decoded(_classified(spark, tables_dir)).select(
        "partition", "offset", "uid", "name", "address", "dob", "age_in"
    ).distinct()


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that decode fully and carry a usable uid and birth date."""
    return valid(_classified(spark, tables_dir)).select("partition", "offset", "uid", "name", "address", "dob").distinct()


def birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar date of each decoded birth date text, null when the text
    is not an exact dd-MM-yyyy date."""
    df = decoded(_classified(spark, tables_dir)).where(F.col("dob").isNotNull())
    return df.select("partition", "offset", "dob", birth_date("dob").alias("born")).distinct()


def age_enrichment(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each valid person's completed years on ``as_of``."""
    return enriched(_classified(spark, tables_dir), as_of).select("partition", "offset", "uid", "born", "age").distinct()


def _routed(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    return routed(_classified(spark, tables_dir), as_of)


def encode_records(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The compact JSON each enriched record is published as."""
    return _routed(spark, tables_dir, as_of).select("partition", "offset", "value").distinct()


def _filtered(spark: SparkSession, tables_dir: str, as_of: str, route: str) -> DataFrame:
    people = enriched(_classified(spark, tables_dir), as_of)
    part = filter_routes(people.drop("value"))[route]
    return rekey(with_encoded(part)).select("partition", "offset", "key", "value").distinct()


def filter_even(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid records with an even age, keyed by uid."""
    return _filtered(spark, tables_dir, as_of, "even")


def filter_odd(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid records with an odd age (negative ones too), keyed by uid."""
    return _filtered(spark, tables_dir, as_of, "odd")


def tagged_split(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each valid record tagged with exactly one route in one pass."""
    return _routed(spark, tables_dir, as_of).select("partition", "offset", "uid", "age", "route").distinct()


def rekey_by_uid(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The input key of each routed message next to its new key, the uid."""
    return _routed(spark, tables_dir, as_of).select("partition", "offset", "input_key", "key").distinct()


def value_projection(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Routed messages without their key: the lines for each route's files."""
    return _routed(spark, tables_dir, as_of).select("partition", "offset", "route", "value").distinct()


def routed_messages(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Which message goes to which route, with what key, payload and
    one-minute window (the record time truncated to the UTC minute)."""
    df = _routed(spark, tables_dir, as_of)
    return df.select(
        "partition", "offset", "route", "key", "value", minute_start("timestamp").alias("window_start")
    ).distinct()


def routed_as_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live routing: each record aged on the UTC day of its own record
    time, the day a live job would have processed it."""
    people = enriched(_classified(spark, tables_dir), utc_date("timestamp"))
    people = people.withColumn("as_of", utc_date("timestamp"))
    route = F.when(is_even("age"), "even").otherwise("odd")
    return people.select("partition", "offset", "as_of", "age", route.alias("route")).distinct()


def replay_route_drift(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Records whose route changes when the backlog is replayed on
    ``as_of`` instead of the day each was first processed."""
    people = valid(_classified(spark, tables_dir)).withColumn("born", birth_date("dob"))
    live = completed_years("born", utc_date("timestamp"))
    replay = completed_years("born", as_of)
    routes = people.select(
        "partition",
        "offset",
        "uid",
        F.when(live % 2 == 0, "even").otherwise("odd").alias("live_route"),
        F.when(replay % 2 == 0, "even").otherwise("odd").alias("replay_route"),
    )
    return routes.where(F.col("live_route") != F.col("replay_route")).distinct()


def live_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records the live jobs deliver per UTC day and route, to size
    the output topics."""
    routes = routed_as_processed(spark, tables_dir)
    return routes.groupBy(F.col("as_of").alias("day"), "route").agg(F.count(F.lit(1)).alias("records"))


def route_leftovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose current record went to one route while older ones still
    stand in the other's topic, so that consumers can remove them there.

    Each task first reduces its records to one row per person and route.
    """
    day = utc_date("timestamp")
    people = enriched(_classified(spark, tables_dir), day)
    route = F.when(is_even("age"), "even").otherwise("odd")
    people = people.select("uid", route.alias("route"), "timestamp", "offset", "partition").distinct()
    per_route = people.groupBy("uid", "route").agg(
        F.count(F.lit(1)).alias("left_records"), F.max(F.struct("timestamp", "offset", "partition")).alias("last")
    )
    routes = per_route.groupBy("uid").agg(F.sort_array(F.collect_list(F.struct("last", "route", "left_records")), asc=False).alias("routes"))
    current, left = F.col("routes")[0], F.col("routes")[1]
    return routes.where(F.size("routes") > 1).select(
        "uid", current["route"].alias("current_route"), left["route"].alias("left_route"), left["left_records"].alias("left_records"),
        left["last"]["timestamp"].alias("last_left"),
    )


def commit_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long records waited, per topic and UTC day of their creation, until
    the consumer committed them, and how many still wait."""
    commits = table(spark, tables_dir, "offset_commits")
    records = table(spark, tables_dir, "topic_records").select("topic", "partition", "offset", "timestamp").distinct()
    waited = F.floor((F.unix_micros("committed_at") - F.unix_micros("timestamp")) / 1_000_000)
    delays = with_commit(records, commits).select("topic", utc_date("timestamp").alias("day"), waited.alias("seconds"))
    # One row per delay in seconds, so that a busy day is no single list.
    counts = delays.groupBy("topic", "day", "seconds").agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy("topic", "day").orderBy(F.col("seconds").asc_nulls_last())
    known = F.col("seconds").isNotNull()
    counts = counts.withColumn("upto", F.sum("n").over(ordered))
    counts = counts.withColumn("committed", F.sum(F.when(known, F.col("n")).otherwise(0)).over(Window.partitionBy("topic", "day")))
    least = lambda percent: F.min(F.when(known & (100 * F.col("upto") >= percent * F.col("committed")), F.col("seconds")))
    return counts.groupBy("topic", "day").agg(
        F.max("committed").alias("committed"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("pending"),
        least(50).alias("median_seconds"),
        least(95).alias("p95_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def missing_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of offsets that the stored topics lack and when they fell,
    to see what was lost before a topic is reprocessed."""
    return missing_stretches(table(spark, tables_dir, "topic_records"))


def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume offset, records still waiting and commit flag per partition
    of a stopped consumer."""
    commits = table(spark, tables_dir, "offset_commits")
    # The earliest offset and the distinct count of offsets do not change
    # with stored copies, so the positions are read without a dedup shuffle.
    positions = table(spark, tables_dir, "topic_records").select("topic", "partition", "offset")
    return positions_report(commits, positions)


def resume_from_commits(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The input records a restarted job still owes, from each partition's
    resume offset onward, with their route or their reject reason.  Runs the
    restart as a stream over the stored topic and reads back what it wrote."""
    commits = table(spark, tables_dir, "offset_commits")
    stored = table(spark, tables_dir, "topic_records").select("topic", "partition", "offset")
    positions = resume_offsets(commits, stored).cache()
    out = fresh_dir(spark, "resume")
    run_resume(spark, out, positions, table_path(tables_dir, "topic_records"), as_of=as_of)
    return read_batches(spark, f"{out}/owed", RESUME_SCHEMA).drop("batch")


RESUME_SCHEMA = "partition INT, offset BIGINT, route STRING, reason STRING"


# SQL (DuckDB dialect, tables as views under their names) stating
# what resume_positions returns; the tests compare the Spark report with it.
RESUME_POSITIONS_SQL = """
WITH c AS (
  SELECT topic, "partition", arg_max(next_offset, batch_id) AS committed_offset
  FROM offset_commits GROUP BY topic, "partition"),
r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
f AS (SELECT topic, "partition", min("offset") AS first_offset FROM r GROUP BY topic, "partition"),
p AS (
  SELECT coalesce(c.topic, f.topic) AS topic, coalesce(c."partition", f."partition") AS "partition",
    coalesce(c.committed_offset, f.first_offset) AS resume_offset,
    c.committed_offset IS NOT NULL AS committed
  FROM c FULL JOIN f ON c.topic = f.topic AND c."partition" = f."partition")
SELECT p.topic, p."partition", p.resume_offset, count(r."offset") AS pending, p.committed
FROM p LEFT JOIN r ON r.topic = p.topic AND r."partition" = p."partition" AND r."offset" >= p.resume_offset
GROUP BY p.topic, p."partition", p.resume_offset, p.committed
"""

# The same for missing_offsets.
MISSING_OFFSETS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
p AS (
  SELECT *, lag("offset") OVER w AS before, lag("timestamp") OVER w AS before_gap
  FROM r WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", before + 1 AS first_missing, "offset" - 1 AS last_missing,
  "offset" - before - 1 AS missing, before_gap, "timestamp" AS after_gap
FROM p WHERE "offset" > before + 1
"""
