"""What was known of each person, and when."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parityflow.functions.dates import as_date, completed_years, utc_date

DETAILS = ["name", "address", "dob"]


def versions(people: DataFrame) -> DataFrame:
    """Every version of each person's details with the period in which it held:
    ``uid``, the details, ``valid_from`` and ``valid_to``, null for the last.

    A version lasts as long as successive records have equal details.  Of records
    with the same time the one with the larger offset, then partition, counts.
    Records are compared within an hour, and the hours then by their first and
    last details alone, so that a person with very many records is no single
    task.
    """
    details = F.struct(*DETAILS)
    known = people.select("uid", "timestamp", F.struct("offset", "partition").alias("position"), details.alias("details"))
    known = known.groupBy("uid", "timestamp").agg(F.max_by("details", "position").alias("details"))
    known = known.withColumn("hour", F.floor(F.unix_seconds("timestamp") / 3600))
    in_hour = Window.partitionBy("uid", "hour").orderBy("timestamp")
    known = known.withColumn("opens", F.row_number().over(in_hour) == 1).withColumn("before", F.lag("details").over(in_hour))
    changes = known.where(F.col("opens") | ~F.col("details").eqNullSafe(F.col("before"))).drop("before")

    hours = changes.groupBy("uid", "hour").agg(
        F.min_by("details", "timestamp").alias("first"),
        F.max_by("details", "timestamp").alias("last"),
        F.min("timestamp").alias("begin"),
        F.min(F.when(~F.col("opens"), F.col("timestamp"))).alias("change"),
    )
    of_person = Window.partitionBy("uid").orderBy("hour")
    earlier = F.lag("last").over(of_person)
    goes_on = F.lag(F.lit(True), 1, False).over(of_person) & F.col("first").eqNullSafe(earlier)
    hours = hours.withColumn("goes_on", goes_on)
    starts = F.when(F.col("goes_on"), F.col("change")).otherwise(F.col("begin"))
    later = Window.partitionBy("uid").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("starts", starts).withColumn("next", F.last("starts", ignorenulls=True).over(later))

    # Both sides grow with the records.  Spark takes them for small, as it can't tell how long parsed text is.
    found = changes.join(hours.select("uid", "hour", "goes_on", "next").hint("merge"), ["uid", "hour"])
    found = found.where(~(F.col("opens") & F.col("goes_on")))
    until = F.coalesce(F.lead("timestamp").over(in_hour), F.col("next"))
    return found.select("uid", "details.*", F.col("timestamp").alias("valid_from"), until.alias("valid_to"))


def age_changes(people: DataFrame, first_day: Column | str | _dt.date, last_day: Column | str | _dt.date) -> DataFrame:
    """Who has another age than the day before, for each day of a period: the
    columns of ``people`` with ``day`` and the ``age`` on it.

    A person's record of a day is the latest one from before it; ``people`` has
    ``uid``, ``born``, ``timestamp``, ``offset`` and ``partition``.  Each task first
    reduces its records to one row per person and day.
    """
    others = [c for c in people.columns if c not in ("uid", "age")]
    position = F.struct("timestamp", "offset", "partition")
    daily = people.groupBy("uid", utc_date("timestamp").alias("known")).agg(F.max_by(F.struct(*others), position).alias("person"))
    until = F.lead("known").over(Window.partitionBy("uid").orderBy("known"))
    begin = F.greatest(F.date_add("known", 1), as_date(first_day))
    end = F.least(F.coalesce(until, as_date(last_day)), as_date(last_day))
    held = daily.select("uid", "person.*", begin.alias("begin"), end.alias("end")).where("begin <= end")
    other_age = lambda day: completed_years("born", day) != completed_years("born", F.date_sub(day, 1))
    held = held.withColumn("day", F.explode(F.filter(F.sequence("begin", "end"), other_age)))
    return held.withColumn("age", completed_years("born", F.col("day"))).drop("begin", "end")
