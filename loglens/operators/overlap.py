"""Shared users of two days, from a small summary of each day.

A summary is a Theta sketch: it keeps a fixed number of hashed users, whatever the day's
traffic, and sketches of different days can be intersected later without the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.records import with_event_day

#: Base-2 logarithm of the users a summary keeps: an error of about 0.8 % of all users of two days, in 128 KB a day.
SUMMARY_SIZE = 14


def daily_user_summaries(records: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """One summary of the distinct users of each UTC day: ``day`` and ``users`` (binary)."""
    # Sketches skip empty strings, but an empty user id is a user.
    user = F.concat(F.lit("="), "user_id")
    return with_event_day(records).groupBy("day").agg(F.theta_sketch_agg(user, size).alias("users"))


def daily_user_overlap(summaries: DataFrame) -> DataFrame:
    """For every two days: estimated ``users`` of ``day``, ``later_users`` of ``later_day``, and ``shared`` ones."""
    # One row per calendar day, so all days fit one list.
    days = summaries.select(F.sort_array(F.collect_set("day"))).scalar()
    later = summaries.select(F.col("day").alias("later_day"), F.col("users").alias("later"))
    dated = summaries.withColumn("days", days)
    pairs = dated.withColumn("later_day", F.explode(F.filter("days", lambda d: d > F.col("day")))).join(later, "later_day")
    return pairs.select(
        "day", "later_day", F.theta_sketch_estimate("users").alias("users"), F.theta_sketch_estimate("later").alias("later_users"),
        F.theta_sketch_estimate(F.theta_intersection("users", "later")).alias("shared"))
