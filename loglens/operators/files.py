"""Reports over the file inventory of a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.paths import is_hidden

# Size above which a file counts as completely written (bytes).
DEFAULT_MIN_BYTES = 1_600_000
# Age past which a stream with a maximum file age skips a file (seconds): 7 days.
DEFAULT_MAX_AGE_SECONDS = 7 * 24 * 3600


def file_line_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: distinct line positions and all rows, copies included."""
    per_position = lines.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("c"))
    per_file = per_position.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("c").alias("rows")
    )
    joined = files.select("file_id", "path", "size_bytes").join(per_file, "file_id", "left")
    return joined.select(
        "file_id",
        "path",
        "size_bytes",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def skipped_files(files: DataFrame) -> DataFrame:
    """Files a directory scan leaves out: hidden ones, then empty ones."""
    hidden = is_hidden("path")
    reason = F.when(hidden, F.lit("hidden")).when(F.col("size_bytes") == 0, F.lit("empty"))
    return files.select("file_id", "path", reason.alias("reason")).where(F.col("reason").isNotNull())


def min_file_size(files: DataFrame, min_bytes: int = DEFAULT_MIN_BYTES) -> DataFrame:
    """Files larger than ``min_bytes``."""
    return files.where(F.col("size_bytes") > F.lit(min_bytes)).select("file_id", "path", "size_bytes")


def stale_files(files: DataFrame, max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS) -> DataFrame:
    """Files modified more than ``max_age_seconds`` before the newest file."""
    newest_us = files.select(F.max(F.unix_micros("modified_at"))).scalar()
    age_us = newest_us - F.unix_micros("modified_at")
    return files.where(age_us > F.lit(max_age_seconds * 1_000_000)).select(
        "file_id", "path", "modified_at", F.floor(age_us / F.lit(1_000_000)).cast("bigint").alias("age_s")
    )


def delivery_lag_by_collector(files: DataFrame) -> DataFrame:
    """Per collecting node: files, and the mean and largest delay from modification to arrival in seconds."""
    lag_s = (F.unix_micros("arrived_at") - F.unix_micros("modified_at")) / F.lit(1_000_000)
    return files.groupBy("collector").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.avg(lag_s).alias("mean_lag_s"),
        F.max(lag_s).alias("max_lag_s"),
    )


# Silence between deliveries that counts as a gap (seconds): one hour.
DEFAULT_GAP_SECONDS = 3600


def collector_gaps(files: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per collecting node, each stretch of at least ``gap_seconds`` between consecutive file arrivals.

    Columns ``collector``, ``gap_start`` (the arrival before the gap),
    ``gap_end`` (the next arrival) and ``gap_s``. Arrivals in one
    ``gap_seconds``-long bucket are always closer than a gap, so only the
    first and last arrival of each (collector, bucket) matter: a map-side
    combined aggregate, after which each collector orders at most one row per
    bucket of its time span.
    """
    gap_us = gap_seconds * 1_000_000
    arrivals = files.select("collector", F.unix_micros("arrived_at").alias("us"))
    pieces = arrivals.groupBy("collector", F.floor(F.col("us") / F.lit(gap_us)).alias("bucket")).agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us")
    )
    by_time = Window.partitionBy("collector").orderBy("first_us")
    with_prev = pieces.withColumn("prev_us", F.lag("last_us").over(by_time))
    gaps = with_prev.where(F.col("first_us") - F.col("prev_us") >= F.lit(gap_us))
    return gaps.select(
        "collector",
        F.timestamp_micros("prev_us").alias("gap_start"),
        F.timestamp_micros("first_us").alias("gap_end"),
        ((F.col("first_us") - F.col("prev_us")) / F.lit(1_000_000)).cast("double").alias("gap_s"),
    )
