"""Approximate aggregates with bounded memory per group.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, so each estimate needs a fixed few kilobytes of
state however many rows a group has. Quantiles use Spark's
Greenwald-Khanna ``percentile_approx``.

Heavy hitters (hosts or words above a share of all rows) are answered from the
exact per-key counts: the count aggregate is already combined map-side and
shuffles one row per key and task, which is cheaper than a sketch merge and
makes every reported count exact, well inside the allowed error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.hosts import host_counts
from loglens.operators.text import word_counts

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Size (log2 of the buckets) of the sketch kept for each host; one with few users stays small.
HOST_SKETCH_BITS = 14
# Accuracy parameter of percentile_approx; the rank error is about 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: an estimate of the distinct values of ``column``."""
    return df.agg(F.approx_count_distinct(column, DISTINCT_RSD).cast("bigint").alias(name))


def approx_host_users(records: DataFrame) -> DataFrame:
    """Per host: exact record count and estimated distinct users."""
    return records.groupBy("dst_host").agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(HOST_SKETCH_BITS))).alias("users"),
    )


def approx_top_hosts(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Hosts holding at least ``min_share`` of all valid records, with their counts."""
    counts = host_counts(records)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(min_share))


def approx_frequent_words(lines: DataFrame, threshold: int) -> DataFrame:
    """Words with at least ``threshold`` tokens, with their counts."""
    return word_counts(lines).where(F.col("n") >= F.lit(threshold))


def approx_count_quantiles(
    counts: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Rows (``q``, ``value``): approximate quantiles of the ``n`` column."""
    qs = [float(q) for q in quantiles]
    values = counts.agg(
        F.percentile_approx("n", F.array(*[F.lit(q) for q in qs]), QUANTILE_ACCURACY).alias("v")
    )
    zipped = values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    )
    return zipped.select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("bigint").alias("value"))
