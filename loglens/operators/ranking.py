"""Ordering helpers that stay distributed.

* ``top_k`` plans as ``TakeOrderedAndProject``: each task keeps its best k rows
  and only those reach the final merge, so no global sort happens.
* ``top_k_per_group`` is a ``row_number`` filter; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so a hot group ships at most k rows
  per map task instead of all its rows.
* ``number_rows`` assigns global 1-based positions after a range-partitioned
  sort without moving all rows into one partition: per-partition counts (one
  row per partition) give each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "place") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in column ``name``.

    Ties do not extend the list; the order must be total for a stable result.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    best = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so a single partition is bounded by k.
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "place",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k."""
    if k < 0:
        raise ValueError("k must be non-negative")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "place") -> DataFrame:
    """Add the 1-based position of each row in ``order`` over the whole DataFrame.

    The sorted rows are checkpointed to the session's checkpoint directory so
    that the count pass and the numbering pass see the same partitioning, even
    if executors are lost in between. The order must be total.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("number_rows needs a checkpoint directory (spark.checkpoint.dir)")
    columns = df.columns
    tagged = df.orderBy(*order).select(
        *columns,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    stable = tagged.checkpoint(eager=True)
    offsets = (
        stable.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    return stable.join(F.broadcast(offsets), "_part").select(
        *columns,
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias(name),
    )


def number_file_lines(positioned: DataFrame, name: str = "seq") -> DataFrame:
    """Number lines by their position in the concatenation of files in name order.

    ``positioned`` has the columns of ``sources.files.positioned_lines``. A
    split is read by one task, so the rows of one (file, block) have
    consecutive ids; each block's offset is the number of lines in the blocks
    before it. Only the block table (one row per file split) is ordered as a
    whole; the lines themselves are never sorted or gathered.
    """
    blocks = positioned.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("row").alias("_first")
    )
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = positioned.join(blocks, ["file", "block"])
    return joined.select(
        (F.col("_before") + F.col("row") - F.col("_first") + 1).cast("bigint").alias(name), "line"
    )
