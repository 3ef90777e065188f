"""A full random order of a large table, in two passes, dealt out to shards.

The first pass scatters rows over buckets that fit a task's memory, by a seeded hash of
each row's position, so copies and frequent keys spread like all others. The second
loads one bucket at a time, puts it in random order by Fisher and Yates' method, and
writes it. Buckets in a row, in their new orders, are a random order of the whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.staging import free_name, staged

#: Bytes of the rows that one task shuffles in memory.
BUCKET_BYTES = 32 << 20


def fisher_yates(n: int, random: np.random.Generator) -> np.ndarray:
    """A uniformly random order of n positions: each place swaps with one not after it."""
    order = np.arange(n)
    swaps = random.integers(0, np.arange(n) + 1).tolist()
    places = order.tolist()
    for i in range(n - 1, 0, -1):
        j = swaps[i]
        places[i], places[j] = places[j], places[i]
    return np.array(places, dtype=np.int64)


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int, size: Column, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row in random order, with ``shard`` (from 0) and ``slot`` (its place there, from 0).

    ``size`` gives a row's bytes. Shards' row counts differ by one at most. The order
    depends on the seed and on how the table's files are read, not on any value, so
    nulls, repeated rows and equal keys need no care. All columns stay; names that
    start with ``_`` are taken. A result whose name ``docs`` already uses gets ``_new``
    behind it. An empty table gives an empty table.
    """
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    scattered = docs.withColumn("_row", F.monotonically_increasing_id()).withColumn("_bucket", F.pmod(F.xxhash64("_row", F.lit(seed)), F.lit(buckets)))

    def shuffled(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        random = np.random.default_rng((seed, key[0].as_py()))
        bucket = bucket.sort_by("_row")
        bucket = bucket.take(pa.array(fisher_yates(bucket.num_rows, random)))
        return bucket.set_column(bucket.column_names.index("_row"), "_row", pa.array(np.arange(bucket.num_rows)))

    written = staged(scattered.groupBy("_bucket").applyInArrow(shuffled, scattered.schema))
    counts = written.groupBy("_bucket").count()
    # One row for each bucket. As a written table its size is known, so Spark broadcasts it only while it is small.
    before = staged(counts.select("_bucket", (F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")).alias("_before")))
    place = F.col("_row") + F.col("_before")
    return written.join(before, "_bucket").select(
        *docs.columns, F.pmod(place, F.lit(shards)).cast("int").alias(free_name(docs, "shard")),
        F.floor(place / shards).cast("bigint").alias(free_name(docs, "slot")))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """The rows as Parquet, one folder for each shard, in slot order within each file."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
