"""Result folders written by micro-batches.

A micro-batch writes its rows to ``<folder>/batch_id=<id>`` with overwrite, so
replaying a batch after a failure replaces its earlier, possibly partial,
output instead of adding to it.

* An **append log** holds rows emitted once (records, rejects, late rows).
* An **update log** holds, per batch, the new values of the keys that batch
  changed (Structured Streaming's update mode); the current value of a key
  is its row from the latest batch. Reading it is one aggregation with
  ``max_by``. Every ``GATHER_EVERY`` batches the current values are also written
  to one table under ``_gathered``, so a reader opens that and the batches since,
  however long the stream has run.
* A **snapshot log** holds a complete small result per batch (a top-k list);
  the current result is the latest batch's.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sinks.targets import check_replaceable, filesystem

#: Batches of an update log between two gathered tables.
GATHER_EVERY = 100


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={int(batch_id)}"


def claim(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Mark a result folder as the running stream's own; raise if it is another's.

    Batches are numbered from 0 in every checkpoint, so a stream with a new checkpoint
    would otherwise replace the output of an earlier one.
    """
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not query:
        return
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    top = path(folder)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    mark = path(top, f"_query_{query}")
    if fs.exists(mark):
        return
    names = [s.getPath().getName() for s in fs.listStatus(top)] if fs.exists(top) else []
    if any(n.startswith("_query_") for n in names) or (batch_id == 0 and any(n.startswith("batch_id=") for n in names)):
        raise FileExistsError(f"{folder} holds the output of a stream with another checkpoint; choose a new folder")
    fs.create(mark, True).close()


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    claim(df.sparkSession, folder, batch_id)
    target = batch_folder(folder, batch_id)
    check_replaceable(df.sparkSession, target)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)


def read_log(spark: SparkSession, folder: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(folder)


def _children(spark: SparkSession, folder: str) -> list[str]:
    fs, top = filesystem(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(top)] if fs.exists(top) else []


def read_changes(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Rows of an update log with their ``batch_id``; of gathered batches only each key's latest."""
    tables = f"{folder.rstrip('/')}/_gathered"
    complete = [t for t in _children(spark, tables) if "_SUCCESS" in _children(spark, f"{tables}/{t}")]
    if not complete:
        return read_log(spark, folder, schema)
    newest = max(complete, key=lambda t: int(t.split("-")[0]))
    gathered = spark.read.parquet(f"{tables}/{newest}")
    batches = [int(n.split("=")[1]) for n in _children(spark, folder) if n.startswith("batch_id=")]
    since = [batch_folder(folder, b) for b in batches if b >= int(newest.split("-")[0])]
    if not since:
        return gathered
    return spark.read.schema(gathered.schema).option("basePath", folder).parquet(*since).unionByName(gathered)


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def gather(spark: SparkSession, folder: str, keys: Sequence[str], batch_id: int) -> None:
    """Before every ``GATHER_EVERY``-th batch, write the current value of every key to one table.

    Earlier batches are complete by then and never change. A table that a failure cut
    short has no success marker and is passed over; the replayed batch writes another.
    """
    if batch_id and batch_id % GATHER_EVERY == 0:
        earlier = read_changes(spark, folder).where(F.col("batch_id") < batch_id)
        _latest(earlier, keys).write.parquet(f"{folder.rstrip('/')}/_gathered/{int(batch_id)}-{uuid.uuid4().hex}")


def read_latest(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every key of an update log."""
    return _latest(read_changes(spark, folder), keys).drop("batch_id")


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The latest batch's rows of a snapshot log."""
    log = spark.read.parquet(folder)
    last = log.select(F.max("batch_id")).scalar()
    return log.where(F.col("batch_id") == last).drop("batch_id")


def read_state(spark: SparkSession, folder: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """What the latest batch, or a given one, left for the next; empty before the first."""
    if batch_id is None:
        batch_id = max((int(n.split("=")[1]) for n in _children(spark, folder) if n.startswith("batch_id=")), default=-1)
    return spark.read.schema(schema).parquet(batch_folder(folder, batch_id)) if batch_id >= 0 else spark.createDataFrame([], schema)
