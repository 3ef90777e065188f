"""A stored table of clean log records, by day, that files may reach late or more than once.

Each update parses newly arrived lines and adds the records that the table doesn't have
yet, so repeating it changes nothing. Old days are never written again: late records
become further files of their day. Which folders make up the table is itself a small
output, renewed in one step (see ``sinks.releases``); readers never see half an update.

    <table>/batches/batch=<name>/day=<day>/part-*    the records that one update added
    <table>/erased/<name>/part-*                     hashes of users whose records must stay out
    <table>/release-<n>/folders                      the folders that belong to the table
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import records as R
from loglens.operators import records
from loglens.sinks.releases import latest_release, publish
from loglens.sinks.targets import check_apart, filesystem

COLUMNS = ["file_id", "line_no", "day", *R.RECORD_FIELDS]
SCHEMA = "file_id bigint, line_no int, day date, " + ", ".join(f"{c} string" for c in R.RECORD_FIELDS)
#: How Spark names the folder of records without a readable date.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _folders(spark: SparkSession, table: str) -> tuple[list[str], list[str]]:
    """Folders of the current table: of records, one per update and day, and of erased users."""
    release = latest_release(spark, table)
    listed = [r.value for r in spark.read.text(f"{release}/folders").collect()] if release else []
    return [f for f in listed if f.startswith("batch=")], [f for f in listed if f.startswith("erased/")]


def _read(spark: SparkSession, table: str, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], SCHEMA)
    top = f"{table.rstrip('/')}/batches"
    return spark.read.schema(SCHEMA).option("basePath", top).parquet(*(f"{top}/{f}" for f in folders)).select(COLUMNS)


def read_record_table(spark: SparkSession, table: str) -> DataFrame:
    """The records stored so far (``COLUMNS``); filters on ``day`` read only that day's folders."""
    return _read(spark, table, _folders(spark, table)[0])


def _erased(spark: SparkSession, table: str, lists: Sequence[str]) -> DataFrame:
    paths = [f"{table.rstrip('/')}/{f}" for f in lists]
    return spark.read.schema("user string").parquet(*paths) if paths else spark.createDataFrame([], "user string")


def _write(new: DataFrame, table: str) -> list[str]:
    """Write records to folders of their own, one per day; without any, nothing is left."""
    batch = f"batch=b{uuid.uuid4().hex}"
    written = f"{table.rstrip('/')}/batches/{batch}"
    # A busy day is spread over as many files as its size needs; quiet ones share a task.
    new.hint("rebalance", "day").write.partitionBy("day").parquet(written)
    fs, path = filesystem(new.sparkSession, written)
    added = [f"{batch}/{s.getPath().getName()}" for s in fs.listStatus(path) if s.isDirectory()]
    if not added:
        fs.delete(path, True)
    return added


def _publish(spark: SparkSession, table: str, folders: Sequence[str]) -> None:
    listed = spark.createDataFrame([(f,) for f in folders], "value string").coalesce(1)
    publish(spark, table, lambda draft: listed.write.text(f"{draft}/folders"))


def update_record_table(lines: DataFrame, table: str, inputs: Sequence[str] = ()) -> int:
    """Add the valid records of ``lines`` (``file_id``, ``line_no``, ``line``); returns how many were new.

    A record is known by its file and line number; rows that share both are copies. ``day``
    is the UTC day of a readable date, else null. Only the days of the new lines are
    looked through, and only their keys are read. An update without new records leaves
    the table as it is. A table that overlaps one of the ``inputs`` is refused.
    """
    spark = lines.sparkSession
    check_apart(spark, table, inputs)
    folders, erased = _folders(spark, table)
    arrived = records.parse_records(lines.select("file_id", "line_no", "line")).dropDuplicates(["file_id", "line_no"])
    allowed = arrived.join(_erased(spark, table, erased), F.sha2("user_id", 256) == F.col("user"), "left_anti") if erased else arrived
    allowed = allowed.withColumn("day", R.event_day("date")).select(COLUMNS).checkpoint()
    days = {f"day={r.day or NO_DAY}" for r in allowed.select("day").distinct().collect()}
    stored = _read(spark, table, [f for f in folders if f.split("/")[1] in days]).select("file_id", "line_no")
    added = _write(allowed.join(stored, ["file_id", "line_no"], "left_anti").select(COLUMNS), table)
    if not added:
        return 0
    _publish(spark, table, folders + added + erased)
    return _read(spark, table, added).count()


def erase_users(spark: SparkSession, table: str, users: DataFrame) -> list[str]:
    """Take all records of ``users`` (``user_id``, exact text) out of the table and keep them out for good.

    Days without their records are left as they are; the others are written again without
    them. Returns the folders that these replace. The table no longer refers to them, but
    they still hold the erased records: the owner must delete them, since this library
    deletes nothing that an earlier run made. Only hashes of the users are kept, to turn
    away records that arrive later. Repeating an erasure changes nothing.
    """
    folders, erased = _folders(spark, table)
    wanted = users.where("user_id is not null").select(F.sha2("user_id", 256).alias("user")).distinct()
    new = wanted.join(_erased(spark, table, erased), "user", "left_anti").checkpoint()
    if new.isEmpty():
        return []
    listed = f"erased/b{uuid.uuid4().hex}"
    new.write.parquet(f"{table.rstrip('/')}/{listed}")

    stale: list[str] = []
    if folders:
        top = f"{table.rstrip('/')}/batches"
        stored = spark.read.schema(SCHEMA).option("basePath", top).parquet(*(f"{top}/{f}" for f in folders))
        folder = F.regexp_extract(F.url_decode("_metadata.file_path"), "/(batch=[^/]+/day=[^/]+)/[^/]+$", 1)
        held = stored.select(folder.alias("folder"), F.sha2("user_id", 256).alias("user")).join(new, "user", "left_semi")
        stale = [r.folder for r in held.select("folder").distinct().collect()]
    kept = _read(spark, table, stale).join(new, F.sha2("user_id", 256) == F.col("user"), "left_anti")
    added = _write(kept.select(COLUMNS), table)
    _publish(spark, table, [f for f in folders if f not in set(stale)] + added + erased + [listed])
    return [f"{table.rstrip('/')}/batches/{f}" for f in stale]


def lines_arrived(lines: DataFrame, files: DataFrame, day: str) -> DataFrame:
    """Lines of the files that arrived on a UTC day (``files``: ``file_id``, ``arrived_at``)."""
    seconds = F.unix_seconds("arrived_at")
    on_day = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")) == F.lit(day).cast("date")
    return lines.join(files.where(on_day).select("file_id"), "file_id", "left_semi")
