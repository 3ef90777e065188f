"""Streaming readers of a landing directory tree."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.paths import relative_to

# Files older than this relative to the newest are still read: backfills must not be skipped.
UNLIMITED_FILE_AGE = "36500d"

# The fixed schema of the binary-file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def name_shares(n: int) -> list[str]:
    """``n`` patterns of file names, of which every name matches exactly one.

    Names are dealt by the character before an ending of four, such as the 7 of ``log-17.csv``.
    Names without a letter or digit there all match the first pattern.
    """
    known = string.digits + string.ascii_lowercase + string.ascii_uppercase
    if not 2 <= n <= len(known):
        raise ValueError(f"file names can be dealt to 2 to {len(known)} shares, not {n}")
    dealt = [known[k::n] for k in range(1, n)]
    return [f"{{*[^{''.join(dealt)}]????,????,???,??,?}}", *(f"*[{characters}]????" for characters in dealt)]


def _share_listing_tasks(spark: SparkSession) -> None:
    """Let each task look up many of a batch's files, unless the session says how many tasks there are.

    Spark's default is up to 10,000 tasks, so that starting them takes most of the time.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(max(64, 4 * spark.sparkContext.defaultParallelism)))


def _reader(spark: SparkSession, fmt: str, max_files_per_trigger: int | None, max_file_age: str = UNLIMITED_FILE_AGE):
    _share_listing_tasks(spark)
    reader = (
        spark.readStream.format(fmt)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader


def stream_lines(
    spark: SparkSession,
    root: str,
    max_files_per_trigger: int | None = None,
    min_file_bytes: int | None = None,
    max_file_age: str = UNLIMITED_FILE_AGE,
    name_pattern: str | None = None,
) -> DataFrame:
    """Lines of files as they appear under ``root``: ``path`` (relative), ``line``, ``file_modified_at``.

    Visible files only (no path component starting with ``_`` or ``.``);
    compressed files are decompressed by extension. Files are taken oldest
    modification time first. With ``min_file_bytes`` only files larger than
    that are read, for producers that write in place; a file skipped this way
    is not read again when it grows, so moving finished files into the tree
    is the safer practice.

    ``max_file_age`` bounds how old (relative to the newest file seen) a file
    may be and still be read; the stream also forgets seen files beyond it.
    The default never skips a backfilled file, at the price of remembering
    every file; a stream running for years may bound it.

    With ``name_pattern`` (a glob) only files whose names match it are read.
    """
    reader = _reader(spark, "text", max_files_per_trigger, max_file_age)
    if name_pattern:
        reader = reader.option("pathGlobFilter", name_pattern)
    df = reader.load(root)
    if min_file_bytes is not None:
        df = df.where(F.col("_metadata.file_size") > F.lit(int(min_file_bytes)))
    return df.select(
        relative_to(F.col("_metadata.file_path"), root, encoded=True).alias("path"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
    )


def stream_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per visible file as it appears under ``root``: ``path``, ``size``, ``modified_at``.

    File contents are not read.
    """
    df = _reader(spark, "binaryFile", max_files_per_trigger).schema(BINARY_FILE_SCHEMA).load(root)
    return df.select(
        F.col("path").alias("uri"),
        relative_to("path", root).alias("path"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
    )


def stream_table(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of parquet files as they are added to ``folder``, oldest first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
