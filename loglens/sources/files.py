"""Readers over directory trees of log and text files.

Spark's file index skips names that start with ``_`` or ``.`` (at any depth
with recursive lookup), and empty files yield no lines, so "visible" here
means what a Spark scan sees. Paths are reported relative to the scanned
root, ``/``-separated and without percent-encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.paths import percent_decode, relative_to


def scan_text(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One row per line (``line``) of a file, directory or glob; LF, CR and CRLF end a line."""
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return reader.text(path).withColumnRenamed("value", "line")


def file_lines(
    spark: SparkSession,
    root: str,
    tolerant: bool = False,
    recursive: bool = True,
) -> DataFrame:
    """Lines of every visible file under ``root`` with its relative ``path``.

    Compressed files are decompressed by extension. With ``tolerant`` a file
    that cannot be read to its end (for example a truncated ``.gz``) keeps the
    lines read before the error and Spark logs the file, and a file deleted
    between listing and reading is skipped; otherwise the read fails.
    """
    reader = (
        spark.read.option("recursiveFileLookup", str(recursive).lower())
        .option("ignoreCorruptFiles", str(tolerant).lower())
        .option("ignoreMissingFiles", str(tolerant).lower())
    )
    df = reader.text(root)
    return df.select(
        relative_to(F.col("_metadata.file_path"), root, encoded=True).alias("path"),
        F.col("value").alias("line"),
    )


def positioned_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Lines with what is needed to restore file and line order.

    Columns: ``file`` (decoded path), ``block`` (start offset of the split the
    line was read from), ``row`` (an id that increases with the line's position
    inside its split) and ``line``. Sorting by (file, block, row) gives every
    file's lines in file order.
    """
    return _positioned(spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path))


def top_level_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``positioned_lines`` of the files directly in a folder, whatever subfolders it has.

    Files below are listed but not read: the filter on their path comes before lines are
    numbered, so Spark drops them from the scan.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    below = F.contains(relative_to(F.col("_metadata.file_path"), folder, encoded=True), F.lit("/"))
    return _positioned(lines.where(~below))


def _positioned(lines: DataFrame) -> DataFrame:
    return lines.select(
        percent_decode(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every visible, non-empty file under ``root`` at any depth: ``path``, ``size``, ``modified_at``.

    File contents are never read: only listing columns are selected, which
    the binary-file source prunes. A missing root raises an error. The number of tasks
    follows the session's cores, not the files, as a task has little to do for a file.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    files = listing.where(F.col("length") > 0).select(
        relative_to("path", root).alias("path"),
        F.col("length").cast("bigint").alias("size"),
        F.col("modificationTime").alias("modified_at"),
    )
    return files.coalesce(4 * spark.sparkContext.defaultParallelism)


def file_count(spark: SparkSession, root: str) -> DataFrame:
    """One row: ``n_files``, the number of visible, non-empty files under ``root``."""
    return file_inventory(spark, root).agg(F.count(F.lit(1)).alias("n_files"))
