"""Access to the input tables of a table folder (one parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LINES = "access_lines"
LOG_FILES = "log_files"
TEXT_LINES = "text_lines"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines: ``file_id``, ``line_no``, ``line``."""
    return read_table(spark, tables_dir, ACCESS_LINES)


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of delivered files: ``file_id``, ``path``, ``size_bytes``, ``modified_at``, ..."""
    return read_table(spark, tables_dir, LOG_FILES)


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-text lines: ``doc_id``, ``line_no``, ``line``."""
    return read_table(spark, tables_dir, TEXT_LINES)
