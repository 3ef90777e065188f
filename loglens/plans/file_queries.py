"""Named queries over the inventory of delivered files (``log_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import files
from loglens.sources.tables import access_lines, log_files

FILE_LINE_COUNTS_SQL = """
SELECT f.file_id, f.path, f.size_bytes,
       count(DISTINCT a.line_no) AS lines, count(a.line_no) AS rows
FROM log_files f LEFT JOIN access_lines a ON a.file_id = f.file_id
GROUP BY f.file_id, f.path, f.size_bytes
"""


def file_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: distinct lines, all rows and size."""
    return files.file_line_counts(access_lines(spark, tables_dir), log_files(spark, tables_dir))


SKIPPED_FILES_SQL = r"""
SELECT file_id, path, CASE WHEN regexp_matches(path, '(^|/)[_.]') THEN 'hidden' ELSE 'empty' END AS reason
FROM log_files WHERE regexp_matches(path, '(^|/)[_.]') OR size_bytes = 0
"""


def skipped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a directory scan leaves out, with the reason."""
    return files.skipped_files(log_files(spark, tables_dir))


MIN_FILE_SIZE_SQL = f"SELECT file_id, path, size_bytes FROM log_files WHERE size_bytes > {files.DEFAULT_MIN_BYTES}"


def min_file_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files large enough to count as completely written."""
    return files.min_file_size(log_files(spark, tables_dir))


STALE_FILES_SQL = f"""
SELECT file_id, path, modified_at,
       (epoch_us((SELECT max(modified_at) FROM log_files)) - epoch_us(modified_at)) // 1000000 AS age_s
FROM log_files
WHERE epoch_us((SELECT max(modified_at) FROM log_files)) - epoch_us(modified_at) > {files.DEFAULT_MAX_AGE_SECONDS * 1_000_000}
"""


def stale_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a stream with a seven-day maximum file age would skip."""
    return files.stale_files(log_files(spark, tables_dir))


DELIVERY_LAG_BY_COLLECTOR_SQL = """
SELECT collector, count(*) AS n_files,
       avg((epoch_us(arrived_at) - epoch_us(modified_at)) / 1000000) AS mean_lag_s,
       max((epoch_us(arrived_at) - epoch_us(modified_at)) / 1000000) AS max_lag_s
FROM log_files GROUP BY collector
"""


def delivery_lag_by_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per collecting node with mean and largest delay from writing to arrival."""
    return files.delivery_lag_by_collector(log_files(spark, tables_dir))


COLLECTOR_GAPS_SQL = f"""
SELECT collector, make_timestamp(prev_us) AS gap_start, make_timestamp(us) AS gap_end,
       CAST((us - prev_us) / 1000000 AS DOUBLE) AS gap_s
FROM (SELECT collector, epoch_us(arrived_at) AS us,
             lag(epoch_us(arrived_at)) OVER (PARTITION BY collector ORDER BY arrived_at) AS prev_us
      FROM log_files) a
WHERE us - prev_us >= {files.DEFAULT_GAP_SECONDS * 1_000_000}
"""


def collector_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours or more without a delivered file, per collecting node."""
    return files.collector_gaps(log_files(spark, tables_dir))
