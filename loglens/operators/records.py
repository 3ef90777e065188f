"""Validation and parsing of raw access-log lines.

Input tables carry a ``line`` column plus any identifying columns (such as
``file_id`` and ``line_no``), which are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import records as R


def _passthrough(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c != "line"]


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line once into a ``_fields`` array.

    The split is produced by a generator so that later filters on the array
    are not pushed below it and do not repeat the split.
    """
    return lines.select(
        *lines.columns,
        F.inline(F.array(F.struct(R.split_fields("line").alias("_fields")))),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input row with its validation ``status``; the line is kept."""
    split = with_fields(lines)
    return split.select(*lines.columns, R.line_status("line", "_fields").alias("status"))


def parse_records(lines: DataFrame) -> DataFrame:
    """Valid lines as six string fields, in record order, after the passthrough columns."""
    split = with_fields(lines)
    return split.where(R.is_valid("line", "_fields")).select(
        *_passthrough(lines),
        *[R.field("_fields", name).alias(name) for name in R.RECORD_FIELDS],
    )


def record_status(lines: DataFrame) -> DataFrame:
    """One row per input row: passthrough columns and status, without the line."""
    return classify_lines(lines).drop("line")


def quarantine_rejects(lines: DataFrame) -> DataFrame:
    """Rejected rows with their status and the unchanged line."""
    c = classify_lines(lines).where(F.col("status") != R.STATUS_OK)
    return c.select(*_passthrough(lines), "status", "line")


def status_summary(lines: DataFrame) -> DataFrame:
    """Rows per status, for statuses that occur."""
    return classify_lines(lines).groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def status_by_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file of ``files``: row count and row count per status (zeros for files without lines)."""
    per_file = (
        classify_lines(lines)
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[
                F.count_if(F.col("status") == F.lit(s)).alias(f"n_{s}")
                for s in R.STATUSES
            ],
        )
    )
    counts = ["n_rows"] + [f"n_{s}" for s in R.STATUSES]
    joined = files.select("file_id", "path").join(per_file, "file_id", "left")
    return joined.select(
        "file_id", "path", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def record_lines(records: DataFrame, name: str = "record") -> DataFrame:
    """Records as comma-joined text, after the passthrough columns."""
    keep = [c for c in records.columns if c not in R.RECORD_FIELDS]
    return records.select(*keep, R.record_text(*R.RECORD_FIELDS).alias(name))


def unique_records(records: DataFrame) -> DataFrame:
    """Distinct six-field records and how many valid rows give each."""
    return records.groupBy(*R.RECORD_FIELDS).agg(F.count(F.lit(1)).alias("n"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts seen in two or more rows, with row and position counts.

    Hashes are counted first, combined map-side, and only lines whose hash occurs again
    go on. Those are collapsed per (line, file_id, line_no), so that a line that a third
    of all rows hold never meets in one task.
    """
    hashed = lines.select("line", "file_id", "line_no", F.xxhash64("line").alias("_hash"))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("_hash")
    candidates = hashed.join(again, "_hash", "left_semi")
    per_position = candidates.groupBy("line", "file_id", "line_no").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_position.groupBy("line")
        .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_positions"))
        .where(F.col("n_rows") >= 2)
    )


def with_event_time(records: DataFrame, name: str = "event_time") -> DataFrame:
    """Records whose date reads as an event time, with that time added."""
    return records.withColumn(name, R.event_time("date")).where(F.col(name).isNotNull())


def host_hourly_counts(records: DataFrame) -> DataFrame:
    """Valid rows per destination host and UTC hour; other date layouts are skipped."""
    timed = with_event_time(records)
    return timed.groupBy("dst_host", R.truncate_to_hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )


def late_records(records: DataFrame, files: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Records dated more than ``lag_seconds`` before their file's modification time.

    ``delay_s`` is the whole number of seconds from the date to the
    modification time, truncated toward zero.
    """
    timed = with_event_time(records).select("file_id", "line_no", "date", "event_time")
    delay_us = F.unix_micros("modified_at") - F.unix_micros("event_time")
    joined = timed.join(files.select("file_id", "modified_at"), "file_id")
    return joined.where(delay_us > F.lit(lag_seconds * 1_000_000)).select(
        "file_id", "line_no", "date", F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_s")
    )


def status_by_collector(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Rows per collecting node and status; files put directly into the root have a null collector.

    Lines are counted per (file, status) before the join, so the join sees
    at most five rows per file instead of every line.
    """
    per_file = classify_lines(lines).groupBy("file_id", "status").agg(F.count(F.lit(1)).alias("n"))
    joined = per_file.join(files.select("file_id", "collector"), "file_id")
    return joined.groupBy("collector", "status").agg(F.sum("n").alias("n"))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Lines that do not contain the header marker."""
    return lines.where(~R.is_header("line"))


def drop_malformed(lines: DataFrame) -> DataFrame:
    """Non-header lines with enough fields to hold a record."""
    split = with_fields(drop_headers(lines))
    return split.where(F.size("_fields") >= R.MIN_FIELDS).select(*lines.columns)


def drop_blank_hosts(lines: DataFrame) -> DataFrame:
    """Lines whose host field exists and holds a character above U+0020."""
    split = with_fields(lines)
    return split.where(R.has_visible_char(R.field("_fields", "dst_host"))).select(*lines.columns)


def split_lines(lines: DataFrame) -> DataFrame:
    """Every line's fields (``fields``), trailing empty fields dropped, after the passthrough columns."""
    return with_fields(lines).select(*_passthrough(lines), F.col("_fields").alias("fields"))


def lenient_fields(lines: DataFrame) -> DataFrame:
    """The six record fields of every line, a missing field given as an empty string."""
    split = with_fields(lines)
    return split.select(
        *_passthrough(lines),
        *[F.coalesce(R.field("_fields", name), F.lit("")).alias(name) for name in R.RECORD_FIELDS],
    )


def with_event_day(records: DataFrame, name: str = "day") -> DataFrame:
    """Records with a readable event time and their UTC calendar day.

    The day is taken from the date text itself (its first ten characters),
    so it does not depend on the session time zone.
    """
    return with_event_time(records).withColumn(name, F.substring("date", 1, 10).try_cast("date"))


def unique_records_by_day(records: DataFrame) -> DataFrame:
    """Per UTC day: valid records and distinct six-field records."""
    dated = with_event_day(records)
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(*[F.col(c) for c in R.RECORD_FIELDS]).alias("unique_records"),
    )
