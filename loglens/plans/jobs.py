"""Batch jobs that persist cleaned records and rejected lines.

Each replaces its output folder only once the new output is complete. ``inputs`` names
the paths that the lines come from; an output that overlaps one of them is refused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import records as R
from loglens.operators import records
from loglens.sinks.targets import replace_folder
from loglens.sinks.text import write_lines


def export_clean_records(lines: DataFrame, output: str, inputs: Sequence[str] = ()) -> DataFrame:
    """Write every valid line as a six-field text record to ``output``.

    Returns the rows it wrote (passthrough columns and ``record``), from a checkpoint:
    lines are parsed once, and the text holds exactly these rows.
    """
    exported = records.record_lines(records.parse_records(lines)).checkpoint()
    write_lines(exported, "record", output, inputs)
    return exported


def write_records_table(lines: DataFrame, output: str, partition_by_day: bool = False, inputs: Sequence[str] = ()) -> DataFrame:
    """Write the parsed records as a parquet table at ``output`` and return the stored rows.

    With ``partition_by_day`` the table gets a ``day`` partition column (the
    UTC day of a readable date, null otherwise), so queries that filter on
    days read only those folders. Rows are rebalanced by day before the
    write: adaptive execution splits a large day over as many tasks as its
    size needs and lets small days share one. Without a valid line the table is empty.
    """
    parsed = records.parse_records(lines)
    if partition_by_day:
        parsed = parsed.withColumn("day", R.event_day("date"))
        replace_folder(parsed.hint("rebalance", "day"), output, "parquet", inputs, ["day"])
    else:
        replace_folder(parsed, output, "parquet", inputs)
    return lines.sparkSession.read.schema(parsed.schema).parquet(output)


def write_quarantine(lines: DataFrame, folder: str, inputs: Sequence[str] = ()) -> DataFrame:
    """Write rejected lines with their status to ``folder`` (parquet, one directory per status).

    Prints the number of rejects per status and returns the stored rows, so the lines are
    classified only once. A delivery without a rejected line gives an empty table.
    """
    rejects = records.quarantine_rejects(lines)
    replace_folder(rejects, folder, "parquet", inputs, ["status"])
    stored = lines.sparkSession.read.schema(rejects.schema).parquet(folder)
    stored.groupBy("status").agg(F.count(F.lit(1)).alias("n")).orderBy("status").show(truncate=False)
    return stored
