"""Text outputs.

All writers go through ``targets.replace_folder``: the target changes only once its
successor is complete, and one that overlaps an input is refused. A directory written
here holds part files whose name order is the line order, because every writer either
has a single partition or writes a range-partitioned, sorted DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from loglens.sinks.targets import replace_folder


def write_lines(df: DataFrame, column: str, path: str, inputs: Sequence[str] = ()) -> None:
    """Write one string column as text lines, one part file per partition."""
    replace_folder(df.select(column), path, "text", inputs)


def write_single_file(df: DataFrame, column: str, path: str, inputs: Sequence[str] = ()) -> None:
    """Write a small DataFrame as one part file, keeping its order.

    ``coalesce(1)`` after a sort or limit merges partitions in order, so the
    file holds the lines in the DataFrame's order.
    """
    replace_folder(df.select(column).coalesce(1), path, "text", inputs)


def write_sorted_lines(df: DataFrame, column: str, order: Sequence[Column], path: str, inputs: Sequence[str] = ()) -> None:
    """Write lines in global ``order``: part files in name order hold consecutive ranges."""
    replace_folder(df.orderBy(*order).select(column), path, "text", inputs)
