"""File compaction jobs: merge the files of one directory into a few large ones.

Only the top level of the input directory is read. Hidden files (names
starting with ``_`` or ``.``) and empty files contribute nothing. Every
output line ends with a newline, so lines of input files without a final
newline are never fused. A target is replaced once its successor is complete;
one that overlaps the input is refused.

* ``compact_files``: at most ``n`` outputs, lines in any order. Many tasks read the
  files and deal their lines to the outputs, so a writing task reads its share only,
  compressed.
* ``compact_files_ordered``: at most ``n`` outputs whose concatenation in
  name order is the input files in name order (UTF-8 bytes), each in line
  order. Lines are range-partitioned on (file, split, position) and sorted
  within each output.
* ``merge_to_single_file``: the ordered form with one output.

Usage: ``spark-submit loglens/plans/compact.py INPUT_DIR OUTPUT_DIR [N] [--ordered]``
"""

from __future__ import annotations

import logging
import math
import sys
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.ranking import number_file_lines
from loglens.session import build_session
from loglens.sinks.targets import filesystem, replace_folder, replace_with_files
from loglens.sources.files import positioned_lines, scan_text, top_level_lines

DEFAULT_OUTPUTS = 4
#: Input that one task sorts.
SORTED_BYTES = 128 << 20

log = logging.getLogger(__name__)


def _check(n: int) -> None:
    if n < 1:
        raise ValueError("the number of output files must be at least 1")


def compact_files(spark: SparkSession, input_dir: str, output_dir: str, n: int = DEFAULT_OUTPUTS) -> float:
    """Merge into at most ``n`` files; returns the elapsed time in seconds."""
    _check(n)
    started = time.monotonic()
    merged = top_level_lines(spark, input_dir).select("row", "line").repartition(n, "row").select("line")
    replace_folder(merged, output_dir, "text", inputs=[input_dir])
    elapsed = time.monotonic() - started
    log.info("compacted %s into %s in %.3f s", input_dir, output_dir, elapsed)
    print(f"compact_files: {elapsed:.3f} s")
    return elapsed


def compact_files_ordered(
    spark: SparkSession, input_dir: str, output_dir: str, n: int = DEFAULT_OUTPUTS
) -> float:
    """Merge into at most ``n`` files keeping file and line order; returns seconds."""
    _check(n)
    started = time.monotonic()
    lines = top_level_lines(spark, input_dir)
    keys = ["file", "block", "row"]
    fs, folder = filesystem(spark, input_dir)
    parts = math.ceil(fs.getContentSummary(folder).getLength() / SORTED_BYTES)

    def in_order(count: int) -> DataFrame:
        return lines.repartitionByRange(count, *keys).sortWithinPartitions(*keys).select("line")

    def outputs(scratch: str) -> list[DataFrame]:
        in_order(parts).write.parquet(scratch)
        stored = sorted(spark.read.parquet(scratch).inputFiles(), key=lambda name: name.rsplit("/", 1)[-1])
        shares = [stored[k * len(stored) // n : (k + 1) * len(stored) // n] for k in range(n)]
        return [reduce(DataFrame.union, [spark.read.schema("line string").parquet(name) for name in share]).coalesce(1) for share in shares if share]

    if parts > n:
        replace_with_files(spark, outputs, output_dir, "text", inputs=[input_dir])
    else:
        replace_folder(in_order(n), output_dir, "text", inputs=[input_dir])
    elapsed = time.monotonic() - started
    log.info("merged %s into %s (ordered) in %.3f s", input_dir, output_dir, elapsed)
    return elapsed


def merge_to_single_file(spark: SparkSession, input_dir: str, output_dir: str) -> float:
    """Concatenate all files into exactly one output file, in name order."""
    return compact_files_ordered(spark, input_dir, output_dir, 1)


def read_compacted(spark: SparkSession, output_dir: str) -> DataFrame:
    """Lines of a compacted directory (``line``)."""
    return scan_text(spark, output_dir, recursive=False)


def read_in_order(spark: SparkSession, output_dir: str) -> DataFrame:
    """Lines of a directory numbered by position in its files' name-order concatenation (``seq``, ``line``)."""
    return number_file_lines(positioned_lines(spark, output_dir, recursive=False))


def main(argv: list[str] | None = None) -> None:
    args = list(sys.argv[1:] if argv is None else argv)
    ordered = "--ordered" in args
    args = [a for a in args if a != "--ordered"]
    if len(args) not in (2, 3):
        raise ValueError("usage: compact INPUT_DIR OUTPUT_DIR [N] [--ordered]")
    n = int(args[2]) if len(args) == 3 else DEFAULT_OUTPUTS
    spark = build_session("compact_files")
    job = compact_files_ordered if ordered else compact_files
    job(spark, args[0], args[1], n)


if __name__ == "__main__":
    main()
