"""Host ranking job.

Counts valid log records per destination host over all text files of an
input path, keeps hosts with strictly more than ``threshold`` records, and
writes two outputs, both replaced on every run. Outputs that overlap the input are
refused before anything is counted.

* ``<output>``: one file with the first ten places as ``<host> found [<n>]``;
* ``<output>_all``: the full ranking as ``(<n>,<host>)``, in place order across
  part files in name order.

Places order hosts by count descending, then host ascending (UTF-8 bytes).

Usage: ``spark-submit loglens/plans/host_report.py INPUT THRESHOLD OUTPUT``
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import formats
from loglens.operators import hosts, records
from loglens.session import build_session
from loglens.sinks.releases import publish
from loglens.sinks.targets import check_apart
from loglens.sinks.text import write_single_file, write_sorted_lines
from loglens.sources.files import scan_text

REPORT_LENGTH = 10


def parse_arguments(argv: list[str]) -> tuple[str, int, str]:
    """Validate ``INPUT THRESHOLD OUTPUT``; the threshold must be an integer."""
    if len(argv) != 3:
        raise ValueError("usage: host_report INPUT THRESHOLD OUTPUT")
    input_path, threshold, output = argv
    if not input_path or not output:
        raise ValueError("input and output paths must not be empty")
    try:
        t = int(threshold)
    except ValueError as exc:
        raise ValueError(f"threshold must be an integer, got {threshold!r}") from exc
    return input_path, t, output


def rank_hosts(lines: DataFrame, threshold: int) -> DataFrame:
    """Hosts with more than ``threshold`` valid records: ``dst_host``, ``n``, ``place``.

    The ranking is checkpointed once, so both outputs are written from the
    same stored rows without recounting.
    """
    counts = hosts.host_counts(records.parse_records(lines))
    return hosts.ranked_hosts(counts, threshold)


def write_outputs(ranked: DataFrame, report: str, ranking: str, inputs: Sequence[str] = (), report_length: int = REPORT_LENGTH) -> None:
    """Write the first places to the folder ``report`` and all places to ``ranking``."""
    top = ranked.where(F.col("place") <= report_length).orderBy("place")
    write_single_file(top.select(formats.report_line("dst_host", "n").alias("text")), "text", report, inputs)
    full = ranked.select("place", formats.ranking_line("dst_host", "n").alias("text"))
    write_sorted_lines(full, "text", [F.col("place")], ranking, inputs)


def run(spark: SparkSession, input_path: str, threshold: int, output: str) -> DataFrame:
    """Run the job and return the ranking (``dst_host``, ``n``, ``place``)."""
    ranking = output.rstrip("/") + "_all"
    for target in (output, ranking):
        check_apart(spark, target, [input_path])
    lines = scan_text(spark, input_path, recursive=True)
    ranked = rank_hosts(lines, threshold)
    write_outputs(ranked, output, ranking, [input_path])
    return ranked


def publish_ranking(ranked: DataFrame, folder: str, inputs: Sequence[str] = ()) -> str:
    """Renew the outputs ``report`` and ``ranking`` in ``folder`` together; returns the path of the new pair.

    Readers who take the pair from ``sinks.releases.latest_release`` never see outputs of
    different runs, nor those of a run that failed.
    """
    def write(draft: str) -> None:
        write_outputs(ranked, f"{draft}/report", f"{draft}/ranking")

    return publish(ranked.sparkSession, folder, write, inputs)


def main(argv: list[str] | None = None) -> None:
    input_path, threshold, output = parse_arguments(list(sys.argv[1:] if argv is None else argv))
    spark = build_session("host_report")
    run(spark, input_path, threshold, output)


if __name__ == "__main__":
    main()
