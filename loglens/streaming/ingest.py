"""Command line of the streaming ingest job.

Usage: ``spark-submit loglens/streaming/ingest.py INPUT_DIR OUTPUT_DIR CHECKPOINT_DIR [--available-now]``

Without ``--available-now`` the job runs until stopped, starting a
micro-batch every 30 seconds; with it, it reads every file present and stops.
"""

from __future__ import annotations

import sys

from loglens.session import build_session
from loglens.streaming.jobs import start_ingest


def parse_arguments(argv: list[str]) -> tuple[str, str, str, bool]:
    available_now = "--available-now" in argv
    args = [a for a in argv if a != "--available-now"]
    if len(args) != 3 or not all(args):
        raise ValueError("usage: ingest INPUT_DIR OUTPUT_DIR CHECKPOINT_DIR [--available-now]")
    return args[0], args[1], args[2], available_now


def main(argv: list[str] | None = None) -> None:
    input_dir, output_dir, checkpoint_dir, available_now = parse_arguments(
        list(sys.argv[1:] if argv is None else argv)
    )
    spark = build_session("stream_ingest")
    start_ingest(spark, input_dir, output_dir, checkpoint_dir, available_now=available_now).awaitTermination()


if __name__ == "__main__":
    main()
