"""Word and character frequency job.

Counts the words of all text files of an input path, keeps the distinct words
seen at least ``threshold`` times, and prints how often each character occurs
across those words (each word counted once). The printed result has at most
one row per distinct character, so collecting it is bounded by the alphabet.

Usage: ``spark-submit loglens/plans/word_chars.py INPUT THRESHOLD``
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import text
from loglens.session import build_session
from loglens.sources.files import scan_text


def parse_arguments(argv: list[str]) -> tuple[str, int]:
    if len(argv) != 2:
        raise ValueError("usage: word_chars INPUT THRESHOLD")
    input_path, threshold = argv
    if not input_path:
        raise ValueError("input path must not be empty")
    try:
        return input_path, int(threshold)
    except ValueError as exc:
        raise ValueError(f"threshold must be an integer, got {threshold!r}") from exc


def run(spark: SparkSession, input_path: str, threshold: int, show: bool = True) -> DataFrame:
    counts = text.frequent_word_chars(scan_text(spark, input_path, recursive=True), threshold)
    if show:
        print([(r["ch"], r["n"]) for r in counts.collect()])
    return counts


def main(argv: list[str] | None = None) -> None:
    input_path, threshold = parse_arguments(list(sys.argv[1:] if argv is None else argv))
    spark = build_session("word_chars")
    run(spark, input_path, threshold)


if __name__ == "__main__":
    main()
