"""Outputs are replaced only when they hold earlier Spark output."""

import os

import pytest

from loglens.sinks.targets import check_replaceable
from loglens.sinks.text import write_lines


def test_absent_and_spark_written_targets_are_replaceable(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    check_replaceable(spark, out)
    df = spark.createDataFrame([("a",), ("b",)], "line string")
    write_lines(df, "line", out)
    write_lines(df, "line", out)
    part = os.path.join(scratch_dir, "parts")
    spark.createDataFrame([("x", 1)], "v string, k int").write.partitionBy("k").parquet(part)
    check_replaceable(spark, part)


def test_a_folder_with_other_files_is_never_replaced(spark, scratch_dir):
    out = os.path.join(scratch_dir, "data")
    os.makedirs(out)
    with open(os.path.join(out, "notes.txt"), "w") as fh:
        fh.write("kept\n")
    df = spark.createDataFrame([("a",)], "line string")
    with pytest.raises(FileExistsError):
        write_lines(df, "line", out)
    assert open(os.path.join(out, "notes.txt")).read() == "kept\n"
    single = os.path.join(scratch_dir, "file.txt")
    with open(single, "w") as fh:
        fh.write("x")
    with pytest.raises(FileExistsError):
        check_replaceable(spark, single)
