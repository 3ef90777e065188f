"""Distributed numbering helpers against brute force."""

import os
import random

from pyspark.sql import functions as F

from loglens.operators.ranking import number_file_lines, number_rows
from loglens.sources.files import positioned_lines


def test_number_rows_matches_a_local_sort(spark):
    rng = random.Random(7)
    data = [(f"h{i}", rng.randint(1, 20)) for i in range(3000)]
    df = spark.createDataFrame(data, "dst_host string, n long").repartition(13)
    got = {r["dst_host"]: r["place"] for r in number_rows(df, [F.col("n").desc(), F.col("dst_host")]).collect()}
    want = {h: i + 1 for i, (h, _) in enumerate(sorted(data, key=lambda x: (-x[1], x[0])))}
    assert got == want


def test_number_file_lines_follows_name_then_line_order(spark, scratch_dir):
    files = {}
    for k in range(7):
        name = f"f{k:02d}.txt"
        lines = [f"{name}:{j}" for j in range(k * 5)]
        files[name] = lines
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + ("\n" if k % 2 else ""))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = [tuple(r) for r in number_file_lines(positioned_lines(spark, scratch_dir)).orderBy("seq").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [line for name in sorted(files) for line in files[name]]
    assert [line for _, line in got] == want
    assert [s for s, _ in got] == list(range(1, len(want) + 1))
