"""Streaming jobs on small landing trees: restarts, late files, appends and batching."""

import datetime as dt
import gzip
import os
import time

# Log lines and files in these tests are made up for the tests.
LINE = "2024-01-01 00:00:{s:02d},x,x,u{u},x,x,x,x,192.0.2.1,x,{host},/p,198.51.100.1"


def _put(root, rel, lines, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(x + "\n" for x in lines))
    os.utime(path, (mtime, mtime))


def _arrivals(spark, *paths):
    """A file table in which the paths arrive in the given order."""
    return spark.createDataFrame([(p, dt.datetime(2024, 1, 2, 0, k)) for k, p in enumerate(paths)], "path string, arrived_at timestamp")


def test_result_logs_replace_replayed_batches_and_keep_latest_values(spark, scratch_dir):
    from loglens.streaming import results

    folder = os.path.join(scratch_dir, "log")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    results.write_batch(first, folder, 0)
    results.write_batch(spark.createDataFrame([("a", 5)], "k string, n long"), folder, 1)
    results.write_batch(spark.createDataFrame([("a", 5)], "k string, n long"), folder, 1)
    latest = sorted(tuple(r) for r in results.read_latest(spark, folder, ["k"]).collect())
    assert latest == [("a", 5), ("b", 2)]
    assert spark.read.parquet(folder).count() == 3
    assert sorted(tuple(r) for r in results.read_snapshot(spark, folder).collect()) == [("a", 5)]


def test_gathered_logs_keep_every_latest_value(spark, scratch_dir, monkeypatch):
    from loglens.streaming import results

    monkeypatch.setattr(results, "GATHER_EVERY", 3)
    folder = os.path.join(scratch_dir, "log")
    latest = {}
    for batch_id in range(8):
        rows = [("every", batch_id), (f"only {batch_id}", batch_id), (None, -batch_id)]
        latest.update(rows)
        results.gather(spark, folder, ["k"], batch_id)
        results.write_batch(spark.createDataFrame(rows, "k string, n long"), folder, batch_id)
        assert dict(map(tuple, results.read_latest(spark, folder, ["k"]).collect())) == latest
    os.makedirs(os.path.join(folder, "_gathered", "99-cut-short"))
    assert dict(map(tuple, results.read_latest(spark, folder, ["k"]).collect())) == latest
    files = results.read_changes(spark, folder).inputFiles()
    assert not any(f"batch_id={b}/" in f for f in files for b in range(6))
