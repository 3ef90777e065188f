"""Streams that report something once it is settled, across restarts. All rows are made up."""

import datetime as dt
from pathlib import Path

from loglens.streaming import overdue, usage
from loglens.streaming.sources import stream_table

NOON = dt.datetime(2024, 5, 1, 12)


def line(minute, user, up="5", down="7"):
    return f"{NOON + dt.timedelta(minutes=minute)},r,http,{user},c,{up},{down},3,10.0.0.1,80,host.example,/p,192.0.2.1\n"


def test_sessions_are_issued_once_they_are_over(spark, scratch_dir):
    live, result, ckpt = (f"{scratch_dir}/{name}" for name in ("live", "result", "ckpt"))
    Path(live).mkdir()
    delivered = {
        "a.log": line(0, "ann") + line(30, "ann", "x", "1" * 19) + line(20, "bob") + "broken\n",
        "b.log": line(61, "ann") + line(25, "ann") + line(65, "bob"),
        "c.log": line(50, "carl") + line(54, "ann") + line(90, "bob") + line(140, ""),
        "d.log": line(139, "", "", "12") + line(300, "bob"),
    }
    files = spark.createDataFrame([(name, NOON + dt.timedelta(days=k)) for k, name in enumerate(delivered)], "path string, arrived_at timestamp")

    def run(*names):
        for name in names:
            Path(live, name).write_text(delivered[name])
        usage.start_usage_records(spark, live, files, result, ckpt, available_now=True).awaitTermination()
        return sorted((r.user_id, int((r.started_at - NOON).total_seconds() // 60), int((r.ended_at - NOON).total_seconds() // 60), r.n, r.bytes_up, r.bytes_down)
                      for r in usage.read_usage_records(spark, result).collect())

    # Before the second file the watermark is 12:20, before the third 12:55, before the fourth 14:10.
    assert run("a.log") == []
    assert run("b.log") == [("bob", 20, 20, 1, 5, 7)]
    issued = [("ann", 0, 30, 3, 10, 14), ("ann", 61, 61, 1, 5, 7), ("bob", 20, 20, 1, 5, 7), ("bob", 65, 90, 2, 10, 14)]
    assert run("c.log") == issued
    assert run("d.log") == sorted([*issued, ("", 139, 140, 2, 5, 19)])
    assert usage.read_usage_records(spark, result, ckpt).count() == 6


def test_a_batch_is_read_once(spark, scratch_dir):
    live = Path(scratch_dir, "live")
    live.mkdir()
    live.joinpath("a.log").write_text(line(0, "ann") + line(1, "bob") + line(2, "ann"))
    files = spark.createDataFrame([("a.log", NOON)], "path string, arrived_at timestamp")
    query = usage.start_usage_records(spark, str(live), files, f"{scratch_dir}/result", f"{scratch_dir}/ckpt", available_now=True)
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 3


def test_overdue_files_are_reported_whatever_stream_is_ahead(spark, scratch_dir):
    announced, delivered, result, ckpt = (f"{scratch_dir}/{name}" for name in ("announced", "delivered", "result", "ckpt"))
    at = lambda minute: None if minute is None else NOON + dt.timedelta(minutes=minute)

    def run(announcements, deliveries):
        spark.createDataFrame([(i, f"f{i}", None, at(m)) for i, m in announcements], "file_id long, path string, collector string, announced_at timestamp").write.mode("append").parquet(announced)
        spark.createDataFrame([(i, at(m)) for i, m in deliveries], "file_id long, delivered_at timestamp").write.mode("append").parquet(delivered)
        overdue.start_overdue_files(
            stream_table(spark, announced, "file_id long, path string, collector string, announced_at timestamp"),
            stream_table(spark, delivered, "file_id long, delivered_at timestamp"), result, ckpt, available_now=True).awaitTermination()
        return sorted((r.file_id, r.delivered_at) for r in overdue.read_overdue_files(spark, result).collect())

    # 1 comes in time to the minute, 2 a minute late, 3 before it is announced, 4 very late, 5 never; 6 is announced last.
    assert run([(1, 0), (2, 0), (4, 0), (5, 10), (9, 500)], [(3, 5)]) == []
    assert run([], [(1, 60), (2, 61), (8, 65)]) == [(2, at(61)), (4, None)]
    assert run([(3, 30), (8, 400)], [(4, 300)]) == [(2, at(61)), (4, at(300)), (5, None)]
    assert run([(6, 450), (6, 450)], []) == [(2, at(61)), (4, at(300)), (5, None)]
    every = overdue.read_overdue_files(spark, result, ckpt).collect()
    assert sorted((r.file_id, r.path, r.delivered_at) for r in every) == [(2, "f2", at(61)), (4, "f4", at(300)), (5, "f5", None), (6, "f6", None), (9, "f9", None)]
