"""Line validation and parsing on hand-made lines covering every rejection rule."""

from loglens.operators import records, sessions

# Log lines in these tests are made up for the tests (documentation addresses, example hosts).
PREFIX = "2024-01-01 00:00:00,x,x,u1,x,x,x,x,192.0.2.1,x"

# (suffix after the ten-field prefix, expected status)
CASES = [
    (",a.example,/p,198.51.100.1", "ok"),
    (",a.example,/p,198.51.100.1,extra", "ok"),
    (",a.example,,198.51.100.1", "ok"),
    (",a.example,/p,,extra", "ok"),
    (", A.example,/p,198.51.100.1", "ok"),
    (',a.example,"/p,q",198.51.100.1', "ok"),
    (",a.example,/TIME_STAMP,198.51.100.1", "header"),
    (",a.example,/time_stamp,198.51.100.1", "ok"),
    ("", "too_short"),
    (",a.example,,", "too_short"),
    (",a.example,/p", "missing_user_ip"),
    (",a.example,/p,", "missing_user_ip"),
    (",,/p,198.51.100.1", "blank_host"),
    (", \t,/p,198.51.100.1", "blank_host"),
]


def _lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_no int, line string")


def test_status_of_each_edge_case(spark):
    df = _lines(spark, [PREFIX + s for s, _ in CASES] + ["", ",,", ",,,,,,,,,,,,,,"])
    got = {r["line_no"]: r["status"] for r in records.record_status(df).collect()}
    want = {i: st for i, (_, st) in enumerate(CASES)}
    want.update({len(CASES): "too_short", len(CASES) + 1: "too_short", len(CASES) + 2: "too_short"})
    assert got == want


def test_parsed_fields_are_exact_text(spark):
    df = _lines(spark, [PREFIX + CASES[0][0], PREFIX + CASES[5][0], PREFIX + CASES[4][0], PREFIX + CASES[3][0]])
    rows = {r["line_no"]: r for r in records.parse_records(df).collect()}
    assert rows[0].asDict() == {
        "line_no": 0,
        "date": "2024-01-01 00:00:00",
        "server_ip": "192.0.2.1",
        "user_id": "u1",
        "user_ip": "198.51.100.1",
        "dst_host": "a.example",
        "dst_param": "/p",
    }
    assert rows[1]["dst_param"] == '"/p' and rows[1]["user_ip"] == 'q"'
    assert rows[2]["dst_host"] == " A.example"
    assert rows[3]["user_ip"] == ""


def test_record_text_and_statuses_account_for_every_row(spark):
    df = _lines(spark, [PREFIX + s for s, _ in CASES])
    text = [r["record"] for r in records.record_lines(records.parse_records(df)).where("line_no = 0").collect()]
    assert text == ["2024-01-01 00:00:00,192.0.2.1,u1,198.51.100.1,a.example,/p"]
    summary = {r["status"]: r["n"] for r in records.status_summary(df).collect()}
    assert sum(summary.values()) == len(CASES)
    rejects = records.quarantine_rejects(df).count()
    assert rejects + summary["ok"] == len(CASES)


def test_event_time_reads_only_the_plain_layout_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        dates = ["2026-03-06 11:10:47", "2026-03-06T11:10:47.123", "1772795307", "", "2026-03-06 11:10:47\r"]
        df = spark.createDataFrame([(d,) for d in dates], "date string")
        got = [r[0] for r in records.with_event_time(df).selectExpr("unix_seconds(event_time)").collect()]
        assert got == [1772795447]
        hours = records.host_hourly_counts(
            spark.createDataFrame([("h", "2026-03-06 11:59:59"), ("h", "2026-03-06 11:00:00")], "dst_host string, date string")
        ).selectExpr("unix_seconds(hour)", "n").collect()
        assert [tuple(r) for r in hours] == [(1772794800, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_repeated_lines_separate_copies_from_positions(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 1, "a"), (1, 2, "a"), (2, 1, "b"), (2, 2, ""), (3, 1, "")],
        "file_id long, line_no int, line string",
    )
    got = sorted(tuple(r) for r in records.repeated_lines(df).collect())
    assert got == [("", 2, 2), ("a", 3, 2)]


def test_sessions_split_at_the_gap_across_buckets(spark):
    rows = [
        ("u", "2024-01-01 10:00:00"),
        ("u", "2024-01-01 10:29:59"),
        ("u", "2024-01-01 10:59:58"),
        ("u", "2024-01-01 11:29:58"),
        ("u", "2024-01-01 11:29:58"),
        ("v", "2024-01-01 10:00:00"),
        ("v", "not a date"),
    ]
    df = spark.createDataFrame(rows, "user_id string, date string")
    got = sorted(
        (r["user_id"], str(r["session_start"]), str(r["session_end"]), r["n"])
        for r in sessions.user_sessions(df).collect()
    )
    assert got == [
        ("u", "2024-01-01 10:00:00", "2024-01-01 11:29:58", 3),
        ("u", "2024-01-01 11:29:58", "2024-01-01 11:59:58", 2),
        ("v", "2024-01-01 10:00:00", "2024-01-01 10:30:00", 1),
    ]


def test_records_table_partitioned_by_day_prunes_days(spark, scratch_dir):
    import os

    from loglens.plans.jobs import write_records_table

    lines = _lines(spark, [PREFIX + CASES[0][0], PREFIX.replace("2024-01-01", "2024-01-02") + CASES[0][0],
                           "bad-date" + PREFIX[19:] + CASES[0][0]])
    out = os.path.join(scratch_dir, "records")
    write_records_table(lines, out, partition_by_day=True)
    table = spark.read.parquet(out)
    assert sorted(str(r["day"]) for r in table.select("day").collect()) == ["2024-01-01", "2024-01-02", "None"]
    one_day = table.where("day = DATE'2024-01-02'")
    assert one_day.count() == 1
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().executedPlan().toString()
