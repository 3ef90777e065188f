"""Reports over the file inventory on hand-made rows."""

import datetime as dt

from loglens.operators import files


# File rows in these tests are made up for the tests.
def _files(spark, rows):
    return spark.createDataFrame(
        [(i, f"f{i}", c, dt.datetime.fromisoformat(a)) for i, (c, a) in enumerate(rows)],
        "file_id long, path string, collector string, arrived_at timestamp",
    )


def test_gaps_of_an_hour_or_more_between_arrivals(spark):
    df = _files(
        spark,
        [
            ("a", "2024-01-01 10:00:00"),
            ("a", "2024-01-01 10:59:59"),  # just under an hour after the first: no gap
            ("a", "2024-01-01 11:59:59"),  # exactly an hour later: a gap
            ("a", "2024-01-01 14:30:00"),
            ("b", "2024-01-01 10:00:00"),
            (None, "2024-01-01 09:00:00"),
            (None, "2024-01-01 09:30:00"),
        ],
    )
    got = sorted((r["collector"], str(r["gap_start"]), str(r["gap_end"]), r["gap_s"]) for r in files.collector_gaps(df).collect())
    assert got == [
        ("a", "2024-01-01 10:59:59", "2024-01-01 11:59:59", 3600.0),
        ("a", "2024-01-01 11:59:59", "2024-01-01 14:30:00", 9001.0),
    ]
