"""Host aggregates and the host report job on hand-made records."""

import os

from loglens.operators import hosts
from loglens.plans import host_report

# Log lines in these tests are made up for the tests (documentation addresses, example hosts).
PREFIX = "2024-01-01 00:00:00,x,x,{user},x,x,x,x,192.0.2.1,x,{host},/p{i},198.51.100.{u}"


def _lines(hosts_and_counts):
    out = []
    for host, n in hosts_and_counts:
        for i in range(n):
            out.append(PREFIX.format(user=f"u{i % 3}", host=host, i=i % 2, u=i % 5))
    return out


def _write_text(path, lines):
    os.makedirs(path)
    half = len(lines) // 2
    for k, part in enumerate((lines[:half], lines[half:])):
        with open(os.path.join(path, f"part{k}.log"), "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in part))
    with open(os.path.join(path, "part2.log"), "w", encoding="utf-8") as fh:
        fh.write("TIME_STAMP,RECORD_ID\n")


def _read(path):
    names = sorted(n for n in os.listdir(path) if n.startswith("part-"))
    return [line for n in names for line in open(os.path.join(path, n), encoding="utf-8").read().split("\n")[:-1]]


def test_report_breaks_ties_by_host_and_leaves_out_the_threshold(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    _write_text(src, _lines([("c.example", 5), ("a.example", 3), ("b.example", 3), ("d.example", 2)]))
    out = os.path.join(scratch_dir, "report")
    ranked = host_report.run(spark, src, 2, out)
    assert [tuple(r) for r in ranked.orderBy("place").collect()] == [
        ("c.example", 5, 1),
        ("a.example", 3, 2),
        ("b.example", 3, 3),
    ]
    assert _read(out) == ["c.example found [5]", "a.example found [3]", "b.example found [3]"]
    assert _read(out + "_all") == ["(5,c.example)", "(3,a.example)", "(3,b.example)"]
    host_report.run(spark, src, 5, out)
    assert _read(out) == [] and _read(out + "_all") == []


def test_report_has_ten_lines_and_ranking_all(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    _write_text(src, _lines([(f"h{k:02d}.example", 20 - k) for k in range(12)]))
    out = os.path.join(scratch_dir, "report")
    host_report.run(spark, src, 0, out)
    assert len(_read(out)) == 10
    ranking = _read(out + "_all")
    assert len(ranking) == 12 and ranking[0] == "(20,h00.example)" and ranking[-1] == "(9,h11.example)"


def test_arguments_are_validated():
    import pytest

    with pytest.raises(ValueError):
        host_report.parse_arguments(["in", "ten", "out"])
    with pytest.raises(ValueError):
        host_report.parse_arguments(["in", "1"])
    assert host_report.parse_arguments(["in", "7", "out"]) == ("in", 7, "out")


def test_top_hosts_ties_do_not_extend_the_list(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 3), ("d", 1)], "dst_host string, n long")
    got = [tuple(r) for r in hosts.top_hosts(counts, 2, 0).collect()]
    assert got == [(1, "a", 3), (2, "b", 3)]
    assert hosts.hosts_above(counts, 3).count() == 0


def test_case_variants_fold_ascii_only(spark):
    recs = spark.createDataFrame(
        [("a.example",), (" A.example",), ("A.EXAMPLE\t",), ("Δ.example",), ("δ.example",), ("b.example",)],
        "dst_host string",
    )
    got = [(r["norm_host"], list(r["variants"]), r["n"]) for r in hosts.host_case_variants(recs).collect()]
    assert got == [("a.example", [" A.example", "A.EXAMPLE\t", "a.example"], 3)]


def test_top_params_per_host_with_a_hot_host(spark):
    rows = [("hot", f"/p{i % 50}") for i in range(5000)] + [("hot", "/top")] * 400 + [("cold", "/x"), ("cold", "/y")]
    recs = spark.createDataFrame(rows, "dst_host string, dst_param string").repartition(8)
    got = sorted(tuple(r) for r in hosts.top_params_per_host(recs, 3).collect())
    assert got == [("cold", 1, "/x", 1), ("cold", 2, "/y", 1), ("hot", 1, "/top", 400), ("hot", 2, "/p0", 100), ("hot", 3, "/p1", 100)]


def test_top_host_per_user_breaks_ties_by_host(spark):
    recs = spark.createDataFrame([("u", "b"), ("u", "a"), ("u", "b"), ("u", "a"), ("v", "z")], "user_id string, dst_host string")
    got = sorted(tuple(r) for r in hosts.top_host_per_user(recs).collect())
    assert got == [("u", "a", 2), ("v", "z", 1)]


def test_share_sums_to_one(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 3)], "dst_host string, n long")
    shares = {r["dst_host"]: r["share"] for r in hosts.host_share(counts).collect()}
    assert shares == {"a": 0.25, "b": 0.75}
    assert abs(sum(shares.values()) - 1) < 1e-12


def test_weekly_trend_weeks_start_on_monday_and_missing_weeks_count_as_zero(spark):
    rows = [
        ("h", "2024-01-01 10:00:00"),  # Monday
        ("h", "2024-01-07 23:59:59"),  # Sunday of the same week
        ("h", "2024-01-08 00:00:00"),  # next Monday
        ("h", "2024-01-22 12:00:00"),  # two weeks later, the week between is empty
        ("h", "2024-01-22 12:00:01"),
    ]
    recs = spark.createDataFrame(rows, "dst_host string, date string")
    got = sorted((str(r["week_start"]), r["n"], r["change"]) for r in hosts.host_weekly_trend(recs).collect())
    assert got == [("2024-01-01", 2, 2), ("2024-01-08", 1, -1), ("2024-01-22", 2, 2)]
