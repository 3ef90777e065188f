"""Jobs never lose their input or another job's output. All files are made up here."""

import os
from pathlib import Path

import pytest

from loglens.plans import compact, host_report, jobs
from loglens.sources.files import file_lines, scan_text

LINE = "2024-05-0{d} 10:00:00,r,http,u{d},c,1,2,3,10.0.0.1,80,host{d}.example,/p,192.0.2.1"
JOBS = [compact.compact_files, compact.compact_files_ordered, lambda s, a, b, n: compact.merge_to_single_file(s, a, b)]


def put(folder, name, *lines):
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{x}\n" for x in lines))


@pytest.mark.parametrize("job", JOBS)
def test_compaction_refuses_an_overlapping_output(spark, scratch_dir, job):
    put(scratch_dir, "in/part-0", "a", "b")
    for output in ("in", "in/out", "."):
        with pytest.raises(ValueError):
            job(spark, f"{scratch_dir}/in", os.path.normpath(f"{scratch_dir}/{output}"), 2)
    assert Path(scratch_dir, "in/part-0").read_text() == "a\nb\n"


@pytest.mark.parametrize("job", JOBS)
def test_compaction_reads_the_top_level_whatever_lies_below(spark, scratch_dir, job):
    put(scratch_dir, "in/a.log", "top", "")
    put(scratch_dir, "in/day=1/b.log", "below")
    put(scratch_dir, "in/other/c.log", "below")
    put(scratch_dir, "in/other/broken.gz", "not compressed")
    job(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", 2)
    assert sorted(r.line for r in compact.read_compacted(spark, f"{scratch_dir}/out").collect()) == ["", "top"]


def test_a_failed_write_leaves_the_old_output(spark, scratch_dir):
    put(scratch_dir, "in/a.log", "first")
    compact.compact_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", 1)
    with pytest.raises(Exception):
        compact.compact_files(spark, f"{scratch_dir}/missing", f"{scratch_dir}/out", 1)
    put(scratch_dir, "in/b.gz", "not compressed")
    with pytest.raises(Exception):
        compact.compact_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", 1)
    assert [r.line for r in compact.read_compacted(spark, f"{scratch_dir}/out").collect()] == ["first"]


WRITERS = [
    lambda spark, path: host_report.run(spark, path, 0, path),
    lambda spark, path: jobs.export_clean_records(scan_text(spark, path), path, [path]),
    lambda spark, path: jobs.write_records_table(scan_text(spark, path), path, True, [path]),
    lambda spark, path: jobs.write_quarantine(scan_text(spark, path), path, [path]),
]


@pytest.mark.parametrize("write", WRITERS)
def test_no_job_writes_over_its_input(spark, scratch_dir, write):
    put(scratch_dir, "in/part-0", LINE.format(d=1))
    with pytest.raises(ValueError):
        write(spark, f"{scratch_dir}/in")
    assert Path(scratch_dir, "in/part-0").read_text() == LINE.format(d=1) + "\n"


def test_a_failed_report_leaves_both_old_ones(spark, scratch_dir):
    put(scratch_dir, "in/a.log", LINE.format(d=1))
    host_report.run(spark, f"{scratch_dir}/in", 0, f"{scratch_dir}/out")
    put(scratch_dir, "in/b.gz", "not compressed")
    with pytest.raises(Exception):
        host_report.run(spark, f"{scratch_dir}/in", 0, f"{scratch_dir}/out")
    read = lambda name: [r.value for r in spark.read.text(f"{scratch_dir}/{name}").collect()]
    assert (read("out"), read("out_all")) == (["host1.example found [1]"], ["(1,host1.example)"])


def test_deliveries_without_valid_or_without_rejected_lines(spark, scratch_dir):
    rows = [(1, 1, LINE.format(d=1))], [(1, 1, "too short")]
    for number, own in enumerate(rows):
        lines = spark.createDataFrame(own, "file_id long, line_no int, line string")
        assert jobs.write_records_table(lines, f"{scratch_dir}/records-{number}", partition_by_day=True).count() == 1 - number
        assert jobs.write_quarantine(lines, f"{scratch_dir}/rejects-{number}").count() == number


def test_records_of_each_day_are_written_once(spark, scratch_dir):
    lines = spark.createDataFrame([(LINE.format(d=d),) for d in (1, 1, 2, 3)], "line string")
    jobs.write_records_table(lines, f"{scratch_dir}/table", partition_by_day=True)
    found = spark.read.parquet(f"{scratch_dir}/table").groupBy("day").count().collect()
    assert sorted((str(r.day), r["count"]) for r in found) == [("2024-05-01", 2), ("2024-05-02", 1), ("2024-05-03", 1)]


def test_paths_below_a_relative_root(spark, scratch_dir, monkeypatch):
    put(scratch_dir, "in/x/a.log", "one")
    root = os.path.relpath(f"{scratch_dir}/in", spark.sparkContext._jvm.java.lang.System.getProperty("user.dir"))
    assert [r.path for r in file_lines(spark, root).collect()] == ["x/a.log"]
