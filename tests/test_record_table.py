"""The stored record table and releases of several outputs. All lines and users are made up."""

from pathlib import Path

import pytest

from loglens.plans import host_report, record_table
from loglens.sinks.releases import latest_release, publish

LINE = "{date},r,http,{user},c,1,2,3,10.0.0.1,80,host.example,/p,192.0.2.1"


def lines(spark, *rows):
    own = [(f, n, LINE.format(date=date, user=user) if date is not None else "broken") for f, n, date, user in rows]
    return spark.createDataFrame(own, "file_id long, line_no int, line string")


def stored(spark, table):
    return sorted((r.file_id, r.line_no, str(r.day), r.user_id) for r in record_table.read_record_table(spark, table).collect())


def files_of(table):
    return {str(p.relative_to(table)) for p in Path(table).rglob("part-*") if "release-" not in str(p)}


FIRST = [(1, 1, "2024-05-01 10:00:00", "ann"), (1, 2, "2024-05-02 10:00:00", "bob"), (1, 3, "", "ann"), (1, 4, None, None)]


def test_updates_add_each_record_once(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    assert stored(spark, table) == []
    assert record_table.update_record_table(lines(spark, *FIRST, FIRST[0]), table) == 3
    before = files_of(table)
    assert record_table.update_record_table(lines(spark, *FIRST), table) == 0
    assert record_table.update_record_table(lines(spark, (1, 4, None, None)), table) == 0
    assert files_of(table) == before
    late = (2, 1, "2024-05-01 09:00:00", "bob"), (2, 2, "2024-05-01T09:00:00", "bob")
    assert record_table.update_record_table(lines(spark, *late, FIRST[0], FIRST[2]), table) == 2
    assert before < files_of(table) and not any("day=2024-05-02" in f for f in files_of(table) - before)
    assert stored(spark, table) == [
        (1, 1, "2024-05-01", "ann"), (1, 2, "2024-05-02", "bob"), (1, 3, "None", "ann"), (2, 1, "2024-05-01", "bob"), (2, 2, "None", "bob")]


def test_erased_users_stay_out(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    record_table.update_record_table(lines(spark, *FIRST, (1, 5, "2024-05-01 11:00:00", "Ann")), table)
    users = spark.createDataFrame([("ann",), ("carl",), (None,)], "user_id string")
    stale = record_table.erase_users(spark, table, users)
    assert sorted(Path(f).name for f in stale) == ["day=2024-05-01", "day=__HIVE_DEFAULT_PARTITION__"]
    assert stored(spark, table) == [(1, 2, "2024-05-02", "bob"), (1, 5, "2024-05-01", "Ann")]
    assert record_table.erase_users(spark, table, users) == []
    assert record_table.update_record_table(lines(spark, *FIRST, (3, 1, "2024-05-09 10:00:00", "carl"), (3, 2, "2024-05-09 10:00:00", "dora")), table) == 1
    assert [r[3] for r in stored(spark, table)] == ["bob", "Ann", "dora"]
    held = spark.read.option("recursiveFileLookup", "true").parquet(*{str(p.parent) for p in Path(table, "batches").rglob("part-*") if str(p.parent) not in stale})
    assert held.where("user_id in ('ann', 'carl')").count() == 0


def test_a_failed_update_changes_nothing(spark, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/table"
    record_table.update_record_table(lines(spark, *FIRST), table)
    before = stored(spark, table)

    def fail(*args):
        raise OSError("made up")

    monkeypatch.setattr(record_table, "_publish", fail)
    new = lines(spark, (2, 1, "2024-05-01 09:00:00", "bob"))
    with pytest.raises(OSError):
        record_table.update_record_table(new, table)
    assert stored(spark, table) == before
    monkeypatch.undo()
    assert record_table.update_record_table(new, table) == 1
    with pytest.raises(ValueError):
        record_table.update_record_table(new, table, [scratch_dir])


def test_outputs_of_one_release_appear_together(spark, scratch_dir):
    folder = f"{scratch_dir}/reports"
    assert latest_release(spark, folder) is None

    def ranked(*hosts):
        return spark.createDataFrame([(h, 9, k) for k, h in enumerate(hosts, 1)], "dst_host string, n long, place int")

    def read():
        newest = latest_release(spark, folder)
        return [[r.value for r in spark.read.text(f"{newest}/{name}").collect()] for name in ("report", "ranking")]

    host_report.publish_ranking(ranked("a"), folder)
    host_report.publish_ranking(ranked("b", "c"), folder)
    assert read() == [["b found [9]", "c found [9]"], ["(9,b)", "(9,c)"]]

    def half(draft):
        Path(draft, "report").mkdir(parents=True)
        raise OSError("made up")

    with pytest.raises(OSError):
        publish(spark, folder, half)
    assert read()[0] == ["b found [9]", "c found [9]"]
    with pytest.raises(ValueError):
        host_report.publish_ranking(ranked("a"), folder, [f"{folder}/release-00000001"])
