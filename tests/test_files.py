"""File sources and compaction on small directory trees."""

import gzip
import os

import pytest

from loglens.plans import compact
from loglens.sources import files


def _write(path, text, mtime=None, raw=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(raw if raw is not None else text.encode("utf-8"))
    if mtime is not None:
        os.utime(path, (mtime, mtime))


@pytest.fixture()
def tree(scratch_dir):
    root = os.path.join(scratch_dir, "root")
    _write(os.path.join(root, "a.log"), "1\n2\n", 1_700_000_000)
    _write(os.path.join(root, "sub dir", "b%20.log"), "3\r\n4\r5", 1_700_000_100)
    _write(os.path.join(root, "_h.log"), "hidden\n")
    _write(os.path.join(root, ".d"), "hidden\n")
    _write(os.path.join(root, "_tmp", "c.log"), "hidden\n")
    _write(os.path.join(root, "e.log"), "")
    _write(os.path.join(root, "z.log.gz"), "", raw=gzip.compress(b"6\n7\n"))
    return root


def test_inventory_lists_visible_non_empty_files(spark, tree):
    got = {r["path"]: r["size"] for r in files.file_inventory(spark, tree).collect()}
    assert got == {"a.log": 4, "sub dir/b%20.log": 6, "z.log.gz": os.path.getsize(os.path.join(tree, "z.log.gz"))}
    assert files.file_count(spark, tree).collect()[0]["n_files"] == 3


def test_inventory_tasks_do_not_grow_with_the_files(spark, scratch_dir):
    root, most = os.path.join(scratch_dir, "many"), 4 * spark.sparkContext.defaultParallelism
    for k in range(most + 8):
        _write(os.path.join(root, f"{k}.log"), "x\n")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        listing = files.file_inventory(spark, root)
        assert listing.rdd.getNumPartitions() <= most
        assert listing.count() == most + 8
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)


def test_file_lines_split_on_every_terminator_and_decompress(spark, tree):
    got = sorted((r["path"], r["line"]) for r in files.file_lines(spark, tree).collect())
    assert got == [
        ("a.log", "1"), ("a.log", "2"),
        ("sub dir/b%20.log", "3"), ("sub dir/b%20.log", "4"), ("sub dir/b%20.log", "5"),
        ("z.log.gz", "6"), ("z.log.gz", "7"),
    ]


def test_missing_root_fails(spark, scratch_dir):
    with pytest.raises(Exception):
        files.file_inventory(spark, os.path.join(scratch_dir, "nothing")).collect()


def test_truncated_gzip_fails_unless_tolerant(spark, scratch_dir):
    root = os.path.join(scratch_dir, "root")
    _write(os.path.join(root, "good.log"), "g1\ng2\n")
    # Made up for the test: a gzip file deliberately cut to three quarters of its bytes.
    body = "\n".join(f"line {i} " + "x" * (i % 7) for i in range(4000)).encode()
    data = gzip.compress(body)
    _write(os.path.join(root, "cut.log.gz"), "", raw=data[: len(data) * 3 // 4])
    with pytest.raises(Exception):
        files.file_lines(spark, root).collect()
    rows = files.file_lines(spark, root, tolerant=True).collect()
    good = [r["line"] for r in rows if r["path"] == "good.log"]
    cut = [r["line"] for r in rows if r["path"] == "cut.log.gz"]
    assert good == ["g1", "g2"]
    full = body.decode().split("\n")
    assert 0 < len(cut) < len(full)
    assert cut[:-1] == full[: len(cut) - 1]


def _eight_files(root):
    expected = {}
    for k in range(8):
        lines = [f"file{k}-line{j}" for j in range(3)]
        expected[f"{k}"] = lines
        _write(os.path.join(root, f"{k}"), "\n".join(lines) + ("\n" if k % 2 else ""))
    _write(os.path.join(root, "_skip"), "nope\n")
    _write(os.path.join(root, "sub", "nested"), "not read\n")
    return expected


def _parts(out):
    return sorted(n for n in os.listdir(out) if n.startswith("part-"))


def test_compaction_keeps_each_line_once(spark, scratch_dir):
    root, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    expected = _eight_files(root)
    compact.compact_files(spark, root, out, 4)
    parts = _parts(out)
    assert 1 <= len(parts) <= 4
    lines = []
    for n in parts:
        data = open(os.path.join(out, n), encoding="utf-8").read()
        assert data.endswith("\n")
        lines += data.split("\n")[:-1]
    assert sorted(lines) == sorted(x for v in expected.values() for x in v)
    assert len(lines) == 24


def test_ordered_compaction_and_single_file(spark, scratch_dir):
    root, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    expected = _eight_files(root)
    want = [x for name in sorted(expected) for x in expected[name]]
    compact.compact_files_ordered(spark, root, out, 4)
    assert len(_parts(out)) <= 4
    concatenated = [x for n in _parts(out) for x in open(os.path.join(out, n), encoding="utf-8").read().split("\n")[:-1]]
    assert concatenated == want
    assert [r["line"] for r in compact.read_in_order(spark, out).orderBy("seq").collect()] == want
    compact.merge_to_single_file(spark, root, out)
    assert len(_parts(out)) == 1
    assert open(os.path.join(out, _parts(out)[0]), encoding="utf-8").read() == "".join(x + "\n" for x in want)


def test_lines_of_one_file_are_dealt_to_all_outputs(spark, scratch_dir):
    root, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    os.makedirs(root)
    with open(os.path.join(root, "one"), "w", encoding="utf-8") as fh:
        fh.writelines(f"line {k}\n" for k in range(4000))
    compact.compact_files(spark, root, out, 4)
    sizes = [len(open(os.path.join(out, n), encoding="utf-8").readlines()) for n in _parts(out)]
    assert len(sizes) == 4 and min(sizes) > 500 and sum(sizes) == 4000


def _many_sorted_parts(spark, scratch_dir, monkeypatch, n):
    """Compact eight files in order with room for few lines per sorting task; the lines of each output, and those wanted."""
    monkeypatch.setattr(compact, "SORTED_BYTES", 8)
    root, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    expected = _eight_files(root)
    for _ in range(2):
        compact.compact_files_ordered(spark, root, out, n)
    assert not [name for name in os.listdir(out) if "drafts" in name]
    outputs = [open(os.path.join(out, name), encoding="utf-8").read().splitlines() for name in _parts(out)]
    return outputs, [x for name in sorted(expected) for x in expected[name]]


def test_a_single_file_is_written_from_many_sorted_parts(spark, scratch_dir, monkeypatch):
    outputs, want = _many_sorted_parts(spark, scratch_dir, monkeypatch, 1)
    assert outputs == [want]


def test_ordered_files_are_written_from_many_sorted_parts(spark, scratch_dir, monkeypatch):
    outputs, want = _many_sorted_parts(spark, scratch_dir, monkeypatch, 3)
    assert len(outputs) == 3 and min(map(len, outputs)) > 0
    assert sum(outputs, []) == want
