"""Hash trees and proofs against plain Python. All rows are made up."""

import hashlib
from collections import defaultdict

import pytest

from loglens.llm import dataset_manifest

COLUMNS = ["doc_id", "source", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root of a list of leaves, and for each leaf its siblings to the left and right, level by level."""
    ways = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf_rank, node in enumerate(at):
            start = node - node % 3
            ways[leaf_rank].append(("".join(nodes[start:node]), "".join(nodes[node + 1:start + 3])))
            at[leaf_rank] = node // 3
        nodes = [h(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], ways


def expected(rows, copies):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    for s, top in zip(names, tops):
        for row, way in zip(sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))), trees[s][1]):
            now = leaf(copies[row]) if copies.get(row) else None
            for before, after in [*way, *top] if now else ():
                now = h(before, now, after)
            yield row[1], row[0], leaf(row), trees[s][0], root, h(*(b + a for b, a in [*way, *top])), now, now == root


@pytest.mark.parametrize("levels", [7, 1, 2])
def test_proofs_equal_those_of_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(dataset_manifest, "LEVELS", levels)
    rows = [(i, f"source{i % 4}", f"text\n{i}") for i in range(60)] + [(100 + i, "big", "é" * i) for i in range(100)]
    rows += [(7, None, None), (8, None, ""), (9, "", "x"), (10, "lonely", "y"), (None, "big", "z"), (None, "big", "zz"), (3, "big", "a"), (3, "big", "b")]
    copies = {r: r for r in rows} | {rows[5]: (5, "source1", "text5"), rows[80]: None}
    docs = spark.createDataFrame([(*r, "h") for r in rows], "doc_id long, source string, text string, size string")
    copy = spark.createDataFrame([c for c in copies.values() if c] + [(999, "new", "n")], "doc_id long, source string, text string")
    found = dataset_manifest.verified(dataset_manifest.build_manifest(docs, COLUMNS), copy, COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows, copies), key=str)
    assert sum(not r.verified for r in found) == 2


def test_small_datasets(spark):
    one = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, text string")
    row = dataset_manifest.verified(dataset_manifest.build_manifest(one, COLUMNS), one, COLUMNS).first()
    assert row.verified and row.root == row.subroot == row.leaf == leaf((1, "a", "x")) and row.proof_sha256 == h()
    empty = one.limit(0)
    assert dataset_manifest.verified(dataset_manifest.build_manifest(empty, COLUMNS), one, COLUMNS).count() == 0
