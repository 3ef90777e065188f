"""Similarity joins against all pairs, on small made-up rows."""

import re

import numpy as np
import pyarrow as pa
import pytest

from loglens.llm import lattice_dedup, shingle_join
from loglens.llm.components import components


def roots(n, links):
    """The smallest position that links lead to, for each of n."""
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def word_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(words, len(found))
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if found else set()


@pytest.fixture(scope="module")
def texts():
    """Invented texts: drifting near-copies, short texts, repeated rows, shared passages."""
    random = np.random.default_rng(11)
    vocabulary = np.array([f"w{i}" for i in range(3000)])
    out = [None, "", " \n", "one", "One", "one two", "one  two", "é É", "one two three four", "ONE two three\tfour"]
    passage = list(random.choice(vocabulary, 60))
    for _ in range(40):
        base = list(random.choice(vocabulary, random.integers(12, 300)))
        if random.random() < 0.5:
            base += passage
        out.append(" ".join(base))
        for _ in range(random.integers(0, 6)):
            for at in random.integers(0, len(base), random.integers(0, 1 + len(base) // 60)):
                base[at] = random.choice(vocabulary)
            out.append(" ".join(base))
    return out


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 90, 400)])
def test_groups_equal_those_of_all_pairs(spark, texts, words, percent, block, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
    sets = [word_set(t, words) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    expected = roots(len(sets), links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    found = {r.id: r for r in shingle_join.near_duplicates(docs, words, percent).collect()}
    assert len(found) == len(texts)
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(sets))] == expected
    if block > 400:
        kept = shingle_join.one_of_each_group(docs, words, percent)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


@pytest.mark.parametrize(("words", "percent", "length"), [(3, 90, 11), (5, 80, 8)])
def test_the_shortest_texts_that_allow_one_more_word_link(spark, words, percent, length):
    def text(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    rows = [(1, text("a", length)), (2, text("a", length + 1)), (3, text("b", length - 1)), (4, text("b", length))]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words, percent)
    assert {r.id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_near_duplicates_of_odd_rows(spark):
    schema = "doc_id long, text string"
    assert shingle_join.near_duplicates(spark.createDataFrame([], schema), 3, 90).count() == 0
    odd = spark.createDataFrame([(None, "a b c"), (None, None), (4, "a b c"), (4, "a b c"), (4, "other words here")], schema)
    found = sorted((str(r.id), r.n_shingles, str(r.component_id)) for r in shingle_join.near_duplicates(odd, 3, 90).collect())
    assert found == [("4", 1, "4"), ("4", 1, "4"), ("4", 1, "4"), ("None", 0, "None"), ("None", 1, "4")]


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(None, "a b c"), (None, "d e f"), (4, "g h i"), (4, "j k l"), (5, "J K L")]
    kept = shingle_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert sorted(r.text for r in kept.collect()) == ["a b c", "d e f", "g h i", "j k l"]


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (102, 102)], "a long, b long")
    found = {r.node: r.component for r in components(path).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_vectors_that_meet_by_chance_are_told_apart():
    random = np.random.default_rng(5)
    base = random.standard_normal((4000, 64))
    near = base + 0.35 * random.standard_normal((4000, 64))
    unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (base, near)]
    marks = []
    for x in unit:
        batch = pa.RecordBatch.from_arrays([pa.array(range(4000)), pa.array(list(x), pa.list_(pa.float64()))], ["node", "vector"])
        marks.append(np.stack([c.to_numpy() for c in next(lattice_dedup.signed([batch])).columns[1:]], axis=1))
    different = lambda a, b: np.unpackbits((a ^ b).view(np.uint8), axis=1).sum(axis=1)
    linked = (unit[0] * unit[1]).sum(axis=1) >= 0.93
    most = lattice_dedup.most_different(0.93)
    assert linked.sum() > 1000 and (different(marks[0], marks[1])[linked] <= most).all()
    assert (different(marks[0], np.roll(marks[0], 1, axis=0)) <= most).sum() <= 1


@pytest.mark.parametrize("block", [2048, 20])
def test_vector_links_equal_those_of_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(lattice_dedup, "BLOCK_VECTORS", block)
    random = np.random.default_rng(2)
    rows = []
    for _ in range(60):
        base = random.standard_normal(32)
        label = int(random.integers(0, 3))
        rows += [(label, (base + random.choice([0, 0.02, 0.08, 0.15]) * random.standard_normal(32)).astype(np.float32).tolist()) for _ in range(random.integers(1, 12))]
    odd = [(None, rows[0][1]), (rows[0][0], None), (1, [0.0] * 32), (1, [float("nan")] * 32), (1, [None, 1.0]), (1, [1.0, 2.0]), (1, [2.0, 4.0]), (1, [1e30, float("inf")])]
    rows += odd
    table = spark.createDataFrame([(i, v, label) for i, (label, v) in enumerate(rows)], "vec_id long, embedding array<float>, label int")

    def cosine(a, b):
        a, b = (np.array(x, np.float32).astype(float) for x in (a, b))
        return a @ b / np.sqrt((a @ a) * (b @ b))

    fit = [i for i, (label, v) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = [(i, j) for i in fit for j in fit if j < i and rows[i][0] == rows[j][0] and len(rows[i][1]) == len(rows[j][1]) and cosine(rows[i][1], rows[j][1]) >= 0.93]
    found = {r.vec_id: r for r in lattice_dedup.near_vectors(table, 0.93).collect()}
    assert len(found) == len(rows)
    count = np.bincount(np.array(links).ravel(), minlength=len(rows))
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= count).all() and got.sum() >= 0.98 * count.sum()
    expected = roots(len(rows), links)
    same = [found[i].component_id == expected[i] for i in range(len(rows))]
    assert np.mean(same) >= 0.98
    assert all(found[i].kept == (found[i].component_id == i) for i in range(len(rows)))
