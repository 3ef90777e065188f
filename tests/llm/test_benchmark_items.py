"""Benchmark items in documents against a plain search for every window. All texts are made up."""

import re

import numpy as np

from loglens.llm import decontamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(window, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else set()
        for at in range(len(own) - size + 1):
            if tuple(own[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


def test_hits_equal_a_search_for_every_window(spark):
    random = np.random.default_rng(6)
    vocabulary = [f"w{i}é" for i in range(60)] + ["The", "the", "x9", "日本"]
    prose = lambda n: " ".join(random.choice(vocabulary, n))
    items = [(i, prose(random.integers(10, 40))) for i in range(30)]
    items += [(30, "one two"), (31, "ONE-two"), (32, "solo"), (33, ""), (34, None), (None, "nameless item"), (3, items[3][1]), (35, "a b c d e f g"), (36, " ".join(["again"] * 14))]
    docs = [None, "", " .,!", "solo", "one", "x One, two; three", "nameless item " * 3, "a b c d e f g h", "again " * 9, "again " * 12, "solo " * 500]
    for _ in range(120):
        parts = [prose(random.integers(0, 60))]
        for _ in range(random.integers(0, 3)):
            own = words(items[random.integers(0, 30)][1])
            lo = random.integers(0, 5)
            parts += ["-".join(own[lo:lo + random.integers(5, 20)]).upper(), prose(random.integers(0, 9))]
        docs.append(". ".join(parts))
    docs += docs[-5:]
    rows = [(i, t, 1) for i, t in enumerate(docs)] + [(5, docs[5], 2), (None, "solo flight", 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_hit int")
    found = decontamination.item_words(table, spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    want = [(str(i), *expected(t, items, 10)) for i, t, _ in rows]
    assert sorted((str(r.id), r.n_words, r.n_hit, r["items"]) for r in found) == sorted(want)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in decontamination.item_words(docs, items.limit(0), 10).collect()] == [(2, 0)]
    assert decontamination.item_words(docs.limit(0), items, 10).count() == 0
