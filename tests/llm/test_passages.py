"""Repeated passages against a plain count of windows, on small made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from loglens.llm import passages


def expected(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        yield len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.mark.parametrize("words", [900_000, 400])
def test_repeats_equal_a_plain_count_of_windows(spark, words, monkeypatch):
    monkeypatch.setattr(passages, "AUTOMATON_WORDS", words)
    random = np.random.default_rng(4)
    vocabulary = [f"w{i}é" for i in range(400)]
    shared = [list(random.choice(vocabulary, n)) for n in (11, 12, 13, 40, 90)]
    texts = [None, "", "same word " * 60, "same " * 50, "a b c d e f g h i j k l", "a b\tc d e f g h i j k\nl", "a b c d e f g h i j k L"]
    for _ in range(50):
        words = list(random.choice(vocabulary, random.integers(0, 120)))
        for _ in range(random.integers(0, 3)):
            part = shared[random.integers(0, len(shared))]
            lo = random.integers(0, 4)
            words += part[lo:len(part) - random.integers(0, 4)] + list(random.choice(vocabulary, random.integers(0, 9)))
        texts.append(" ".join(words))
    texts += texts[10:14]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    found = {r.id: r for r in passages.without_repeats(docs, 12).collect()}
    for i, (n, removed, kept) in enumerate(expected(texts, 12)):
        if removed:
            assert (found[i].n_words, found[i].n_removed, found[i].kept) == (n, removed, kept), texts[i]
        else:
            assert i not in found


def test_repeats_within_one_text(spark):
    random = np.random.default_rng(7)
    prose = lambda n: " ".join(random.choice([f"w{i}" for i in range(5000)], n))
    texts = ["word " * 40, "tick tock " * 20, "a b c d e f g h i " * 6, f"{prose(50)} {'again ' * 45} {prose(50)}", "word " * 35]
    passage = prose(36)
    texts += [f"{passage} {passage}", f"{passage} {prose(3)} {passage}", prose(300), " ".join(prose(20).split() * 19)]
    for text in texts:
        # Each text is a corpus of its own, so that nothing but itself can hold the repeat.
        rows = passages.without_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string"), 35).collect()
        n, removed, kept = next(expected([text], 35))
        assert [(r.n_words, r.n_removed, r.kept) for r in rows] == ([(n, removed, kept)] if removed else []), text


def test_repeats_of_odd_rows(spark):
    schema = "doc_id long, text string"
    assert passages.without_repeats(spark.createDataFrame([], schema), 12).count() == 0
    text = " ".join(map(str, range(20)))
    rows = spark.createDataFrame([(None, text), (3, text), (3, text), (3, "other")], schema)
    assert sorted((str(r.id), r.n_removed, r.kept) for r in passages.without_repeats(rows, 12).collect()) == [("3", 20, ""), ("None", 20, "")]


def test_automata_keep_equal_phrases_together():
    phrases = np.array([1, 1, 2, 3, 3, 3, 3, 3, 4, 5])
    assert list(passages.automata(phrases, 4)) == [(0, 3), (3, 8), (8, 10)]
    assert list(passages.automata(phrases[:2], 1)) == [(0, 2)]
