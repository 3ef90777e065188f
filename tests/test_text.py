"""Tokens and characters on hand-made lines, including the tricky separators."""

import pytest

from loglens.operators import text

TOKEN_CASES = [
    ("", [""]),
    ("  ", []),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("a\tb", ["a\tb"]),
    ("a b", ["a b"]),
    ("A a a.", ["A", "a", "a."]),
    ("x\t ", ["x\t"]),
]


@pytest.mark.parametrize("line,tokens", TOKEN_CASES)
def test_tokens(spark, line, tokens):
    df = spark.createDataFrame([(1, line)], "line_no int, line string")
    got = [r["word"] for r in text.tokenize(df).orderBy("pos").collect()]
    assert got == tokens


# Six lines made up for this test, one of them empty.
SAMPLE = [
    "river stone river",
    "lamp stone",
    "river mist lamp",
    "cloud",
    "",
    "fern stone mist",
]


@pytest.mark.parametrize(
    "threshold,expected",
    [
        (2, "a=1 e=2 i=2 l=1 m=2 n=1 o=1 p=1 r=2 s=2 t=2 v=1"),
        (3, "e=2 i=1 n=1 o=1 r=2 s=1 t=1 v=1"),
        (4, ""),
    ],
)
def test_frequent_word_chars_on_the_sample(spark, threshold, expected):
    df = spark.createDataFrame([(x,) for x in SAMPLE], "line string")
    got = " ".join(f"{r['ch']}={r['n']}" for r in text.frequent_word_chars(df, threshold).orderBy("ch").collect())
    assert got == expected


def test_code_points_not_utf16_units(spark):
    # A precomposed letter, an emoji outside the Basic Multilingual Plane, and a letter with a combining accent.
    df = spark.createDataFrame([("é😀 é😀 é é",)], "line string")
    exploded = text.explode_chars(text.frequent_words(text.word_counts(df), 2))
    got = sorted((r["word"], r["pos"], r["ch"]) for r in exploded.collect())
    assert got == [("é", 1, "e"), ("é", 2, "́"), ("é😀", 1, "é"), ("é😀", 2, "😀")]


def test_empty_word_counts_as_a_word_but_has_no_characters(spark):
    df = spark.createDataFrame([("",), ("",), (" a",)], "line string")
    counts = {r["word"]: r["n"] for r in text.word_counts(df).collect()}
    assert counts == {"": 3, "a": 1}
    assert text.frequent_word_chars(df, 1).count() == 1


def test_weighted_counts_weigh_by_tokens(spark):
    df = spark.createDataFrame([("ab ab b",)], "line string")
    got = {r["ch"]: r["n"] for r in text.weighted_char_counts(text.word_counts(df)).collect()}
    assert got == {"a": 2, "b": 3}


def test_text_stats(spark):
    df = spark.createDataFrame([("ab ab c",), ("",), ("é😀 é😀",)], "line string")
    row = text.text_stats(df, 2).collect()[0].asDict()
    assert row == {"tokens": 6, "words": 4, "frequent": 2, "chars": 4, "char_sum": 4}


def test_top_words_break_ties_by_word(spark):
    df = spark.createDataFrame([("b a c b a c d",)], "line string")
    got = [tuple(r) for r in text.top_words(text.word_counts(df), 2).collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]
