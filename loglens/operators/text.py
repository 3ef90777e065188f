"""Word and character statistics over plain-text lines.

Character statistics are computed from per-word counts, not from every
token: the word aggregate collapses repeated words map-side, and the
character split then runs once per distinct word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import text as T
from loglens.operators.ranking import top_k



def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: the passthrough columns, ``pos`` (1-based) and ``word``."""
    keep = [c for c in lines.columns if c != "line"]
    exploded = lines.select(*keep, F.posexplode(T.tokens("line")).alias("_pos", "word"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "word")


def words(lines: DataFrame) -> DataFrame:
    """A single ``word`` column with one row per token."""
    return lines.select(F.explode(T.tokens("line")).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def frequent_words(counts: DataFrame, threshold: int) -> DataFrame:
    """Words with at least ``threshold`` tokens (inclusive)."""
    return counts.where(F.col("n") >= F.lit(threshold))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("place").cast("int"), "word", "n")


def explode_chars(vocabulary: DataFrame) -> DataFrame:
    """One row per code point of each word: ``word``, ``pos`` (1-based), ``ch``."""
    exploded = vocabulary.select("word", F.posexplode(T.code_points("word")).alias("_pos", "ch"))
    return exploded.select("word", (F.col("_pos") + 1).cast("int").alias("pos"), "ch")


def char_counts(vocabulary: DataFrame) -> DataFrame:
    """Occurrences of each code point over distinct words, each word counted once."""
    chars = vocabulary.select(F.explode(T.code_points("word")).alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("n"))


def weighted_char_counts(counts: DataFrame) -> DataFrame:
    """Occurrences of each code point over all tokens, from per-word counts."""
    chars = counts.select("n", F.explode(T.code_points("word")).alias("ch"))
    return chars.groupBy("ch").agg(F.sum("n").alias("n"))


def frequent_word_chars(lines: DataFrame, threshold: int) -> DataFrame:
    """Character histogram of the distinct words seen at least ``threshold`` times."""
    return char_counts(frequent_words(word_counts(lines), threshold))


def text_stats(lines: DataFrame, threshold: int = 2) -> DataFrame:
    """One row: tokens, distinct words, frequent words, their distinct characters and character sum."""
    counts = word_counts(lines)
    frequent = frequent_words(counts, threshold)
    chars = frequent.select(F.explode(T.code_points("word")).alias("ch"))
    distinct_chars = chars.select(F.countDistinct("ch")).scalar()
    is_frequent = F.col("n") >= F.lit(threshold)
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("words"),
        F.count_if(is_frequent).alias("frequent"),
        distinct_chars.cast("bigint").alias("chars"),
        F.coalesce(F.sum(F.when(is_frequent, F.char_length("word"))), F.lit(0)).cast("bigint").alias("char_sum"),
    )
