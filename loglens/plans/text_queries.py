"""Named queries over plain-text lines (``text_lines``).

Tokens come from a split at every single space; words are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import approx, text
from loglens.plans.sql_common import TOKENS_SQL, WORD_COUNTS_SQL
from loglens.sources.tables import text_lines

# A word is frequent when it has at least this many tokens.
FREQUENT_THRESHOLD = 2
# Length of the top-words list.
TOP_WORDS_K = 10


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_lines(spark, tables_dir)


TOKENIZE_SQL = TOKENS_SQL


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its line and 1-based position."""
    return text.tokenize(_lines(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word, the empty word included."""
    return text.word_counts(_lines(spark, tables_dir))


FREQUENT_WORDS_SQL = f"SELECT word, n FROM ({WORD_COUNTS_SQL}) c WHERE n >= {FREQUENT_THRESHOLD}"


def frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with at least the threshold of tokens."""
    return text.frequent_words(text.word_counts(_lines(spark, tables_dir)), FREQUENT_THRESHOLD)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS place, word, n
FROM ({WORD_COUNTS_SQL}) c ORDER BY n DESC, word LIMIT {TOP_WORDS_K}
"""


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.top_words(text.word_counts(_lines(spark, tables_dir)), TOP_WORDS_K)


EXPLODE_CHARS_SQL = f"""
SELECT word, CAST(unnest(range(1, len(c) + 1)) AS INTEGER) AS pos, unnest(c) AS ch
FROM (SELECT word, regexp_extract_all(word, '(?s).') AS c FROM ({FREQUENT_WORDS_SQL}) f) s
"""


def explode_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code points of every frequent distinct word."""
    return text.explode_chars(frequent_words(spark, tables_dir))


FREQUENT_WORD_CHARS_SQL = f"SELECT ch, count(*) AS n FROM ({EXPLODE_CHARS_SQL}) e GROUP BY ch"


def frequent_word_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character histogram of the frequent distinct words."""
    return text.frequent_word_chars(_lines(spark, tables_dir), FREQUENT_THRESHOLD)


WEIGHTED_CHAR_COUNTS_SQL = f"""
SELECT ch, sum(n) AS n FROM (
  SELECT n, unnest(regexp_extract_all(word, '(?s).')) AS ch FROM ({WORD_COUNTS_SQL}) c) s
GROUP BY ch
"""


def weighted_char_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character frequencies over all tokens."""
    return text.weighted_char_counts(text.word_counts(_lines(spark, tables_dir)))


TEXT_STATS_SQL = f"""
SELECT sum(n) AS tokens, count(*) AS words,
       count(*) FILTER (WHERE n >= {FREQUENT_THRESHOLD}) AS frequent,
       (SELECT count(DISTINCT ch) FROM ({EXPLODE_CHARS_SQL}) e) AS chars,
       sum(length(word)) FILTER (WHERE n >= {FREQUENT_THRESHOLD}) AS char_sum
FROM ({WORD_COUNTS_SQL}) c
"""


def text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token, vocabulary and character totals."""
    return text.text_stats(_lines(spark, tables_dir), FREQUENT_THRESHOLD)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words."""
    return approx.approx_distinct(text.words(_lines(spark, tables_dir)), "word", "words")


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with at least the threshold of tokens, with their counts."""
    return approx.approx_frequent_words(_lines(spark, tables_dir), FREQUENT_THRESHOLD)


WORDS_AT_LEAST_SQL = FREQUENT_WORDS_SQL


def words_at_least(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with at least the threshold of tokens (the threshold counts)."""
    return frequent_words(spark, tables_dir)


CHAR_COUNTS_SQL = FREQUENT_WORD_CHARS_SQL


def char_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character counts over the distinct frequent words, each word once."""
    return text.char_counts(text.frequent_words(text.word_counts(_lines(spark, tables_dir)), FREQUENT_THRESHOLD))
