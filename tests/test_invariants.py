"""Laws that hold for any input: totals add up and results do not depend on partitioning."""

import os

from pyspark.sql import functions as F

from loglens.operators import hosts, records, text
from loglens.sources.tables import access_lines, text_lines
from tests.conftest import tables_root


def _dir():
    return os.path.join(tables_root(), "sf0.01")


def test_statuses_and_host_counts_add_up(spark):
    lines = access_lines(spark, _dir())
    total = lines.count()
    summary = {r["status"]: r["n"] for r in records.status_summary(lines).collect()}
    assert sum(summary.values()) == total
    recs = records.parse_records(lines)
    assert recs.count() == summary["ok"]
    assert hosts.host_counts(recs).agg(F.sum("n")).first()[0] == summary["ok"]
    assert records.quarantine_rejects(lines).count() == total - summary["ok"]


def test_word_counts_add_up_to_tokens(spark):
    lines = text_lines(spark, _dir())
    tokens = text.tokenize(lines).count()
    assert text.word_counts(lines).agg(F.sum("n")).first()[0] == tokens


def test_results_do_not_depend_on_partitioning(spark):
    raw = access_lines(spark, _dir())

    def ranked(df):
        counts = hosts.host_counts(records.parse_records(df))
        return [tuple(r) for r in hosts.rank_hosts(counts).orderBy("place").collect()]

    one = ranked(raw.coalesce(1))
    many = ranked(raw.repartition(17))
    assert one == many
    words_one = sorted(tuple(r) for r in text.word_counts(text_lines(spark, _dir()).coalesce(1)).collect())
    words_many = sorted(tuple(r) for r in text.word_counts(text_lines(spark, _dir()).repartition(11)).collect())
    assert words_one == words_many
