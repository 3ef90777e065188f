"""Physical plans: built-in expressions only, pushed filters, and no global sort for top-k."""

import os

import pytest

from loglens.plans import access_queries as A
from loglens.plans import text_queries as TQ
from tests.conftest import tables_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _tables():
    return os.path.join(tables_root(), "sf0.001")


@pytest.mark.parametrize(
    "query",
    [A.host_counts, A.top_hosts, A.record_status, A.unique_records, A.host_user_counts, A.top_params_per_host,
     A.late_records, A.host_hourly_counts, A.host_case_variants, TQ.word_counts, TQ.frequent_word_chars,
     TQ.weighted_char_counts, TQ.tokenize],
    ids=lambda q: q.__name__,
)
def test_no_python_evaluation(spark, query):
    plan = _plan(query(spark, _tables()))
    assert not any(node in plan for node in PYTHON_NODES)


def test_header_filter_and_projection_reach_the_scan(spark):
    df = A.host_counts(spark, _tables())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(line,TIME_STAMP)" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_each_line_is_split_once(spark):
    plan = _plan(A.host_user_counts(spark, _tables()))
    assert plan.count("split(") == 1


def test_top_hosts_needs_no_global_sort(spark):
    plan = _plan(A.top_hosts(spark, _tables()))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_top_per_group_limits_before_the_shuffle(spark):
    plan = _plan(A.top_params_per_host(spark, _tables()))
    assert "WindowGroupLimit" in plan and "Partial" in plan
