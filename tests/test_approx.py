"""Approximate queries stay within their stated error against exact counts."""

import os

from loglens.plans import access_queries as A
from loglens.plans import text_queries as TQ
from loglens.plans.sql_common import VALID_RECORDS_SQL, WORD_COUNTS_SQL
from tests.conftest import tables_root
from tests.oracle import duckdb_rows


def _dir():
    return os.path.join(tables_root(), "sf0.01")


def _exact(sql):
    return duckdb_rows(_dir(), sql)


def test_distinct_estimates_within_five_percent(spark):
    hosts = A.approx_distinct_hosts(spark, _dir()).collect()[0]["hosts"]
    users = A.approx_distinct_users(spark, _dir()).collect()[0]["users"]
    words = TQ.approx_distinct_words(spark, _dir()).collect()[0]["words"]
    exact_hosts = _exact(f"SELECT count(DISTINCT dst_host) FROM ({VALID_RECORDS_SQL}) v")[0][0]
    exact_users = _exact(f"SELECT count(DISTINCT user_id) FROM ({VALID_RECORDS_SQL}) v")[0][0]
    exact_words = _exact(f"SELECT count(*) FROM ({WORD_COUNTS_SQL}) c")[0][0]
    assert abs(hosts - exact_hosts) <= 0.05 * exact_hosts
    assert abs(users - exact_users) <= 0.05 * exact_users
    assert abs(words - exact_words) <= 0.05 * exact_words


def test_host_users_exact_hosts_and_close_user_counts(spark):
    got = {r["dst_host"]: (r["n"], r["users"]) for r in A.approx_host_users(spark, _dir()).collect()}
    exact = {
        h: (n, u)
        for h, n, u in _exact(
            f"SELECT dst_host, count(*), count(DISTINCT user_id) FROM ({VALID_RECORDS_SQL}) v GROUP BY dst_host"
        )
    }
    assert set(got) == set(exact)
    for h, (n, u) in exact.items():
        assert got[h][0] == n
        assert abs(got[h][1] - u) <= (2 if u < 40 else 0.05 * u)


def test_heavy_hitters_and_quantiles(spark):
    counts = dict(_exact(f"SELECT dst_host, count(*) FROM ({VALID_RECORDS_SQL}) v GROUP BY dst_host"))
    total = sum(counts.values())
    got = {r["dst_host"]: r["n"] for r in A.approx_top_hosts(spark, _dir()).collect()}
    assert {h for h, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[h] >= 0.005 * total and abs(n - counts[h]) <= 0.001 * total for h, n in got.items())
    ordered = sorted(counts.values())
    h = len(ordered)
    for r in A.approx_host_count_quantiles(spark, _dir()).collect():
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r["value"]]
        assert ranks and min(abs(k - r["q"] * h) for k in ranks) <= 0.01 * h + 1


def test_frequent_words_bounds(spark):
    counts = dict(_exact(WORD_COUNTS_SQL))
    total = sum(counts.values())
    t = TQ.FREQUENT_THRESHOLD
    got = {r["word"]: r["n"] for r in TQ.approx_frequent_words(spark, _dir()).collect()}
    assert {w for w, n in counts.items() if n >= t + 0.001 * total} <= set(got)
    assert all(counts[w] >= t - 0.001 * total and abs(n - counts[w]) <= 0.001 * total for w, n in got.items())


def test_session_quantiles_rank_within_one_percent(spark):
    sessions = _exact(f"SELECT epoch_us(session_end) - epoch_us(session_start) - 1800000000, n FROM ({A.USER_SESSIONS_SQL}) s")
    durations = sorted(d / 1_000_000 for d, _ in sessions)
    sizes = sorted(n for _, n in sessions)
    h = len(sessions)
    for r in A.session_duration_quantiles(spark, _dir()).collect():
        for ordered, value in ((durations, r["duration_s"]), (sizes, r["records"])):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks and min(abs(k - r["q"] * h) for k in ranks) <= 0.01 * h + 1
