"""Each table query against its equivalent SQL, on the sf0.01 tables and on the odd copy."""

import os

import pytest

from loglens.plans import access_queries as A
from loglens.plans import file_queries as FQ
from loglens.plans import text_queries as TQ
from loglens.plans import timeline_queries as T
from tests.conftest import tables_root
from tests.oracle import assert_matches_sql

CASES = [
    (A.record_status, A.RECORD_STATUS_SQL),
    (A.status_summary, A.STATUS_SUMMARY_SQL),
    (A.quarantine_rejects, A.QUARANTINE_REJECTS_SQL),
    (A.status_by_file, A.STATUS_BY_FILE_SQL),
    (A.parse_records, A.PARSE_RECORDS_SQL),
    (A.unique_records, A.UNIQUE_RECORDS_SQL),
    (A.repeated_lines, A.REPEATED_LINES_SQL),
    (A.late_records, A.LATE_RECORDS_SQL),
    (A.host_hourly_counts, A.HOST_HOURLY_COUNTS_SQL),
    (A.host_counts, A.HOST_COUNTS_SQL),
    (A.hosts_above, A.HOSTS_ABOVE_SQL),
    (A.distinct_hosts, A.DISTINCT_HOSTS_SQL),
    (A.top_hosts, A.TOP_HOSTS_SQL),
    (A.top_report_lines, A.TOP_REPORT_LINES_SQL),
    (A.full_ranking_lines, A.FULL_RANKING_LINES_SQL),
    (A.host_share, A.HOST_SHARE_SQL),
    (A.host_user_counts, A.HOST_USER_COUNTS_SQL),
    (A.host_param_counts, A.HOST_PARAM_COUNTS_SQL),
    (A.top_params_per_host, A.TOP_PARAMS_PER_HOST_SQL),
    (A.host_case_variants, A.HOST_CASE_VARIANTS_SQL),
    (A.user_activity, A.USER_ACTIVITY_SQL),
    (A.top_host_per_user, A.TOP_HOST_PER_USER_SQL),
    (A.server_ip_load, A.SERVER_IP_LOAD_SQL),
    (A.user_ip_counts, A.USER_IP_COUNTS_SQL),
    (TQ.tokenize, TQ.TOKENIZE_SQL),
    (TQ.word_counts, TQ.WORD_COUNTS_SQL),
    (TQ.frequent_words, TQ.FREQUENT_WORDS_SQL),
    (TQ.top_words, TQ.TOP_WORDS_SQL),
    (TQ.explode_chars, TQ.EXPLODE_CHARS_SQL),
    (TQ.frequent_word_chars, TQ.FREQUENT_WORD_CHARS_SQL),
    (TQ.weighted_char_counts, TQ.WEIGHTED_CHAR_COUNTS_SQL),
    (TQ.text_stats, TQ.TEXT_STATS_SQL),
    (FQ.file_line_counts, FQ.FILE_LINE_COUNTS_SQL),
    (FQ.skipped_files, FQ.SKIPPED_FILES_SQL),
    (FQ.min_file_size, FQ.MIN_FILE_SIZE_SQL),
    (FQ.stale_files, FQ.STALE_FILES_SQL),
    (A.status_by_collector, A.STATUS_BY_COLLECTOR_SQL),
    (FQ.delivery_lag_by_collector, FQ.DELIVERY_LAG_BY_COLLECTOR_SQL),
    (A.drop_headers, A.DROP_HEADERS_SQL),
    (A.drop_malformed, A.DROP_MALFORMED_SQL),
    (A.drop_blank_hosts, A.DROP_BLANK_HOSTS_SQL),
    (A.split_fields, A.SPLIT_FIELDS_SQL),
    (A.null_to_empty, A.NULL_TO_EMPTY_SQL),
    (A.format_record, A.FORMAT_RECORD_SQL),
    (A.count_first, A.COUNT_FIRST_SQL),
    (A.rank_hosts, A.RANK_HOSTS_SQL),
    (TQ.words_at_least, TQ.WORDS_AT_LEAST_SQL),
    (TQ.char_counts, TQ.CHAR_COUNTS_SQL),
    (A.host_daily_report, A.HOST_DAILY_REPORT_SQL),
    (A.unique_records_by_day, A.UNIQUE_RECORDS_BY_DAY_SQL),
    (A.param_shapes, A.PARAM_SHAPES_SQL),
    (A.user_sessions, A.USER_SESSIONS_SQL),
    (A.host_report_by_collector, A.HOST_REPORT_BY_COLLECTOR_SQL),
    (A.host_first_seen, A.HOST_FIRST_SEEN_SQL),
    (FQ.collector_gaps, FQ.COLLECTOR_GAPS_SQL),
    (A.host_weekly_trend, A.HOST_WEEKLY_TREND_SQL),
    (A.user_ip_churn, A.USER_IP_CHURN_SQL),
    (A.server_ip_hourly_load, A.SERVER_IP_HOURLY_LOAD_SQL),
    (T.host_param_first_seen, T.HOST_PARAM_FIRST_SEEN_SQL),
    (T.user_ip_history, T.USER_IP_HISTORY_SQL),
    (T.host_transitions, T.HOST_TRANSITIONS_SQL),
    (T.visit_funnel, T.VISIT_FUNNEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_equivalent_sql(spark, folder, query, sql):
    tables = os.path.join(tables_root(), folder)
    assert_matches_sql(query(spark, tables), tables, sql)
