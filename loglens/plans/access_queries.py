"""Named queries over the raw access-log lines (``access_lines``, ``log_files``).

Every row of ``access_lines`` counts, repeated rows included. Records are the
valid lines (no header marker, at least 13 fields, a visible host) with their
fields kept exactly as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import approx, hosts, records, sessions
from loglens.plans.sql_common import EVENT_TIME_SQL, LINE_STATUS_SQL, SPLIT_LINES_SQL, VALID_RECORDS_SQL
from loglens.sources.tables import access_lines, log_files

# Threshold of the host ranking queries: a host needs more than this many records.
RANKING_THRESHOLD = 5
# Threshold of the hosts-above query.
HOSTS_ABOVE_THRESHOLD = 20
# Report length and number of parameters kept per host.
TOP_K = 10
TOP_PARAMS_K = 3
# A record is late when dated more than this before its file was written.
LATE_LAG_SECONDS = 3600


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.parse_records(access_lines(spark, tables_dir))


def _host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.host_counts(_records(spark, tables_dir))


# ---------------------------------------------------------------- validation

RECORD_STATUS_SQL = f"SELECT file_id, line_no, status FROM ({LINE_STATUS_SQL}) s"


def record_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with its validation status."""
    return records.record_status(access_lines(spark, tables_dir))


STATUS_SUMMARY_SQL = f"SELECT status, count(*) AS n FROM ({LINE_STATUS_SQL}) s GROUP BY status"


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines per validation status."""
    return records.status_summary(access_lines(spark, tables_dir))


QUARANTINE_REJECTS_SQL = f"SELECT file_id, line_no, status, line FROM ({LINE_STATUS_SQL}) s WHERE status <> 'ok'"


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw lines with their reason."""
    return records.quarantine_rejects(access_lines(spark, tables_dir))


STATUS_BY_FILE_SQL = f"""
SELECT f.file_id, f.path,
       count(s.status) AS n_rows,
       count(*) FILTER (WHERE s.status = 'ok') AS n_ok,
       count(*) FILTER (WHERE s.status = 'header') AS n_header,
       count(*) FILTER (WHERE s.status = 'too_short') AS n_too_short,
       count(*) FILTER (WHERE s.status = 'missing_user_ip') AS n_missing_user_ip,
       count(*) FILTER (WHERE s.status = 'blank_host') AS n_blank_host
FROM log_files f LEFT JOIN ({LINE_STATUS_SQL}) s ON s.file_id = f.file_id
GROUP BY f.file_id, f.path
"""


def status_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows and rows per validation status."""
    return records.status_by_file(access_lines(spark, tables_dir), log_files(spark, tables_dir))


PARSE_RECORDS_SQL = VALID_RECORDS_SQL


def parse_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw lines as six-field records with their file position."""
    return _records(spark, tables_dir)


UNIQUE_RECORDS_SQL = f"""
SELECT date, server_ip, user_id, user_ip, dst_host, dst_param, count(*) AS n
FROM ({VALID_RECORDS_SQL}) v GROUP BY ALL
"""


def unique_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct six-field records and their multiplicity."""
    return records.unique_records(_records(spark, tables_dir))


REPEATED_LINES_SQL = """
SELECT line, count(*) AS n_rows, count(DISTINCT (file_id, line_no)) AS n_positions
FROM access_lines GROUP BY line HAVING count(*) >= 2
"""


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts seen more than once, by rows and by positions."""
    return records.repeated_lines(access_lines(spark, tables_dir))


LATE_RECORDS_SQL = f"""
SELECT v.file_id, v.line_no, v.date,
       (epoch_us(f.modified_at) - epoch_us(v.ts)) // 1000000 AS delay_s
FROM (SELECT *, {EVENT_TIME_SQL} AS ts FROM ({VALID_RECORDS_SQL}) r) v
JOIN log_files f ON f.file_id = v.file_id
WHERE v.ts IS NOT NULL AND epoch_us(f.modified_at) - epoch_us(v.ts) > {LATE_LAG_SECONDS * 1_000_000}
"""


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records dated more than an hour before their file was written."""
    return records.late_records(_records(spark, tables_dir), log_files(spark, tables_dir), LATE_LAG_SECONDS)


HOST_HOURLY_COUNTS_SQL = f"""
SELECT dst_host, date_trunc('hour', ts) AS hour, count(*) AS n
FROM (SELECT dst_host, {EVENT_TIME_SQL} AS ts FROM ({VALID_RECORDS_SQL}) r) v
WHERE ts IS NOT NULL GROUP BY ALL
"""


def host_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records per host and UTC hour."""
    return records.host_hourly_counts(_records(spark, tables_dir))


# ---------------------------------------------------------------- hosts

HOST_COUNTS_SQL = f"SELECT dst_host, count(*) AS n FROM ({VALID_RECORDS_SQL}) v GROUP BY dst_host"


def host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records per destination host."""
    return _host_counts(spark, tables_dir)


HOSTS_ABOVE_SQL = f"SELECT dst_host, n FROM ({HOST_COUNTS_SQL}) c WHERE n > {HOSTS_ABOVE_THRESHOLD}"


def hosts_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts with more than the threshold of valid records."""
    return hosts.hosts_above(_host_counts(spark, tables_dir), HOSTS_ABOVE_THRESHOLD)


DISTINCT_HOSTS_SQL = f"SELECT DISTINCT dst_host FROM ({VALID_RECORDS_SQL}) v"


def distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.distinct_hosts(_records(spark, tables_dir))


TOP_HOSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, dst_host) AS INTEGER) AS place, dst_host, n
FROM ({HOST_COUNTS_SQL}) c WHERE n > 0 ORDER BY n DESC, dst_host LIMIT {TOP_K}
"""


def top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested hosts."""
    return hosts.top_hosts(_host_counts(spark, tables_dir), TOP_K, 0)


RANKED_HOSTS_SQL = f"""
SELECT dst_host, n, CAST(row_number() OVER (ORDER BY n DESC, dst_host) AS INTEGER) AS place
FROM ({HOST_COUNTS_SQL}) c WHERE n > {RANKING_THRESHOLD}
"""

TOP_REPORT_LINES_SQL = f"""
SELECT place, dst_host || ' found [' || n || ']' AS text FROM ({RANKED_HOSTS_SQL}) r WHERE place <= {TOP_K}
"""


def top_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the top-10 host report."""
    top = hosts.top_hosts(_host_counts(spark, tables_dir), TOP_K, RANKING_THRESHOLD)
    return hosts.report_lines(top)


FULL_RANKING_LINES_SQL = f"SELECT place, '(' || n || ',' || dst_host || ')' AS text FROM ({RANKED_HOSTS_SQL}) r"


def full_ranking_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the full host ranking."""
    ranked = hosts.ranked_hosts(_host_counts(spark, tables_dir), RANKING_THRESHOLD)
    return hosts.ranking_lines(ranked)


HOST_SHARE_SQL = f"SELECT dst_host, n, n / sum(n) OVER () AS share FROM ({HOST_COUNTS_SQL}) c"


def host_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.host_share(_host_counts(spark, tables_dir))


HOST_USER_COUNTS_SQL = f"""
SELECT dst_host, count(*) AS n, count(DISTINCT user_id) AS users, count(DISTINCT user_ip) AS ips
FROM ({VALID_RECORDS_SQL}) v GROUP BY dst_host
"""


def host_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.host_user_counts(_records(spark, tables_dir))


HOST_PARAM_COUNTS_SQL = f"SELECT dst_host, dst_param, count(*) AS n FROM ({VALID_RECORDS_SQL}) v GROUP BY ALL"


def host_param_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.host_param_counts(_records(spark, tables_dir))


TOP_PARAMS_PER_HOST_SQL = f"""
SELECT dst_host, place, dst_param, n FROM (
  SELECT dst_host, dst_param, n,
         CAST(row_number() OVER (PARTITION BY dst_host ORDER BY n DESC, dst_param) AS INTEGER) AS place
  FROM ({HOST_PARAM_COUNTS_SQL}) c) r
WHERE place <= {TOP_PARAMS_K}
"""


def top_params_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.top_params_per_host(_records(spark, tables_dir), TOP_PARAMS_K)


HOST_CASE_VARIANTS_SQL = f"""
SELECT norm_host, list_sort(list(dst_host)) AS variants, sum(n) AS n FROM (
  SELECT dst_host, n,
         translate(regexp_replace(dst_host, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm_host
  FROM ({HOST_COUNTS_SQL}) c) h
GROUP BY norm_host HAVING count(*) >= 2
"""


def host_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.host_case_variants(_records(spark, tables_dir))


USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS n, count(DISTINCT dst_host) AS hosts, count(DISTINCT user_ip) AS ips
FROM ({VALID_RECORDS_SQL}) v GROUP BY user_id
"""


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.user_activity(_records(spark, tables_dir))


TOP_HOST_PER_USER_SQL = f"""
SELECT user_id, dst_host, n FROM (
  SELECT user_id, dst_host, n,
         row_number() OVER (PARTITION BY user_id ORDER BY n DESC, dst_host) AS rn
  FROM (SELECT user_id, dst_host, count(*) AS n FROM ({VALID_RECORDS_SQL}) v GROUP BY ALL) c) r
WHERE rn = 1
"""


def top_host_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.top_host_per_user(_records(spark, tables_dir))


SERVER_IP_LOAD_SQL = f"""
SELECT server_ip, count(*) AS n, count(DISTINCT dst_host) AS hosts, count(DISTINCT user_id) AS users
FROM ({VALID_RECORDS_SQL}) v GROUP BY server_ip
"""


def server_ip_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.server_ip_load(_records(spark, tables_dir))


USER_IP_COUNTS_SQL = f"""
SELECT user_ip, count(*) AS n, count(DISTINCT user_id) AS users FROM ({VALID_RECORDS_SQL}) v GROUP BY user_ip
"""


def user_ip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.user_ip_counts(_records(spark, tables_dir))


# ---------------------------------------------------------------- approximate

def approx_distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct hosts of valid records."""
    return approx.approx_distinct(_records(spark, tables_dir), "dst_host", "hosts")


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct users of valid records."""
    return approx.approx_distinct(_records(spark, tables_dir), "user_id", "users")


def approx_host_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: exact records and estimated distinct users."""
    return approx.approx_host_users(_records(spark, tables_dir))


def approx_top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts with at least 1% of all valid records."""
    return approx.approx_top_hosts(_records(spark, tables_dir))


def approx_host_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the per-host record counts."""
    return approx.approx_count_quantiles(_host_counts(spark, tables_dir))


# ---------------------------------------------------------------- data quality by source

STATUS_BY_COLLECTOR_SQL = f"""
SELECT f.collector, s.status, count(*) AS n
FROM ({LINE_STATUS_SQL}) s JOIN log_files f ON f.file_id = s.file_id
GROUP BY ALL
"""


def status_by_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines per collecting node and validation status."""
    return records.status_by_collector(access_lines(spark, tables_dir), log_files(spark, tables_dir))


# ---------------------------------------------------------------- single steps of the parser

DROP_HEADERS_SQL = "SELECT file_id, line_no, line FROM access_lines WHERE NOT contains(line, 'TIME_STAMP')"


def drop_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines without the header marker."""
    return records.drop_headers(access_lines(spark, tables_dir))


DROP_MALFORMED_SQL = f"SELECT file_id, line_no, line FROM ({SPLIT_LINES_SQL}) s WHERE NOT contains(line, 'TIME_STAMP') AND len(f) >= 13"


def drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-header raw lines with at least 13 fields."""
    return records.drop_malformed(access_lines(spark, tables_dir))


DROP_BLANK_HOSTS_SQL = rf"SELECT file_id, line_no, line FROM ({SPLIT_LINES_SQL}) s WHERE regexp_matches(coalesce(f[11], ''), '[^\x00-\x20]')"


def drop_blank_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines whose host field is present and not blank."""
    return records.drop_blank_hosts(access_lines(spark, tables_dir))


SPLIT_FIELDS_SQL = f"SELECT file_id, line_no, f AS fields FROM ({SPLIT_LINES_SQL}) s"


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of every raw line."""
    return records.split_lines(access_lines(spark, tables_dir))


NULL_TO_EMPTY_SQL = f"""
SELECT file_id, line_no, coalesce(f[1], '') AS date, coalesce(f[9], '') AS server_ip, coalesce(f[4], '') AS user_id,
       coalesce(f[13], '') AS user_ip, coalesce(f[11], '') AS dst_host, coalesce(f[12], '') AS dst_param
FROM ({SPLIT_LINES_SQL}) s
"""


def null_to_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six record fields of every raw line, missing fields as empty strings."""
    return records.lenient_fields(access_lines(spark, tables_dir))


FORMAT_RECORD_SQL = f"""
SELECT file_id, line_no, concat_ws(',', date, server_ip, user_id, user_ip, dst_host, dst_param) AS record
FROM ({VALID_RECORDS_SQL}) v
"""


def format_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid record as comma-joined text."""
    return records.record_lines(_records(spark, tables_dir))


COUNT_FIRST_SQL = f"SELECT n, dst_host FROM ({HOST_COUNTS_SQL}) c"


def count_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.count_first(_host_counts(spark, tables_dir))


RANK_HOSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, dst_host) AS INTEGER) AS place, dst_host, n FROM ({HOST_COUNTS_SQL}) c
"""


def rank_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every host with its place in the ranking."""
    return hosts.rank_hosts(_host_counts(spark, tables_dir))


# ---------------------------------------------------------------- per day

HOST_DAILY_REPORT_SQL = f"""
SELECT day, place, dst_host, n FROM (
  SELECT day, dst_host, n, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, dst_host) AS INTEGER) AS place
  FROM (SELECT CAST(substr(date, 1, 10) AS DATE) AS day, dst_host, count(*) AS n
        FROM (SELECT *, {EVENT_TIME_SQL} AS ts FROM ({VALID_RECORDS_SQL}) r) v
        WHERE ts IS NOT NULL GROUP BY ALL) c) t
WHERE place <= {TOP_K}
"""


def host_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested hosts of each UTC day."""
    return hosts.host_daily_report(_records(spark, tables_dir), TOP_K)


UNIQUE_RECORDS_BY_DAY_SQL = f"""
SELECT CAST(substr(date, 1, 10) AS DATE) AS day, count(*) AS n,
       count(DISTINCT (date, server_ip, user_id, user_ip, dst_host, dst_param)) AS unique_records
FROM (SELECT *, {EVENT_TIME_SQL} AS ts FROM ({VALID_RECORDS_SQL}) r) v
WHERE ts IS NOT NULL GROUP BY 1
"""


def unique_records_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: valid records and distinct six-field records."""
    return records.unique_records_by_day(_records(spark, tables_dir))


PARAM_SHAPES_SQL = f"""
SELECT dst_host, regexp_replace(dst_param, '[0-9]+', '#', 'g') AS shape, count(*) AS n,
       count(DISTINCT dst_param) AS params
FROM ({VALID_RECORDS_SQL}) v GROUP BY 1, 2
"""


def param_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct parameters per host and parameter shape."""
    return hosts.param_shapes(_records(spark, tables_dir))


USER_SESSIONS_SQL = f"""
WITH t AS (
  SELECT user_id, epoch_us(ts) AS us FROM (SELECT user_id, {EVENT_TIME_SQL} AS ts FROM ({VALID_RECORDS_SQL}) r) v
  WHERE ts IS NOT NULL),
marked AS (
  SELECT user_id, us,
         CASE WHEN us - lag(us) OVER (PARTITION BY user_id ORDER BY us) < 1800000000 THEN 0 ELSE 1 END AS starts
  FROM t),
numbered AS (
  SELECT user_id, us, sum(starts) OVER (PARTITION BY user_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT user_id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 1800000000) AS session_end,
       count(*) AS n
FROM numbered GROUP BY user_id, session
"""


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request bursts per user, split by 30 minutes of silence."""
    return sessions.user_sessions(_records(spark, tables_dir))


HOST_REPORT_BY_COLLECTOR_SQL = f"""
SELECT collector, place, dst_host, n FROM (
  SELECT collector, dst_host, n,
         CAST(row_number() OVER (PARTITION BY collector ORDER BY n DESC, dst_host) AS INTEGER) AS place
  FROM (SELECT f.collector, v.dst_host, count(*) AS n
        FROM ({VALID_RECORDS_SQL}) v JOIN log_files f ON f.file_id = v.file_id GROUP BY ALL) c) r
WHERE place <= {TOP_K}
"""


def host_report_by_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested hosts of each collecting node."""
    return hosts.host_report_by_collector(_records(spark, tables_dir), log_files(spark, tables_dir), TOP_K)


def session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of session length (seconds) and of records per session."""
    return sessions.session_quantiles(sessions.user_sessions(_records(spark, tables_dir)))


HOST_FIRST_SEEN_SQL = f"""
SELECT dst_host, min(CAST(substr(date, 1, 10) AS DATE)) AS first_day, max(CAST(substr(date, 1, 10) AS DATE)) AS last_day,
       count(*) AS n
FROM (SELECT *, {EVENT_TIME_SQL} AS ts FROM ({VALID_RECORDS_SQL}) r) v
WHERE ts IS NOT NULL GROUP BY dst_host
"""


def host_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day each destination host appears on."""
    return hosts.host_first_seen(_records(spark, tables_dir))


HOST_WEEKLY_TREND_SQL = f"""
SELECT dst_host, week_start, n,
       n - CASE WHEN lag(week_start) OVER w = week_start - INTERVAL 7 DAY THEN lag(n) OVER w ELSE 0 END AS change
FROM (SELECT dst_host, CAST(date_trunc('week', CAST(substr(date, 1, 10) AS DATE)) AS DATE) AS week_start, count(*) AS n
      FROM (SELECT *, {EVENT_TIME_SQL} AS ts FROM ({VALID_RECORDS_SQL}) r) v
      WHERE ts IS NOT NULL GROUP BY ALL) c
WINDOW w AS (PARTITION BY dst_host ORDER BY week_start)
"""


def host_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per host and week, with the change from the previous week."""
    return hosts.host_weekly_trend(_records(spark, tables_dir))


USER_IP_CHURN_SQL = f"""
SELECT user_id, CAST(substr(date, 1, 10) AS DATE) AS day, count(*) AS n, count(DISTINCT user_ip) AS ips
FROM (SELECT *, {EVENT_TIME_SQL} AS ts FROM ({VALID_RECORDS_SQL}) r) v
WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def user_ip_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct addresses per user and day."""
    return hosts.user_ip_churn(_records(spark, tables_dir))


SERVER_IP_HOURLY_LOAD_SQL = f"""
SELECT server_ip, date_trunc('hour', ts) AS hour, count(*) AS n
FROM (SELECT server_ip, {EVENT_TIME_SQL} AS ts FROM ({VALID_RECORDS_SQL}) r) v
WHERE ts IS NOT NULL GROUP BY ALL
"""


def server_ip_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per serving address and UTC hour."""
    return hosts.server_ip_hourly_load(_records(spark, tables_dir))
