"""Named queries on what follows what in the access log: users, hosts and pages over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import hosts, importance, records, timelines
from loglens.plans.sql_common import EVENT_TIME_SQL, VALID_RECORDS_SQL
from loglens.sources.tables import access_lines

#: A search, then a call of an interface, then a picture.
PAGE_SERIES = ("/s?", "/api/", "/img/")

#: Valid records with a readable date, which is their time in UTC.
DATED_RECORDS_SQL = f"SELECT * FROM (SELECT *, {EVENT_TIME_SQL} AS ts FROM ({VALID_RECORDS_SQL}) r) v WHERE ts IS NOT NULL"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.parse_records(access_lines(spark, tables_dir))


HOST_PARAM_FIRST_SEEN_SQL = f"""
SELECT dst_host, regexp_replace(dst_param, '[0-9]+', '#', 'g') AS shape, CAST(min(ts) AS DATE) AS first_day
FROM ({DATED_RECORDS_SQL}) d GROUP BY 1, 2
"""


def host_param_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first day each host and parameter shape appears, to spot new pages."""
    return hosts.host_param_first_seen(_records(spark, tables_dir))


USER_IP_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT file_id, line_no, user_ip, user_id, ts FROM ({DATED_RECORDS_SQL}) r),
marked AS (
  SELECT *, row_number() OVER w AS place,
         CASE WHEN user_id = lag(user_id) OVER w THEN 0 ELSE 1 END AS starts
  FROM d WINDOW w AS (PARTITION BY user_ip ORDER BY ts, user_id, file_id, line_no)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_ip ORDER BY place ROWS UNBOUNDED PRECEDING) AS stretch FROM marked)
SELECT user_ip, user_id, min(ts) AS first_at, max(ts) AS last_at, count(*) AS n
FROM numbered GROUP BY user_ip, user_id, stretch
"""


def user_ip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The successive users of each address, to find who used it at a given time."""
    return timelines.user_ip_history(_records(spark, tables_dir))


HOST_TRANSITIONS_SQL = f"""
WITH steps AS (
  SELECT user_id, dst_host AS to_host, ts, lag(dst_host) OVER w AS from_host, lag(ts) OVER w AS before
  FROM ({DATED_RECORDS_SQL}) d WINDOW w AS (PARTITION BY user_id ORDER BY ts, dst_host))
SELECT from_host, to_host, count(*) AS n, count(DISTINCT user_id) AS users
FROM steps WHERE from_host <> to_host AND ts - before <= INTERVAL 30 MINUTE GROUP BY 1, 2
"""


def host_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which host users go to next."""
    return timelines.host_transitions(_records(spark, tables_dir))


VISIT_FUNNEL_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, dst_param, ts FROM ({DATED_RECORDS_SQL}) r),
one AS (SELECT DISTINCT user_id, ts AS t1 FROM d WHERE starts_with(dst_param, '{PAGE_SERIES[0]}')),
two AS (
  SELECT one.user_id, t1, min(d.ts) AS t2
  FROM one LEFT JOIN d ON d.user_id = one.user_id AND starts_with(d.dst_param, '{PAGE_SERIES[1]}') AND d.ts > t1 AND d.ts <= t1 + INTERVAL 30 MINUTE
  GROUP BY 1, 2),
three AS (
  SELECT two.user_id, t1, t2, min(d.ts) AS t3
  FROM two LEFT JOIN d ON d.user_id = two.user_id AND starts_with(d.dst_param, '{PAGE_SERIES[2]}') AND d.ts > t2 AND d.ts <= t1 + INTERVAL 30 MINUTE
  GROUP BY 1, 2, 3)
SELECT user_id, t1 AS started_at, CAST(1 + (t2 IS NOT NULL)::INT + (t3 IS NOT NULL)::INT AS INTEGER) AS reached, coalesce(t3, t2, t1) AS last_at
FROM three
"""


def visit_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far users get through three pages within half an hour."""
    return timelines.visit_funnel(_records(spark, tables_dir), PAGE_SERIES)


def host_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts weighed by where users' moves lead."""
    return importance.host_importance(host_transitions(spark, tables_dir))
