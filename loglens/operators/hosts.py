"""Host, user and address aggregates over parsed records.

All counts are ``groupBy`` aggregates with map-side partial aggregation, so a
host that carries a large share of all rows is combined in every map task
before it is shuffled. Ties in rankings are broken by the key ascending, which
for Spark strings is UTF-8 byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import formats
from loglens.functions.records import BLANK_CHARS, truncate_to_hour
from loglens.operators.ranking import number_rows, top_k, top_k_per_group
from loglens.operators.records import with_event_day, with_event_time


# Upper-case and lower-case ASCII letters, for case folding that leaves other scripts alone.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def host_counts(records: DataFrame) -> DataFrame:
    """Valid records per destination host (``dst_host``, ``n``)."""
    return records.groupBy("dst_host").agg(F.count(F.lit(1)).alias("n"))


def hosts_above(counts: DataFrame, threshold: int) -> DataFrame:
    """Hosts whose count is strictly greater than ``threshold``."""
    return counts.where(F.col("n") > F.lit(threshold))


def distinct_hosts(records: DataFrame) -> DataFrame:
    return records.select("dst_host").distinct()


def ranking_order():
    return [F.col("n").desc(), F.col("dst_host").asc()]


def top_hosts(counts: DataFrame, k: int = 10, threshold: int = 0) -> DataFrame:
    """The first ``k`` hosts above ``threshold`` by count, then name (``place``, ``dst_host``, ``n``)."""
    ranked = top_k(hosts_above(counts, threshold), ranking_order(), k)
    return ranked.select(F.col("place").cast("int"), "dst_host", "n")


def ranked_hosts(counts: DataFrame, threshold: int) -> DataFrame:
    """Every host above ``threshold`` with its 1-based ``place`` in the ranking."""
    ranked = number_rows(hosts_above(counts, threshold), ranking_order(), "place")
    return ranked.withColumn("place", F.col("place").cast("int"))


def report_lines(top: DataFrame) -> DataFrame:
    """Top-report lines (``place``, ``text``) from ranked hosts."""
    return top.select("place", formats.report_line("dst_host", "n").alias("text"))


def ranking_lines(ranked: DataFrame) -> DataFrame:
    """Full-ranking lines (``place``, ``text``) from ranked hosts."""
    return ranked.select("place", formats.ranking_line("dst_host", "n").alias("text"))


def host_share(counts: DataFrame) -> DataFrame:
    """Each host's count and its share of all valid records."""
    total = counts.select(F.sum("n")).scalar()
    return counts.select("dst_host", "n", (F.col("n") / total).cast("double").alias("share"))


def host_user_counts(records: DataFrame) -> DataFrame:
    """Per host: records, distinct users and distinct user addresses."""
    return records.groupBy("dst_host").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("user_ip").alias("ips"),
    )


def host_param_counts(records: DataFrame) -> DataFrame:
    """Valid records per (host, parameter)."""
    return records.groupBy("dst_host", "dst_param").agg(F.count(F.lit(1)).alias("n"))


def top_params_per_host(records: DataFrame, k: int = 3) -> DataFrame:
    """Each host's ``k`` most requested parameters, ties by parameter."""
    pairs = host_param_counts(records)
    top = top_k_per_group(pairs, ["dst_host"], [F.col("n").desc(), F.col("dst_param").asc()], k)
    return top.select("dst_host", F.col("place").cast("int"), "dst_param", "n")


def normalized_host(host) -> F.Column:
    """Host with characters up to U+0020 removed at both ends and A-Z lower-cased."""
    trimmed = F.btrim(F.col(host) if isinstance(host, str) else host, F.lit(BLANK_CHARS))
    return F.translate(trimmed, ASCII_UPPER, ASCII_LOWER)


def host_case_variants(records: DataFrame) -> DataFrame:
    """Normalized hosts that more than one raw spelling maps to.

    Counts are taken per raw host first, so the second aggregate sees one row
    per distinct raw host, and the variant list is bounded by the spellings of
    one host.
    """
    per_raw = host_counts(records).withColumn("norm_host", normalized_host("dst_host"))
    grouped = per_raw.groupBy("norm_host").agg(
        F.array_sort(F.collect_list("dst_host")).alias("variants"),
        F.sum("n").alias("n"),
    )
    return grouped.where(F.size("variants") >= 2)


def user_activity(records: DataFrame) -> DataFrame:
    """Per user: records, distinct hosts and distinct addresses."""
    return records.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("dst_host").alias("hosts"),
        F.countDistinct("user_ip").alias("ips"),
    )


def top_host_per_user(records: DataFrame) -> DataFrame:
    """Each user's most requested host, ties by host."""
    pairs = records.groupBy("user_id", "dst_host").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(pairs, ["user_id"], [F.col("n").desc(), F.col("dst_host").asc()], 1)
    return top.select("user_id", "dst_host", "n")


def server_ip_load(records: DataFrame) -> DataFrame:
    """Per serving address: records, distinct hosts and distinct users."""
    return records.groupBy("server_ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("dst_host").alias("hosts"),
        F.countDistinct("user_id").alias("users"),
    )


def user_ip_counts(records: DataFrame) -> DataFrame:
    """Per user address: records and distinct users behind it."""
    return records.groupBy("user_ip").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("users")
    )


def count_first(counts: DataFrame) -> DataFrame:
    """Host counts with the count as the leading column (``n``, ``dst_host``)."""
    return counts.select("n", "dst_host")


def rank_hosts(counts: DataFrame) -> DataFrame:
    """Every host with its place: count descending, then host ascending (``place``, ``dst_host``, ``n``)."""
    return number_rows(counts, ranking_order(), "place").select(F.col("place").cast("int").alias("place"), "dst_host", "n")


def host_daily_report(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested hosts of each UTC day (``day``, ``place``, ``dst_host``, ``n``)."""
    per_day = with_event_day(records).groupBy("day", "dst_host").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(per_day, ["day"], ranking_order(), k)
    return top.select("day", F.col("place").cast("int"), "dst_host", "n")


# Every run of ASCII digits in a request parameter is masked with this mark.
DIGIT_RUN_MARK = "#"


def param_shapes(records: DataFrame) -> DataFrame:
    """Per host and parameter shape (digit runs masked): records and distinct parameters.

    Pages reached with many different numeric parameters (item ids, page
    numbers) collapse into one shape, which shows what a host serves.
    """
    shaped = records.withColumn("shape", param_shape("dst_param"))
    return shaped.groupBy("dst_host", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("dst_param").alias("params")
    )


def param_shape(param: str) -> F.Column:
    """A request parameter with each run of ASCII digits masked."""
    return F.regexp_replace(param, "[0-9]+", DIGIT_RUN_MARK)


def host_param_first_seen(records: DataFrame) -> DataFrame:
    """The first UTC day of each host and parameter shape: ``dst_host``, ``shape`` and ``first_day``."""
    shaped = with_event_day(records).select("dst_host", param_shape("dst_param").alias("shape"), "day")
    return shaped.groupBy("dst_host", "shape").agg(F.min("day").alias("first_day"))


def host_report_by_collector(records: DataFrame, files: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested hosts of each collecting node (``collector``, ``place``, ``dst_host``, ``n``).

    Records are counted per (file, host) before the join with the file table,
    so the join sees one row per file and host instead of every record.
    Files put directly into the landing root have a null collector.
    """
    per_file = records.groupBy("file_id", "dst_host").agg(F.count(F.lit(1)).alias("n"))
    joined = per_file.join(files.select("file_id", "collector"), "file_id")
    per_collector = joined.groupBy("collector", "dst_host").agg(F.sum("n").alias("n"))
    top = top_k_per_group(per_collector, ["collector"], ranking_order(), k)
    return top.select("collector", F.col("place").cast("int"), "dst_host", F.col("n").cast("bigint"))


def host_first_seen(records: DataFrame) -> DataFrame:
    """First and last UTC day each host appears on, with its records on dated lines (``dst_host``, ``first_day``, ``last_day``, ``n``)."""
    dated = with_event_day(records)
    return dated.groupBy("dst_host").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n")
    )


def host_weekly_trend(records: DataFrame) -> DataFrame:
    """Per host and ISO week (starting Monday, UTC): records and the change from the week before.

    ``change`` is ``n`` minus the host's records in the previous calendar
    week (zero when it had none). Weeks come from the date text, so the
    session time zone plays no part; each host's window holds at most one
    row per week of span.
    """
    dated = with_event_day(records)
    monday = F.date_sub(F.col("day"), F.pmod(F.dayofweek("day") + F.lit(5), F.lit(7)))
    weekly = dated.groupBy("dst_host", monday.alias("week_start")).agg(F.count(F.lit(1)).alias("n"))
    by_week = Window.partitionBy("dst_host").orderBy("week_start")
    prev_week = F.lag("week_start").over(by_week)
    prev_n = F.when(F.datediff("week_start", prev_week) == 7, F.lag("n").over(by_week)).otherwise(F.lit(0))
    return weekly.select("dst_host", "week_start", "n", (F.col("n") - prev_n).cast("bigint").alias("change"))


def user_ip_churn(records: DataFrame) -> DataFrame:
    """Per user and UTC day: records and distinct user addresses (``user_id``, ``day``, ``n``, ``ips``).

    Many addresses for one user in a day point to rotating addresses; the
    probe account shows up here as well.
    """
    dated = with_event_day(records)
    return dated.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_ip").alias("ips")
    )


def server_ip_hourly_load(records: DataFrame) -> DataFrame:
    """Records per serving address and UTC hour (``server_ip``, ``hour``, ``n``), for dated records."""
    timed = with_event_time(records)
    return timed.groupBy("server_ip", truncate_to_hour("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
