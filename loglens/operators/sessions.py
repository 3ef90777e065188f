"""User sessions: bursts of requests separated by a gap of silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.records import with_event_time

# Silence (seconds) after which a user's next request starts a new session.
SESSION_GAP_SECONDS = 1800


def session_pieces(records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user and ``gap_seconds``-long time bucket: first and last request time (µs) and count.

    Two requests in the same bucket are always less than the gap apart, so
    each piece belongs to a single session. This is a plain aggregate,
    combined map-side however many rows a user has.
    """
    gap_us = gap_seconds * 1_000_000
    timed = with_event_time(records).select("user_id", F.unix_micros("event_time").alias("us"))
    return timed.groupBy("user_id", F.floor(F.col("us") / F.lit(gap_us)).alias("bucket")).agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count(F.lit(1)).alias("n")
    )


def sessions_from_pieces(pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join each user's pieces into sessions: a piece starting less than the gap after the previous one's last request continues it.

    Only piece rows (at most one per user per gap of time span) are ordered
    per user.
    """
    gap_us = gap_seconds * 1_000_000
    by_time = Window.partitionBy("user_id").orderBy("first_us")
    follows = F.col("first_us") - F.lag("last_us").over(by_time) < F.lit(gap_us)
    marked = pieces.withColumn("starts", F.when(follows, F.lit(0)).otherwise(F.lit(1)))
    numbered = marked.withColumn(
        "session", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("n").alias("n")
    )
    return sessions.select(
        "user_id",
        F.timestamp_micros("first_us").alias("session_start"),
        F.timestamp_micros(F.col("last_us") + F.lit(gap_us)).alias("session_end"),
        F.col("n").cast("bigint").alias("n"),
    )


def user_sessions(records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user, bursts of requests with less than ``gap_seconds`` between consecutive ones.

    A session runs from its first request to ``gap_seconds`` after its last
    (``session_start``, ``session_end``), with ``n`` records; only records
    with a readable event time take part. Built from per-bucket pieces (see
    ``session_pieces``), so a user with a large share of all rows is combined
    map-side and never sorted row by row in one task.
    """
    return sessions_from_pieces(session_pieces(records, gap_seconds), gap_seconds)


def session_quantiles(sessions: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of session length and size: ``q``, ``duration_s``, ``records``.

    The length of a session is the time from its first to its last request.
    One global ``percentile_approx`` pass, merged from per-task sketches.
    """
    qs = [float(q) for q in quantiles]
    duration_s = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000) - F.lit(
        SESSION_GAP_SECONDS
    )
    probes = F.array(*[F.lit(q) for q in qs])
    values = sessions.agg(
        F.percentile_approx(duration_s, probes, accuracy).alias("d"),
        F.percentile_approx(F.col("n"), probes, accuracy).alias("r"),
    )
    zipped = values.select(F.explode(F.arrays_zip(probes.alias("q"), F.col("d").alias("d"), F.col("r").alias("r"))).alias("z"))
    return zipped.select(
        F.col("z.q").cast("double").alias("q"),
        F.col("z.d").cast("double").alias("duration_s"),
        F.col("z.r").cast("bigint").alias("records"),
    )
