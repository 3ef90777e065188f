"""What follows what: users of an address, moves between hosts, series of pages.

Each question orders the rows of one user or address by time, and one of them may hold a
large share of all rows. So time is cut into pieces: each (key, piece) is ordered by
itself, in tasks of its own, and a second, small pass joins the pieces at their edges, of
which there are two per piece. Only records with a readable date take part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.records import with_event_time

#: Microseconds of a piece of time.
PIECE_US = 3600 * 1_000_000
#: The longest pause within a move, and the time that a series of pages may take (seconds).
MOVE_SECONDS = 1800
SERIES_SECONDS = 1800


def _timed(records: DataFrame, *columns: str) -> DataFrame:
    return with_event_time(records).select(*columns, F.unix_micros("event_time").alias("at"))


def _piece(length_us: int = PIECE_US) -> Column:
    return F.floor(F.col("at") / F.lit(length_us)).alias("piece")


def user_ip_history(records: DataFrame) -> DataFrame:
    """Per address, its successive users: ``user_ip``, ``user_id``, ``first_at``, ``last_at`` and ``n``.

    Records of an address are ordered by date, then user; a row stands for an unbroken
    stretch of one user with its ``n`` records. Rows that share ``file_id`` and
    ``line_no`` are copies and count once.
    """
    positions = _timed(records, "file_id", "line_no", "user_ip", "user_id").dropDuplicates(["file_id", "line_no"])
    moments = positions.groupBy("user_ip", "at", "user_id").agg(F.count(F.lit(1)).alias("n"))
    piece = Window.partitionBy("user_ip", "piece")
    in_order = piece.orderBy("at", "user_id")
    changes = F.coalesce(F.col("user_id") != F.lag("user_id").over(in_order), F.lit(False)).cast("int")
    marked = moments.select("*", _piece()).withColumn("changes", changes).withColumn("part", F.sum("changes").over(in_order))
    parts = marked.groupBy("user_ip", "piece", "part").agg(
        F.first("user_id").alias("user_id"), F.min("at").alias("first_us"), F.max("at").alias("last_us"), F.sum("n").alias("n"))
    parts = parts.withColumn("last_part", F.max("part").over(piece))

    # A stretch can only go on in the next piece if it is the last of its own.
    by_time = Window.partitionBy("user_ip").orderBy("piece", "part")
    goes_on = (F.col("part") == 0) & (F.lag("user_id").over(by_time) == F.col("user_id"))
    edges = parts.where("part = 0 or part = last_part").withColumn("starts", F.when(goes_on, 0).otherwise(1))
    joined = edges.withColumn("stretch", F.sum("starts").over(by_time)).groupBy("user_ip", "stretch").agg(
        F.first("user_id").alias("user_id"), F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("n").alias("n"))
    every = parts.where("part > 0 and part < last_part").select("user_ip", "user_id", "first_us", "last_us", "n").unionByName(joined.drop("stretch"))
    return every.select("user_ip", "user_id", F.timestamp_micros("first_us").alias("first_at"), F.timestamp_micros("last_us").alias("last_at"), "n")


def host_transitions(records: DataFrame, within_seconds: int = MOVE_SECONDS) -> DataFrame:
    """Moves between hosts: ``from_host``, ``to_host``, ``n`` and the distinct ``users`` making them.

    A user's records are ordered by date, then host. A move is a record on another host
    than the one just before it, at most ``within_seconds`` earlier. Repeated records
    change nothing.
    """
    visits = _timed(records, "user_id", "dst_host").distinct().select("*", _piece())
    visit = F.struct("at", "dst_host")
    inside = visits.select("user_id", F.lag(visit).over(Window.partitionBy("user_id", "piece").orderBy("at", "dst_host")).alias("before"), visit.alias("now"))
    edges = visits.groupBy("user_id", "piece").agg(F.min(visit).alias("first"), F.max(visit).alias("last"))
    across = edges.select("user_id", F.lag("last").over(Window.partitionBy("user_id").orderBy("piece")).alias("before"), F.col("first").alias("now"))
    near = F.col("now.at") - F.col("before.at") <= F.lit(within_seconds * 1_000_000)
    moves = inside.unionByName(across).where(near & (F.col("before.dst_host") != F.col("now.dst_host")))
    # Counting per user first leaves one row of a busy user for each pair of hosts.
    per_user = moves.groupBy(F.col("before.dst_host").alias("from_host"), F.col("now.dst_host").alias("to_host"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("from_host", "to_host").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("users"))


def users_behind(records: DataFrame, questions: DataFrame) -> DataFrame:
    """Who was behind an address at a stated time: ``user_ip``, ``asked_at``, ``seen_at`` and ``users``.

    ``questions`` has ``user_ip`` and ``asked_at``; repeated ones are answered once, and
    those with a null are left out. ``seen_at`` is the latest date of any record of the
    address at or before ``asked_at``, and ``users`` lists the users of that moment in
    order. An address not seen by then has a null and an empty list.
    """
    seen = _timed(records, "user_ip", "user_id").distinct()
    asked = questions.where("user_ip is not null and asked_at is not null").select("user_ip", F.unix_micros("asked_at").alias("at")).distinct()
    events = seen.select("user_ip", "at", F.col("at").alias("seen")).distinct().unionByName(asked.select("user_ip", "at", F.lit(None).cast("bigint").alias("seen")))
    events = events.select("*", _piece())
    so_far = Window.partitionBy("user_ip", "piece").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    here = events.withColumn("latest", F.max("seen").over(so_far)).where("seen is null")
    earlier = Window.partitionBy("user_ip").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = events.groupBy("user_ip", "piece").agg(F.max("seen").alias("last")).withColumn("before", F.max("last").over(earlier))
    found = here.join(pieces.select("user_ip", "piece", "before"), ["user_ip", "piece"]).select("user_ip", F.col("at").alias("asked"), F.coalesce("latest", "before").alias("at"))
    answers = found.join(seen, ["user_ip", "at"], "left").groupBy("user_ip", "asked", "at").agg(F.sort_array(F.collect_set("user_id")).alias("users"))
    return answers.select("user_ip", F.timestamp_micros("asked").alias("asked_at"), F.timestamp_micros("at").alias("seen_at"), "users")


def visit_funnel(records: DataFrame, series: Sequence[str], within_seconds: int = SERIES_SECONDS) -> DataFrame:
    """How far users get through a series of pages: ``user_id``, ``started_at``, ``reached`` and ``last_at``.

    ``series`` gives the beginning of ``dst_param`` for each step, on any host. Every
    distinct (user, date) of the first step starts an attempt. The next step is the
    user's earliest matching record after the previous one and at most
    ``within_seconds`` after the start. ``reached`` counts steps, the first included.
    """
    if not series:
        raise ValueError("a series needs at least one page")
    length = max(within_seconds, 1) * 1_000_000
    matching = F.array_compact(F.array(*(F.when(F.startswith("dst_param", F.lit(page)), F.lit(k)) for k, page in enumerate(series, 1))))
    steps = _timed(records, "user_id", "dst_param").select("user_id", "at", F.explode(matching).alias("step")).distinct().select("*", _piece(length))
    # An attempt ends in its own piece or the next one, so later steps are looked for from both.
    near = F.when(F.col("step") == 1, F.array("piece")).otherwise(F.array("piece", F.col("piece") - 1))
    copied = steps.select("user_id", "at", "step", F.explode(near).alias("piece"))
    after = Window.partitionBy("user_id", "piece").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    none = F.array().cast("array<bigint>")
    # From the last step back: the dates of the steps that follow each record.
    way = copied.withColumn("later", none)
    for step in range(len(series), 1, -1):
        following = F.min(F.when(F.col("step") == step, F.struct("at", "later"))).over(after)
        way = way.withColumn("following", following).withColumn(
            "later", F.when((F.col("step") == step - 1) & F.col("following").isNotNull(), F.concat(F.array("following.at"), "following.later")).otherwise(F.col("later")))
    in_time = F.filter("later", lambda at: at - F.col("at") <= F.lit(within_seconds * 1_000_000))
    attempts = way.where("step = 1").select("user_id", "at", in_time.alias("done"))
    return attempts.select(
        "user_id", F.timestamp_micros("at").alias("started_at"), (F.size("done") + 1).alias("reached"),
        F.timestamp_micros(F.coalesce(F.try_element_at("done", F.lit(-1)), "at")).alias("last_at"))
