"""Usage records: one per user session, issued once when the session is over.

Lines dated before the watermark at their file's arrival are late and left out (see
``jobs.start_late_records``), so a session that ended more than a pause before the
watermark cannot change any more. Sessions still open pass from batch to batch beside the
checkpoint; they are few, as they all lie within the last pause and delay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import records as R
from loglens.operators.records import with_event_time, with_fields
from loglens.streaming import results
from loglens.streaming.jobs import LATE_DELAY_SECONDS, MICRO_BATCH_INTERVAL, file_watermarks, read_once, start_batches
from loglens.streaming.sources import stream_lines

#: Fields of a line, by 0-based index, that hold its traffic.
TRAFFIC_INDEX = {"bytes_up": 5, "bytes_down": 6}
#: The longest pause within a session (seconds).
PAUSE_SECONDS = 1800

SESSION = "user_id string, first_us bigint, last_us bigint, n bigint, bytes_up bigint, bytes_down bigint"


def traffic(field: Column) -> Column:
    """A number of bytes; anything but 1 to 18 digits counts as 0."""
    return F.when(field.rlike(r"^[0-9]{1,18}\z"), field.cast("bigint")).otherwise(F.lit(0))


def with_traffic(lines: DataFrame) -> DataFrame:
    """Valid, dated lines: ``path``, ``user_id``, ``event_us`` and their traffic."""
    valid = with_fields(lines).where(R.is_valid("line", "_fields"))
    fields = [R.field("_fields", name).alias(name) for name in ("date", "user_id")]
    timed = with_event_time(valid.select("path", *fields, *(traffic(F.get("_fields", k)).alias(name) for name, k in TRAFFIC_INDEX.items())))
    return timed.select("path", "user_id", F.unix_micros("event_time").alias("event_us"), *TRAFFIC_INDEX)


def join_sessions(pieces: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Pieces of sessions (columns ``SESSION``) joined where a user pauses no longer than that."""
    by_time = Window.partitionBy("user_id").orderBy("first_us", "last_us")
    so_far = F.max("last_us").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    goes_on = F.col("first_us") - so_far <= F.lit(pause_seconds * 1_000_000)
    numbered = pieces.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("session", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    sums = [F.sum(c).alias(c) for c in ("n", *TRAFFIC_INDEX)]
    return numbered.groupBy("user_id", "session").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), *sums).drop("session")


def start_usage_records(
    spark: SparkSession, input_dir: str, files: DataFrame, result_dir: str, checkpoint_dir: str,
    available_now: bool = False, interval: str = MICRO_BATCH_INTERVAL,
    pause_seconds: int = PAUSE_SECONDS, delay_seconds: int = LATE_DELAY_SECONDS,
) -> StreamingQuery:
    """Write each session to ``result_dir`` once the watermark is more than a pause past its end.

    ``files`` is the file table (``path`` relative to ``input_dir``, ``arrived_at``); how
    files are divided into batches makes no difference.
    """
    open_dir = f"{checkpoint_dir.rstrip('/')}/open_sessions"

    def emit(batch: DataFrame, batch_id: int) -> None:
        marks, watermark = file_watermarks(batch, files, batch_id, checkpoint_dir, delay_seconds)
        on_time = batch.join(marks, "path").where("mark_us is null or event_us >= mark_us")
        # Lines of one pause-long stretch of time always share a session: combined before any shuffle by user.
        stretch = F.floor(F.col("event_us") / F.lit(pause_seconds * 1_000_000)).alias("stretch")
        pieces = on_time.groupBy("user_id", stretch).agg(
            F.min("event_us").alias("first_us"), F.max("event_us").alias("last_us"), F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in TRAFFIC_INDEX)).drop("stretch")
        still_open = results.read_state(batch.sparkSession, open_dir, SESSION, batch_id - 1)
        sessions = join_sessions(pieces.unionByName(still_open), pause_seconds).checkpoint()
        over = F.coalesce(F.col("last_us") + F.lit(pause_seconds * 1_000_000) < F.lit(watermark).cast("bigint"), F.lit(False))
        results.write_batch(sessions.where(~over), open_dir, batch_id)
        results.write_batch(sessions.where(over), result_dir, batch_id)

    return start_batches(with_traffic(stream_lines(spark, input_dir)), read_once(emit), checkpoint_dir, available_now, interval)


def read_usage_records(spark: SparkSession, result_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Issued sessions: ``user_id``, ``started_at``, ``ended_at``, ``n``, ``bytes_up`` and ``bytes_down``.

    After the last file, pass ``checkpoint_dir`` to have those that are still open issued too.
    """
    issued = results.read_log(spark, result_dir, f"{SESSION}, batch_id bigint").drop("batch_id")
    if checkpoint_dir:
        issued = issued.unionByName(results.read_state(spark, f"{checkpoint_dir.rstrip('/')}/open_sessions", SESSION))
    return issued.select("user_id", F.timestamp_micros("first_us").alias("started_at"), F.timestamp_micros("last_us").alias("ended_at"), "n", *TRAFFIC_INDEX)
