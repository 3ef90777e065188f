"""Files that were announced but not delivered in time, from two streams.

Announcements and deliveries are read side by side. A file's hour has passed when both
streams have come that far, so it doesn't matter which of them is read faster. Files that
are not settled yet pass from batch to batch beside the checkpoint: those whose hour runs,
overdue ones that may still come, and deliveries whose announcement is not there yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.streaming import results
from loglens.streaming.jobs import MICRO_BATCH_INTERVAL, start_batches

#: How long after its announcement a file may come (seconds).
GRACE_SECONDS = 3600

FILE = "file_id bigint, path string, collector string, announced_at timestamp, delivered_at timestamp, reported boolean"
CLOCK = "announced_at timestamp, delivered_at timestamp"


def start_overdue_files(
    announcements: DataFrame, deliveries: DataFrame, result_dir: str, checkpoint_dir: str,
    available_now: bool = False, interval: str = MICRO_BATCH_INTERVAL, grace_seconds: int = GRACE_SECONDS,
) -> StreamingQuery:
    """Report each file that is not delivered up to ``grace_seconds`` after its announcement.

    ``announcements`` streams ``file_id``, ``path``, ``collector`` and ``announced_at``;
    ``deliveries`` streams ``file_id`` and ``delivered_at``. A file is known by its id;
    repeated announcements and deliveries of it change nothing, the first of each counts.
    """
    nothing = [F.lit(None).cast("string").alias(c) for c in ("path", "collector")]
    never = F.lit(None).cast("timestamp")
    events = announcements.select("file_id", "path", "collector", "announced_at", never.alias("delivered_at")).unionByName(
        deliveries.select("file_id", *nothing, never.alias("announced_at"), "delivered_at"))
    waiting_dir, clock_dir = (f"{checkpoint_dir.rstrip('/')}/{name}" for name in ("waiting_files", "stream_times"))
    grace = F.make_dt_interval(secs=F.lit(grace_seconds))

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        times = batch.select("announced_at", "delivered_at").unionByName(results.read_state(spark, clock_dir, CLOCK, batch_id - 1))
        results.write_batch(times.agg(F.max("announced_at").alias("announced_at"), F.max("delivered_at").alias("delivered_at")), clock_dir, batch_id)
        clock = results.read_state(spark, clock_dir, CLOCK, batch_id).first()
        now = min(clock) if None not in clock else None

        waiting = results.read_state(spark, waiting_dir, FILE, batch_id - 1)
        named = F.when(F.col("announced_at").isNotNull(), F.struct("announced_at", "path", "collector"))
        files = batch.withColumn("reported", F.lit(False)).unionByName(waiting).groupBy("file_id").agg(
            F.min(named).alias("named"), F.min("delivered_at").alias("delivered_at"), F.bool_or("reported").alias("reported"))
        files = files.select("file_id", "named.path", "named.collector", "named.announced_at", "delivered_at", "reported")
        due = F.col("announced_at") + grace
        passed = F.coalesce(F.lit(now).cast("timestamp") > due, F.lit(False))
        settled = F.col("announced_at").isNotNull() & F.col("delivered_at").isNotNull()
        judged = files.withColumn("overdue", F.when(settled, F.col("delivered_at") > due).otherwise(passed)).withColumn("settled", settled).checkpoint()
        # A report is written when the hour has passed, and again when the delivery settles it.
        news = (F.col("overdue") & ~F.col("reported")) | (F.col("settled") & F.col("reported"))
        results.write_batch(judged.where(news).drop("reported", "settled"), result_dir, batch_id)
        results.write_batch(judged.where("not settled").withColumn("reported", F.col("reported") | F.col("overdue")).drop("overdue", "settled"), waiting_dir, batch_id)

    return start_batches(events, emit, checkpoint_dir, available_now, interval)


def read_overdue_files(spark: SparkSession, result_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Overdue files, each once: ``file_id``, ``path``, ``collector``, ``announced_at`` and ``delivered_at`` (null: not yet).

    After both streams have ended and every hour has passed, pass ``checkpoint_dir`` to
    add announced files that never came.
    """
    schema = "file_id bigint, path string, collector string, announced_at timestamp, delivered_at timestamp, overdue boolean, batch_id bigint"
    log = results.read_log(spark, result_dir, schema)
    latest = log.groupBy("file_id").agg(F.max_by(F.struct("path", "collector", "announced_at", "delivered_at", "overdue"), "batch_id").alias("last"))
    found = latest.select("file_id", "last.*").where("overdue").drop("overdue")
    if checkpoint_dir:
        waiting = results.read_state(spark, f"{checkpoint_dir.rstrip('/')}/waiting_files", FILE)
        found = found.unionByName(waiting.where("announced_at is not null and not reported").drop("reported"))
    return found
