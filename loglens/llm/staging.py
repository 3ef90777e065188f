"""Tables written between the steps of a job, in the folder all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of the table that ``among`` broadcasts at most.
SLOTS = 1 << 20
#: With this setting Spark removes what a query has shuffled as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder ``spark.checkpoint.dir`` names; in local mode a temporary one where that is unset."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        named = tempfile.mkdtemp(prefix="loglens-shared-")
        spark.sparkContext.setCheckpointDir(named)
    return named.rstrip("/")


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of what is written meanwhile go with its end, not when the driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later steps read the files, so nothing is computed twice and a lost executor
    costs only its running tasks. The files stay for as long as the folder does:
    results are lazy and may be read at any later time. What was shuffled for them
    is removed, so a job of many steps needs the disk of its largest step.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/staged-{uuid.uuid4().hex}"
    with brief_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name`` for a column that is added to ``df``; with ``_new`` behind it where ``df`` has that name already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_new"
    return name


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``key`` (a hash of the text) and ``text``; id and key name a document between steps."""
    return docs.select(F.col(id_column).cast("bigint").alias("id"), F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text"))


def among(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose value in ``column`` is not in ``wanted``.

    Both sides' values fall into slots; the slots in use, at most ``SLOTS`` rows whatever
    the input, are broadcast. A join afterwards then shuffles little more than it keeps.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(SLOTS))
    slots = wanted.select(slot.alias("_slot")).distinct()
    return rows.withColumn("_slot", slot).join(F.broadcast(slots), "_slot", "left_semi").drop("_slot")


def texts_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (id, key and more) with the ``text`` of each, from ``keyed`` documents."""
    texts, w = among(documents, wanted, "key").alias("t"), wanted.alias("w")
    return texts.join(w, F.col("t.id").eqNullSafe(F.col("w.id")) & (F.col("t.key") == F.col("w.key"))).select("w.*", "t.text")
