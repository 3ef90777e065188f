import os

from pyspark import SparkFiles
from pyspark.sql import functions as F

from loglens.llm.staging import SHUFFLE_CLEANUP, staged


def shuffle_files():
    top = os.path.dirname(os.path.dirname(SparkFiles.getRootDirectory()))
    return {f for folder in os.listdir(top) if folder.startswith("blockmgr-") for _, _, names in os.walk(os.path.join(top, folder)) for f in names if f.endswith(".data")}


def test_what_a_step_shuffled_goes_when_it_is_written(spark):
    setting = spark.conf.get(SHUFFLE_CLEANUP)
    before = shuffle_files()
    counts = staged(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert not shuffle_files() - before
    assert counts.agg(F.sum("count")).first()[0] == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
