"""Connected components of large graphs, and exact work inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node of ``links`` (a, b).

    Large-star and small-star steps alternate until nothing changes: each hangs the
    neighbours of a node on the smallest of them. Minima are combined before they are
    shuffled, so a node with very many links is no burden. Links may repeat, point to
    themselves and come in either direction; a null end is an error of the caller.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    seen = None
    while (now := tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())) != seen:
        seen = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(down, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(down.select("u", F.col("m").alias("v")))
        edges = staged(small.where("u != v").distinct())
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def tasks_for_groups(members: DataFrame, group: str, node: str, weight: str, most: int) -> DataFrame:
    """``members`` copied to tasks so that any two members of a group meet in one task.

    Adds ``task`` (string), ``own`` and ``home``: a task holds the blocks a and b of a
    group, ``own`` tells the block, and ``home`` is true in the one task that is to
    compare a block with itself. No block weighs much more than ``most``. Small groups
    share tasks; a group of B blocks takes B (B + 1) / 2 tasks, so its size bounds no
    task's memory.
    """
    total = members.agg(F.sum(weight)).first()[0] or 0
    shared = int(total // most) + 1
    blocks = members.groupBy(group).agg(F.ceil(F.sum(weight) / most).cast("int").alias("_blocks"))
    dealt = members.join(blocks, group).withColumn("own", F.pmod(F.xxhash64(node), F.col("_blocks")).cast("int"))
    meeting = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    pair = F.concat_ws(":", F.col(group), F.least("own", "_other"), F.greatest("own", "_other"))
    single = F.concat(F.lit("shared:"), F.pmod(F.xxhash64(group), F.lit(shared)))
    return meeting.select(
        *members.columns, "own", F.when(F.col("_blocks") == 1, single).otherwise(pair).alias("task"), (F.col("own") == F.col("_other")).alias("home"))
