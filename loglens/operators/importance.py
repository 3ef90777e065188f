"""Importance of hosts by where users' moves lead.

A user who follows moves at random, and one time in seven starts afresh at any host, is at
a host with some long-run chance: its importance. Up to a factor that is the sum, over
walks of every length that end at the host, of their chances, so the walks are lengthened
step by step and added up until what is left cannot matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chance that a user follows another move instead of starting afresh.
FOLLOW = 0.85
#: Largest relative error of an importance.
TOLERANCE = 1e-4
#: Steps between checkpoints.
STEPS = 4


def host_importance(moves: DataFrame, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """``dst_host`` and ``importance`` for every host in ``moves`` (``from_host``, ``to_host``, ``n``).

    A host hands ``follow`` of its importance to the hosts that moves from it lead to, in
    proportion to ``n``; the rest, and all of a host without a move out, goes to all hosts
    alike. Importances add up to 1. Without moves there are no rows. Needs a checkpoint
    directory.
    """
    leaving = moves.groupBy("from_host").agg(F.sum("n").alias("all"))
    shares = moves.join(leaving, "from_host").select(F.col("from_host").alias("host"), F.col("to_host").alias("to"), (F.lit(follow) * F.col("n") / F.col("all")).alias("share"))
    hosts = shares.select(F.explode(F.array("host", "to")).alias("host")).distinct()
    # A row without a share keeps a host's own sums, so that each step reads them once.
    links = shares.unionByName(hosts.select("host", F.col("host").alias("to"), F.lit(None).cast("double").alias("share"))).checkpoint()
    count = links.where("share is null").count()
    state = links.where("share is null").select("host", F.lit(1.0).alias("total"), F.lit(1.0).alias("added"))
    steps = 0
    while count:
        state = state.select("host", "total", "added", F.col("total").alias("old_total"), F.col("added").alias("old_added"))
        for _ in range(STEPS):
            own = [F.sum(F.when(F.col("share").isNull(), F.col(c))).alias(c) for c in ("total", "old_total", "old_added")]
            received = F.coalesce(F.sum(F.col("share") * F.col("added")), F.lit(0.0)).alias("added")
            state = state.join(links, "host").groupBy(F.col("to").alias("host")).agg(*own, received)
            state = state.withColumn("total", F.col("total") + F.col("added"))
        state = state.checkpoint()
        steps += STEPS
        left = F.when(F.col("added") == 0, 0.0).otherwise(F.try_divide("added", "old_added"))
        shrinks, grown, unbounded = state.agg(F.max(left), F.max((F.col("total") - F.col("old_total")) / F.col("total")), F.count_if(left.isNull())).first()
        # All later steps shrink at least as much as these did; in any case only follow ** steps is left of the first ones.
        settled = not unbounded and shrinks < 1 and grown * shrinks / (1 - shrinks) <= tolerance
        if settled or count * follow**steps / (1 - follow) <= tolerance:
            break
        state = state.select("host", "total", "added")
    whole = state.select(F.sum("total")).scalar()
    return state.select(F.col("host").alias("dst_host"), (F.col("total") / whole).alias("importance"))
