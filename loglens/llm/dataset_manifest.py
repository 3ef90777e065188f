"""A hash tree over the rows of a dataset, and proofs that a copy is unchanged.

Rows are the leaves, ranked within their source. Every node is labelled with the interval
of leaf ranks that it covers, and three nodes in a row have one parent, whose interval
holds theirs. So no node needs to know another: a leaf's ancestors are the nodes whose
intervals contain its rank, and its siblings are what a parent's interval has besides its
own. Joins by containment run over buckets of seven levels at once: nodes below one node
of the bucket's top level meet in one group of bounded size. The roots of the sources are
the leaves of one more tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.staging import staged
from loglens.operators.ranking import number_rows

#: Children of a node.
RUN = 3
#: Levels of a bucket: up to 3 ** 7 nodes of its lowest level meet in a group.
LEVELS = 7
#: The tree whose leaves are the roots of the sources.
TOP = -1

NODES = "tree bigint, size bigint, level int, first bigint, last bigint, digest string"
WAYS = "tree bigint, size bigint, first bigint, before array<string>, after array<string>"


@dataclass
class Manifest:
    """``leaves``: source, id, occurrence, tree, first (rank) and digest. ``nodes``: columns ``NODES``. ``trees``: source, tree and size."""

    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the values in a row: each with its length in bytes before it, or ``-`` for null."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def height(size: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while RUN**levels < size:
        levels += 1
    return levels


def block(base: int) -> Column:
    """Which node of the next bucket's lowest level contains a node's interval, for the bucket that starts at ``base``."""
    return F.expr(f"first div {RUN ** (base + LEVELS)}").alias("block")


def buckets(size: int) -> int:
    return max(-(-height(size) // LEVELS), 1)


def grown(leaves: DataFrame, largest: int) -> DataFrame:
    """All nodes of all trees, from their leaves (columns ``NODES``)."""
    nodes = below = leaves
    for base in range(0, buckets(largest) * LEVELS, LEVELS):
        if base:
            below = below.where((F.col("level") == base) & (F.col("size") > RUN**base))
        below = staged(below.groupBy("tree", block(base)).applyInArrow(parents(base), NODES))
        nodes = nodes.unionByName(below)
    return nodes


def parents(base: int) -> Callable[[pa.Table], pa.Table]:
    """Makes the nodes of the next levels from neighbouring nodes of level ``base``."""

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("first")
        tree, size = group["tree"][0].as_py(), group["size"][0].as_py()
        below = list(zip(*(group[c].to_pylist() for c in ("first", "last", "digest")), strict=True))
        out = []
        for level in range(base + 1, min(base + LEVELS, height(size)) + 1):
            runs = [below[at:at + RUN] for at in range(0, len(below), RUN)]
            below = [(run[0][0], run[-1][1], digest("".join(d for _, _, d in run))) for run in runs]
            out += [(tree, size, level, *node) for node in below]
        columns = list(zip(*out, strict=True)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["tree", "size", "level", "first", "last", "digest"])

    return build


def siblings(nodes: pa.Table) -> dict[int, dict[int, tuple[int, int, str, str]]]:
    """For each level and first rank: the parent's first rank, and the digests before and after in the parent's interval."""
    out: dict[int, dict[int, tuple[int, int, str, str]]] = {}
    by_parent: dict[tuple[int, int], list[tuple[int, str]]] = {}
    for level, first, own in sorted(zip(*(nodes[c].to_pylist() for c in ("level", "first", "digest")), strict=True)):
        by_parent.setdefault((level, first - first % RUN ** (level + 1)), []).append((first, own))
    for (level, parent), run in by_parent.items():
        for first, _ in run:
            out.setdefault(level, {})[first] = (parent, "".join(d for f, d in run if f < first), "".join(d for f, d in run if f > first))
    return out


def way_up(around: dict, base: int, levels: int, first: int) -> Iterator[tuple[str, str]]:
    """What stands before and after a node and each of its ancestors in the bucket."""
    for level in range(base, base + levels):
        first, before, after = around[level][first]
        yield before, after


def climbed(nodes: DataFrame, above: DataFrame, base: int) -> DataFrame:
    """The way to the root of every node at level ``base``, from that of the nodes one bucket higher."""

    def climb(nodes: pa.Table, above: pa.Table) -> pa.Table:
        size = above["size"][0].as_py()
        levels = min(LEVELS, height(size) - base)
        around = siblings(nodes)
        rest = [above[c][0].as_py() for c in ("before", "after")]
        firsts = sorted(f for level, f in zip(nodes["level"].to_pylist(), nodes["first"].to_pylist(), strict=True) if level == base)
        ways = [list(way_up(around, base, levels, f)) for f in firsts]
        return pa.table({
            "tree": pa.array([above["tree"][0].as_py()] * len(firsts), pa.int64()), "size": pa.array([size] * len(firsts), pa.int64()), "first": pa.array(firsts, pa.int64()),
            **{c: pa.array([[w[k] for w in way] + rest[k] for way in ways], pa.list_(pa.string())) for k, c in enumerate(("before", "after"))}})

    return staged(inside(nodes, base).cogroup(above.groupBy("tree", block(base))).applyInArrow(climb, WAYS))


def inside(nodes: DataFrame, base: int):
    """Nodes of one bucket of levels, grouped by the node above the bucket that contains them."""
    below_root = (F.col("size") > F.pow(F.lit(float(RUN)), F.col("level"))) | (F.col("level") == 0)
    return nodes.where((F.col("level") >= base) & (F.col("level") < base + LEVELS) & below_root).groupBy("tree", block(base))


def ways_to(nodes: DataFrame, starts: DataFrame, largest: int, lowest: int = 0) -> DataFrame:
    """Ways from the nodes at the bottom of bucket ``lowest`` to the root, given those of each tree's root.

    For the bucket above the highest one that is the ways of the roots themselves.
    """
    ways = starts.limit(0)
    for bucket in range(buckets(largest) - 1, lowest - 1, -1):
        ways = climbed(nodes, entering(starts, ways, bucket), bucket * LEVELS)
    return ways


def entering(starts: DataFrame, ways: DataFrame, bucket: int) -> DataFrame:
    """Ways of the nodes on top of a bucket: those found in the bucket above, and roots that lie in this one."""
    low, high = (float(RUN ** (LEVELS * k)) for k in (bucket, bucket + 1))
    here = (F.col("size") <= high) & ((F.col("size") > low) if bucket else F.lit(True))
    return starts.where(here).unionByName(ways)


def build_manifest(docs: DataFrame, columns: Sequence[str], id_column: str = "doc_id", source_column: str = "source") -> Manifest:
    """The hash tree of a dataset; ``columns`` are those that a row's digest covers, in order.

    Rows ascend by id within their source and sources by name, null before all others.
    Rows that share source and id are told apart by their digests. Other columns are not
    read. A dataset without rows has no leaves and no nodes.
    """
    rows = docs.select(F.col(source_column).alias("source"), F.col(id_column).alias("id"), row_digest(columns).alias("digest"))
    ranked = number_rows(rows, [F.col("source").asc(), F.col("id").asc(), F.col("digest").asc()], "place")
    sources = ranked.groupBy("source").agg(F.min("place").alias("start"), F.count("*").alias("size"))
    trees = staged(number_rows(sources, [F.col("start").asc()], "tree").select(F.col("source").alias("name"), (F.col("tree") - 1).alias("tree"), "start", "size"))
    first = F.col("place") - F.col("start")
    leaves = ranked.join(trees, F.col("source").eqNullSafe(F.col("name"))).select("source", "id", "digest", "tree", "size", first.alias("first"))
    leaves = staged(with_occurrence(leaves))
    count, largest = trees.agg(F.count("*"), F.max("size")).first()
    nodes = grown(leaves.select("tree", "size", F.lit(0).alias("level"), "first", F.col("first").alias("last"), "digest"), largest or 0)
    roots = nodes.where("first = 0 and last = size - 1").groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))
    tops = roots.select(F.lit(TOP).cast("bigint").alias("tree"), F.lit(count).cast("bigint").alias("size"), F.lit(0).alias("level"), F.col("tree").alias("first"), F.col("tree").alias("last"), "digest")
    return Manifest(leaves, nodes.unionByName(grown(staged(tops), count)), trees.select(F.col("name").alias("source"), "tree", "size"))


def with_occurrence(rows: DataFrame) -> DataFrame:
    """Rows numbered within their source and id, by digest."""
    return rows.withColumn("occurrence", F.row_number().over(Window.partitionBy("source", "id").orderBy("digest")))


def verified(manifest: Manifest, copy: DataFrame, columns: Sequence[str], id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """For every row of the manifest, whether ``copy`` still holds it as it was.

    Columns: ``source``, ``id``, ``leaf``, ``subroot`` (of its source), ``root``,
    ``proof_sha256`` (of the siblings' digests from the leaf up, left to right),
    ``folded_root`` (from the digest of the row in ``copy`` and those siblings; null if it
    is missing there) and ``verified``: whether that is the root. Rows of the copy are
    found by source, id and, where these repeat, the order of their digests; those that
    the manifest doesn't have are not returned.
    """
    rows = with_occurrence(copy.select(F.col(source_column).alias("source"), F.col(id_column).alias("id"), row_digest(columns).alias("digest")))
    rows = rows.select(*(F.col(c).alias(f"_{c}") for c in ("source", "id", "occurrence")), F.col("digest").alias("now"))
    known = manifest.leaves
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("source", "id", "occurrence")]
    known = known.join(rows, same[0] & same[1] & same[2], "left").select(*manifest.leaves.columns, "now")

    count, largest = manifest.trees.agg(F.count("*"), F.max("size")).first()
    nodes = manifest.nodes
    spark = copy.sparkSession
    start = spark.createDataFrame([(TOP, count, 0, [], [])] if count else [], WAYS)
    to_sources = ways_to(nodes.where(F.col("tree") == TOP), start, count)
    roots = to_sources.select(F.col("first").alias("tree"), "before", "after").join(manifest.trees.select("tree", "size"), "tree")
    roots = staged(roots.select("tree", "size", F.lit(0).cast("bigint").alias("first"), "before", "after"))
    below = nodes.where(F.col("tree") != TOP)
    ways = ways_to(below, roots, largest or 0, lowest=1)

    def check(group: pa.Table, above: pa.Table) -> pa.Table:
        size = above["size"][0].as_py()
        levels = min(LEVELS, height(size))
        around = siblings(group)
        rest = list(zip(*(above[c][0].as_py() for c in ("before", "after")), strict=True))
        rest_proof = "".join(b + a for b, a in rest)
        onward: dict[str, str] = {}
        leaves = group.filter(pc.equal(group["level"], 0))
        proofs, folded = [], []
        for first, now in zip(leaves["first"].to_pylist(), leaves["now"].to_pylist(), strict=True):
            way = list(way_up(around, 0, levels, first))
            proofs.append(digest("".join(b + a for b, a in way) + rest_proof))
            if now is None:
                folded.append(None)
                continue
            for before, after in way:
                now = digest(before + now + after)
            if now not in onward:
                at = now
                for before, after in rest:
                    at = digest(before + at + after)
                onward[now] = at
            folded.append(onward[now])
        return pa.table({"tree": leaves["tree"], "first": leaves["first"], "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})

    lowest = below.where((F.col("level") > 0) & (F.col("level") < LEVELS)).withColumn("now", F.lit(None).cast("string"))
    own = known.select("tree", "size", F.lit(0).alias("level"), "first", F.col("first").alias("last"), "digest", "now").unionByName(lowest)
    checked = own.groupBy("tree", block(0)).cogroup(entering(roots, ways, 0).groupBy("tree", block(0))).applyInArrow(check, "tree bigint, first bigint, proof_sha256 string, folded_root string")

    subroots = nodes.where(F.col("tree") == TOP).where("level = 0").select(F.col("first").alias("tree"), F.col("digest").alias("subroot"))
    root = F.lit(nodes.where(F.col("tree") == TOP).agg(F.max_by("digest", "level")).first()[0]).cast("string")
    found = manifest.leaves.join(checked, ["tree", "first"]).join(subroots, "tree")
    return found.select(
        "source", "id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
