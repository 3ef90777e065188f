"""Near-duplicate vectors by lattice hashing.

Each table projects a vector at random to two blocks of eight dimensions and rounds both
to the E8 lattice, the densest one there; vectors that point almost the same way mostly
share a cell, or lie in neighbouring ones, which are probed. In very large tables many
others meet by chance; a signature of random signs tells nearly all of these apart. The
vectors that remain together form groups, within which every pair's cosine is computed
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import components, tasks_for_groups
from loglens.llm.staging import staged
from loglens.llm.words import mixed

TABLES = 24
#: Cell widths: a unit vector is scaled by this before it is projected.
SCALE = 0.8
#: Random signs of a signature.
SIGNS = 128
#: Vectors of one block of a comparison.
BLOCK_VECTORS = 2048


def shortest() -> np.ndarray:
    """The 240 steps from a lattice point to its neighbours."""
    whole = np.zeros((112, 8))
    for row, ((i, j), (a, b)) in zip(whole, product(combinations(range(8), 2), product((1, -1), repeat=2)), strict=True):
        row[i], row[j] = a, b
    half = np.array([s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0])
    return np.concatenate([whole, half])


STEPS = shortest()


def even(x: np.ndarray) -> np.ndarray:
    """The nearest points of whole numbers with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def e8(x: np.ndarray) -> np.ndarray:
    """The nearest points of the E8 lattice: whole or half numbers with an even sum."""
    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def cells(unit: np.ndarray, table: int) -> list[np.ndarray]:
    """Keys of each vector's own cell in a table and of its nearest neighbour in either block."""
    random = np.random.default_rng((table, unit.shape[1]))
    x = SCALE * unit @ random.standard_normal((unit.shape[1], 16)) + random.random(16)
    own, near = [], []
    for block in (x[:, :8], x[:, 8:]):
        point = e8(block)
        own.append(point)
        near.append(point + STEPS[((block - point) @ STEPS.T).argmax(axis=1)])
    weights = random.integers(1, 1 << 62, 16).astype(np.uint64) | np.uint64(1)
    found = (own, (near[0], own[1]), (own[0], near[1]))
    return [mixed(((2 * np.concatenate(c, axis=1)).astype(np.int64).view(np.uint64) * weights).sum(axis=1, dtype=np.uint64), table + 1) for c in found]


def near_vectors(vectors: DataFrame, cosine: float, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For every row: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal, non-null labels link when their cosine is at least ``cosine``.
    Those that are null or zero, or hold a null or a number that is not finite, link with
    nothing, nor do vectors of different lengths. ``component_id`` is the smallest id
    that links lead to; the row with that id is kept. Equal vectors are compared once.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = (
        F.col("label").isNotNull() & F.col("vector").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    )
    usable = F.coalesce(usable, F.lit(False))
    distinct = staged(rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, salts = batch.column(0).to_numpy(), mixed(batch.column(1).to_numpy().view(np.uint64))
            for at, unit in units(batch.column(2)):
                for table in range(TABLES):
                    for keys in cells(unit, table):
                        yield pa.RecordBatch.from_arrays([pa.array(nodes[at]), pa.array((keys ^ salts[at]).view(np.int64))], ["node", "cell"])

    placed = staged(distinct.select("node", F.xxhash64("label").alias("salt"), "vector").mapInArrow(hashed, "node bigint, cell bigint"))
    hubs = placed.groupBy("cell").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    met = placed.join(hubs, "cell").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    marks = staged(distinct.select("node", "vector").mapInArrow(signed, "node bigint, low bigint, high bigint"))
    for end in ("a", "b"):
        met = met.join(marks.select(F.col("node").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in ("low", "high"))), end)
    different = F.bit_count(F.col("a_low").bitwiseXOR(F.col("b_low"))) + F.bit_count(F.col("a_high").bitwiseXOR(F.col("b_high")))
    groups = components(met.where(different <= most_different(cosine)).select("a", "b"))
    members = distinct.join(groups, "node").withColumn("one", F.lit(1))
    dealt = tasks_for_groups(members, "component", "node", "one", BLOCK_VECTORS)

    def compare(task: pa.Table) -> pa.Table:
        return linked(task, cosine)

    found = staged(dealt.groupBy("task").applyInArrow(compare, "node bigint, links bigint, hub bigint"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    verdicts = distinct.join(links, "node", "left").join(roots, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    joined = rows.where(usable).join(verdicts, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    every = joined.unionByName(alone)
    return every.select(F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """On which side of random planes each vector lies, as two 64-bit numbers."""
    for batch in batches:
        nodes = batch.column(0).to_numpy()
        for at, unit in units(batch.column(1)):
            planes = np.random.default_rng((SIGNS, unit.shape[1])).standard_normal((unit.shape[1], SIGNS))
            halves = np.packbits(unit @ planes > 0, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[at]), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], ["node", "low", "high"])


def most_different(cosine: float) -> int:
    """Signs in which vectors of that cosine differ, six standard deviations above the mean."""
    share = float(np.arccos(np.clip(cosine, -1, 1))) / np.pi
    return int(SIGNS * share + 6 * np.sqrt(SIGNS * share * (1 - share)) + 1)


def units(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and unit vectors, for each vector length that occurs."""
    lengths = column.value_lengths().to_numpy()
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        x = column.take(pa.array(at)).flatten().to_numpy().reshape(len(at), n)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        yield at, x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def linked(task: pa.Table, cosine: float) -> pa.Table:
    """For each vector of a task: how many others it links with, and one that it is connected to."""
    task = task.sort_by([("component", "ascending"), ("node", "ascending")]).combine_chunks()
    component, node, copies, own, home = (task[c].to_numpy() for c in ("component", "node", "copies", "own", "home"))
    links, hub = np.zeros(len(node), np.int64), node.copy()
    for among, unit in units(task["vector"].combine_chunks()):
        edges = np.flatnonzero(np.diff(component[among], prepend=-1, append=-1))
        edges = np.unique([0, *edges, len(among)])
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            at = among[lo:hi]
            near = unit[lo:hi] @ unit[lo:hi].T >= cosine
            near &= (own[at][:, None] != own[at]) | home[at]
            np.fill_diagonal(near, False)
            links[at] += near @ copies[at]
            waiting = np.ones(hi - lo, bool)
            for first in range(hi - lo):
                if waiting[first]:
                    waiting[first] = False
                    front = near[first] & waiting
                    while front.any():
                        waiting &= ~front
                        hub[at[front]] = node[at[first]]
                        front = near[front].any(axis=0) & waiting
    return pa.table({"node": node, "links": links, "hub": hub})
