"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

Two sets that overlap enough share a token among the first few of each, whatever global
order the tokens are put in. The first order puts rare tokens first, so most documents
have nothing but tokens of their own there and drop out after one count. The others are
ordered by independent hashes; a pair is compared only if it passes the filter of every
order. Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.components import components, tasks_for_groups
from loglens.llm.staging import keyed, staged, texts_of
from loglens.llm.words import mixed, run_hashes, word_hashes

#: Shingles that one task compares at a time, in each of two blocks.
BLOCK_SHINGLES = 1_000_000
#: Hash orders that filter besides the order by rarity.
ORDERS = (1, 2)
#: Share of each set that is counted for the order by rarity, beyond the prefix itself.
SPARE = 0.08
#: Tokens are counted in so many parts, one after the other, which divides the disk that this takes.
PARTS = 4


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted set of a text's shingles: with fewer words the whole sequence, without any none."""
    hashes = word_hashes((text or "").encode().lower())
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def prefix(n: int, percent: int) -> int:
    """How many first tokens of a set of n must meet those of any set that is similar enough."""
    return n + (-percent * n // 100) + 1


def signature(own: np.ndarray) -> int:
    return int(mixed(own, 7).sum(dtype=np.uint64) >> np.uint64(1)) if len(own) else -1


def near_duplicates(docs: DataFrame, words: int, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: ``id``, ``key`` (hash of the text), ``n_shingles``, ``component_id`` and ``component``.

    Texts are compared in lower case (A to Z only) as sets of shingles of ``words`` words,
    and link when 100 x intersection >= ``percent`` x union. ``component_id`` is the
    smallest id that links lead to; ``component`` names the group whatever ids its rows have.
    Texts without words, null or not, link with nothing and have no ``component``.
    Repeated rows and ids stay as they are; null ids count as larger than any other.
    """
    share = 1 - percent / 100 + SPARE

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                sizes, nodes, tokens = [], [], []
                for text in part.column(2).to_pylist():
                    own = shingles(text, words)
                    sizes.append(len(own))
                    nodes.append(signature(own))
                    few = max(prefix(len(own), percent), int(np.searchsorted(own, np.uint64(int(share * 2**64)))))
                    # Where one more token is too much of a difference, similar sets are equal sets.
                    few = few if 100 * len(own) >= percent * (len(own) + 1) else 0
                    tokens.append(own[:few].view(np.int64))
                offsets = np.cumsum([0, *map(len, tokens)])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(tokens)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), lists], ["id", "key", "n", "node", "tokens"])

    measured = staged(keyed(docs, id_column, text_column).mapInArrow(measure, "id bigint, key bigint, n bigint, node bigint, tokens array<bigint>"))
    known = measured.select("id", "key", "n", "node")
    links = components(similar_sets(docs, measured, words, percent, id_column, text_column))
    classes = known.where("n > 0").groupBy("node").agg(F.min("id").alias("least")).join(links, "node", "left")
    least = classes.groupBy(F.coalesce("component", "node").alias("component")).agg(F.min("least").alias("component_id"))
    by_node = classes.select("node", F.coalesce("component", "node").alias("component")).join(least, "component").select("node", "component", "component_id")
    return known.join(by_node, "node", "left").select("id", "key", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"), "component")


def shared_tokens(measured: DataFrame, part: int) -> DataFrame:
    """Of one part of all tokens those that several different sets hold: ``token``, ``node`` and ``rarity``."""
    tokens = measured.select(F.explode("tokens").alias("token"), "node").where(F.pmod("token", F.lit(PARTS)) == part)
    shared = tokens.groupBy("token").agg(F.count("*").alias("rarity"), F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    return tokens.join(shared.select("token", "rarity"), "token").distinct()


def similar_sets(docs: DataFrame, measured: DataFrame, words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Links (a, b) between different sets that connect all similar ones."""
    met = reduce(DataFrame.unionByName, [staged(shared_tokens(measured, part)) for part in range(PARTS)])
    own = Window.partitionBy("node")
    sizes = measured.where("size(tokens) > 0").groupBy("node").agg(F.first("n").alias("n"), F.first(F.size("tokens")).alias("counted"), F.min(F.struct("id", "key")).alias("one"))
    needed = F.col("n") + F.floor(F.lit(-percent) * F.col("n") / 100) + 1
    candidates = (
        met.withColumn("place", F.row_number().over(own.orderBy("rarity", "token"))).withColumn("common", F.count("*").over(own))
        .join(sizes, "node")
        # Tokens that no other set has come before these in the order by rarity.
        .where(F.col("place") <= needed - (F.col("counted") - F.col("common")))
    )
    candidates = staged(candidates.select("node", "token", "n", "one"))
    hubs = candidates.groupBy("token").agg(F.min("node").alias("hub"))
    groups = components(candidates.join(hubs, "token").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    wanted = candidates.select("node", "n", "one").distinct().join(groups, "node").select("node", "n", "component", "one.id", "one.key")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                found = [shingles(t, words).tobytes() for t in part.column(3).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(found, pa.binary())], ["node", "n", "component", "shingles"])

    texts = texts_of(keyed(docs, id_column, text_column), wanted)
    members = texts.select("node", "n", "component", "text").mapInArrow(sets, "node bigint, n bigint, component bigint, shingles binary")
    dealt = tasks_for_groups(staged(members), "component", "node", "n", BLOCK_SHINGLES)

    def compare(task: pa.Table) -> pa.Table:
        a, b = connected(task, percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return staged(dealt.groupBy("task").applyInArrow(compare, "a bigint, b bigint"))


def connected(task: pa.Table, percent: int) -> tuple[list[int], list[int]]:
    """Links that connect the similar sets of one task."""
    task = task.sort_by([("component", "ascending"), ("node", "ascending")])
    columns = {c: task[c].to_numpy() for c in ("component", "node", "own", "home")}
    held = [np.frombuffer(s, np.uint64) for s in task["shingles"].to_pylist()]
    edges = np.flatnonzero(np.diff(columns["component"], prepend=-2, append=-2))
    out: tuple[list[int], list[int]] = ([], [])
    for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if hi - lo > 1:
            root = similar_roots(held[lo:hi], columns["own"][lo:hi], columns["home"][lo:hi], percent)
            moved = np.flatnonzero(root != np.arange(hi - lo))
            out[0].extend(columns["node"][lo:hi][moved].tolist())
            out[1].extend(columns["node"][lo:hi][root[moved]].tolist())
    return out


class Postings:
    """For each token, the sets that hold it."""

    def __init__(self, tokens: np.ndarray, owners: np.ndarray, distinct: int):
        order = np.argsort(tokens, kind="stable")
        self.owners = owners[order]
        self.start = np.searchsorted(tokens[order], np.arange(distinct + 1))

    def overlaps(self, tokens: np.ndarray, sets: int) -> np.ndarray:
        """How many of the tokens each set holds."""
        lo, n = self.start[tokens], self.start[tokens + 1] - self.start[tokens]
        at = np.arange(n.sum()) + np.repeat(lo - np.cumsum(n) + n, n)
        return np.bincount(self.owners[at], minlength=sets)


def similar_roots(held: list[np.ndarray], block: np.ndarray, home: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one it is connected with by links between sets that are to be compared here."""
    k = len(held)
    sizes = np.array([len(s) for s in held])
    ends = np.cumsum(sizes)
    owners = np.repeat(np.arange(k), sizes)
    distinct, tokens = np.unique(np.concatenate(held), return_inverse=True)
    whole = Postings(tokens, owners, len(distinct))
    firsts = []
    for order in ORDERS:
        place = np.argsort(np.argsort(mixed(distinct, order)))
        own = [np.sort(place[tokens[e - n:e]])[: prefix(n, percent)] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
        firsts.append((own, Postings(np.concatenate(own), np.repeat(np.arange(k), [len(o) for o in own]), len(distinct))))
    root = np.arange(k)
    for a in range(k):
        near = (root != root[a]) & (100 * np.minimum(sizes, sizes[a]) >= percent * np.maximum(sizes, sizes[a])) & ((block != block[a]) | home)
        for own, postings in firsts:
            if near.any():
                near &= postings.overlaps(own[a], k) > 0
        if near.any():
            both = whole.overlaps(tokens[ends[a] - sizes[a]:ends[a]], k)
            for b in np.flatnonzero(near & (100 * both >= percent * (sizes + sizes[a] - both))).tolist():
                lo, hi = sorted((root[a], root[b]))
                root[root == hi] = lo
    return root


def one_of_each_group(docs: DataFrame, words: int, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the smallest id stays.

    Of rows that share both id and text one stays; all columns are kept.
    """
    found = near_duplicates(docs, words, percent, id_column, text_column)
    least = found.where("n_shingles > 0").groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("one")).select("one.*")
    alone = found.where("n_shingles = 0").select("id", "key")
    chosen = least.select("id", "key").unionByName(alone).distinct().select(F.col("id").alias("_id"), F.col("key").alias("_key"))
    rows = docs.withColumn("_key", F.xxhash64(text_column))
    kept = rows.join(chosen, rows[id_column].cast("bigint").eqNullSafe(F.col("_id")) & (rows["_key"] == chosen["_key"])).drop(chosen["_key"]).drop("_id")
    return kept.dropDuplicates([id_column, "_key"]).drop("_key")
