"""A prefix trie of conversations: what their common openings are, and what sharing them saves.

Every distinct sequence of first turns is a node. Totals over subtrees are found by
time-forward processing: nodes are sorted from the deepest level up, and each sends its
totals to its parent through a priority queue that spills to files. Subtrees of bounded
size are handled whole, each in one shard; what their roots send on is added up, and one
more pass runs over the few nodes above them.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.staging import staged

#: A node's subtree is handled in one piece if the conversations in it have so many turns at most.
SHARD_TURNS = 1 << 14
#: Messages that a queue holds in memory.
QUEUE_MESSAGES = 1 << 19
#: The node that all conversations start from.
ROOT = "unhex(repeat('00', 16))"

#: Level (negative, so that deeper ones come first) and node it is for, then leaves and tokens.
Message = tuple[int, bytes, int, int]


class MessageQueue:
    """Messages by level and node; the later half moves to a sorted file whenever memory is full."""

    def __init__(self, most: int = QUEUE_MESSAGES) -> None:
        self.most = most
        self.held: list[Message] = []
        self.spilled: list[tuple[Message, int, Iterator[Message]]] = []
        self.files = 0

    def push(self, message: Message) -> None:
        heapq.heappush(self.held, message)
        if len(self.held) > self.most:
            self.held.sort()
            later = read_back(self.held[self.most // 2:])
            del self.held[self.most // 2:]
            self.files += 1
            heapq.heappush(self.spilled, (next(later), self.files, later))

    def take(self, level: int, node: bytes) -> Iterator[Message]:
        """All messages for a node; those for nodes before it must have been taken."""
        while self.held and self.held[0][:2] == (level, node):
            yield heapq.heappop(self.held)
        while self.spilled and self.spilled[0][0][:2] == (level, node):
            message, number, later = heapq.heappop(self.spilled)
            yield message
            if (following := next(later, None)) is not None:
                heapq.heappush(self.spilled, (following, number, later))


def read_back(messages: list[Message]) -> Iterator[Message]:
    """The messages, from a file that is already written when this returns."""
    file = tempfile.TemporaryFile()
    for message in messages:
        pickle.dump(message, file)
    file.seek(0)

    def each(n: int) -> Iterator[Message]:
        with file:
            for _ in range(n):
                yield pickle.load(file)

    return each(len(messages))


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of nodes that come sorted by level, deepest first, then node.

    Takes ``level`` (negative), ``node``, ``parent``, ``shared`` (its parent is in another
    shard), ``own`` tokens, and the ``children``, ``leaves`` and ``tokens`` that other
    shards sent. Returns the node with its totals.
    """
    queue = MessageQueue()
    for batch in batches:
        out: tuple[list, ...] = ([], [], [])
        for level, node, parent, shared, own, children, leaves, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for message in queue.take(level, node):
                children += 1
                leaves += message[2]
                tokens += message[3]
            leaves, tokens = leaves if children else 1, tokens + own
            if parent is not None and not shared:
                queue.push((level + 1, parent, leaves, tokens))
            for column, value in zip(out, (children, leaves, tokens), strict=True):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), batch.column(2), batch.column(3), *(pa.array(c, pa.int64()) for c in out)], ["node", "parent", "shared", "n_children", "n_leaves", "saved_tokens"])


TOTALS = "node binary, parent binary, shared boolean, n_children bigint, n_leaves bigint, saved_tokens bigint"


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, comma-joined; rows come sorted by node, then id."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    for batch in batches:
        for own, conversation in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own == node:
                digest.update(b",%d" % conversation)
                continue
            if node is not None:
                yield row()
            node, digest = own, hashlib.sha256(b"%d" % conversation)
    if node is not None:
        yield row()


def paths(turns: DataFrame, conversations: DataFrame | None, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Each conversation's way through the trie: a row for each turn, and one at the root.

    A node's name is made of 128 bits that depend on all turns up to it and their order.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("conversation"), F.col(turn_column).alias("turn"),
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    own = Window.partitionBy("conversation")
    rows = rows.withColumn("depth", F.row_number().over(own.orderBy(F.col("turn").asc_nulls_first(), "digest")))
    in_order = own.orderBy("depth")
    halves = [F.lpad(F.hex(F.bit_xor(F.xxhash64("digest", "depth", F.lit(k))).over(in_order)), 16, "0") for k in (0, 1)]
    rows = rows.select("conversation", "depth", "words", F.unhex(F.concat(*halves)).alias("node"))
    rows = rows.withColumn("parent", F.coalesce(F.lag("node").over(in_order), F.expr(ROOT))).withColumn("length", F.count("*").over(own))
    every = rows.where("depth = 1").select("conversation", "length")
    if conversations is not None:
        ids = conversations.select(F.col(id_column).cast("bigint").alias("conversation")).where("conversation is not null").distinct()
        every = ids.join(every, "conversation", "full").select("conversation", F.coalesce("length", F.lit(0)).alias("length"))
    start = every.selectExpr("conversation", "0 depth", "0L words", f"{ROOT} node", "cast(null as binary) parent", "length")
    return staged(rows.unionByName(start))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    * ``node``, ``parent``: names of the node and of the one without its last turn (root: null);
    * ``conv_id``, ``depth``: its last turn is number ``depth`` of that conversation, the
      smallest of its ``n_convs`` members; ``parent_conv_id`` is the parent's;
    * ``n_children``, and ``n_leaves``: nodes without children in its subtree, itself included;
    * ``saved_tokens``: words that are not stored or computed again if each node of the
      subtree is kept once;
    * ``ends_sha256``: of the ids of members that end here, ascending and comma-joined.

    Turns are ordered by ``turn`` (null first, ties in a fixed order); a null role or text
    is empty. ``conversations`` may name more ids, without turns: they end at the root. Rows
    without an id belong to no conversation and are left out; other columns are not read.
    Repeated rows are repeated turns. Without any conversation there are no nodes.
    """
    ways = paths(turns, conversations, id_column, turn_column, role_column, text_column)
    nodes = staged(ways.groupBy("node").agg(
        F.first("depth").cast("bigint").alias("depth"), F.first("parent").alias("parent"), F.min("conversation").alias("conversation"), F.count("*").alias("n_convs"),
        ((F.count("*") - 1) * F.first("words")).alias("own"), F.sum(F.col("length") - F.col("depth") + 1).alias("turns")))

    whole = nodes.where(F.col("turns") <= SHARD_TURNS)
    shards = ways.join(whole.select("node"), "node").groupBy("conversation").agg(F.min_by("node", "depth").alias("shard"))
    nothing = [F.lit(0).cast("bigint").alias(c) for c in ("children", "leaves", "tokens")]
    columns = [(-F.col("depth")).cast("int").alias("level"), "node", "parent"]
    below = whole.join(shards, "conversation").select("shard", *columns, (F.col("node") == F.col("shard")).alias("shared"), "own", *nothing)
    below = below.repartition("shard").sortWithinPartitions("level", "node").drop("shard")
    below = staged(below.mapInArrow(add_up, TOTALS))

    sent = below.where("shared and parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("tokens"))
    above = nodes.where(F.col("turns") > SHARD_TURNS).join(sent, "node", "left")
    above = above.select(*columns, F.lit(False).alias("shared"), "own", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves", "tokens")))
    # Nodes with more than SHARD_TURNS turns below them: a small share of all, streamed in order.
    above = above.repartition(1).sortWithinPartitions("level", "node").mapInArrow(add_up, TOTALS)

    ends = ways.where("depth = length").select("node", "conversation").repartition("node").sortWithinPartitions("node", "conversation")
    ends = ends.mapInArrow(joined_digests, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conversation").alias("parent_conv_id"))
    totals = below.unionByName(above).drop("parent", "shared")
    return nodes.join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left").select(
        "node", "parent", F.col("conversation").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
