"""The prefix trie against one built turn by turn. All conversations are made up."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from loglens.llm import conversation_trie


def expected(turns, ids):
    talks = {i: [] for i in ids if i is not None}
    for conv, _, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv, own in sorted(talks.items()):
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        below = [totals(c) for c in children[node]]
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    for node, own in members.items():
        ends = ",".join(str(c) for c in own if len(talks[c]) == len(node))
        yield (own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]), *totals(node), hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize(("shard", "held"), [(1 << 14, 1 << 19), (6, 4), (1, 2)])
def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, shard, held):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(conversation_trie.MessageQueue.__init__, "__defaults__", (held,))
    random = np.random.default_rng(9)
    turns = []
    for conv in range(70):
        for turn in range(random.integers(0, 7)):
            few = 1 if turn < 2 else 3
            turns.append((conv, None if turn == 0 and conv % 9 == 0 else turn, ["user", "assistant", None][turn % 3], ["one two", "three\tfour  five", None, ""][random.integers(0, few + 1)]))
    turns += [(200, 0, "a", "bc"), (201, 0, "ab", "c"), (202, None, None, None), (None, 1, "user", "nobody's")]
    turns += [(203, k, "user", "deep") for k in range(40)] + [(204, k, "user", "deep") for k in range(30)] + [(205, 5, "user", "deep")] * 2
    ids = [*range(70), 300, None]
    rows = conversation_trie.prefix_trie(
        spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, depth int"), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    found = [tuple(r)[2:] for r in rows.collect()]
    assert sorted(found, key=str) == sorted(expected(turns, ids), key=str)


def test_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_a_queue_returns_messages_in_order_after_spilling():
    random = np.random.default_rng(1)
    messages = [(-int(level), bytes([node]), int(k), 1) for k, (level, node) in enumerate(random.integers(0, 9, (500, 2)))]
    queue = conversation_trie.MessageQueue(20)
    for m in messages:
        queue.push(m)
    assert queue.files > 10
    keys = sorted({m[:2] for m in messages})
    assert [sorted(queue.take(*k)) for k in keys] == [sorted(m for m in messages if m[:2] == k) for k in keys]
