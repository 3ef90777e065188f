"""Packing documents into fixed-length token sequences by fitted length patterns.

Documents longer than a sequence are cut. The number of pieces of each length is a
histogram of at most ``capacity`` rows, so planning needs no data: patterns of up to
three lengths that fill a sequence exactly are enumerated, non-negative least squares
finds how often to repeat each one to explain the histogram, the repeats are rounded,
and best fit packs what is left. How much of the fit to use is tried out, since best fit
needs some pieces of every length. The pieces then take their places by rank within
their length, in parallel.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.byte_pairs import byte_letters
from loglens.llm.staging import free_name, staged

#: Word forms remembered by a Python worker before it starts afresh (about 30 MB).
REMEMBERED_WORDS = 200_000
LONGEST_REMEMBERED = 64
#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of one length are numbered in so many independent strands.
STRANDS = 64
#: Updates of the fit.
UPDATES = 300
#: Shares of the fitted repeats that are tried.
FITTED = (0.9, 0.7, 0.5, 0.3, 0.1, 0.0)


class WordMemory:
    """A byte-level tokenizer that encodes each word form once.

    Its split pattern never joins a character to white space that follows it, so a text
    can be cut before every white space that follows another character, and the parts
    encoded on their own give the ids of the whole. New parts go through a faster
    encoder of the same vocabulary; texts with special tokens or runs of white space
    are left to the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str):
        self.json = tokenizer_json
        spec = json.loads(tokenizer_json)
        self.special = [t["content"] for t in spec["added_tokens"]]
        byte = {c: b for b, c in enumerate(byte_letters())}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.part = tiktoken.Encoding("parts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers."""
        if any(s in text for s in self.special):
            return self.whole(text)
        first, *words = text.replace("\n", " \n").split(" ")
        known = self.known
        try:
            return packed(self.part(first)) + b"".join([known[w] for w in words])
        except KeyError:
            pass
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        out = [packed(self.part(first))]
        for w in words:
            if (ids := known.get(w)) is None:
                if not w or w[-1].isspace():
                    return self.whole(text)
                ids = packed(self.part(w if w[0] == "\n" else " " + w))
                if len(w) <= LONGEST_REMEMBERED:
                    known[w] = ids
            out.append(ids)
        return b"".join(out)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        own = Tokenizer.from_str(self.json)
        own.no_padding()
        own.no_truncation()
        return own

    def whole(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_MEMORIES: dict[int, WordMemory] = {}


def memory(tokenizer_json: str) -> WordMemory:
    """One memory per Python worker and tokenizer."""
    key = hash(tokenizer_json)
    if key not in _MEMORIES:
        _MEMORIES[key] = WordMemory(tokenizer_json)
    return _MEMORIES[key]


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token pieces of every document: id, ``piece``, ``start``, ``length`` and ``ids``.

    A document's tokens end with ``end_id``, so null and empty texts give one piece of
    one token. Documents of more than ``capacity`` tokens are cut into pieces of exactly
    that length, but for the first, which takes the remainder. ``ids`` is binary:
    little-endian 32-bit integers. Repeated rows and null ids stay as they are.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = memory(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                rows: list[int] = []
                pieces: list[int] = []
                starts: list[int] = []
                ids: list[bytes] = []
                for row, text in enumerate(part.column(1).to_pylist()):
                    whole = own.encode(text or "") + end
                    start, n = 0, len(whole) // 4
                    stop = n % capacity or min(n, capacity)
                    for piece in range(-(-n // capacity)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        ids.append(whole[4 * start:4 * stop])
                        start, stop = stop, stop + capacity
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "piece", "start", "length", "ids"])
        own.known.clear()
        pa.default_memory_pool().release_unused()

    kind = docs.schema[id_column].dataType.simpleString()
    chosen = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return chosen.mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids binary").withColumnRenamed("id", id_column)


def patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill a sequence exactly with two or three of the lengths: rows of three, 0 for none."""
    has = np.zeros(capacity + 1, bool)
    has[lengths] = True
    a, b = np.meshgrid(lengths, np.r_[0, lengths], indexing="ij")
    c = capacity - a - b
    keep = (a >= c) & (c >= b) & (c > 0)
    keep[keep] = has[c[keep]]
    return np.stack([a[keep], c[keep], b[keep]], axis=1)


def fit_repeats(ways: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares by multiplicative updates.

    ``counts[n]`` is the number of pieces of length n. Every factor is positive, so the
    repeats stay so, and no update raises the squared error.
    """
    target = counts.astype(float)
    wanted = target[ways].sum(axis=1)
    repeats = np.full(len(ways), target.sum() / 3 / len(ways))
    for _ in range(UPDATES):
        held = sum(np.bincount(lengths, repeats, len(counts)) for lengths in ways.T)
        held[0] = 0
        repeats *= wanted / (held[ways].sum(axis=1) + 1e-9)
    return repeats


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Length patterns with their repeats that together hold every piece exactly once.

    Of the plans for each share of the fitted repeats, the one with the fewest sequences.
    """
    counts = counts.astype(int)
    full = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    counts = np.where(np.arange(capacity + 1) < capacity, counts, 0)
    ways = patterns(np.flatnonzero(counts), capacity)
    fitted = fit_repeats(ways, counts) if len(ways) else np.empty(0)
    plans = (planned(ways, share * fitted, counts.copy(), capacity) for share in FITTED)
    return full + min(plans, key=lambda plan: sum(times for _, times in plan))


def planned(ways: np.ndarray, repeats: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """The patterns as often as ``repeats`` says, in whole numbers, and best fit for what is ``left``."""
    plan: list[tuple[tuple[int, ...], int]] = []
    # Rounding the running total keeps the sum of many small repeats.
    repeats = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(int)
    for way, times in zip(ways[repeats > 0], repeats[repeats > 0], strict=True):
        lengths, each = np.unique(way[way > 0], return_counts=True)
        times = min(int(times), int((left[lengths] // each).min()))
        if times > 0:
            left[lengths] -= times * each
            plan.append((tuple(int(n) for n in way if n), times))
    return plan + best_fit(left, capacity)


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit by decreasing length over whole classes of equal sequences."""
    space: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        todo = int(counts[length])
        while todo:
            room = min((s for s in space if s >= length), default=None)
            if room is None:
                # As many of this length as fit go into each new sequence.
                each = min(capacity // length, todo)
                space.setdefault(capacity - each * length, []).append(((length,) * each, todo // each))
                todo %= each
                continue
            held, there = space[room].pop()
            each = min(room // length, todo)
            times = min(there, todo // each)
            if there > times:
                space[room].append((held, there - times))
            if not space[room]:
                del space[room]
            space.setdefault(room - each * length, []).append((held + (length,) * each, times))
            todo -= each * times
    return [x for same in space.values() for x in same]


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Each piece with its ``sequence_id`` and its ``offset`` there; sequences have no gaps.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; all its columns stay (names that
    start with ``_`` are taken); a result whose name is used already gets ``_new`` behind
    it. ``order`` names columns that order equal lengths. An
    empty table gives an empty table. The driver holds a histogram and a plan, whose
    sizes depend on ``capacity`` alone.
    """
    spark = pieces.sparkSession
    pieces = staged(pieces)
    strand = F.pmod(F.xxhash64(*order), F.lit(STRANDS))
    per_strand = pieces.groupBy("length", strand.alias("_strand")).count().collect()
    counts = np.zeros(capacity + 1, int)
    before: dict[tuple[int, int], int] = {}
    for length, s, n in sorted(per_strand):
        before[length, s] = int(counts[length])
        counts[length] += n

    places, sequences, taken = [], 0, np.zeros(capacity + 1, int)
    for held, times in plan_sequences(counts, capacity):
        offset = 0
        for length in held:
            places.append((length, int(taken[length]), int(taken[length]) + times, sequences, offset))
            taken[length] += times
            offset += length
        sequences += times
    firsts = spark.createDataFrame([(*k, v) for k, v in before.items()], "length bigint, _strand bigint, _before bigint")
    columns = zip(*places, strict=True) if places else [[]] * 5
    names = ["length", "_from", "_to", "_sequence", "_offset"]
    places = spark.createDataFrame(pa.table({k: pa.array(v, pa.int64()) for k, v in zip(names, columns, strict=True)}))
    ranked = (
        pieces.withColumn("_strand", strand)
        .withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_strand").orderBy(*order)) - 1)
        # Both tables are bounded by the capacity: at most capacity x strands rows, and three places a pattern.
        .join(F.broadcast(firsts), ["length", "_strand"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    placed = ranked.join(F.broadcast(places), (ranked["length"] == places["length"]) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    return placed.select(*[ranked[c] for c in pieces.columns], (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias(free_name(pieces, "sequence_id")), F.col("_offset").alias(free_name(pieces, "offset")))
