"""Benchmark items that stand in a corpus: a containment join of item-sized word windows.

Every run of so many words of an item is a window, seen as a set of shingles. A text can
hold a window only if it holds all of them, so one shingle is enough to look for: the
rarest, by how often each occurs in the corpus. Windows with a shingle that occurs nowhere
drop out. Where the rarest one stands tells where the window would start; places that
leave no room before or after it drop out too. The rest is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.staging import keyed, staged, texts_of
from loglens.llm.words import run_hashes, word_bounds, word_hashes

#: Words of a shingle; windows of fewer words are one shingle.
SHINGLE = 4
#: Bits of the map, the same at every size, that drops most other shingles where texts are read.
MAP_BITS = 24
#: ASCII characters other than digits and letters part words.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def lowered_words(text: str | None) -> tuple[bytes, tuple[np.ndarray, np.ndarray]]:
    """The text in UTF-8, A to Z in lower case, and where its words start and end."""
    data = (text or "").encode().lower()
    return data, word_bounds(data, SEPARATORS)


def joined_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def item_windows(items: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """``item``, ``words`` (joined by spaces), ``size`` and ``shingles`` of every window of every item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, bounds = lowered_words(text)
                words = joined_words(data, *bounds)
                size = min(window, len(words))
                if size:
                    short = min(SHINGLE, size)
                    runs = run_hashes(word_hashes(data, bounds), short).view(np.int64)
                    starts = range(len(words) - size + 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(starts), pa.string()), pa.array([b" ".join(words[at:at + size]).decode() for at in starts]),
                         pa.array([size] * len(starts), pa.int32()), pa.array([runs[at:at + size - short + 1] for at in starts], pa.list_(pa.int64()))],
                        ["item", "words", "size", "shingles"])

    named = items.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    return named.mapInArrow(cut, "item string, words string, size int, shingles array<bigint>")


def shingle_map(windows: DataFrame) -> np.ndarray:
    """A bit for every shingle of the windows, of ``2 ** MAP_BITS`` in all."""
    slots = windows.select(F.explode("shingles").alias("s")).selectExpr(f"s & {(1 << MAP_BITS) - 1} slot")
    rows = slots.groupBy(F.expr("slot >> 6").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).collect()
    out = np.zeros(1 << MAP_BITS - 6, np.int64)
    for at, bits in rows:
        out[at] = bits
    return out.view(np.uint64)


def item_words(docs: DataFrame, items: DataFrame, window: int, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """For every document: ``id``, ``n_words``, ``n_hit`` and ``items``.

    Words are runs of digits, letters and all characters beyond ASCII, compared in lower
    case (A to Z only). A window is a run of ``window`` words of an item; an item with
    fewer is one window. ``n_hit`` counts the words of the document that lie in any
    occurrence of a window, and ``items`` lists the items with such windows, as sorted
    strings. Texts without words, null or not, match nothing. An item without an id is
    looked for but not listed. Repeated rows and ids stay as they are; other columns are
    not returned.
    """
    owned = staged(item_windows(items, window, item_id_column, item_text_column))
    windows = owned.groupBy("words", "size").agg(F.first("shingles").alias("shingles"))
    known = docs.sparkSession.sparkContext.broadcast(shingle_map(windows))
    sizes = sorted(r[0] for r in owned.select(F.least("size", F.lit(SHINGLE))).distinct().collect())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts, places, shingles = [], [], []
                for text in part.column(2).to_pylist():
                    data, bounds = lowered_words(text)
                    words = word_hashes(data, bounds)
                    counts.append(len(words))
                    own = [run_hashes(words, n) for n in sizes]
                    slots = [s & np.uint64((1 << MAP_BITS) - 1) for s in own]
                    hit = [np.flatnonzero(bits[s >> np.uint64(6)] >> (s & np.uint64(63)) & np.uint64(1)) for s in slots]
                    places.append(np.concatenate([np.empty(0, np.int64), *hit]))
                    shingles.append(np.concatenate([np.empty(0, np.uint64), *(s[h] for s, h in zip(own, hit, strict=True))]).view(np.int64))
                offsets = pa.array(np.cumsum([0, *map(len, places)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (places, shingles)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counts, pa.int64()), *lists], ["id", "key", "n_words", "places", "shingles"])

    texts = keyed(docs, id_column, text_column)
    measured = staged(texts.mapInArrow(measure, "id bigint, key bigint, n_words bigint, places array<bigint>, shingles array<bigint>"))
    found = measured.select("id", "key", "n_words", F.inline(F.arrays_zip(F.col("places").alias("place"), F.col("shingles").alias("shingle"))))

    rarity = found.groupBy("shingle").agg(F.count("*").alias("times"))
    parts = windows.select("words", "size", F.posexplode("shingles").alias("offset", "shingle")).join(rarity, "shingle", "left")
    rarest = parts.groupBy("words", "size").agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "offset")).alias("least"))
    looked_for = staged(rarest.where("least.times > 0").select("words", "size", "least.shingle", "least.offset"))
    start = F.col("place") - F.col("offset")
    placed = found.join(looked_for, "shingle").where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
    candidates = placed.groupBy("id", "key", "words").agg(F.collect_set(start).alias("starts"))
    wanted = staged(candidates.groupBy("id", "key").agg(F.collect_list(F.struct("words", "starts")).alias("windows")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                hits, held = [], []
                for windows, text in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True):
                    data, bounds = lowered_words(text)
                    own = joined_words(data, *bounds)
                    edges = np.zeros(len(own) + 1, np.int64)
                    held.append([])
                    for w in windows:
                        words = w["words"].encode().split(b" ")
                        starts = [s for s in w["starts"] if own[s:s + len(words)] == words]
                        if starts:
                            held[-1].append(w["words"])
                            np.add.at(edges, starts, 1)
                            np.add.at(edges, np.array(starts) + len(words), -1)
                    hits.append(int((np.cumsum(edges) > 0).sum()))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(hits, pa.int64()), pa.array(held, pa.list_(pa.string()))], ["id", "key", "n_hit", "words"])

    compared = texts_of(texts, wanted).dropDuplicates(["id", "key"]).select("id", "key", "windows", "text")
    hit = staged(compared.mapInArrow(verify, "id bigint, key bigint, n_hit bigint, words array<string>").where("n_hit > 0"))
    owners = owned.select("words", "item").distinct()
    listed = hit.select("id", "key", F.explode("words").alias("words")).join(owners, "words").groupBy("id", "key").agg(F.sort_array(F.collect_set("item")).alias("items"))
    both = hit.alias("h").join(listed.alias("l"), F.col("h.id").eqNullSafe(F.col("l.id")) & (F.col("h.key") == F.col("l.key")), "left")
    both = both.select(F.col("h.id").alias("_id"), F.col("h.key").alias("_key"), "n_hit", "items")
    rows = measured.select("id", "key", "n_words").join(both, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
    return rows.select("id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
