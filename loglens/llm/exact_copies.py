"""Exact duplicates by Grace hashing.

Records travel to partitions by content hash. Each task fills an open-addressing table
that compares complete contents; a partition whose distinct contents outgrow the table
is split by further bits of the hash into spill files, each treated the same way in
turn. The same table first runs before the shuffle, so a text that fills a third of all
rows crosses the network once per task.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.staging import free_name, staged

#: Bytes of distinct content a task's table holds before it spills.
TABLE_BYTES = 24 << 20
#: Spill files a partition is split into, and the hash bits that choose one.
FAN_OUT, FAN_BITS = 16, 4
#: Beyond this depth all hash bits are used up, and the table takes what is left.
DEEPEST = 15
OUT = "_digest binary, _keep bigint, _rows bigint, _ties bigint"

#: digest, content, largest id, rows, rows that have that id
Entry = tuple[bytes, bytes, int | None, int, int]


class ContentTable:
    """An open-addressing table of distinct contents with linear probing."""

    def __init__(self) -> None:
        self.slots: list[int] = [-1] * 1024
        self.entries: list[Entry] = []
        self.bytes = 0

    def add(self, entry: Entry) -> None:
        digest, content, best, rows, ties = entry
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[8:16], "little") & mask
        while (k := self.slots[at]) >= 0:
            known = self.entries[k]
            if known[1] == content:
                if best is not None and (known[2] is None or best > known[2]):
                    top = (best, ties)
                else:
                    top = (known[2], known[4] + (ties if best == known[2] else 0))
                self.entries[k] = (digest, content, top[0], known[3] + rows, top[1])
                return
            at = (at + 1) & mask
        self.slots[at] = len(self.entries)
        self.entries.append(entry)
        self.bytes += len(content) + 200
        if 2 * len(self.entries) > len(self.slots):
            self.grow()

    def grow(self) -> None:
        mask = 2 * len(self.slots) - 1
        self.slots = [-1] * (mask + 1)
        for k, entry in enumerate(self.entries):
            at = int.from_bytes(entry[0][8:16], "little") & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = k


def distinct(entries: Iterable[Entry], table_bytes: int, depth: int = 0) -> Iterator[Entry]:
    """One entry for each distinct content, however large the input is."""
    table = ContentTable()
    source = iter(entries)
    for entry in source:
        table.add(entry)
        if table.bytes > table_bytes and depth < DEEPEST:
            break
    else:
        yield from table.entries
        return
    with_files = [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
    try:
        held, table = table.entries, ContentTable()
        for part in (held, source):
            for entry in part:
                bits = int.from_bytes(entry[0][:8], "little") >> (FAN_BITS * depth)
                pickle.dump(entry, with_files[bits % FAN_OUT])
            held.clear()
        for spilled in with_files:
            spilled.seek(0)
            yield from distinct(loaded(spilled), table_bytes, depth + 1)
            spilled.close()
    finally:
        for spilled in with_files:
            spilled.close()


def loaded(spilled) -> Iterator[Entry]:
    while True:
        try:
            yield pickle.load(spilled)
        except EOFError:
            return


def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
    for batch in batches:
        for at in range(0, batch.num_rows, 128):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 128).columns), strict=True)


def written(entries: Iterable[Entry], with_content: bool) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        digest, content, best, rows, ties = zip(*rows_held, strict=True)
        columns = {"_digest": pa.array(digest, pa.binary())} | ({"_content": pa.array(content, pa.binary())} if with_content else {})
        numbers = {"_keep": best, "_rows": rows, "_ties": ties}
        return pa.RecordBatch.from_pydict(columns | {k: pa.array(v, pa.int64()) for k, v in numbers.items()})

    rows_held: list[Entry] = []
    size = 0
    for entry in entries:
        rows_held.append(entry)
        size += len(entry[1])
        if size > 4 << 20 or len(rows_held) >= 5000:
            yield batch()
            rows_held, size = [], 0
    if rows_held:
        yield batch()
    pa.default_memory_pool().release_unused()


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every row with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they match after lower-casing A to Z; null counts as empty. Of
    equal texts the row with the largest id is kept: a null id ranks lowest, and of rows
    that also share the id one is kept. All columns of ``docs`` stay; names that start
    with ``_`` are taken. A result whose name ``docs`` already uses gets ``_new`` behind
    it. An empty table gives an empty table.
    """
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    digest = F.unhex(F.sha2(text, 256))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def partly() -> Iterator[Entry]:
            table = ContentTable()
            for entry in read(batches):
                table.add(entry)
                if table.bytes > table_bytes:
                    yield from table.entries
                    table = ContentTable()
            yield from table.entries

        return written(partly(), True)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return written(distinct(read(batches), table_bytes), False)

    one = F.lit(1).cast("bigint")
    entries = docs.select(digest.alias("_digest"), F.encode(text, "UTF-8").alias("_content"), F.col(id_column).cast("bigint").alias("_keep"), one.alias("_rows"), one.alias("_ties"))
    combined = entries.mapInArrow(combine, OUT.replace("_keep", "_content binary, _keep"))
    groups = staged(combined.repartition("_digest").mapInArrow(settle, OUT))

    # The digest only carries a group's verdict back to its rows; contents were compared above.
    rows = docs.withColumn("_digest", digest)
    joined = rows.join(groups, "_digest")
    tied = (F.col("_ties") > 1) & F.col(id_column).cast("bigint").eqNullSafe(F.col("_keep"))
    single = joined.where(~tied).withColumn("_kept", F.col(id_column).cast("bigint").eqNullSafe(F.col("_keep")))
    among = Window.partitionBy("_digest").orderBy(F.lit(1))
    several = rows.join(groups.where("_ties > 1"), "_digest").where(tied).withColumn("_kept", F.row_number().over(among) == 1)
    results = {"text_sha256": F.lower(F.hex("_digest")), "keep_id": F.col("_keep"), "group_size": F.col("_rows"), "kept": F.col("_kept")}
    return single.unionByName(several).select(*docs.columns, *(value.alias(free_name(docs, name)) for name, value in results.items()))
