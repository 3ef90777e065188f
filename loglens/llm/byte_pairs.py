"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

The leaves of the tree are the pairs of neighbouring symbols of one word, valued by
merge rank and position, so the root is the leftmost pair of the lowest rank. A merge
changes three leaves at most, each in logarithmic time, and the word is done when the
root holds no mergeable pair. A word of n symbols thus takes O(n log n) time however
long it is.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Words remembered by a Python worker before it starts afresh (about 150 MB).
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64
SEPARATORS = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
#: Positions in a word take the low bits of a leaf's value.
POSITION_BITS = 40
POSITION_MASK = (1 << POSITION_BITS) - 1
NO_PAIR = 1 << 80


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


class BytePairs:
    """Encoder and decoder for a tokenizer file with word ends, lower-casing and dropped white space."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.letters = byte_letters()
        self.inner = [vocab[c] for c in self.letters]
        self.last = [vocab[c + self.end] for c in self.letters]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(vocab[a] << 20) | vocab[b]: r for r, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t.encode() for t, i in [*vocab.items(), *self.special.items()]}
        self.packed = {i: i.to_bytes(4, "little") for i in self.tokens}
        self.known: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one word, given as its bytes."""
        n = len(data)
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        if n == 1:
            return symbols
        rank, merged = self.rank, self.merged
        size = 1 << (n - 2).bit_length()
        leaves = [NO_PAIR] * size
        for i in range(n - 1):
            r = rank.get((symbols[i] << 20) | symbols[i + 1])
            if r is not None:
                leaves[i] = (r << POSITION_BITS) | i
        tree = leaves
        while len(leaves) > 1:
            leaves = list(map(min, leaves[::2], leaves[1::2]))
            tree = leaves + tree
        tree.insert(0, NO_PAIR)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (least := tree[1]) < NO_PAIR:
            i = least & POSITION_MASK
            gone = after[i]
            symbols[i] = new = merged[least >> POSITION_BITS]
            symbols[gone] = -1
            after[i] = right = after[gone]
            own = rank.get((new << 20) | symbols[right]) if right < n else None
            changed = [(size + i, NO_PAIR if own is None else (own << POSITION_BITS) | i)]
            if right < n:
                before[right] = i
                changed.append((size + gone, NO_PAIR))
            if (left := before[i]) >= 0:
                r = rank.get((symbols[left] << 20) | new)
                changed.append((size + left, NO_PAIR if r is None else (r << POSITION_BITS) | left))
            for k, value in changed:
                while tree[k] != value:
                    tree[k] = value
                    if k == 1:
                        break
                    other = tree[k ^ 1]
                    k >>= 1
                    if other < value:
                        value = other
        return [s for s in symbols if s >= 0]

    def chunk(self, text: str) -> bytes:
        """Ids, as little-endian 32-bit integers, of a text without white space."""
        text = unicodedata.normalize("NFC", text)
        # Letter by letter: a whole-string lower() would pick another sigma at a word's end.
        text = "".join(c.lower() for c in text) if "Σ" in text else text.lower()
        out = []
        for piece in self.pieces.findall(text):
            if (ids := self.known_pieces.get(piece)) is None:
                ids = b"".join([self.packed[i] for i in self.merge(piece.encode())])
                if len(piece) <= LONGEST_REMEMBERED:
                    self.known_pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers."""
        if self.special_split and "<|" in text and len(parts := self.special_split.split(text)) > 1:
            return b"".join(self.special[p].to_bytes(4, "little") if p in self.special else self.encode_plain(p) for p in parts)
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        known = self.known
        # Python also splits at four control characters that are not white space in Unicode.
        words = text.split() if not SEPARATORS.search(text) else [w for w in WHITE_SPACE.split(text) if w]
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                self.known_pieces.clear()
            out = []
            for w in words:
                if (ids := known.get(w)) is None:
                    ids = self.chunk(w)
                    if len(w) <= LONGEST_REMEMBERED:
                        known[w] = ids
                out.append(ids)
            return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The text of ids, in UTF-8: tokens joined by a space, word ends and special tokens shown."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_CODERS: dict[int, BytePairs] = {}


def coder(tokenizer_json: str) -> BytePairs:
    """One coder per Python worker and tokenizer, with the words it has met so far."""
    key = hash(tokenizer_json)
    if key not in _CODERS:
        _CODERS[key] = BytePairs(tokenizer_json)
    return _CODERS[key]


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``ids`` (little-endian 32-bit integers) and ``decoded`` (UTF-8), both binary.

    Whole texts are encoded; null counts as empty and gives no ids. Repeated rows stay,
    a null id stays null, other columns are not read. The tokenizer file is read once,
    on the driver, and its few MB travel to the workers.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [own.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array([own.decode(i) for i in ids], pa.binary())],
                    ["id", "ids", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    chosen = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return chosen.mapInArrow(run, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_column)
