"""Passages that occur more than once in a corpus, found with Aho-Corasick automata.

A passage is a window of so many words. The smallest hash of a short phrase inside a
window depends on its words alone, so equal windows share it wherever they stand. Texts
fall apart into stretches of windows with the same smallest phrase, and only stretches
whose phrase occurs elsewhere can hold a repeat. Their recurring passages are confirmed
word by word and compiled into automata, sharded by phrase; the stretches of all
documents stream through the automaton of their phrase, which locates every occurrence.
Equal stretches, however many there are, stream once.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import tasks_for_groups
from loglens.llm.staging import keyed, staged, texts_of
from loglens.llm.words import run_hashes, span_hashes, word_bounds, word_hashes

#: Words of the phrases whose hashes are compared.
PHRASE = 8
#: Windows of one stretch at most; their marks fit a long integer.
STRETCH = 32
#: Words that one automaton serves: each different one takes a character of its own, and
#: there are about 1,050,000.
AUTOMATON_WORDS = 900_000


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    have = 1
    while 2 * have <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[: len(x) - (width - have)], x[width - have:]) if width > have else x


def stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Smallest phrase, hash of the words, first window and number of windows of each stretch, and whether the phrase occurs in it twice."""
    if len(words) < window:
        return (np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))
    phrases, width = run_hashes(words, PHRASE), window - PHRASE + 1
    least = sliding_minimum(phrases, width)
    at = np.arange(len(least))
    change = np.ones(len(least), bool)
    change[1:] = least[1:] != least[:-1]
    since = at - np.maximum.accumulate(np.where(change, at, 0))
    first = np.flatnonzero(since % STRETCH == 0)
    count = np.diff(first, append=len(least))
    return least[first], span_hashes(words, first, first + count + window - 1), first, count, twice(phrases, least, first, first + count + width - 2, width)


def twice(phrases: np.ndarray, least: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """Whether the smallest phrase of the window at ``first`` occurs more than once from there to ``last``."""
    # A phrase is the smallest of some window if it equals the largest minimum of those that hold it.
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(phrases == ~sliding_minimum(~np.concatenate([edge, least, edge]), width))
    known, number = np.unique(phrases[at], return_inverse=True)
    places = np.append(np.sort(number * len(phrases) + at), [np.iinfo(np.int64).max] * 2)
    own = np.searchsorted(known, least[first]) * len(phrases)
    return places[np.searchsorted(places, own + first) + 1] <= own + last


def automata(phrases: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of sorted phrases, ``most`` rows long or less unless a phrase alone has more.

    Equal phrases stay together, since only their stretches can hold the same passage.
    """
    edges = np.flatnonzero(np.concatenate([[True], phrases[1:] != phrases[:-1], [True]])).tolist()
    first = 0
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end - first > most and start > first:
            yield first, start
            first = start
    yield first, len(phrases)


def removed_words(n: int, firsts: list[int], marks: list[int], window: int) -> np.ndarray:
    """Which of n words the marked windows cover."""
    starts = np.concatenate([f + np.flatnonzero((m >> np.arange(STRETCH)) & 1) for f, m in zip(firsts, marks, strict=True)])
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + window, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def without_repeats(docs: DataFrame, window: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents that hold repeated passages: ``id``, ``key``, ``n_words``, ``n_removed`` and ``kept``.

    Words are runs without ASCII white space, compared as they are. Every word goes that
    lies in a window of ``window`` words whose sequence also starts anywhere else, in the
    same document too. ``kept`` joins the other words by one space. ``key`` is a hash of
    the text; rows that share id and text give one row. Documents without a repeat, null
    and empty ones among them, are not returned.
    """
    texts = keyed(docs, id_column, text_column)
    served = max(AUTOMATON_WORDS // (STRETCH + window - 1), 2)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [stretches(word_hashes((t or "").encode()), window) for t in part.column(3).to_pylist()]
                owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                phrase, stretch, first, count, again = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(owner), part.column(1).take(owner), part.column(2).take(owner), pa.array(phrase.view(np.int64)),
                     pa.array(stretch.view(np.int64)), pa.array(first * STRETCH + count - 1), pa.array(again)],
                    ["row", "id", "key", "phrase", "stretch", "place", "again"])

    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "id", "key", "text")
    every = staged(numbered.mapInArrow(scan, "row bigint, id bigint, key bigint, phrase bigint, stretch bigint, place bigint, again boolean"))

    # A repeat needs its smallest phrase twice: in two stretches or within one.
    common = every.groupBy("phrase").agg((F.count("*") > 1).alias("several"), F.bool_or("again").alias("again")).where("several or again").select("phrase")
    distinct = every.groupBy("phrase", "stretch").agg(F.count("*").alias("times"), F.min(F.struct("row", "place")).alias("one"))
    repeated = distinct.join(common, "phrase", "left_semi")
    repeated = staged(repeated.select("phrase", "stretch", "times", "one.row", "one.place"))
    names = every.select("row", "id", "key").distinct()
    wanted = repeated.groupBy("row").agg(F.collect_list(F.struct("phrase", "stretch", "times", "place")).alias("own")).join(names, "row")
    one_each = texts_of(texts, wanted).dropDuplicates(["row"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for own, text in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True):
                    data = text.encode()
                    starts, ends = word_bounds(data)
                    for s in own:
                        first, count = s["place"] // STRETCH, s["place"] % STRETCH + 1
                        rows.append((s["phrase"], s["stretch"], s["times"], data[starts[first]:ends[first + count + window - 2]]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["phrase", "stretch", "times", "words"])

    held = staged(one_each.select("own", "text").mapInArrow(cut, "phrase bigint, stretch bigint, times bigint, words binary"))
    dealt = tasks_for_groups(held.withColumn("one", F.lit(1)), "phrase", "stretch", "one", served // 2).drop("one", "own", "home")

    def locate(task: pa.Table) -> pa.Table:
        task = task.sort_by("phrase")
        marks = []
        for first, end in automata(task["phrase"].to_numpy(), served):
            part = task.slice(first, end - first)
            marks += located([w.split() for w in part["words"].to_pylist()], part["times"].to_pylist(), window)
        return pa.table({"phrase": task["phrase"], "stretch": task["stretch"], "marks": pa.array(marks, pa.int64())})

    marked = dealt.groupBy("task").applyInArrow(locate, "phrase bigint, stretch bigint, marks bigint").where("marks != 0")
    marked = staged(marked.groupBy("phrase", "stretch").agg(F.expr("bit_or(marks)").alias("marks")))
    hits = every.join(marked, ["phrase", "stretch"]).groupBy("row").agg(F.first("id").alias("id"), F.first("key").alias("key"), F.collect_list("place").alias("places"), F.collect_list("marks").alias("marks"))
    affected = texts_of(texts, hits.dropDuplicates(["id", "key"])).select("id", "key", "places", "marks", "text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                words, removed, kept = [], [], []
                for places, marks, text in zip(*(c.to_pylist() for c in part.columns[2:]), strict=True):
                    own = text.encode().split()
                    gone = removed_words(len(own), [p // STRETCH for p in places], marks, window)
                    words.append(len(own))
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join([w for w, g in zip(own, gone.tolist(), strict=True) if not g]).decode())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["id", "key", "n_words", "n_removed", "kept"])

    return affected.mapInArrow(clean, "id bigint, key bigint, n_words bigint, n_removed bigint, kept string").dropDuplicates(["id", "key"])


def located(held: list[list[bytes]], times: list[int], window: int) -> list[int]:
    """For each stretch of words the windows, as bits, that occur more than once among all.

    ``times`` tells how often each stretch occurs in the corpus.
    """
    codes: dict[bytes, str] = {}
    texts = []
    for words in held:
        # One character for each distinct word, past the range that strings may not hold.
        texts.append("".join([codes[w] if w in codes else codes.setdefault(w, chr(0xE000 + len(codes))) for w in words]))
    # How often each window occurs, and which stretches and places it occurs at, as sums.
    seen: dict[str, tuple[int, int, int, int]] = {}
    salts = np.random.default_rng(0).integers(1, 1 << 62, len(texts)).tolist()
    for text, n, salt in zip(texts, times, salts, strict=True):
        for at in range(len(text) - window + 1):
            w = text[at:at + window]
            rows, here, who, where = seen.get(w, (0, 0, 0, 0))
            seen[w] = (rows + n, here + 1, who + salt, where + at)
    automaton = ahocorasick.Automaton()
    for text in texts:
        start, last = -1, None
        for at in range(len(text) - window + 2):
            now = seen[text[at:at + window]] if at <= len(text) - window else (0, 0, 0, 0)
            # Windows that occur side by side everywhere make one longer pattern.
            if start >= 0 and now != (last[0], last[1], last[2], last[3] + last[1]):
                automaton.add_word(text[start:at + window - 1], at - start)
                start = -1
            if start < 0 and now[0] > 1:
                start = at
            last = now
    if not len(automaton):
        return [0] * len(texts)
    automaton.make_automaton()
    out = []
    for text in texts:
        marks = 0
        for end, windows in automaton.iter(text):
            marks |= ((1 << windows) - 1) << (end - window - windows + 2)
        out.append(marks)
    return out
