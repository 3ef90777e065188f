"""Text quality by the perplexity of an interpolated modified Kneser-Ney model.

Runs of up to four characters are counted over all trusted text. The model holds, for every
run that was seen, its chance and the share its context leaves to unseen ones, so it grows
with the text and is never held in one place. Texts are dealt into blocks; each block asks
for the runs that it holds, a join on the sharded runs answers, and the answers meet the
texts of the block. A text is rejected if its mean surprise lies far above what trusted
texts of its language show to a model that has not seen them. The fewer of these there
are, the more a text may differ from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.staging import among, free_name, staged

ORDER = 4
#: Bits of a character's number.
BITS = 15
#: Letters of all alphabets lie before this and have numbers of their own. The characters
#: beyond take turns in the rest, which holds nearly all of the common Chinese ones.
ALPHABETS = 0x3000
#: Characters that are looked at together.
SLICE = 1 << 20
#: Bytes of text that share one set of answers.
BLOCK_BYTES = 16 << 20
#: Characters at a language's median that every text is given, so that a few odd words decide nothing.
STEADY = 50
#: A text may lie so many times as far above the median as the 99th percentile of trusted texts does.
MARGIN = 3.0


def runs(text: str) -> Iterator[np.ndarray]:
    """The run that ends at each character, slice by slice.

    A run of k characters is one number: a one, then ``BITS`` bits for each character.
    Line breaks stand before the text.
    """
    for at in range(0, len(text), SLICE):
        before = text[max(0, at - ORDER + 1):at].rjust(ORDER - 1, "\n")
        characters = np.frombuffer((before + text[at:at + SLICE]).encode("utf-32-le", "replace"), "<u4")
        characters = np.where(characters < ALPHABETS, characters, ALPHABETS + (characters - ALPHABETS) % ((1 << BITS) - ALPHABETS))
        out = np.ones(len(characters) - ORDER + 1, np.int64)
        for k in range(ORDER):
            out = out << BITS | characters[k:k + len(out)]
        yield out


def shorter(run, k: int):
    """Runs of k characters without their first one, as numbers or as a column."""
    low = (1 << BITS * (k - 1)) - 1
    if isinstance(run, np.ndarray):
        return run & low | low + 1
    return run.bitwiseAND(F.lit(low)).bitwiseOR(F.lit(low + 1))


@F.arrow_udf(T.BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Texts compressed for their way between tasks."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    return pa.array([squeeze((t.as_py() or "").encode()) for t in texts], pa.binary())


def unpacked(column: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    expand = zstandard.ZstdDecompressor().decompress
    return (expand(p.as_py()).decode() for p in column)


def distinct_runs(texts: Iterator[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted runs and their counts, for about a slice of text at a time."""
    held, size = [], 0
    for text in texts:
        for own in runs(text):
            held.append(own)
            size += len(own)
            if size >= SLICE:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, size = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def count_runs(texts: DataFrame) -> DataFrame:
    """``run`` and ``n`` over all texts of the column ``packed``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seen, n in distinct_runs(t for batch in batches for t in unpacked(batch.column(0))):
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], ["run", "n"])

    return texts.select("packed").mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))


def discounts(one: int, two: int, three: int, four: int) -> tuple[float, float, float]:
    """What runs seen once, twice and more often give up to unseen ones."""
    base = one / (one + 2 * two) if one and two else 0.5
    raw = (1 - 2 * base * two / max(one, 1), 2 - 3 * base * three / max(two, 1), 3 - 4 * base * four / max(three, 1))
    return tuple(float(min(max(d, 0.1), k - 0.1)) for k, d in enumerate(raw, 1))


def model(counts: DataFrame) -> DataFrame:
    """``run``, ``chance`` of its last character after the others, and ``rest``.

    ``rest`` is the share that characters not seen after the run get together; it multiplies
    their chance after the run without its first character. Either may be null.
    """
    orders = [staged(counts)]
    for k in range(ORDER, 1, -1):
        # Shorter runs count by how many different characters come before them.
        orders.append(orders[-1].groupBy(shorter(F.col("run"), k).alias("run")).agg(F.count("*").alias("n")))
    lower = orders[0].sparkSession.range(1).select(F.lit(1).cast("bigint").alias("low"), F.lit(2.0**-BITS).alias("before"))
    parts = []
    for k, seen in enumerate(reversed(orders), 1):
        few = seen.agg(*(F.count(F.when(F.col("n") == i, 1)) for i in (1, 2, 3, 4))).first()
        taken = F.element_at(F.array(*(F.lit(d) for d in discounts(*few))), F.least("n", F.lit(3)).cast("int"))
        seen = seen.select("run", "n", taken.alias("taken"), F.shiftright("run", BITS).alias("context"), shorter(F.col("run"), k).alias("low"))
        contexts = seen.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("rest"))
        chance = (F.col("n") - F.col("taken")) / F.col("total") + F.col("rest") * F.col("before")
        chances = staged(seen.join(contexts, "context").join(lower, "low").select("run", chance.alias("chance")))
        parts += [chances.withColumn("rest", F.lit(None).cast("double")), contexts.select(F.col("context").alias("run"), F.lit(None).cast("double").alias("chance"), "rest")]
        lower = chances.select(F.col("run").alias("low"), F.col("chance").alias("before"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionAll(part)
    return staged(rows.groupBy("run").agg(F.max("chance").cast("float").alias("chance"), F.max("rest").cast("float").alias("rest")))


def asked_runs(key: tuple, texts: pa.Table) -> pa.Table:
    """Every run of up to ``ORDER`` characters in the texts of a block, once."""
    own = np.empty(0, np.int64)
    for seen, _ in distinct_runs(unpacked(texts["packed"])):
        own = np.union1d(own, seen)
    every = [own]
    for k in range(ORDER, 0, -1):
        # A context can be a run that ends nowhere in the block, at the start of a text.
        every.append(np.unique(np.concatenate([shorter(every[-1], k), every[-1] >> BITS])))
    every = np.concatenate(every)
    return pa.table({"block": pa.array(np.full(len(every), key[0].as_py(), np.int32)), "run": pa.array(every)})


def surprises(run: np.ndarray, chance: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest runs in order, and the negative log of each one's chance.

    Takes what the model says (nan: nothing) of these runs and of all their parts.
    """
    order = np.argsort(run)
    run, chance, rest = run[order], chance[order].astype(float), rest[order].astype(float)
    rest[np.isnan(rest)] = 1.0
    # Numbers of longer runs are larger.
    edges = np.searchsorted(run, [1 << BITS * k for k in range(ORDER + 1)] + [np.iinfo(np.int64).max])
    chance[edges[0]:edges[1]] = 2.0**-BITS
    for k in range(1, ORDER + 1):
        own = slice(edges[k], edges[k + 1])
        unseen = rest[np.searchsorted(run, run[own] >> BITS)] * chance[np.searchsorted(run, shorter(run[own], k))]
        chance[own] = np.where(np.isnan(chance[own]), unseen, chance[own])
    return run[edges[ORDER]:], -np.log(chance[edges[ORDER]:])


def score_block(texts: pa.Table, answers: pa.Table) -> pa.Table:
    values = (answers[name].to_numpy() for name in ("run", "chance", "rest"))
    known, surprise = surprises(*values)
    sums = [float(sum(surprise[np.searchsorted(known, own)].sum() for own in runs(text))) for text in unpacked(texts["packed"])]
    return texts.select(["id", "key", "length"]).append_column("total", pa.array(sums, pa.float64()))


def with_surprise(texts: DataFrame, known: DataFrame, blocks: int) -> DataFrame:
    """``id``, ``key``, ``length`` and ``total`` surprise of texts with ``id``, ``key`` and ``packed``."""
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "key"), F.lit(blocks)).cast("int"))
    # Both uses of the texts read one shuffle.
    asked = texts.groupBy("block").applyInArrow(asked_runs, "block int, run bigint")
    answers = asked.join(known.hint("merge"), "run", "left").select("block", "run", "chance", "rest")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score_block, "id bigint, key bigint, length int, total double")


def judge(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Every row with ``perplexity`` (a character), ``threshold`` and ``kept``.

    ``trusted`` holds, under the same name, the ids of texts to learn from. Texts of a few
    characters lean towards the median of their language, so empty and null ones are kept,
    as is everything in a language without trusted texts to measure. A null language is one
    of its own. All columns of ``docs`` stay; names that start with ``_`` are taken. A
    result whose name ``docs`` already uses gets ``_new`` behind it.
    """
    ids = trusted.select(F.col(id_column).cast("bigint").alias("id")).distinct()
    named = docs.withColumn("_id", F.col(id_column).cast("bigint")).withColumn("_key", F.xxhash64(text_column))
    filled = named.where(F.length(text_column) > 0)
    texts = filled.select(F.col("_id").alias("id"), F.col("_key").alias("key"), F.length(text_column).alias("length"), packed(text_column).alias("packed"))
    candidates = filled.select(F.col("_id").alias("id"), F.col("_key").alias("key"), F.col(language_column).alias("_language"), F.col(text_column).alias("text"))
    learned = among(candidates, ids, "id").select("id", "key", "_language", F.length("text").alias("length"), packed("text").alias("packed"))
    learned = staged(learned.join(ids.hint("merge"), "id", "left_semi"))
    known = model(count_runs(learned))
    size = filled.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    scores = staged(with_surprise(texts, known, size // BLOCK_BYTES + 1)).dropDuplicates(["id", "key"])
    scores = scores.select(F.col("id").alias("_id"), F.col("key").alias("_key"), F.col("total").alias("_sum"), F.col("length").alias("_length"))
    scored = named.join(scores, named["_id"].eqNullSafe(scores["_id"]) & (named["_key"] == scores["_key"]), "left").drop(scores["_id"], scores["_key"])

    # Texts surprise a model less that has learned from them, above all in rare languages.
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    unseen = learned.where((half == 1) & (F.col("length") >= STEADY))
    measured = with_surprise(unseen.select("id", "key", "length", "packed"), model(count_runs(learned.where(half == 0))), size // BLOCK_BYTES + 1)
    samples = staged(measured.dropDuplicates(["id", "key"]).join(unseen.select("id", "key", "_language"), ["id", "key"]).select("_language", (F.col("total") / F.col("length")).alias("each")))
    quantiles = [F.percentile_approx("each", q, 10_000).alias(n) for q, n in ((0.5, "_median"), (0.99, "_high"))]
    median = samples.agg(quantiles[0]).first()[0] or 0.0
    own = staged(samples.groupBy("_language").agg(F.count("*").alias("_texts"), *quantiles))
    rows = scored.join(own, F.col(language_column).eqNullSafe(F.col("_language")), "left")
    middle = F.coalesce("_median", F.lit(median))
    surprise = (F.coalesce("_sum", F.lit(0.0)) + STEADY * middle) / (F.coalesce("_length", F.lit(0)) + STEADY)
    threshold = F.coalesce(middle + MARGIN * (F.col("_high") - middle) + middle / F.col("_texts"), F.lit(float("inf")))
    results = {"perplexity": F.exp(surprise), "threshold": F.exp(threshold), "kept": surprise <= threshold}
    return rows.select(*docs.columns, *(value.alias(free_name(docs, name)) for name, value in results.items()))
