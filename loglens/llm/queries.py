"""The corpus operators over a folder of tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import byte_pairs, decontamination, exact_copies, language_model, lattice_dedup, packing, passages, personal_data, shard_shuffle, shingle_join

SEQUENCE_TOKENS = 1024
END_ID = 2
SHARDS = 24
SHUFFLE_SEED = 20_240_607


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents labelled as good and not as toxic."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1 and coalesce(toxic, 0) = 0")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packing.cut_documents(documents(spark, tables_dir), tokenizer("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_TOKENS, ["doc_id", "piece"])


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of their decoded text."""
    coded = byte_pairs.encode_and_decode(documents(spark, tables_dir), tokenizer("word_bpe_49k.json"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which one stays of those with the same text, ignoring ASCII case."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return exact_copies.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and the slot of each document in a random order of the whole table."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 8
    docs = documents(spark, tables_dir)
    shuffled = shard_shuffle.shuffle_into_shards(docs, SHARDS, SHUFFLE_SEED, size)
    return shuffled.select(
        "doc_id", size.alias("size"), F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of e-mail addresses, IP addresses, card and phone numbers and more."""
    found = personal_data.find_personal_data(documents(spark, tables_dir).select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    base = personal_data.KINDS[:4]
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    found = shingle_join.near_duplicates(documents(spark, tables_dir), words=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine reaches 0.93."""
    return lattice_dedup.near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), cosine=0.93)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document after every 35-word passage that also occurs elsewhere is taken out."""
    docs = documents(spark, tables_dir)
    cleaned = passages.without_repeats(docs, window=35).select("id", "key", "n_removed", F.sha2("kept", 256).alias("cleaned_sha256"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    whole = docs.select(
        "doc_id", F.xxhash64("text").alias("key"), F.sha2(words, 256).alias("whole_sha256"),
        F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1).cast("bigint").alias("n_words"))
    both = whole.join(cleaned, whole["doc_id"].eqNullSafe(cleaned["id"]) & (whole["key"] == cleaned["key"]), "left")
    return both.select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("cleaned_sha256", "whole_sha256").alias("kept_sha256"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like those labelled as good, by perplexity."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    return language_model.judge(docs, trusted_texts(spark, tables_dir)).drop("text")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark item, and of which items."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.item_words(documents(spark, tables_dir), items, window=10)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
