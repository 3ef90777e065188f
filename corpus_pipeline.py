"""From raw documents to packed training sequences, in five stages.

``run(spark, tables_dir)`` reads ``documents`` and ``labels`` and returns the packed
pieces. Each stage is a function of ``(spark, docs, tables_dir)``; all but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import exact_copies, language_model, packing, personal_data, shingle_join
from loglens.llm.queries import END_ID, SEQUENCE_TOKENS, documents, tokenizer, trusted_texts
from loglens.llm.staging import free_name, staged


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    return language_model.judge(docs, trusted_texts(spark, tables_dir)).where(F.col(free_name(docs, "kept"))).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text, ignoring ASCII case."""
    return exact_copies.mark_copies(docs).where(F.col(free_name(docs, "kept"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return shingle_join.one_of_each_group(docs, words=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; ``n_chars`` follows the text."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1024 tokens."""
    pieces = packing.cut_documents(docs, tokenizer("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece"])


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir))
    return docs
