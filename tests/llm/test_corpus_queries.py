"""The corpus queries and the pipeline over a small folder of tables, against plain Python."""

import hashlib
import os
import re
from collections import defaultdict

import pytest

import corpus_pipeline
from loglens.llm import queries
from tests.llm.test_benchmark_items import expected as item_hits
from tests.llm.test_near_duplicates import roots, word_set
from tests.llm.test_passages import expected as without_repeats


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text for r in queries.documents(spark, tables).collect()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_documents_without_repeats(spark, tables, texts):
    want = {(i, n, removed, digest(kept)) for i, (n, removed, kept) in zip(texts, without_repeats(texts.values(), 35), strict=True)}
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in queries.documents_without_repeats(spark, tables).collect()} == want


def test_contaminated_documents(spark, tables, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    want = set()
    for i, text in texts.items():
        n, hit, found = item_hits(text, items, 10)
        want.add((i, n, hit, len(found), digest(",".join(found)), hit > 0))
    found = queries.contaminated_documents(spark, tables)
    assert {tuple(r) for r in found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()} == want


def test_near_duplicate_documents(spark, tables, texts):
    sets = [word_set(t, 3) for t in texts.values()]
    ids = sorted(texts)
    assert ids == list(texts)
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])]
    want = {(ids[i], len(sets[i]), ids[r]) for i, r in enumerate(roots(len(sets), links))}
    assert {tuple(r) for r in queries.near_duplicate_documents(spark, tables).collect()} == want


def test_exact_copy_groups(spark, tables, texts):
    groups = defaultdict(list)
    lowered = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in texts.items()}
    for i, t in lowered.items():
        groups[t].append(i)
    want = {(i, max(groups[t]), len(groups[t]), i == max(groups[t]), digest(t)) for i, t in lowered.items()}
    assert {tuple(r) for r in queries.exact_copy_groups(spark, tables).collect()} == want


def test_packed_sequences(spark, tables, texts):
    rows = queries.packed_sequences(spark, tables).collect()
    ends = defaultdict(list)
    for r in rows:
        ends[r.sequence_id].append((r.offset, r.offset + r.length))
    assert {r.doc_id for r in rows} == set(texts)
    for held in ends.values():
        assert [a for a, _ in sorted(held)] == [0, *(b for _, b in sorted(held)[:-1])] and max(held)[1] <= 1024


def test_every_stage_keeps_the_columns_of_documents(spark, tables):
    docs = queries.documents(spark, tables)
    # A column with the name of a result, as another table may have.
    docs = docs.withColumn("kept", docs["doc_id"] * 0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, tables)
        assert docs_after.dtypes == docs.dtypes
        docs = corpus_pipeline.staged(docs_after)
    assert 100 < docs.count() < 200 and docs.where("kept != 0").count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()
