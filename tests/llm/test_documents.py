"""Operators on single documents and on copies, against plain Python on small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import byte_pairs, exact_copies, language_model, packing, personal_data, shard_shuffle, url_lists

# All texts, addresses and numbers below are made up for these tests.
TEXTS = [
    "The quick brown fox. It's  12,5 km\n\nfrom here", "the QUICK brown fox. it's  12,5 km\n\nfrom here", None, "", " ", "\n", "a<|endoftext|>b <|startoftext|> c",
    "ΑΣ ΣΑΣ É é ß İstanbul ǅ", "日本語テキスト 🙂🙂", "x" * 5000 + " " + "ab" * 3000, "tab\there  two\x1cfield\x85next", "word " * 3000,
    "mail a.b+c@ex-ample.co.uk, a@b@c.de and @nobody or x@y", "10.0.0.256 10.0.0.1.2 1.2.3.4.5.6.7.8 255.255.255.255",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 and 79927398713", "+1 (555) 010-9999, +44 20 7946 0018 x +12", "1 2 3 " * 40 + "9" * 50,
    'token = "ab12cd34ef56" Password: hunter20242025 https://ann:pw@host.example/x ftp://h.example/~ann',
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "", "y"), (3, "", "y"), (None, "lonely", None), (None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_and_decoding_match_the_tokenizer(docs):
    path = tokenizer("word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    rows = byte_pairs.encode_and_decode(docs, path).collect()
    assert len(rows) == docs.count()
    texts = defaultdict(set)
    for r in docs.collect():
        texts[r.doc_id].add(r.text or "")
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids in [own.encode(t, add_special_tokens=False).ids for t in texts[r.doc_id]]
        assert r.decoded.decode() == own.decode(ids, skip_special_tokens=False)


def test_pieces_hold_every_token_and_sequences_have_no_gaps(docs):
    path, capacity = tokenizer("byte_bpe_50k.json"), 64
    own = Tokenizer.from_file(path)
    pieces = packing.cut_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, 2, capacity)
    packed = packing.pack(pieces, capacity, ["doc_id", "piece"]).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        parts = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert all(r.length == capacity for r in parts[1:])
        assert np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist() == own.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
    for held in by_sequence.values():
        end = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= capacity
    assert len(by_sequence) <= 1.05 * sum(r.length for r in packed) / capacity + 1


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, length long"), 8, ["doc_id"]).count() == 0


def test_plans_hold_each_piece_once_and_waste_little():
    counts = np.random.default_rng(5).poisson(40, 257)
    counts[0] = 0
    plan = packing.plan_sequences(counts, 256)
    used = np.zeros(257, int)
    for held, times in plan:
        assert sum(held) <= 256
        for n in held:
            used[n] += times
    assert (used == counts).all()
    # Two pieces longer than half a sequence never share one.
    least = max((counts * np.arange(257)).sum() / 256, counts[129:].sum())
    assert sum(times for _, times in plan) <= 1.01 * least + 1


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_plans_need_no_more_sequences_than_best_fit(seed):
    random = np.random.default_rng(seed)
    lengths = np.minimum(random.lognormal(5.5, 1.2, 3000).astype(int) + 1, 1024)
    counts = np.bincount(lengths, minlength=1025)
    total = lambda plan: sum(times for _, times in plan)
    assert total(packing.plan_sequences(counts, 1024)) <= total(packing.best_fit(counts.copy(), 1024))


def test_columns_of_the_caller_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, "a", 10), (2, "A", 20), (3, "b", 30)], "doc_id long, text string, mine int")

    def check(found, names, rows):
        assert [c for c in found.columns if c not in rows.columns] == [f"{n}_new" for n in names]
        assert sorted(r.doc_id * 10 for r in found.collect()) == sorted(r[names[0]] for r in found.collect())
        return found

    named = lambda *names: docs.select("doc_id", "text", *(F.col("mine").alias(n) for n in names))
    names = ["text_sha256", "keep_id", "group_size", "kept"]
    assert sorted(r.doc_id for r in check(exact_copies.mark_copies(named(*names)), names, named(*names)).where("kept_new").collect()) == [2, 3]
    check(shard_shuffle.shuffle_into_shards(named("shard", "slot"), 2, 1, F.lit(9)), ["shard", "slot"], named("shard", "slot"))
    pieces = named("sequence_id", "offset").withColumn("length", F.lit(3).cast("bigint"))
    check(packing.pack(pieces, 8, ["doc_id"]), ["sequence_id", "offset"], pieces)
    names = ["perplexity", "threshold", "kept"]
    with_language = named(*names).withColumn("lang", F.lit("xx"))
    check(language_model.judge(with_language, docs.select("doc_id")), names, with_language)
    names = ["lists", "blocked"]
    captures = named(*names).withColumn("url", F.lit("http://a.example/")).withColumn("fetched_at", F.lit("2024-01-02").cast("timestamp"))
    entries = spark.createDataFrame([("list", "a.example", "2024-01-01", True)], "list string, name string, day string, listed boolean").withColumn("day", F.to_date("day"))
    assert check(url_lists.listed_captures(captures, entries), names, captures).where("blocked_new").count() == 3


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("table_bytes", [exact_copies.TABLE_BYTES, 1000])
def test_exact_copies_keep_one_row_each(docs, table_bytes):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[lowered(r.text)].append(r.doc_id)
    rows = exact_copies.mark_copies(docs, table_bytes=table_bytes).collect()
    assert len(rows) == docs.count()
    kept = defaultdict(int)
    for r in rows:
        ids = groups[lowered(r.text)]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert r.text_sha256 == hashlib.sha256(lowered(r.text).encode()).hexdigest()
        assert not r.kept or r.doc_id == r.keep_id
        kept[lowered(r.text)] += r.kept
    assert set(kept.values()) == {1}


def test_exact_copies_of_an_empty_table(docs):
    assert exact_copies.mark_copies(docs.limit(0)).count() == 0


def test_spilled_contents_are_complete():
    entries = [(hashlib.sha256(b"%d" % (i % 700)).digest(), b"%d" % (i % 700), i, 1, 1) for i in range(3000)]
    found = {e[1]: e[2:] for e in exact_copies.distinct(entries, 2000)}
    assert len(found) == 700
    assert found[b"5"] == (2805, 5, 1)


def test_shards_hold_every_row_in_gapless_slots(docs):
    many = docs.crossJoin(docs.sparkSession.range(20).select(F.col("id").alias("copy")))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    once, again = (shard_shuffle.shuffle_into_shards(many, 7, seed, size, 20_000).collect() for seed in (1, 2))
    counts = defaultdict(list)
    for r in once:
        counts[r.shard].append(r.slot)
    assert sorted(counts) == list(range(7))
    assert all(sorted(slots) == list(range(len(slots))) for slots in counts.values())
    assert max(map(len, counts.values())) - min(map(len, counts.values())) <= 1
    key = lambda r: (str(r.doc_id), str(r.text), str(r.length), r.copy)
    assert sorted(map(key, once)) == sorted(key(r) for r in many.collect())
    assert {(*key(r), r.shard, r.slot) for r in once} != {(*key(r), r.shard, r.slot) for r in again}


def expected_spans(text):
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        odd = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        if 14 <= len(digits) <= 19 and odd % 10 == 0:
            out.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.findall("[0-9]", m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def test_anchored_spans_equal_those_of_plain_patterns():
    random = np.random.default_rng(3)
    made = ["".join(random.choice(list("ab@.-+ 0123456789()"), 80)) for _ in range(3000)]
    for text in [*(t or "" for t in TEXTS), *made, "4111 1111 1111 1111" * 3]:
        assert [s for s in personal_data.spans(text) if s[1] < 4] == expected_spans(text), text


def test_personal_data_is_masked_and_other_text_kept(docs):
    by_id = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert by_id[17] == 'token = "<ACCOUNT>" Password: <ACCOUNT> <ADDRESS> <ADDRESS>'
    assert by_id[0] == TEXTS[0] and by_id[2] is None
    assert personal_data.find_personal_data(docs).where("size(spans) = 0").count() > 5


@pytest.mark.parametrize(("text", "masked"), [
    ("API key: ab12cd34ef56.", "API key: <ACCOUNT>."), ("my User ID 12345678 é", "my User ID <ACCOUNT> é"), ("İ api Key=ab12cd34", "İ api Key=<ACCOUNT>"),
    ("IBAN DE89 3704 0044 0532 0130 00 is mine", "IBAN <ACCOUNT> is mine"), ("account of the last year 2023", "account of the last year 2023"),
])
def test_identifiers_are_masked_in_their_usual_spellings(text, masked):
    assert personal_data.mask(text) == masked


def test_digest_of_a_piece_is_that_of_its_ids(docs):
    rows = packing.cut_documents(docs, tokenizer("byte_bpe_50k.json"), 2, 64).withColumn("crc", F.crc32("ids")).limit(5).collect()
    assert all(zlib.crc32(r.ids) == r.crc for r in rows)
