"""The language model against held-out rows, and block lists against a plain lookup. All rows are made up."""

import datetime as dt
import math

import numpy as np
import pytest

from loglens.llm import language_model, url_lists


def test_model_is_a_distribution_after_every_context(spark):
    texts = spark.createDataFrame([("the cat sat on the mat. " * 30,), ("thé Dog 123 @ night\n",), (None,), ("",)], "text string")
    known = language_model.model(language_model.count_runs(texts.select(language_model.packed("text").alias("packed")))).toPandas().set_index("run")

    def chances(context):
        ends = [next(language_model.runs(context + chr(c)))[-1] for c in range(1 << language_model.BITS) if not 0xD800 <= c < 0xE000]
        parts = [np.array(ends)]
        for k in range(language_model.ORDER, 0, -1):
            parts.append(np.unique(np.concatenate([language_model.shorter(parts[-1], k), parts[-1] >> language_model.BITS])))
        every = known.reindex(np.concatenate(parts))
        run, surprise = language_model.surprises(every.index.to_numpy(), every["chance"].to_numpy(), every["rest"].to_numpy())
        return dict(zip(run & (1 << language_model.BITS) - 1, np.exp(-surprise)))

    for context in ("", "the", " ca", "qqq", "q t"):
        assert math.isclose(sum(chances(context).values()), 1, rel_tol=1e-4)
    assert chances(" th")[ord("e")] > 0.5 > chances(" th")[ord("q")]


def test_letters_of_different_scripts_have_different_numbers():
    def numbers(first, last):
        text = "".join(map(chr, range(first, last)))
        return {int(r) & (1 << language_model.BITS) - 1 for part in language_model.runs(text) for r in part}

    chinese, latin, greek = numbers(0x4E00, 0xA000), numbers(0x20, 0x250), numbers(0x370, 0x400)
    assert not chinese & latin and not chinese & greek and not latin & greek
    assert len(latin) == 0x250 - 0x20 and len(chinese) > 20_000


def test_noise_is_rejected_and_held_out_text_kept(spark):
    random = np.random.default_rng(8)
    syllables = ["an", "the", "ing", "or", "ble", "sta", "re", "on"]

    def prose(n):
        return " ".join("".join(random.choice(syllables, random.integers(1, 4))) for _ in range(n)) + "."

    good = [prose(60) for _ in range(300)]
    noise = ["".join(random.choice(list("qxzj#%$|* 0189"), 200)) for _ in range(40)]
    rows = [(i, t, "xx", 1) for i, t in enumerate(good + noise)] + [(900, None, "xx", 1), (901, "", None, 1), (902, "a", "yy", 1), (None, good[0], None, 1), (5, good[5], "xx", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int").drop("kept")
    trusted = spark.createDataFrame([(i,) for i in range(0, 300, 2)], "doc_id long")
    found = language_model.judge(docs, trusted).collect()
    assert len(found) == len(rows)
    assert all(r.kept == (r.doc_id is None or not 300 <= r.doc_id < 340) for r in found)
    assert language_model.judge(docs, trusted.limit(0)).where("kept").count() == len(rows)
    assert language_model.judge(docs.limit(0), trusted).count() == 0


def test_clean_text_of_rare_languages_is_kept(spark):
    random = np.random.default_rng(4)

    def prose(first, letters, n=80):
        return " ".join("".join(chr(first + int(c)) for c in random.integers(0, letters, 4)) for _ in range(n))

    # Invented languages: one common, one with four trusted texts in a script of its own, one with none.
    rows = [(i, prose(97, 12), "common") for i in range(200)]
    rows += [(i, prose(0x4E00, 600), "rare") for i in range(200, 220)] + [(i, prose(0x0E01, 40), "new") for i in range(220, 230)]
    rows += [(i, prose(0x2500, 100), "common") for i in range(230, 240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in [*range(150), *range(200, 204)]], "doc_id long")
    assert {r.doc_id for r in language_model.judge(docs, trusted).collect() if not r.kept} == set(range(230, 240))


@pytest.mark.parametrize("spread", [1, 3])
def test_captures_meet_the_entries_of_their_day(spark, spread):
    random = np.random.default_rng(spread)
    day = dt.date(2024, 1, 1)
    names = ["a.example", "b.a.example", "example", "c.example", "c.example/x", "d.example/y/z"]
    log = [(f"list{random.integers(2)}", str(random.choice(names)), day + dt.timedelta(int(random.integers(0, 20 * spread))), bool(random.integers(2))) for _ in range(40)]
    entries = log + [(None, "a.example", day, True), ("list0", None, day, True), ("list0", "a.example", None, True), ("list0", "c.example", day, None)]
    urls = ["http://a.example/", "https://u:p@B.A.example.:8080/q?x#y", "http://c.example/x?1", "http://d.example/y/z", "http://notexample/", "no address", "", None]
    captures = [(i, u, dt.datetime(2024, 1, 1, 12) + dt.timedelta(int(d))) for i, (u, d) in enumerate((u, d) for u in urls for d in random.integers(0, 25 * spread, 6))]
    captures += [captures[0], (99, urls[0], None)]
    hosts = ["a.example", "b.a.example", "c.example", "d.example", "notexample"]
    paths = ["/", "/q", "/x", "/y/z", "/"]

    def expected(url, time):
        if url not in urls[:5] or time is None:
            return []
        host, path = hosts[urls.index(url)], paths[urls.index(url)]
        own = {host + path} | {".".join(host.split(".")[k:]) for k in range(len(host.split(".")))}
        state = {}
        for which, name, when, listed in sorted(log, key=lambda e: (e[2], e[3])):
            if when <= time.date() and name in own:
                state[which, name] = listed
        return sorted({which for (which, _), listed in state.items() if listed})

    found = url_lists.listed_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(entries, "list string, name string, day date, listed boolean")).collect()
    assert len(found) == len(captures)
    for r in found:
        assert r.lists == expected(r.url, r.fetched_at), r
        assert r.blocked == bool(r.lists)
