"""Corpus jobs on tables made up here: their digests, repeated rows, clashing columns."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

import corpus_pipeline
from kinoscope.llm import common, decontamination, jaccard_join, language_id, mixing, quality, substring_dedup, toxicity


def texts(n, seed=1):
    rng = random.Random(seed)
    words = [a + b + c for a in "bdfgkl" for b in "aeiou" for c in "nrst"]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(20, 120))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with sources, copies and benchmark passages, items and labels."""
    out = str(tmp_path_factory.mktemp("corpus"))
    bodies = texts(300)
    items = [(f"i{i}", " ".join(bodies[i].split()[3:18])) for i in range(5)] + [("short", "zzz qqq"), ("none", None)]
    bodies[20] = "ZZZ, qqq! " + bodies[20]
    rows = [(i, t, "en", "abc"[i % 3] if i % 10 else None, len(t or "")) for i, t in enumerate([*bodies, None, "", bodies[7]])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_items_digest_covers_the_items_found(spark, folder):
    items = {r.item_id: decontamination_words(r.text) for r in common.read(spark, folder, "benchmark").collect()}
    docs = {r.doc_id: decontamination_words(r.text) for r in common.read(spark, folder, "documents").collect()}
    got = decontamination.document_contamination(spark, folder).collect()
    assert len(got) == len(docs)
    for r in got:
        text, hit, found = docs[r.doc_id], set(), set()
        for name, words in items.items():
            for i in range(max(1, len(words) - 9) if words else 0):
                window = words[i : i + 10]
                at = [k for k in range(len(text) - len(window) + 1) if text[k : k + len(window)] == window]
                hit |= {k + j for k in at for j in range(len(window))}
                found |= {name} if at else set()
        assert tuple(r) == (r.doc_id, len(text), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    assert sum(r.contaminated for r in got) == 6


def decontamination_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_passages_are_found_with_and_without_broadcasts(spark, folder, monkeypatch):
    docs, items = common.read(spark, folder, "documents"), common.read(spark, folder, "benchmark")
    twice = docs.unionAll(docs.where("doc_id < 4"))
    want = sorted(map(repr, decontamination.contaminated_texts(twice, items).collect()))
    assert len(want) == twice.count()
    monkeypatch.setattr(common, "BROADCAST_BYTES", 0)
    assert sorted(map(repr, decontamination.contaminated_texts(twice, items).collect())) == want


def test_taken_words_lie_in_the_shards(spark, folder):
    rows = mixing.document_draws(spark, folder).collect()
    size, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.taken == r.size * len(r.shards) <= 3 * r.size and all(0 <= s < 64 for s in r.shards)
        size[r.source_size, r.target] += r.size
        taken[r.source_size, r.target] += r.taken
    assert len(size) == 4 and all(abs(taken[n, t] - t) <= 0.05 * t and size[n, t] == n for n, t in size)
    assert abs(sum(taken.values()) - sum(size.values())) < 0.05 * sum(size.values())
    assert sorted(map(repr, mixing.document_draws(spark, folder).collect())) == sorted(map(repr, rows))


def test_symbols_reject_and_ordinary_texts_stay(spark):
    rows = []
    for i, text in enumerate(texts(600, 2)):
        share = {0: 0.1, 1: 0.2, 2: 0.3}.get(i, 0)
        words = text.split()
        for k in range(round(share * len(words) + 0.49) if share else 0):
            words[k] += "#"
        rows.append((i, " ".join(words) + (f"\n{' '.join(words[:5])}" * 2 if len(words) > 90 and i > 550 else ""), "en", "s"))
    got = quality.judged_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.id for r in got.where("not kept").collect()} == {0, 1, 2}


def test_counts_equal_brute_force(spark, folder):
    odd = spark.createDataFrame([(1000, "a # b\na # b\n\n  \nc <|> %\na # b", "x", "y", 1), (1000, "a # b\na # b\n\n  \nc <|> %\na # b", "x", "y", 1)],
                                "doc_id long, text string, lang string, source string, n_chars long")
    docs = common.read(spark, folder, "documents").unionAll(odd)
    given = {r.doc_id: r.text or "" for r in docs.collect()}
    got = quality.judged_texts(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        lines = [x for x in given[r.id].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", given[r.id])), len(lines) - len(set(lines)))


def test_many_declared_languages_cost_no_more_columns(spark):
    rows = [(i, f"text in tongue number x{i % 150}y " * 3, f"l{i % 150}", "h") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert language_id.known_language(docs, least=0.0).count() == 1500
    codes = spark.createDataFrame([("en-US",), ("EN",), (" en_gb ",), ("",), (None,), ("-",)], "c string")
    assert [r[0] for r in codes.select(language_id.language_code(codes.c)).collect()] == ["en", "en", "en", None, None, None]


def test_page_languages_use_all_evidence(spark, tmp_path):
    # Made-up pages: one says nothing, one declares the wrong language, one has no text at all.
    said = {"en": "the cat and the dog with this other thing", "de": "der hund und die katze mit einer anderen sache"}
    rows = [(i, f"http://h{i % 4}.{'uk' if i % 2 else 'at'}/x", f"<html lang='{'en-GB' if i % 2 else 'de'}'><p>{said['en' if i % 2 else 'de'] * 2}</p>") for i in range(80)]
    rows += [(80, "http://h1.uk/x", f"<html lang=de><p>{said['en'] * 5}"), (81, "http://new.at/", "<html><p>12"), (82, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.language for r in language_id.page_languages(spark, str(tmp_path)).collect()}
    assert {i: got[i] for i in range(82)} == {i: "en" if i % 2 else "de" for i in range(80)} | {80: "en", 81: "de"} and 82 in got


def test_clashing_columns_pass_every_stage(spark, folder):
    names = ["key", "part", "row", "facts", "_key", "_part", "_row", "_facts", "id", "words", "mix_shard", "block", "source_", "_source", "_lang", "host", "times", "n"]
    docs = common.read(spark, folder, "documents")
    wide = docs.selectExpr("*", *[f"'{c}' as `{c}`" for c in names])
    for stage in (language_id.known_language, jaccard_join.one_of_each, substring_dedup.without_passages,
                  lambda d: decontamination.clean_texts(d, common.read(spark, folder, "benchmark"))):
        out = stage(wide)
        assert out.columns == wide.columns and out.where("`_key` <> '_key' or `row` <> 'row'").isEmpty() and not out.isEmpty()
        assert out.select(docs.columns).exceptAll(stage(docs)).isEmpty()
    assert set(mixing.mixed(wide, mixing.rising).columns) == {*wide.columns, "mix_place"}
    assert quality.judged_texts(wide).count() == docs.count()


def test_pipeline_runs_all_stages(spark, folder):
    mix = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in mix.collect()}
    assert ids and not ids & {0, 1, 2, 3, 4, 20, 300, 301} and len(ids & {7, 302}) == 1
    assert {"mix_shard", "mix_place"} < set(mix.columns)


def test_labels_beyond_the_sample_are_not_read(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "x") for i in range(3000)], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, i % 2 if i % 3 else None) for i in range(3000)], "doc_id long, toxic int")
    got = toxicity.labelled_texts(docs, labels, sample=200).collect()
    assert 120 < len(got) < 300 and all(int(r.text.split()[1]) % 3 and r.toxic == int(r.text.split()[1]) % 2 for r in got)
