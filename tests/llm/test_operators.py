"""Corpus operators against brute force, round trips and held-out labels, on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinoscope.llm import (chat, common, decontamination, jaccard_join, language_id, mixing, quality, substring_dedup, token_counts,
                           toxicity, wrappers)
from kinoscope.llm.groups import connected

SCHEMA = "doc_id long, text string, lang string, source string, key string, hash long"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, ties, repeated rows, nulls and one long text."""
    rng = random.Random(5)
    words = [a + b for a in "bdfgklmn" for b in ("a", "e", "io", "ur")]
    def some(n):
        return [rng.choice(words) + rng.choice(words) for _ in range(n)]
    passage, base = some(40), some(120)
    out = [" ".join(some(rng.randint(1, 90))) for _ in range(30)]
    out += [" ".join(base), " ".join(base), " ".join([*base[:-3], *some(3)]), " ".join([*some(3), *base[3:]])]
    out += [" ".join([*some(20), *passage, *some(9)]), "  ".join([*some(2), *passage]) + "\n", " ".join(some(6) * 30)]
    return [*out, None, "", " \t\n", "a", "a", "x y \u0085 z", " ".join(some(20_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, "other", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[4], None, None, None, None)], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_equal_brute_force(docs):
    rows = [(r.doc_id, split(r.text)) for r in docs.collect()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = Counter()
    for ident, w in rows:
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        want[ident, len(w), len(gone), sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()).hexdigest()] += 1
    for levels in (1, 2, 3):
        got = substring_dedup.repeated_passages(docs, levels=levels)
        assert Counter(map(tuple, got.select("id", "n_words", "n_removed", "kept_sha256").collect())) == want


def test_cut_texts_keep_the_other_words(docs):
    left = {r.doc_id: r.text for r in substring_dedup.without_passages(docs).collect()}
    found = {r.id: r for r in substring_dedup.repeated_passages(docs).collect()}
    for ident, text in left.items():
        assert sha256(" ".join(split(text)).encode()).hexdigest() == found[ident].kept_sha256
    assert set(found) - set(left) == {i for i, r in found.items() if r.n_words and r.n_words == r.n_removed}


def test_similar_texts_equal_brute_force(docs):
    rows = [(r.doc_id, split(r.text)) for r in docs.collect()]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    def near(a, b):
        return bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    want = sorted((str(rows[i][0]), sum(near(a, b) for j, b in enumerate(sets) if i != j)) for i, a in enumerate(sets))
    got = jaccard_join.similar_texts(docs).collect()
    assert sorted((str(r.id), r.n_links) for r in got) == want
    groups = defaultdict(list)
    for r in jaccard_join.one_of_each(docs).collect():
        groups[r.text].append(r.doc_id)
    assert all(len(ids) == 1 for text, ids in groups.items() if split(text))


def test_pairs_at_the_limit_are_found_at_every_depth(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1000):  # 196 n-grams of the shorter text lie in the 245 of the longer one
        words = [f"w{rng.randrange(10_000)}" for _ in range(249)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:200]))]
    found = jaccard_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), small=1)
    assert found.where("n_links <> 1").count() == 0


def test_every_link_joins_its_groups(spark):
    """Nodes made up so that the only link between two pairs is not one to the lowest neighbour of either end."""
    tokens = {b"a": range(0, 10), b"c": range(3, 13), b"d": range(6, 16), b"b": range(9, 19)}  # a chain a-c-d-b
    rows = [(0, node, list(t), 1) for node, t in tokens.items()]
    members = spark.createDataFrame(rows, "bucket int, node binary, tokens array<long>, weight long")
    for block in (100, 2):
        found = jaccard_join.links(members, 0.5, block)
        roots = {bytes(r.node): bytes(r.root) for r in connected(found.select("a", "b")).collect()}
        assert roots == dict.fromkeys(tokens, b"a")
        weights = found.groupBy("a").sum("weight").collect()
        assert {bytes(r[0]): r[1] for r in weights} == {b"a": 1, b"b": 1, b"c": 2, b"d": 2}


def test_contained_items_equal_brute_force(spark, docs, texts):
    items = [("a", " ".join(split(texts[34])[15:45])), ("b", texts[35]), ("c", "A"), ("d", None), ("e", "..."), (None, texts[0]), ("a2", texts[1].upper())]
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    def plain(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(low))
    windows = [(name, w[i : i + 10]) for name, text in items for w in [plain(text)] if w for i in range(max(1, len(w) - 9))]
    want = {}
    for r in docs.collect():
        w, hit, names = plain(r.text), set(), set()
        for name, window in windows:
            for i in range(len(w) - len(window) + 1) if len(w) < 1000 else ():
                if w[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    names |= {name} - {None}
        want[r.doc_id] = (len(w), len(hit), sorted(names))
    got = decontamination.contaminated_texts(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want


def test_shares_and_tree():
    shares = mixing.capped_shares({"a": 10, "b": 1000, None: 0}, {"a": 3, "b": 1, None: 2}, 1010, 3)
    assert shares == {"a": 30.0, "b": 980.0, None: 0.0}
    dealt = mixing.split_tree(np.array([1000, 3, 0]), 7, 1)
    assert dealt.sum(axis=0).tolist() == [1000, 3, 0] and np.ptp(dealt.sum(axis=1)) <= 3


def test_mix_meets_its_targets_and_repeats(docs):
    first, again = (mixing.mixed(docs.where("length(text) < 1000"), mixing.rising, shards=4) for _ in range(2))
    assert sorted(map(repr, first.collect())) == sorted(map(repr, again.collect()))
    assert first.columns == [*docs.columns, "mix_shard", "mix_place"]
    words = defaultdict(int)
    for r in first.collect():
        words[r.source] += len(split(r.text))
    rows, *_ = mixing.mixing_plan(docs.where("length(text) < 1000"), mixing.rising)
    for r in rows.select("source", "target").distinct().collect():
        assert abs(words[r.source] - r.target) <= 0.1 * r.target


def test_language_follows_all_evidence(spark):
    # Made-up sentences in two languages; one declares the wrong language, one has no letters.
    rows = [(i, "the cat and the dog with this other thing" if i % 2 else "der hund und die katze mit einer anderen sache", "en" if i % 2 else "de", f"h{i % 4}") for i in range(60)]
    rows += [(60, rows[1][1] * 5, "de", "h1"), (61, "12 34", "de", "h0"), (62, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.lang for r in language_id.known_language(docs).collect()}
    assert kept == {i: "en" if i % 2 else "de" for i in range(60)} | {60: "en"}


def test_rare_languages_have_a_model(spark):
    # Made-up sentences: a language of 6 rows among 3000.
    common = ["the cat and the dog with this other thing", "der hund und die katze mit einer anderen sache"]
    rows = [(i, f"{common[i % 2]} " * 3, ("en", "de")[i % 2], "a") for i in range(3000)] + [(i, "kissa ja koira sekä jokin muu asia " * 3, "fi", "a") for i in range(3000, 3006)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in language_id.known_language(docs).where("lang = 'fi'").collect()} == set(range(3000, 3006))


def test_statistics_equal_brute_force_and_junk_is_rejected(spark, docs):
    for r in quality.judged_texts(docs).collect():
        text = next(d.text for d in docs.collect() if d.doc_id == r.id) if r.id is not None else None
        if r.id is None or len(text or "") > 50_000:
            continue
        w = split(text)
        seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        twice = {k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(twice))
        assert r.base_failed == (len(w) < 10 or 100 * len(twice) > 20 * len(w)) and not (r.base_failed and r.kept)
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["lorem", "ipsum", "dolor", "sit"]) + str(rng.random())[2:5] + ("%$#" if i < 5 else "") for _ in range(50)), "x", "y") for i in range(200)]
    got = quality.judged_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.id for r in got.where("not kept").collect()} == {0, 1, 2, 3, 4}


def test_main_text_without_chrome_and_template(spark):
    def page(i):
        return (f"<html><head><title>T</title></head><body><header>Site {i}</header><nav><ul><li>Menu</ul></nav><div class='top-ad'>Buy {i}</div>"
                f"<article><h1>Head {i}</h1><p>One&amp;two {i}<br>next\n line<p>Read more on our site<div class=comments><p>Nice {i}</p></div></article>"
                f"<script>var a='<p>no</p>'</script><footer>c {i}")
    rows = [(i, "http://a.example/x", page(i)) for i in range(12)] + [(20, "http://b.example/", page(1)), (21, None, None), (22, "odd", "plain <b>text</b>"), (23, "http://c.example", "")]
    got = {r.id: r.text for r in wrappers.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Head 3\n\nOne&two 3 next line"  # the last paragraph is the same on all pages of the host
    assert got[20] == "Head 1\n\nOne&two 1 next line\n\nRead more on our site"
    assert (got[21], got[22], got[23]) == ("", "plain text", "")


def test_copies_of_a_page_count_once_however_the_table_is_cut(spark, monkeypatch):
    monkeypatch.setattr(common, "SLICE_BYTES", 1)  # every row is worked on alone
    rows = [(i, "http://a.example/x", f"<article><h1>Same</h1><p>The same article{'' if i < 15 else i}</article>") for i in range(17)] + [(0, "http://a.example/x", "<article><p>Repeated row</article>")] * 12
    got = wrappers.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), least=4).collect()
    assert sorted(r.text for r in got) == ["Repeated row"] * 12 + sorted(f"Same\n\nThe same article{'' if i < 15 else i}" for i in range(17))


def test_each_layout_of_a_host_has_its_own_template(spark):
    def page(i):
        if i % 3 == 0:
            return "" if i % 2 else "<p>Not found"
        body = f"<h1>Head {i}</h1><p>Text {i}</p>"
        return f"<div class=old>{body}<p>Old site</p></div>" if i % 3 == 1 else f"<main><section>{body}</section><section><p>New site</p></section></main>"
    rows = [(i, "http://a.example/x", page(i)) for i in range(36)]
    got = {r.id: r.text for r in wrappers.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i}\n\nText {i}" if i % 3 else "" if i % 2 else "Not found" for i in range(36)}


def test_lexicon_folds_look_alikes_and_spares_phrases(spark):
    lexicon = toxicity.Lexicon({" idiot ": 3.0}, ("idiot proof",), (-2.0, 1.0, 0.5))
    assert lexicon.score("you 1dіot") > 0.5 > lexicon.score("an idiot proof lock") == lexicon.score(None)
    # Made-up labels: an insult marks the toxic texts.
    rows = [(i, f"word{i % 7} other{i % 5} " + ("m0ron" if i % 4 == 0 else "friend"), int(i % 4 == 0)) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learnt = toxicity.learn_lexicon(frame.where("doc_id < 100"), frame.text, frame.toxic)
    got = {r.id: r.score >= 0.5 for r in toxicity.toxicity(frame, learnt).collect()}
    assert got == {i: bool(t) for i, _, t in rows}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\nb"]), st.text("<|im_start>\\/s[INST]\n ", max_size=30)), max_size=4))
def test_chat_template_round_trip(turns):
    text, mask = chat.render(turns)
    assert chat.parse(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in mask] == [t for role, t in turns if role == "assistant"]


def test_events_fold_into_final_messages(spark):
    rows = [(1, 0, "message", None, "user", "hi"), (1, 1, "delta", None, "assistant", "he"), (1, 2, "delta", None, "assistant", "llo"),
            (1, 3, "regenerate", 1, None, None), (1, 4, "message", None, "assistant", "hey"), (1, 5, "edit", 0, None, "hi!"), (2, None, None, None, None, None)]
    events = spark.createDataFrame(rows, "conv long, seq long, kind string, target int, role string, text string")
    got = {r.conv: chat.parse(r.formatted) for r in chat.formatted_chats(events).collect()}
    assert got == {1: [("user", "hi!"), ("assistant", "hey")], 2: [("", "")]}


def test_token_counts_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(3)
    want, files = {}, []
    for name, size in (("a", 1000), ("b", 0), ("c", 1), ("d", 64)):
        ids = rng.integers(0, 5 if name != "d" else 1, size).astype("<u2") + (name == "d")
        (tmp_path / name).write_bytes(ids.tobytes())
        files.append((str(tmp_path / name), ids.nbytes))
        parts = "".join("|" if t == 0 else "." for t in ids).split("|")
        for i, part in enumerate(parts if parts[-1] else parts[:-1]):
            want[files[-1][0], i] = len(part)
    got = token_counts.document_tokens(spark.createDataFrame(files, "path string, length long"), 0, block_tokens=16)
    assert {(r.path, r.ordinal): r.n_tokens for r in got.collect()} == want


def test_empty_tables(docs):
    none = docs.limit(0)
    for made in (substring_dedup.repeated_passages(none), jaccard_join.similar_texts(none), decontamination.contaminated_texts(none, none, item_col="doc_id"),
                 language_id.known_language(none), quality.judged_texts(none), mixing.mixed(none, mixing.rising),
                 wrappers.page_texts(none.selectExpr("doc_id page_id", "lang url", "text html"))):
        assert made.count() == 0
