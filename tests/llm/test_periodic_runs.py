"""Periodic runs against a search through all periods, on texts made up here."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from kinoscope.llm.fingerprints import text_words
from kinoscope.llm.periodic_runs import periodic_runs, run_digests, text_runs


def brute_force(words, least=6, times=4):
    found = {}
    for period in range(1, len(words) // times + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + period >= max(least, times * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def some_text(rng, size):
    words = []
    while len(words) < size:
        words += [f"w{rng.randrange(rng.choice([1, 2, 6]))}" for _ in range(rng.randint(1, 6))] * rng.randint(1, 7)
        words = words[: len(words) - rng.randrange(3)]
    return words


def test_runs_of_many_texts_equal_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        texts = [some_text(rng, rng.randrange(60)) for _ in range(rng.randint(1, 5))]
        words, bounds = text_words([" ".join(t).encode() for t in texts])
        got = text_runs(words, np.repeat(np.arange(len(texts)), np.diff(bounds)), 6, 4)
        want = [(s + a, n, p) for t, a in zip(texts, bounds) for s, n, p in brute_force(t)]
        assert list(zip(*(x.tolist() for x in got))) == want


def test_documents_keep_one_period(spark):
    rng = random.Random(2)
    texts = [" ".join(some_text(rng, 80)) for _ in range(20)] + [None, "", " \n", "a", "a a a a a a", "a\ta  a a a", "x " * 30_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, runs int")
    found = {r.id: r for r in periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert len(found) == len(digests) == len(texts) + 1
    for i, text in enumerate([*texts[:-1], "", texts[0]]):
        if i == len(texts) - 1:
            continue
        words = (text or "").split()
        runs = brute_force(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert ([tuple(r) for r in found[i].runs], found[i].collapsed) == (runs, kept)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(digests[i])[1:] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                                         *(sha256(t.encode()).hexdigest() for t in (lines, kept)))
    long = digests[len(texts) - 1]
    assert (long.n_runs, long.start, long.length, long.period) == (1, 0, 30_000, 1)
    assert periodic_runs(docs.limit(0)).count() == 0
