"""Vector searches against brute force, on small vectors made up here."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from kinoscope.llm import hard_negatives, vectors

SCHEMA = "vec_id long, label int, vector array<float>, embedding array<float>, region int"


@pytest.fixture(scope="module")
def made_up(spark):
    """Clusters, one vector that a third of the rows share, unusable rows, a repeated row, unlike lengths and clashing columns."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20))
    rows = []
    for i in range(900):
        x = centres[0] if i % 3 == 0 else centres[i % 6] + rng.normal(size=20) * (0.05 if i % 2 else 1)
        rows.append((i, int(rng.integers(0, 4)), None, [float(np.float32(v)) for v in x[: 17 if i % 50 == 1 else 20]], 7))
    rows += [(900, 1, None, None, 1), (901, 1, None, [1.0, None], 1), (902, 2, None, [float("nan")], 1), (903, 2, None, [float("inf")] * 20, 1),
             (904, None, None, [1.0] * 20, 1), (905, 3, None, [], 1), (None, 1, None, [1.0], 1), rows[10]]
    return spark.createDataFrame(rows, SCHEMA)


def usable(frame):
    rows = {r.vec_id: r for r in frame.collect() if r.vec_id is not None and r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)}
    table = np.zeros((len(rows), 20), np.int64)
    for i, r in enumerate(rows.values()):
        table[i, : len(r.embedding)] = np.floor(256 * np.array(r.embedding, np.float64))
    return np.array(list(rows)), table, [r.label for r in rows.values()]


@pytest.mark.parametrize("block", [None, 100])
def test_hard_negatives_equal_brute_force(made_up, block, monkeypatch):
    if block:  # labels and negatives then lie in several blocks
        whole = vectors.search_in_blocks
        monkeypatch.setattr(hard_negatives, "search_in_blocks", lambda *args: whole(*args, block, 7))
    ids, table, labels = usable(made_up)
    want = set()
    for i in np.flatnonzero(ids % 20 == 0):
        scores = table @ table[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i and labels[j] is not None]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            near = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            want |= {(ids[i], ids[p], k, ids[j], scores[p], scores[j]) for k, j in enumerate(near, 1)}
    got = hard_negatives.hard_negatives(made_up, made_up.vec_id % 20 == 0).collect()
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want
