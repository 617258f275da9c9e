"""The catalog by film, titles one slip apart and recommendations, on small rows built here."""

from __future__ import annotations

import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinoscope.functions import bare_title, base_title, genre_tail
from kinoscope.operators import catalog, personal
from kinoscope.operators.near_titles import one_slip_apart
from tests.conftest import rows

DAY = 86_400
LISTING = "listing_id bigint, base_title string, version string, channel string, topic string, timestamp bigint, url_website string"


def _slip(a, b):
    """0 for equal texts, 1 if one slip turns ``a`` into ``b``, else None."""
    letters = sorted(set(a + b))
    near = {a[:i] + c + a[j:] for i in range(len(a) + 1) for j in (i, i + 1) for c in ["", *letters]}
    near |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return 0 if a == b else 1 if b in near else None


def test_titles_one_slip_apart_equal_brute_force(spark):
    rng = random.Random(1)
    words = sorted({"".join(rng.choice("abö𝄞") for _ in range(rng.randrange(5))) for _ in range(90)})
    frame = spark.createDataFrame([(w,) for w in words], "key string")
    got = one_slip_apart(frame.selectExpr("key as title", "key"), frame.selectExpr("key as query", "key"))
    want = [(a, b, _slip(a, b)) for a in words for b in words if a and b and _slip(a, b) is not None]
    assert rows(got, "title", "query", "distance") == sorted(want, key=repr)


def test_title_parts(spark):
    titles = ["A - Drama\nzweite Zeile", "A (Englisch) - Krimi (Englisch)", "A (Englisch) (Spanisch)\t(mit Untertitel) ", "A - Spielfilm, Norwegen 1998 (Englisch)", "A 2001", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, t string")
    got = rows(frame.select("i", base_title("t"), bare_title("t"), genre_tail("t")))
    assert got == [(0, "A", "A", " - Drama\nzweite Zeile"), (1, "A (Englisch)", "A", " - Krimi"), (2, "A (Englisch) (Spanisch)", "A", ""),
                   (3, "A", "A", " - Spielfilm, Norwegen 1998"), (4, "A 2001", "A 2001", ""), (5, None, None, None)]
    again = frame.select(base_title(base_title(base_title(base_title("t")))).alias("t"))
    assert rows(again) == rows(frame.select(bare_title("t")))


def test_stated_years_come_from_the_genre_tail(spark):
    titles = ["1984 - Spielfilm, USA 1956/1957 (Englisch)", "1984 - Drama 12345", "1984", "1984 - Drama 1957"]
    listings = spark.createDataFrame([(i, t) for i, t in enumerate([*titles, titles[0]])] + [(0, titles[0])], "listing_id bigint, title string")
    assert rows(catalog.stated_years(listings)) == [("1984", 1957, 3)]


@pytest.mark.parametrize("users, titles, counts", [(personal.SCORERS, personal.SCORED, personal.COUNTS), (2, 7, personal.COUNTS), (2, 30, 50)])
def test_recommendations_equal_a_count_over_users(spark, monkeypatch, users, titles, counts):
    monkeypatch.setattr(personal, "SCORERS", users)
    monkeypatch.setattr(personal, "SCORED", titles)
    monkeypatch.setattr(personal, "COUNTS", counts)
    rng = random.Random(2)
    stars = [(u, f"t{t}", c, rng.randint(1, 5)) for u in range(25) for t in range(30) for c in "KL" if rng.random() < 0.15]
    films = spark.createDataFrame([(f"t{t}", c, t % 4 + 0.5) for t in range(30) for c in "KL"], "title string, channel string, rating double")
    liked, rated = defaultdict(set), defaultdict(set)
    for u, t, _, s in stars:
        rated[u].add(t)
        if s >= 4:
            liked[u].add(t)
    want = []
    for u in range(25):
        score = {t: sum(len(liked[u] & liked[v]) for v in range(25) if v != u and t in liked[v]) for t in {f"t{t}" for t in range(30)} - rated[u]}
        best = sorted((-s, -(int(t[1:]) % 4), t) for t, s in score.items() if s)[:10]
        want += [(u, i, t, -s) for i, (s, _, t) in enumerate(best, 1)]
    got = personal.recommended_titles(spark.createDataFrame(stars, "user_id bigint, title string, channel string, user_rating int"), films)
    assert rows(got) == sorted(want, key=repr)


def test_a_title_that_everybody_likes_does_not_multiply_the_work(spark):
    """Everybody likes one title and five of their own, so 8,000 users have a score for 40,000 titles each."""
    own = spark.range(40_000).select((F.col("id") % 8_000).alias("user_id"), F.format_string("t%05d", "id").alias("title"))
    likes = own.union(spark.range(8_000).select("id", F.lit("all")))
    films = likes.select("title").distinct().withColumn("rating", F.lit(3.0))
    began = time.monotonic()
    got = personal.recommended_titles(likes.withColumn("user_rating", F.lit(5)), films).collect()
    assert time.monotonic() - began < 60
    assert len(got) == 80_000 and {r["score"] for r in got} == {1}
    assert [r["title"] for r in sorted(got) if r["user_id"] == 3] == [f"t{i:05d}" for i in range(11) if i != 3]


def test_scores_are_right_when_nearly_every_two_titles_are_liked_together(spark):
    """1,000 users like about 100 of 1,000 titles each."""
    n = 1_000
    likes = spark.range(100 * n).select((F.col("id") % n).alias("user_id"), F.format_string("t%04d", F.pmod(F.xxhash64("id"), F.lit(n))).alias("title")).distinct()
    films = spark.range(n).select(F.format_string("t%04d", "id").alias("title"), F.lit(3.0).alias("rating"))
    got = personal.recommended_titles(likes.withColumn("user_rating", F.lit(5)), films, k=1).toPandas()
    liked = np.zeros((n, n), np.float32)
    given = likes.toPandas()
    liked[given["user_id"], given["title"].str[1:].astype(int)] = 1
    together = liked.T @ liked
    np.fill_diagonal(together, 0)
    scores = np.where(liked == 1, 0, liked @ together)
    assert got.sort_values("user_id")["title"].str[1:].astype(int).tolist() == scores.argmax(axis=1).tolist()
