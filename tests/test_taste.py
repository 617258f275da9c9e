"""Predicted stars, on made-up users with known tastes."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from kinoscope.operators import taste
from tests.conftest import rows

RATING = "user_id bigint, stars int, title string, original_title string, directors string"
FILM = "title string, source_title string, channel string, directors string, rating double"
RATED = "user_id bigint, title string"
FILMS = 60


def _stars(user, film):
    """Even users like even films and dislike odd ones, odd users the other way round; every third user is one star stricter."""
    return (5 if (user + film) % 2 == 0 else 2) - (user % 3 == 0)


@pytest.fixture(scope="module")
def learnt(spark):
    rng = random.Random(4)
    kept = {(u, f) for u in range(40) for f in range(FILMS) if rng.random() < 0.5}
    given = [(u, _stars(u, f), f"Film {f}", "", f"Director {f % 6}") for u, f in sorted(kept)]
    return kept, taste.learn_taste(spark.createDataFrame([*given, (99, None, "Film 1", "", "")], RATING))


def test_held_out_stars_are_predicted(spark, learnt):
    kept, found = learnt
    films = spark.createDataFrame([(f"Film {f}", f"film {f} ", c, f"Director {f % 6}", 3.0) for f in range(FILMS) for c in "KL"], FILM)
    rated = spark.createDataFrame([(u, f"Film {f}") for u, f in kept], RATED)
    got = rows(taste.predicted_stars(films, rated, found, FILMS), "user_id", "title", "stars", "basis")
    held_out = {(u, f"Film {f}"): _stars(u, f) for u in range(40) for f in range(FILMS) if (u, f) not in kept}
    assert {(u, t) for u, t, *_ in got} == set(held_out) and {basis for *_, basis in got} == {"film"}
    error = sum(abs(stars - held_out[u, t]) for u, t, stars, _ in got) / len(got)
    assert error < 0.5  # always saying the mean is wrong by 1.5


def test_unrated_films_are_judged_by_their_directors(spark, learnt):
    films = spark.createDataFrame([("New A", "New A", "K", "director 2 , Nobody", 1.0), ("New B", "New B", "K", "Director 3", 5.0),
                                   ("New C", "New C", "K", None, 2.0), ("New D", "New D", "K", "", 2.5)], FILM)
    got = taste.predicted_stars(films, spark.createDataFrame([], RATED), learnt[1], 4).where("user_id IN (4, 5)")
    order = {(r["user_id"], r["rank"]): (r["title"], r["basis"]) for r in got.collect()}
    middle = {2: ("New D", None), 3: ("New C", None)}
    assert order == {(4, 1): ("New A", "directors"), (4, 4): ("New B", "directors"), (5, 1): ("New B", "directors"), (5, 4): ("New A", "directors")} | {
        (u, r): film for u in (4, 5) for r, film in middle.items()}


def test_each_user_gets_the_best_k_within_one_and_five_stars(spark, learnt):
    films = spark.createDataFrame([(f"Film {f}", None, "K", None, 3.0) for f in range(FILMS)], FILM)
    seen = spark.createDataFrame([], RATED)
    best, every = (taste.predicted_stars(films, seen, learnt[1], k) for k in (3, FILMS))
    assert rows(best) == rows(every.where("rank <= 3")) and best.count() == 40 * 3
    assert every.agg(F.min("stars") >= 1, F.max("stars") <= 5).first()[:] == (True, True)


def test_stars_given_by_chance_are_not_explained_by_taste(spark):
    rng = random.Random(6)
    given = [(u, rng.randint(1, 5), f"Film {f}", "", "") for u in range(60) for f in range(FILMS) if rng.random() < 0.3]
    found = taste.learn_taste(spark.createDataFrame(given, RATING))
    films = spark.createDataFrame([(f"Film {f}", None, "K", None, 3.0) for f in range(FILMS)], FILM)
    got = taste.predicted_stars(films, spark.createDataFrame([], RATED), found, FILMS)
    assert got.agg(F.stddev("stars")).first()[0] < 0.6  # the stars given deviate by 1.4


def test_odd_ratings(spark):
    films = spark.createDataFrame([("A", "A", "K", "X", 3.0)], FILM)
    seen = spark.createDataFrame([], RATED)
    assert rows(taste.predicted_stars(films, seen, taste.learn_taste(spark.createDataFrame([(1, None, "A", "", "")], RATING)), 5)) == []
    nameless = taste.learn_taste(spark.createDataFrame([(1, 4, "", "", ""), (1, 4, " ", None, None)], RATING))
    assert rows(taste.predicted_stars(films, seen, nameless, 5)) == [(1, 1, "A", 4.0, None, 3.0)]
    assert rows(taste.predicted_stars(films.limit(0), seen, nameless, 5)) == []


def test_blocks_do_not_change_what_is_predicted(spark, learnt, monkeypatch):
    films = spark.createDataFrame([(f"Film {f}", None, "K", None, f % 3 + 1.0) for f in range(FILMS)], FILM)
    seen = spark.createDataFrame([(u, f"Film {f}") for u, f in learnt[0]], RATED)
    whole = rows(taste.predicted_stars(films, seen, learnt[1], 5))
    monkeypatch.setattr(taste, "USERS", 3)
    monkeypatch.setattr(taste, "FILMS", 7)
    assert rows(taste.predicted_stars(films, seen, learnt[1], 5)) == whole != []


def test_many_users_are_held_against_many_films(spark):
    """20,000 users and 30,000 films make 600 million pairs; user 0 likes what the others dislike."""
    users = spark.range(20_000).select(F.col("id").alias("user_id"), F.lit(0.0).alias("offset"), F.array(F.when(F.col("id") == 0, 1.0).otherwise(-1.0)).alias("factors"))
    films = spark.range(30_000).select(F.format_string("f%05d", "id").alias("title"), F.lit("").alias("source_title"), F.lit("").alias("directors"), F.lit(3.0).alias("rating"), "id")
    known = films.select(F.struct(F.lit("film").alias("kind"), F.col("title").alias("name")).alias("trait"), F.lit(0.0).alias("offset"), F.array(F.col("id") / 30_000).alias("factors"))
    began = time.monotonic()
    got = taste.predicted_stars(films, spark.createDataFrame([], RATED), taste.Taste(3.0, users, known, 1), 2).collect()
    assert time.monotonic() - began < 60
    assert len(got) == 40_000
    assert {(r["user_id"], r["rank"]): (r["title"], r["stars"]) for r in got if r["user_id"] < 2} == {
        (0, 1): ("f29850", 4.0), (0, 2): ("f29851", 4.0), (1, 1): ("f00000", 3.0), (1, 2): ("f00001", 3.0)}
