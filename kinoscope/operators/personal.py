"""Personalisation: a user's own stars, watchlist hits and favourite directors.

Every operator works for all users at once (``user_id`` is a column), so one
job personalises a whole user base; a single user is a filter on the result.
Users whose feed failed contribute nothing from that feed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.functions import match_key, split_names
from kinoscope.operators.common import checked_broadcast
from kinoscope.operators.matching import substring_semi_join
from kinoscope.operators.ranking import highest, with_position
from kinoscope.session import materialize

MIN_STARS = 4
MIN_FILMS = 2
PAIRED = 256  # users, or films, in a block of pairs
PAIRS_A_TASK = 20_000_000  # of users and films
SCORERS = 16_384  # users in a block of scores
SCORED = 32_768  # titles in a block of scores
COUNTS = 16_000_000  # pairs of titles liked together that a block of scores is added up from


def flatten_watchlist(entries: DataFrame) -> DataFrame:
    """Wish entries: ``user_id, page_no, pos, feed_film_id, title, original_title, year, directors``."""
    return entries.filter(F.col("feed") == "wishes").select(
        "user_id", "page_no", "pos", "feed_film_id", "title", "original_title", "year", "directors")


def flatten_ratings(entries: DataFrame) -> DataFrame:
    """Rating entries: ``user_id, page_no, pos, stars, title, original_title, directors``."""
    return entries.filter(F.col("feed") == "ratings").select(
        "user_id", "page_no", "pos", "stars", "title", "original_title", "directors")


def filter_liked(ratings: DataFrame, min_stars: int = MIN_STARS) -> DataFrame:
    """Ratings with at least ``min_stars`` (missing stars count as 0) and a director."""
    return ratings.filter((F.coalesce(F.col("stars"), F.lit(0)) >= min_stars) & (F.col("directors") != ""))


def rating_lookup(ratings: DataFrame) -> DataFrame:
    """Stars per ``(user_id, title_key)``: each rating writes its stars under the key of
    its title, then of its original title (non-empty ones); the last write wins,
    even a null one.  A partially aggregated ``max`` over the feed position."""
    keyed = ratings.select(
        "user_id", "stars", "page_no", "pos",
        F.explode(F.array(
            F.struct(F.lit(0).alias("k"), F.when(F.col("title") != "", match_key("title")).alias("key")),
            F.struct(F.lit(1).alias("k"),
                     F.when(F.col("original_title") != "", match_key("original_title")).alias("key")),
        )).alias("w"))
    writes = keyed.filter(F.col("w.key").isNotNull())
    last = writes.groupBy("user_id", F.col("w.key").alias("title_key")).agg(
        F.max(F.struct("page_no", "pos", F.col("w.k").alias("k"), "stars")).alias("_last"))
    return last.select("user_id", "title_key", F.col("_last.stars").alias("stars"))


def favourite_directors(ratings: DataFrame, min_stars: int = MIN_STARS,
                        min_films: int = MIN_FILMS) -> DataFrame:
    """Per user, director names of at least ``min_films`` liked ratings.

    The director text is split at every comma and each part trimmed; every
    co-director counts fully and rating rows count, not distinct films."""
    names = filter_liked(ratings, min_stars).select("user_id", F.explode(split_names("directors")).alias("name"))
    counted = names.groupBy("user_id", "name").agg(F.count(F.lit(1)).alias("liked_count"))
    return counted.filter(F.col("liked_count") >= min_films).select(
        "user_id", "name", F.col("liked_count").cast("long"))


def watchlist_keys(watchlist: DataFrame) -> DataFrame:
    """Distinct ``(user_id, title_key)`` of the non-empty titles and original titles of wishes."""
    keys = watchlist.select("user_id", F.explode(F.array(
        F.when(F.col("title") != "", match_key("title")),
        F.when(F.col("original_title") != "", match_key("original_title")))).alias("title_key"))
    return keys.filter(F.col("title_key").isNotNull()).distinct()


def _film_title_keys(films: DataFrame) -> DataFrame:
    """Both loose keys a film can be found under: its base title, then its raw title."""
    return films.select(
        "title", "channel",
        F.explode(F.array(
            F.struct(F.lit(0).alias("prio"), match_key("title").alias("title_key")),
            F.struct(F.lit(1).alias("prio"), match_key("source_title").alias("title_key")),
        )).alias("k")).select("title", "channel", "k.prio", "k.title_key")


def watchlist_matches(films: DataFrame, keys: DataFrame) -> DataFrame:
    """``user_id, title, channel`` for films whose base or raw title key is on the
    user's watchlist; a film matching several wishes appears once per user."""
    film_keys = _film_title_keys(films).filter(F.col("title_key").isNotNull())
    hits = film_keys.join(keys, "title_key").select("user_id", "title", "channel")
    return hits.distinct()


def attach_user_ratings(films: DataFrame, lookup: DataFrame) -> DataFrame:
    """``user_id, title, channel, user_rating``: the user's stars under the film's base
    title, else under its raw title; only films with stars are listed."""
    film_keys = _film_title_keys(films).filter(F.col("title_key").isNotNull())
    rated = lookup.filter(F.col("stars").isNotNull())
    hits = film_keys.join(rated, "title_key")
    best = hits.groupBy("user_id", "title", "channel").agg(
        F.min(F.struct("prio", "stars")).alias("_b"))
    return best.select("user_id", "title", "channel", F.col("_b.stars").cast("int").alias("user_rating"))


def films_by_names(films: DataFrame, names: DataFrame, name_keys: tuple[str, ...] = ()) -> DataFrame:
    """Films whose director text contains one of the names, ignoring case.

    ``names`` holds ``name`` (used as stored, padding included) plus optional key
    columns (such as ``user_id``) that are carried to the output.  An empty name
    matches every film with directors; films without directors never match.
    """
    with_directors = films.filter(F.col("directors").isNotNull() & (F.col("directors") != ""))
    return substring_semi_join(with_directors, "directors", names, "name",
                               film_keys=("title", "channel"), name_keys=name_keys)


def everyone_with_films(users: DataFrame, films: DataFrame) -> DataFrame:
    """``user_id, title, channel``: every user with every film.

    Users and films are paired in blocks, so that a film's rows stand together and the
    same users follow each other film after film.  Columns like that take next to no space
    in a file, which matters as the rows grow with users times films.
    """
    def blocks(side: DataFrame, held: Column, name: str) -> tuple[DataFrame, int]:
        side = materialize(side.select(held.alias("_one")))
        total = side.count()
        number = F.pmod(F.xxhash64("_one"), F.lit(1 + total // PAIRED))
        return side.groupBy(number.alias(f"_{name}")).agg(F.sort_array(F.collect_list("_one")).alias(name)), total

    by_user, n_users = blocks(users, F.col("user_id"), "users")
    by_film, n_films = blocks(films, F.struct("title", "channel"), "films")
    tasks = max(films.sparkSession.sparkContext.defaultParallelism, n_users * n_films // PAIRS_A_TASK)
    return (by_film.repartition(tasks, "_films").crossJoin(checked_broadcast(by_user))
            .select("users", F.explode("films").alias("film")).select(F.explode("users").alias("user_id"), "film.title", "film.channel"))


def recommended_titles(stars: DataFrame, films: DataFrame, k: int = 10, min_stars: int = MIN_STARS) -> DataFrame:
    """``user_id, rank, title, score``: the ``k`` titles each user has not rated that users of like taste like most.

    ``stars`` come from ``attach_user_ratings``.  A title scores, for each other user who likes
    it, the number of titles that both like.  That sum is taken over titles instead of
    users: how many users like it together with each title that this user likes.

    A popular title is liked together with nearly all others, so a row for each user and scored
    title would be far too many.  Users and titles are therefore cut into blocks.  A task takes
    the likes of one block of users and what is liked together with them in one block of titles,
    adds up a user's scores as an array and keeps the best.
    """
    rated = materialize(stars.groupBy("user_id", "title").agg((F.max("user_rating") >= min_stars).alias("liked")))
    liked_titles = films.groupBy("title").agg(F.max("rating").alias("rating")).join(rated.where("liked"), "title", "left_semi")
    titles = materialize(with_position(liked_titles, [F.desc("rating"), F.col("title")], "place").select("title", "place"))  # ties go to the first place
    known = materialize(rated.join(titles, "title").select("user_id", "place", "liked"))
    likes = known.where("liked").select("user_id", "place")
    together = materialize(likes.join(likes.select("user_id", F.col("place").alias("other")), "user_id").where("place <> other")
                           .groupBy("place", "other").agg(F.count(F.lit(1)).cast("int").alias("users")))
    users = materialize(known.groupBy("user_id").agg(F.collect_list(F.when(F.col("liked"), F.col("place"))).alias("likes"), F.collect_list("place").alias("rated"))
                        .where(F.size("likes") > 0))
    blocks = max(films.sparkSession.sparkContext.defaultParallelism, users.count() // SCORERS)
    parts = 1 + max(titles.count() // SCORED, together.count() // COUNTS)
    width = 1 + titles.count() // parts
    part = F.floor(F.col("other") / width)
    counts = (together.groupBy("place", part.alias("part")).agg(F.collect_list(F.struct((F.col("other") - part * width).cast("int").alias("other"), "users")).alias("with"))
              .select("part", "place", F.col("with.other").alias("others"), F.col("with.users").alias("counts"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))
    scorers = users.select(F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")).alias("part"),
                           "user_id", "likes", "rated")
    best = (scorers.groupBy("block", "part").cogroup(counts.groupBy("block", "part"))
            .applyInPandas(_best_scores(k, width), "user_id bigint, place int, score bigint"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "place")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(titles, "place").select("user_id", "rank", "title", "score"))


def _best_scores(k: int, width: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` best scores of each user in one block of users and ``width`` titles.

    A row of ``lists`` says how many users like a title (``place``) together with ``others`` of the block.
    """
    def best_scores(key, users, lists):
        first = key[1] * width
        liked_with = {place: (others, counts) for place, others, counts in zip(lists["place"], lists["others"], lists["counts"])}
        places, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for likes, rated in zip(users["likes"], users["rated"]):
            scores = np.zeros(width, np.int64)
            for others, counts in (liked_with[place] for place in likes if place in liked_with):
                scores[others] += counts
            scores[rated[(rated >= first) & (rated < first + width)] - first] = 0
            best = highest(scores, k)
            places.append(best + first)
            found.append(scores[best])
        return pd.DataFrame({"user_id": users["user_id"].repeat([len(b) for b in found[1:]]).array, "place": np.concatenate(places), "score": np.concatenate(found)})

    return best_scores


def wishes_by_original_title(films: DataFrame, wishes: DataFrame) -> DataFrame:
    """``user_id, title, channel, original_title`` of films that a wish means by original title and a director.

    ``films`` carry the ``original_title`` of their search hit.  Titles and names compare
    loosely; films and wishes without an original title or a director match nothing.
    """
    def keyed(side: DataFrame) -> DataFrame:
        names = F.array_distinct(F.transform(F.split("directors", ","), match_key))
        return (side.withColumn("_key", match_key("original_title")).where("_key <> ''")
                .withColumn("_director", F.explode(names)).where("_director <> ''"))

    wished = keyed(wishes).select("user_id", "_key", "_director").distinct()
    return keyed(films).join(wished, ["_key", "_director"]).select("user_id", "title", "channel", "original_title").distinct()
