"""Personalisation jobs over all users' feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoscope.operators import history, personal, reports, taste
from kinoscope.operators.ranking import with_position
from kinoscope.plans import inputs
from kinoscope.plans.inputs import USER_ID
from kinoscope.session import materialize, work_dir
from kinoscope.sources import exports
from kinoscope.sources.tables import Landed


def flatten_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.watchlist(spark, data_dir)


def flatten_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.ratings(spark, data_dir)


def filter_liked(spark: SparkSession, data_dir: str, min_stars: int = personal.MIN_STARS) -> DataFrame:
    liked = personal.filter_liked(inputs.ratings(spark, data_dir), min_stars)
    return liked.select("user_id", "page_no", "pos", "stars", "directors")


def rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal.rating_lookup(inputs.ratings(spark, data_dir))


def favourite_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.derived_favourites(spark, data_dir)


def refresh_favourite_directors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Derive every user's favourite directors and publish them as sorted JSON name
    lists; return the derived rows."""
    derived = inputs.derived_favourites(spark, data_dir)
    exports.write_name_lists(derived, out_dir or work_dir(spark, "favourites"), "favourites")
    return derived


def scan_favourites(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read back the published favourite-name lists (publishing them first when
    ``out_dir`` holds none): ``user_id, pos, name``."""
    root = out_dir or work_dir(spark, "favourites")
    current = exports.current_publication(spark, root)
    if current is None:
        exports.write_name_lists(inputs.derived_favourites(spark, data_dir), root, "favourites")
        current = exports.current_publication(spark, root)
    return exports.read_name_lists(spark, current)


def sort_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's derived names in code-point order with their position."""
    derived = inputs.derived_favourites(spark, data_dir)
    ranked = with_position(derived, [F.col("name").asc()], name="rank", group=["user_id"])
    return ranked.select("user_id", "rank", "name")


def preview_ratings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` ratings with a director of every user, in feed order."""
    rated = inputs.ratings(spark, data_dir).filter(F.col("directors") != "")
    w = Window.partitionBy("user_id").orderBy("page_no", "pos")
    first = rated.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return first.select("user_id", F.col("rank").cast("int"), "title", "directors", "stars")


def watchlist_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal.watchlist_keys(inputs.watchlist(spark, data_dir))


def watchlist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = personal.watchlist_keys(inputs.watchlist(spark, data_dir))
    return personal.watchlist_matches(inputs.films(spark, data_dir), keys)


def attach_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = personal.rating_lookup(inputs.ratings(spark, data_dir))
    return personal.attach_user_ratings(inputs.films(spark, data_dir), lookup)


def personalise(films: DataFrame, spark: SparkSession, data_dir: str, user_id: int) -> DataFrame:
    """Films with ``user_rating`` and ``on_watchlist`` for one user; a user with a
    failed feed gets neither."""
    failed = inputs.failed_feed_users(spark, data_dir).filter(F.col("user_id") == user_id)
    ratings = inputs.ratings(spark, data_dir).filter(F.col("user_id") == user_id)
    wishes = inputs.watchlist(spark, data_dir).filter(F.col("user_id") == user_id)
    stars = personal.attach_user_ratings(films, personal.rating_lookup(ratings)).drop("user_id")
    on_list = (personal.watchlist_matches(films, personal.watchlist_keys(wishes))
               .select("title", "channel", F.lit(True).alias("_on")))
    any_failed = failed.agg(F.count(F.lit(1)).alias("_failed"))
    out = (films.join(stars, ["title", "channel"], "left")
           .join(on_list, ["title", "channel"], "left")
           .crossJoin(F.broadcast(any_failed)))
    ok = F.col("_failed") == 0
    return (out.withColumn("user_rating", F.when(ok, F.col("user_rating")).cast("int"))
            .withColumn("on_watchlist", ok & F.coalesce(F.col("_on"), F.lit(False)))
            .drop("_on", "_failed"))


def personalise_films(spark: SparkSession, data_dir: str, user_id: int = USER_ID,
                      out_dir: str | None = None) -> DataFrame:
    """The week's rated films for one user: own stars and watchlist flag.  Also
    publishes the user's derived favourite names as a sorted JSON list."""
    films = inputs.films(spark, data_dir)
    derived = inputs.derived_favourites(spark, data_dir).filter(F.col("user_id") == user_id)
    exports.write_name_lists(derived, out_dir or work_dir(spark, "favourites"), "favourites")
    return personalise(films, spark, data_dir, user_id).select("title", "channel", "user_rating", "on_watchlist")


def films_by_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated films whose director text contains a hand-kept favourite name."""
    films = inputs.films(spark, data_dir)
    names = Landed(spark, data_dir).hand_favourites
    hits = personal.films_by_names(films, names)
    return films.join(hits, ["title", "channel"], "left_semi").select("title", "channel", "directors")


def rank_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    films = inputs.films(spark, data_dir)
    hits = personal.films_by_names(films, Landed(spark, data_dir).hand_favourites)
    matched = films.join(hits, ["title", "channel"], "left_semi")
    return reports.rank_favourites(matched).select("rank", "title", "channel", "directors", "rating")


def all_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.all_favourite_names(spark, data_dir)


def favourite_films_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed user, the rated films by any of the user's favourite names.

    Hand-kept names are the same for every user, so their films are matched
    once and paired with every feed user (that pairing is the size of the
    result).  Names derived per user are held only against the films that the
    hand-kept names did not already give, so nothing of that size is shuffled.
    """
    films = materialize(inputs.films(spark, data_dir))
    hand_films = materialize(personal.films_by_names(films, Landed(spark, data_dir).hand_favourites))
    derived = inputs.derived_favourites(spark, data_dir).select("user_id", "name")
    others = films.join(hand_films, ["title", "channel"], "left_anti")
    derived_only = personal.films_by_names(others, derived, name_keys=("user_id",))
    everyone = personal.everyone_with_films(inputs.feed_users(spark, data_dir), hand_films)
    return everyone.unionByName(derived_only.select("user_id", "title", "channel"))


def new_watchlist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    films = inputs.films(spark, data_dir)
    keys = personal.watchlist_keys(inputs.watchlist(spark, data_dir))
    matches = personal.watchlist_matches(films, keys)
    new = history.new_films(films, inputs.stored_history(spark, data_dir)).select("title", "channel", "rating")
    return matches.join(new, ["title", "channel"], "inner").select("user_id", "title", "channel", "rating")


def rank_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    films = inputs.films(spark, data_dir)
    keys = personal.watchlist_keys(inputs.watchlist(spark, data_dir))
    matches = personal.watchlist_matches(films, keys)
    stars = personal.attach_user_ratings(films, personal.rating_lookup(inputs.ratings(spark, data_dir)))
    rows = (matches.join(stars, ["user_id", "title", "channel"], "left")
            .join(films.select("title", "channel", "rating", "duration_min", "first_listing_id"),
                  ["title", "channel"]))
    ranked = reports.rank_watchlist(rows)
    return ranked.select("user_id", "rank", "title", "channel", "user_rating", "rating")


def recommend_films(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every user, the available films they have not rated that users of like taste like most."""
    films = materialize(inputs.films(spark, data_dir))
    stars = materialize(personal.attach_user_ratings(films, personal.rating_lookup(inputs.ratings(spark, data_dir))))
    return personal.recommended_titles(stars, films, k)


def missed_watchlist_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist films that are available under another title, found by original title and director."""
    films = materialize(inputs.films(spark, data_dir))
    wishes = materialize(inputs.watchlist(spark, data_dir))
    originals = inputs.hits(spark, data_dir).select(F.col("query").alias("title"), "original_title")
    meant = personal.wishes_by_original_title(films.join(originals, "title"), wishes)
    known = personal.watchlist_matches(films, personal.watchlist_keys(wishes))
    return meant.join(known, ["user_id", "title", "channel"], "left_anti")


def predict_user_stars(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """For every user who has given stars, the new films of the week that should please them most, with the stars expected."""
    ratings = materialize(inputs.ratings(spark, data_dir))
    films = materialize(inputs.new_films(spark, data_dir))
    rated = personal.attach_user_ratings(films, personal.rating_lookup(ratings))
    return taste.predicted_stars(films, rated, taste.learn_taste(ratings), k)
