"""How many stars users would give films, learnt from everybody's ratings.

A rating says something about the film, under each key it can be found by, and about its
directors; these are its traits.  The stars are explained by the overall mean, how
generous the user is, how well a trait is liked, and a matrix factorisation of what is
then left over: which users like which traits better than others do.  A film that nobody
has rated yet is judged by its directors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.functions import match_key, split_names
from kinoscope.operators.ranking import highest, with_position
from kinoscope.session import materialize

FACTORS = 8
STEADY = 5  # ratings at the mean that every user and trait is taken to have besides its own
USERS = 256  # in a block
FILMS = 65_536  # in a block


@dataclass
class Taste:
    """What was learnt: ``users`` (``user_id, offset, factors``) and ``traits`` (``trait, offset, factors``)."""

    mean: float
    users: DataFrame
    traits: DataFrame
    factors: int


def traits(*titles: str) -> Column:
    """Distinct traits of a row with these title columns and ``directors``: the non-empty keys and names."""
    def of_kind(kind: str, names: Column) -> Column:
        named = F.transform(F.filter(names, lambda n: n != ""), lambda n: F.struct(F.lit(kind).alias("kind"), n.alias("name")))
        return F.coalesce(named, F.array().cast("array<struct<kind:string,name:string>>"))

    return F.array_distinct(F.concat(of_kind("film", F.array(*[match_key(t) for t in titles])),
                                     of_kind("directors", F.transform(split_names("directors"), match_key))))


def learn_taste(ratings: DataFrame, factors: int = FACTORS, seed: int = 1) -> Taste:
    """Learn from ``flatten_ratings`` rows; without any stars nobody is known.

    Ratings without stars are left out; of repeated ratings of a film the mean counts.
    The factors are first learnt without a fifth of the ratings; how well they explain
    that fifth decides how much they count, so that chance likings count for little.
    """
    given = materialize(ratings.where("stars IS NOT NULL").select("user_id", F.col("stars").cast("double").alias("stars"), traits("title", "original_title").alias("traits"))
                        .withColumn("held_out", F.pmod(F.xxhash64("user_id", "traits"), F.lit(5)) == 0))
    mean = given.agg(F.avg("stars")).first()[0] or 0.0

    def offset(value: Column) -> Column:
        return (F.sum(value) / (F.count(F.lit(1)) + STEADY)).alias("offset")

    users = with_position(given.groupBy("user_id").agg(offset(F.col("stars") - mean)), [F.col("user_id")], "user")
    rest = materialize(given.join(users, "user_id").withColumn("trait", F.explode("traits"))
                       .groupBy("user", "trait").agg(F.avg(F.col("stars") - mean - F.col("offset")).alias("rest"), F.max("held_out").alias("held_out")))
    known = with_position(rest.groupBy("trait").agg(offset(F.col("rest"))), [F.col("trait")], "item")
    left = materialize(rest.join(known, "trait").select("user", "item", (F.col("rest") - F.col("offset")).cast("float").alias("rest"), "held_out"))
    none = F.array_repeat(F.lit(0.0), factors)
    if left.where("NOT held_out").isEmpty():  # hardly any stars, or only for films without a title or a director
        return Taste(mean, users.select("user_id", "offset", none.alias("factors")), known.select("trait", "offset", none.alias("factors")), factors)
    als = ALS(rank=factors, regParam=0.2, userCol="user", itemCol="item", ratingCol="rest", coldStartStrategy="drop", seed=seed)
    tried = als.fit(left.where("NOT held_out")).transform(left.where("held_out"))
    trust = tried.agg(F.sum(F.col("prediction") * F.col("rest")) / F.nullif(F.sum(F.col("prediction") ** 2), F.lit(0.0))).first()[0] or 0.0
    model = als.fit(left)

    def with_factors(side: DataFrame, found: DataFrame, number: str, name: str, weight: float) -> DataFrame:
        found = found.select(F.col("id").alias(number), F.transform("features", lambda x: x * F.lit(weight)).alias("factors"))
        return materialize(side.join(found, number, "left").select(name, "offset", F.coalesce("factors", none).alias("factors")))

    return Taste(mean, with_factors(users, model.userFactors, "user", "user_id", min(1.0, max(0.0, trust))),
                 with_factors(known, model.itemFactors, "item", "trait", 1.0), factors)


def film_appeal(films: DataFrame, taste: Taste) -> DataFrame:
    """``title, rating, basis, offset, factors`` of each distinct title of ``films``.

    ``basis`` names the traits that are known: those of the ``film`` itself, else its
    ``directors``, else none, which leaves the user's usual stars.
    """
    own = films.select("title", "rating", F.explode_outer(traits("title", "source_title")).alias("trait")).distinct()
    by_kind = own.join(taste.traits, "trait").groupBy("title", F.col("trait.kind").alias("basis")).agg(
        F.avg("offset").alias("offset"), vector_to_array(Summarizer.mean(array_to_vector("factors"))).alias("factors"))
    best = by_kind.groupBy("title").agg(F.max_by(F.struct("basis", "offset", "factors"), "basis").alias("best"))  # "film" sorts after "directors"
    return own.groupBy("title").agg(F.max("rating").alias("rating")).join(best, "title", "left").select("title", "rating", "best.*")


def predicted_stars(films: DataFrame, rated: DataFrame, taste: Taste, k: int) -> DataFrame:
    """``user_id, rank, title, stars, basis, rating``: the ``k`` most promising titles for each user who has given stars.

    ``films`` are a week's films, ``rated`` the stars users gave them already (from
    ``attach_user_ratings``), whose titles are left out.  Ties go to the higher community
    rating, then by title.  Every user is held against every film, a block of users and a
    block of films at a time, and only each user's best films of a block become rows.
    """
    appeal = materialize(with_position(film_appeal(films, taste), [F.desc("rating"), F.col("title")], "place"))  # ties go to the first place
    seen = (rated.select("user_id", "title").distinct().join(appeal.select("title", "place"), "title")
            .groupBy("user_id").agg(F.collect_list("place").alias("seen")))
    blocks = max(films.sparkSession.sparkContext.defaultParallelism, taste.users.count() // USERS)
    users = (taste.users.join(seen, "user_id", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<int>")))
             .groupBy(F.pmod(F.xxhash64("user_id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("user_id", "offset", "factors", "seen")).alias("u"))
             .select("u.user_id", F.col("u.offset").alias("usual"), F.flatten("u.factors").alias("likes"), "u.seen").repartition(blocks))
    judged = F.struct("place", F.coalesce("offset", F.lit(0.0)).alias("offset"), F.coalesce("factors", F.array_repeat(F.lit(0.0), taste.factors)).alias("factors"))
    parts = (appeal.groupBy(F.floor(F.col("place") / FILMS).alias("part")).agg(F.sort_array(F.collect_list(judged)).alias("f"))
             .select("f.place", "f.offset", F.flatten("f.factors").alias("factors")).repartition(1 + appeal.count() // (4 * FILMS)))
    best = (users.hint("shuffle_replicate_nl").crossJoin(parts)
            .mapInPandas(_most_promising(taste.mean, taste.factors, k), "user_id bigint, place int, hundredths int"))
    order = Window.partitionBy("user_id").orderBy(F.desc("hundredths"), "place")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(appeal, "place")
            .select("user_id", "rank", "title", (F.col("hundredths") / 100).alias("stars"), "basis", "rating"))


def _most_promising(mean: float, factors: int, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The ``k`` films of a block with the most stars expected, for each user of a block; a row holds one block of each."""
    def most_promising(batches):
        for batch in batches:
            for pair in batch.itertuples(index=False):
                traits, first = pair.factors.reshape(-1, factors), pair.place[0]
                for user, usual, likes, seen in zip(pair.user_id, pair.usual, pair.likes.reshape(-1, factors), pair.seen):
                    stars = np.clip(mean + usual + (pair.offset + traits @ likes), 1, 5)
                    hundredths = np.floor(stars * 100 + (0.5 + 1e-9)).astype(np.int16)  # halves go up, also those stored a hair too low
                    hundredths[seen[(seen >= first) & (seen < first + len(stars))] - first] = 0
                    best = highest(hundredths, k)
                    yield pd.DataFrame({"user_id": user, "place": pair.place[best], "hundredths": hundredths[best]})

    return most_promising
