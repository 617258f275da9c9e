"""Data-quality checks over the landed lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.functions import added_date


def rating_drift(facts: DataFrame) -> DataFrame:
    """Films whose two latest rated crawls give different community ratings.

    ``facts`` are per-page facts (``enrich.page_facts``).  Per film id, among
    eligible pages whose first ``Movie`` block has a rating: the latest crawl and
    the one before it (by ``fetched_at``, then ``page_id``).  Columns: ``film_id,
    earlier_page_id, earlier_rating, latest_page_id, latest_rating, change``.
    Two partial aggregations and one join on the film id, so a film crawled very
    often never gathers in one task.
    """
    rated = (facts.filter(F.col("eligible") & F.col("facts.rating").isNotNull())
             .select("film_id", "page_id", "fetched_at", F.col("facts.rating").alias("rating")))
    latest = rated.groupBy("film_id").agg(F.max(F.struct("fetched_at", "page_id", "rating")).alias("_l"))
    earlier = (rated.join(latest.select("film_id", F.col("_l.page_id").alias("_lp")), "film_id")
               .filter(F.col("page_id") != F.col("_lp"))
               .groupBy("film_id").agg(F.max(F.struct("fetched_at", "page_id", "rating")).alias("_e")))
    both = latest.join(earlier, "film_id")
    return (both.filter(F.col("_l.rating") != F.col("_e.rating"))
            .select("film_id",
                    F.col("_e.page_id").alias("earlier_page_id"), F.col("_e.rating").alias("earlier_rating"),
                    F.col("_l.page_id").alias("latest_page_id"), F.col("_l.rating").alias("latest_rating"),
                    F.round(F.col("_l.rating") - F.col("_e.rating"), 6).alias("change")))


def unmatched_searches(queries: DataFrame, base_titles: DataFrame) -> DataFrame:
    """``kind, title``: searched queries that are no listed base title
    (``search_without_listing``) and listed base titles never searched
    (``listing_without_search``).  Inputs hold one column each: ``query`` and
    ``base_title``."""
    searched = queries.select(F.col("query").alias("title")).distinct()
    listed = base_titles.select(F.col("base_title").alias("title")).distinct()
    return (searched.join(listed, "title", "left_anti").select(F.lit("search_without_listing").alias("kind"), "title")
            .unionByName(listed.join(searched, "title", "left_anti")
                         .select(F.lit("listing_without_search").alias("kind"), "title")))


def channel_weeks(listings: DataFrame, rated: DataFrame, new: DataFrame) -> DataFrame:
    """Per channel and week (its Monday, UTC): listings, kept films, rated films and new films.

    ``listings`` are distinct and carry ``base_title`` and ``version``; ``rated`` and ``new``
    hold the (title, channel) of the rated films and of those not in the history yet.
    A film counts once in every week that lists it in a version that is kept.
    """
    monday = F.trunc(added_date("timestamp"), "week").alias("week_start")
    keyed = listings.select("channel", monday, "base_title", (F.col("version") != "skip").alias("kept"))
    films = keyed.groupBy("channel", "week_start", "base_title").agg(F.count(F.lit(1)).alias("n"), F.max("kept").alias("kept"))
    flags = (rated.select(F.col("title").alias("base_title"), "channel", F.lit(1).alias("rated"))
             .join(new.select(F.col("title").alias("base_title"), "channel", F.lit(1).alias("new")), ["base_title", "channel"], "left"))
    known = films.join(flags, ["base_title", "channel"], "left")

    def counted(flag: str) -> F.Column:
        return F.count(F.when(F.col("kept"), F.col(flag)))

    return known.groupBy("channel", "week_start").agg(
        F.sum("n").alias("listings"), counted("kept").alias("kept_films"), counted("rated").alias("rated_films"), counted("new").alias("new_films"))
