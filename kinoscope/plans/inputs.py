"""Shared building blocks of the jobs: the week's listings, films and feeds.

Run parameters default to one weekly run: ``as_of`` (epoch seconds of the run,
2026-12-04 00:00 UTC), the minimum film length, the time zone of dates and the
personalised user.  Callers pass their own for other runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.operators import catalog, enrich, history, personal
from kinoscope.operators.common import checked_broadcast
from kinoscope.sources import feeds
from kinoscope.sources.history import scan_history
from kinoscope.sources.tables import Landed, table_path

AS_OF = 1796342400
MIN_DURATION = catalog.MIN_DURATION_SECONDS
TZ = "UTC"
USER_ID = 10000001
LISTING_COLUMNS = ["listing_id", "title", "channel", "topic", "timestamp", "duration", "url_website"]


@dataclass
class RunParams:
    """Parameters of one run."""

    as_of: int = AS_OF
    min_duration: int = MIN_DURATION
    tz: str = TZ
    user_id: int = USER_ID


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broadcast listings as delivered (re-delivered copies included)."""
    return Landed(spark, data_dir).broadcasts.select(*LISTING_COLUMNS)


def week_listings(spark: SparkSession, data_dir: str, p: RunParams = RunParams()) -> DataFrame:
    """Listings long enough and already broadcast at the run time."""
    return catalog.filter_not_future(
        catalog.filter_min_duration(listings(spark, data_dir), p.min_duration), p.as_of)


def chosen(spark: SparkSession, data_dir: str, p: RunParams = RunParams(),
           matched_only: bool = False) -> DataFrame:
    """The best version per (base title, channel) of the week's listings.

    With ``matched_only`` only listings that a configured search accepts count.
    """
    week = week_listings(spark, data_dir, p)
    if matched_only:
        week = catalog.match_sources(week, Landed(spark, data_dir).search_sources).drop("source_rank")
    return catalog.best_version(catalog.with_version(week))


def hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.first_search_hit(Landed(spark, data_dir).search_responses)


def page_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.page_facts(Landed(spark, data_dir).film_pages)


def metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.movie_metadata(page_facts(spark, data_dir))


def candidates(spark: SparkSession, data_dir: str, p: RunParams = RunParams(),
               matched_only: bool = False) -> DataFrame:
    """Candidate films, rated or not (see ``enrich.build_film_rows``)."""
    return enrich.build_film_rows(chosen(spark, data_dir, p, matched_only),
                                  hits(spark, data_dir), metadata(spark, data_dir), p.tz)


def films(spark: SparkSession, data_dir: str, p: RunParams = RunParams(),
          matched_only: bool = False) -> DataFrame:
    """The week's rated films, one per (title, channel)."""
    return enrich.filter_rated(candidates(spark, data_dir, p, matched_only)).drop("found")


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed film history; a first run has none, which is an empty one."""
    return scan_history(spark, table_path(data_dir, "film_history"))


def walked_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.walk_feeds(Landed(spark, data_dir).feed_pages)


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_entries(walked_feeds(spark, data_dir))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal.flatten_ratings(feed_entries(spark, data_dir))


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal.flatten_watchlist(feed_entries(spark, data_dir))


def feed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with any landed feed page."""
    return Landed(spark, data_dir).feed_pages.select("user_id").distinct()


def failed_feed_users(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    bad = feeds.failed_feeds(walked_feeds(spark, data_dir))
    if feed:
        bad = bad.filter(F.col("feed") == feed)
    return bad.select("user_id").distinct()


def derived_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, name, liked_count`` of every user whose ratings feed did not fail."""
    return personal.favourite_directors(ratings(spark, data_dir))


def all_favourite_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, source, name``: every hand-kept name for every feed user, plus derived names."""
    hand = Landed(spark, data_dir).hand_favourites
    users = feed_users(spark, data_dir)
    hand_rows = users.crossJoin(checked_broadcast(hand)).select("user_id", F.lit("hand").alias("source"), "name")
    derived = derived_favourites(spark, data_dir).select(
        "user_id", F.lit("derived").alias("source"), "name")
    return hand_rows.unionByName(derived)


def new_films(spark: SparkSession, data_dir: str, p: RunParams = RunParams()) -> DataFrame:
    return history.new_films(films(spark, data_dir, p), stored_history(spark, data_dir))
