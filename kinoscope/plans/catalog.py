"""Catalog jobs: title cleaning, version choice, search matching and caps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.functions import added_date, added_text, base_title as base_title_of
from kinoscope.functions import duration_minutes as minutes_of
from kinoscope.functions import version_class as version_of
from kinoscope.operators import catalog
from kinoscope.plans.inputs import AS_OF, MIN_DURATION, RunParams, listings, week_listings
from kinoscope.sources.tables import Landed


def _distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.distinct_listings(listings(spark, data_dir))


def base_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw title with its base title."""
    titles = Landed(spark, data_dir).broadcasts.select("title").distinct()
    return titles.select("title", base_title_of("title").alias("base_title"))


def version_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw title with its version class."""
    titles = Landed(spark, data_dir).broadcasts.select("title").distinct()
    return titles.select("title", version_of("title").alias("version"))


def drop_skipped_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = catalog.drop_skipped_versions(_distinct(spark, data_dir))
    return kept.select("listing_id", "title", "version")


def filter_min_duration(spark: SparkSession, data_dir: str, min_duration: int = MIN_DURATION) -> DataFrame:
    return catalog.filter_min_duration(_distinct(spark, data_dir), min_duration).select("listing_id", "duration")


def filter_not_future(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    return catalog.filter_not_future(_distinct(spark, data_dir), as_of).select("listing_id", "timestamp")


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(spark, data_dir).select("listing_id", "duration", minutes_of("duration").alias("duration_min"))


def added_dates(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Broadcast day of each listing in ``tz``, as a date and as ``dd.MM.yyyy`` text."""
    day = added_date("timestamp", tz)
    return _distinct(spark, data_dir).select("listing_id", day.alias("added_on"),
                                             added_text(day).alias("added_text"))


def best_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best version per (base title, channel) over all listings, no filters."""
    best = catalog.best_version(catalog.with_version(listings(spark, data_dir)))
    return best.select("base_title", "channel", "listing_id", "title", "version", "timestamp",
                       "first_listing_id")


def latest_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.latest_per_version(catalog.with_version(listings(spark, data_dir)))


def version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    all_listings = listings(spark, data_dir)
    return catalog.version_stats(all_listings, catalog.best_version(catalog.with_version(all_listings)))


def match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings matched to the configured searches (no duration or time filter)."""
    matched = catalog.match_sources(_distinct(spark, data_dir), Landed(spark, data_dir).search_sources)
    return matched.select("source_rank", "listing_id", "channel", "topic")


def _newest(spark: SparkSession, data_dir: str, n: int, p: RunParams) -> DataFrame:
    week = catalog.distinct_listings(week_listings(spark, data_dir, p))
    matched = catalog.match_sources(week, Landed(spark, data_dir).search_sources)
    return catalog.newest_per_source(matched, n)


def newest_per_source(spark: SparkSession, data_dir: str, n: int = catalog.LISTINGS_PER_SOURCE,
                      as_of: int = AS_OF, min_duration: int = MIN_DURATION) -> DataFrame:
    newest = _newest(spark, data_dir, n, RunParams(as_of=as_of, min_duration=min_duration))
    return newest.select("source_rank", F.col("rank").cast("int"), "listing_id", "timestamp")


def union_sources(spark: SparkSession, data_dir: str, n: int = catalog.LISTINGS_PER_SOURCE,
                  as_of: int = AS_OF, min_duration: int = MIN_DURATION) -> DataFrame:
    """Per-search results stacked in search order, ``pos`` = rank within the search."""
    newest = _newest(spark, data_dir, n, RunParams(as_of=as_of, min_duration=min_duration))
    return newest.select("source_rank", F.col("rank").cast("int").alias("pos"), "listing_id", "title",
                         "channel", "timestamp")


def longest_films(spark: SparkSession, data_dir: str, k: int | None = catalog.LOOKUP_BUDGET,
                  as_of: int = AS_OF, min_duration: int = MIN_DURATION) -> DataFrame:
    week = week_listings(spark, data_dir, RunParams(as_of=as_of, min_duration=min_duration))
    best = catalog.best_version(catalog.with_version(week))
    top = catalog.longest_films(best, k)
    return top.select(F.col("rank").cast("int"), "base_title", "channel", "duration", "first_listing_id")


def approx_titles_per_channel(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct base titles per channel (HyperLogLog++, relative error ``rsd``)."""
    b = Landed(spark, data_dir).broadcasts.select("channel", base_title_of("title").alias("bt"))
    return b.groupBy("channel").agg(F.approx_count_distinct("bt", rsd).cast("long").alias("distinct_titles"))
