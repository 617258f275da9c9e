"""Data-quality jobs: rating drift between crawls, searches that do not line up
with the catalog, coverage of each channel over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinoscope.operators import catalog, history, quality
from kinoscope.plans import inputs
from kinoscope.session import materialize
from kinoscope.sources.tables import Landed


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose two latest rated crawls give different community ratings."""
    return quality.rating_drift(inputs.page_facts(spark, data_dir))


def unmatched_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched titles with no kept listing, and kept listing titles never searched."""
    kept = catalog.drop_skipped_versions(catalog.with_version(inputs.listings(spark, data_dir)))
    return quality.unmatched_searches(Landed(spark, data_dir).search_responses, kept)


def channel_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings, kept, rated and new films each channel had in each week."""
    listings = catalog.with_version(catalog.distinct_listings(inputs.week_listings(spark, data_dir)))
    films = materialize(inputs.films(spark, data_dir))
    return quality.channel_weeks(listings, films, history.new_films(films, inputs.stored_history(spark, data_dir)))
