"""Enrichment jobs: search hits, film-page facts and the week's film rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.functions import bare_title, display_title as display_of, match_key as key_of, page_request_url, rating_tier as tier_of
from kinoscope.functions import url_slug as slug_of
from kinoscope.functions.text import DEFAULT_PAGE_TEMPLATE
from kinoscope.operators import catalog, enrich, history, reports
from kinoscope.operators.near_titles import one_slip_apart
from kinoscope.plans import inputs
from kinoscope.plans.inputs import AS_OF, MIN_DURATION, TZ, RunParams
from kinoscope.session import materialize
from kinoscope.sources.tables import Landed


def first_search_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.hits(spark, data_dir)


def year_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.search_years(Landed(spark, data_dir).search_responses)


def latest_film_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.latest_film_pages(Landed(spark, data_dir).film_pages)


def extract_movie_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.metadata(spark, data_dir)


def film_fact_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of a film's page facts with the time it was valid."""
    return enrich.fact_periods(inputs.page_facts(spark, data_dir))


def unparsed_film_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.unparsed_film_pages(inputs.page_facts(spark, data_dir))


def parse_jsonld(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.jsonld_block_report(Landed(spark, data_dir).film_pages)


def url_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landed(spark, data_dir).film_pages.select("page_id", "url", slug_of("url").alias("slug"))


def rating_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.metadata(spark, data_dir).select("film_id", "rating", tier_of("rating").alias("tier"))


def _all_chosen(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.best_version(catalog.with_version(inputs.listings(spark, data_dir)))


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best versions (no filters) with the film id of their base title's search hit."""
    resolved = enrich.resolve_titles(_all_chosen(spark, data_dir), inputs.hits(spark, data_dir))
    return resolved.select("base_title", "channel", "listing_id", "film_id",
                           F.col("hit_overview").alias("overview"))


def attach_page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = enrich.resolve_titles(_all_chosen(spark, data_dir), inputs.hits(spark, data_dir))
    attached = enrich.attach_page_metadata(resolved, inputs.metadata(spark, data_dir))
    return attached.select("base_title", "channel", "film_id", "found", "description", "rating")


def _params(as_of: int, min_duration: int, tz: str) -> RunParams:
    return RunParams(as_of=as_of, min_duration=min_duration, tz=tz)


def build_film_rows(spark: SparkSession, data_dir: str, as_of: int = AS_OF,
                    min_duration: int = MIN_DURATION, tz: str = TZ) -> DataFrame:
    rows = inputs.candidates(spark, data_dir, _params(as_of, min_duration, tz))
    return rows.select(*enrich.FILM_COLUMNS)


def display_title(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = inputs.candidates(spark, data_dir)
    return rows.select("title", "source_title", display_of("title", "source_title").alias("display"))


def filter_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.filter_rated(inputs.candidates(spark, data_dir)).select("title", "channel", "rating")


def enrich_catalog(spark: SparkSession, data_dir: str, as_of: int = AS_OF,
                   min_duration: int = MIN_DURATION, tz: str = TZ) -> DataFrame:
    """The week's rated films: best version per (title, channel), resolved through
    title search and film pages, with a non-zero rating."""
    return inputs.films(spark, data_dir, _params(as_of, min_duration, tz)).select(*enrich.FILM_COLUMNS)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrichment_coverage(inputs.candidates(spark, data_dir))


def page_request_urls(spark: SparkSession, data_dir: str,
                      template: str = DEFAULT_PAGE_TEMPLATE) -> DataFrame:
    """Film-page URLs to crawl for the resolved films, flagging those already crawled."""
    resolved = enrich.resolve_titles(_all_chosen(spark, data_dir), inputs.hits(spark, data_dir))
    ids = resolved.filter(F.col("film_id").isNotNull()).select("film_id").distinct()
    crawled = (enrich.latest_film_pages(Landed(spark, data_dir).film_pages)
               .select("film_id", F.lit(True).alias("_crawled")))
    return ids.join(crawled, "film_id", "left").select(
        "film_id", page_request_url("film_id", template).alias("url"),
        F.coalesce(F.col("_crawled"), F.lit(False)).alias("crawled"))


def to_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.to_report_rows(inputs.films(spark, data_dir))


def to_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.to_history_rows(inputs.films(spark, data_dir)).select(*history.HISTORY_COLUMNS)


def write_run_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record ``title`` (display title) and ``channel`` of every rated film of the run.

    The snapshot is published as one CSV file in a fresh folder below ``out_dir``
    and supersedes the previous one; the rows are returned as written.
    """
    from kinoscope.session import work_dir
    from kinoscope.sources.exports import new_publication
    from kinoscope.sources.history import CSV_READ, CSV_WRITE, restore_empty

    rows = inputs.films(spark, data_dir).select(
        display_of("title", "source_title").alias("title"), "channel")
    target = new_publication(spark, out_dir or work_dir(spark, "run-snapshot"), "snapshot")
    # only the two columns move to the one file's task; the joins before stay parallel
    rows.repartition(1).write.mode("errorifexists").options(**CSV_WRITE).csv(target)
    return restore_empty(spark.read.options(**CSV_READ).schema("title STRING, channel STRING").csv(target))


def unresolved_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """A film for listing titles that no search resolved but that differ by one slip from a title that was found."""
    hits = materialize(inputs.hits(spark, data_dir))
    titles = _all_chosen(spark, data_dir).groupBy(F.col("base_title").alias("title")).agg(F.count(F.lit(1)).alias("channels"))
    unresolved = titles.join(hits.select(F.col("query").alias("title")), "title", "left_anti")
    near = one_slip_apart(unresolved.withColumn("key", key_of(bare_title("title"))), hits.select("query", "film_id", key_of(bare_title("query")).alias("key")))
    best = near.groupBy("title").agg(F.min(F.struct("distance", "query", "film_id")).alias("best"), F.max("channels").alias("channels"))
    return best.select("title", "best.query", "best.film_id", "best.distance", "channels")


def wrong_film_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose listings state a year that is more than one off that of the film they were resolved to."""
    years = catalog.stated_years(inputs.listings(spark, data_dir))
    hits = inputs.hits(spark, data_dir).where(F.col("year").rlike("^[0-9]{4}$")).select(F.col("query").alias("title"), "film_id", F.col("year").cast("int").alias("hit_year"))
    return years.join(hits, "title").where(F.abs(F.col("stated_year") - F.col("hit_year")) > 1).select("title", "stated_year", "film_id", "hit_year", "listings")
