"""Enrichment: title search hits, film-page facts, candidate film rows.

The catalog only knows titles.  A landed title search gives each base title a
film-database id (its first hit), and the crawled film page of that id gives
rating, votes, directors and description.  All three inputs are landed tables,
so enrichment is two equi-joins instead of two web requests per film.

Pages are parsed where they are read: every page is reduced to a small facts
struct on its own task, and only those structs are shuffled, never the HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinoscope import schemas
from kinoscope.functions import added_date, duration_minutes, year_prefix
from kinoscope.functions.jsonld import first_movie_block, movie_facts, parsed_blocks
from kinoscope.functions.text import begins_json

_PARSE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT}

FILM_COLUMNS = [
    "title", "source_title", "channel", "topic", "duration_min", "added_on", "source_url",
    "film_id", "slug", "year", "directors", "description", "rating", "votes", "page_url",
    "first_listing_id",
]


# -- title search ---------------------------------------------------------------------------

def search_results(search: DataFrame) -> DataFrame:
    """Add to landed searches: ``has_results`` (the body is a JSON object with a
    results array), ``ok`` (that, with a status below 400), ``n_results`` and
    ``first_hit`` (the first result, parsed)."""
    parsed = search.withColumn("_body", F.from_json("body", schemas.SEARCH_BODY, _PARSE))
    body = F.col("_body")
    results_text = body["results"]
    parsed = parsed.withColumn("_results", F.from_json(results_text, "array<string>"))
    has_results = (body.isNotNull() & body[schemas.CORRUPT].isNull()
                   & begins_json(F.col("body"), "{")
                   & begins_json(results_text, "[") & F.col("_results").isNotNull())
    return (parsed
            .withColumn("has_results", F.coalesce(has_results, F.lit(False)))
            .withColumn("ok", F.col("has_results") & (F.col("status") < 400))
            .withColumn("n_results", F.when(F.col("has_results"), F.size("_results")))
            .withColumn("first_hit", F.from_json(F.get(F.col("_results"), 0), schemas.SEARCH_HIT))
            .drop("_results", "_body"))


def first_search_hit(search: DataFrame) -> DataFrame:
    """The film-database hit of each searched title: first result of its latest usable search.

    A failed search never replaces a usable one; an empty result list or a first
    result without an id (null or 0) gives no hit.  Columns: ``query, film_id,
    original_title`` (the query when absent), ``year`` (first four characters of
    the release date, '' when absent) and ``overview`` ('' when absent).
    """
    usable = search_results(search).filter("ok")
    latest = usable.groupBy("query").agg(
        F.max_by(F.col("first_hit"), F.struct("fetched_at", "search_id")).alias("hit"))
    film_id = F.col("hit.id").try_cast("long")
    return (latest.filter(film_id.isNotNull() & (film_id != 0))
            .select("query", film_id.alias("film_id"),
                    F.coalesce(F.col("hit.original_title"), F.col("query")).alias("original_title"),
                    year_prefix("hit.release_date").alias("year"),
                    F.coalesce(F.col("hit.overview"), F.lit("")).alias("overview")))


def search_years(search: DataFrame) -> DataFrame:
    """Release date and year of the first result of every search with a non-empty result list."""
    parsed = search_results(search).filter(F.col("has_results") & (F.col("n_results") > 0))
    return parsed.select("search_id", F.col("first_hit.release_date").alias("release_date"),
                         year_prefix("first_hit.release_date").alias("year"))


# -- film pages ------------------------------------------------------------------------------

def page_facts(pages: DataFrame) -> DataFrame:
    """Per crawled page: ``eligible`` (status below 400 with HTML), ``empty`` and the
    parsed ``facts`` of its first valid ``Movie`` block (null when there is none)."""
    blocks = pages.select(
        "page_id", "film_id", "fetched_at", "status", "url",
        ((F.col("status") < 400) & F.col("html").isNotNull()).alias("eligible"),
        (F.col("html").isNull() | (F.col("html") == "")).alias("empty"),
        first_movie_block("html").alias("_movie"),
    )
    return blocks.select("page_id", "film_id", "fetched_at", "status", "url", "eligible", "empty",
                         movie_facts("_movie", "url").alias("facts"))


def latest_film_pages(pages: DataFrame) -> DataFrame:
    """One page per film: the latest eligible fetch (greatest ``fetched_at``, then ``page_id``)."""
    eligible = pages.filter((F.col("status") < 400) & F.col("html").isNotNull())
    latest = eligible.groupBy("film_id").agg(
        F.max(F.struct("fetched_at", "page_id", "url")).alias("_p"))
    return latest.select("film_id", "_p.page_id", "_p.url", "_p.fetched_at")


def movie_metadata(facts: DataFrame) -> DataFrame:
    """Film facts per film id from the latest eligible page; no ``Movie`` block, no row."""
    latest = facts.filter("eligible").groupBy("film_id").agg(
        F.max(F.struct("fetched_at", "page_id", "facts")).alias("_p"))
    return (latest.filter(F.col("_p.facts").isNotNull())
            .select("film_id", "_p.facts.*"))


def fact_periods(facts: DataFrame) -> DataFrame:
    """Every state of a film's page facts (see ``page_facts``) with the time it was valid.

    Successive crawls with equal facts form one period, which lasts until the first crawl
    with other facts; ``valid_to`` of the last one is null.  Of crawls at the same moment
    the one with the greatest page id counts; pages without a film block are passed over.
    """
    states = ["title", "year", "directors", "description", "rating", "votes"]
    crawls = (facts.filter(F.col("eligible") & F.col("facts").isNotNull()).groupBy("film_id", "fetched_at")
              .agg(F.max_by(F.struct(*[f"facts.{c}" for c in states]), "page_id").alias("state")))
    by_time = Window.partitionBy("film_id").orderBy("fetched_at")
    changed = (F.row_number().over(by_time) == 1) | ~F.lag("state").over(by_time).eqNullSafe(F.col("state"))
    periods = (crawls.withColumn("changed", changed)
               .withColumn("period", F.count_if("changed").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .groupBy("film_id", "period").agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("crawls"), F.any_value("state").alias("state")))
    until = F.lead("valid_from").over(Window.partitionBy("film_id").orderBy("valid_from"))
    return periods.select("film_id", "valid_from", until.alias("valid_to"), "state.*", "crawls")


def extract_movie_metadata(pages: DataFrame) -> DataFrame:
    """``film_id, slug, title, year, directors, description, rating, votes, page_url``."""
    return movie_metadata(page_facts(pages))


def unparsed_film_pages(facts: DataFrame) -> DataFrame:
    """Pages that feed no film facts, with the first reason that applies:
    ``http_error``, ``empty``, ``superseded`` (a later page of the film is used)
    or ``no_movie_block``."""
    latest = (facts.filter("eligible").groupBy("film_id")
              .agg(F.max(F.struct("fetched_at", "page_id")).alias("_l"))
              .select("film_id", F.col("_l.page_id").alias("_latest_page")))
    joined = facts.join(latest, "film_id", "left")
    reason = (F.when(F.col("status") >= 400, F.lit("http_error"))
              .when(F.col("empty"), F.lit("empty"))
              .when(F.col("page_id") != F.col("_latest_page"), F.lit("superseded"))
              .when(F.col("facts").isNull(), F.lit("no_movie_block")))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("page_id", "film_id", "status", "reason"))


def jsonld_block_report(pages: DataFrame) -> DataFrame:
    """Every JSON-LD block of every page: ``page_id, idx, valid, type``."""
    return pages.select("page_id", F.posexplode(parsed_blocks("html")).alias("idx", "b")).select(
        "page_id", F.col("idx").cast("int").alias("idx"),
        F.col("b.valid").alias("valid"), F.col("b.type").alias("type"))


# -- joins -----------------------------------------------------------------------------------

def resolve_titles(chosen: DataFrame, hits: DataFrame) -> DataFrame:
    """Left join chosen listings to search hits on base title = query (exact text).

    Hits are unique per query, so rows never multiply; a miss has null ``film_id``."""
    h = hits.select(F.col("query").alias("_q"), "film_id", F.col("overview").alias("hit_overview"))
    return chosen.join(h, chosen["base_title"] == h["_q"], "left").drop("_q")


def attach_page_metadata(resolved: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join resolved listings to page facts on film id.

    ``found`` tells whether facts joined.  An empty page description falls back
    to the search overview ('' when that is missing), only where a page was parsed.
    """
    m = metadata.withColumnRenamed("film_id", "_fid").withColumn("_found", F.lit(True))
    joined = resolved.join(m, resolved["film_id"] == m["_fid"], "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    description = F.when(found, F.when(F.col("description") == "", F.coalesce(F.col("hit_overview"), F.lit("")))
                         .otherwise(F.col("description")))
    return (joined.withColumn("found", found).withColumn("description", description)
            .drop("_fid", "_found"))


def build_film_rows(chosen: DataFrame, hits: DataFrame, metadata: DataFrame,
                    tz: str = "UTC") -> DataFrame:
    """One candidate film per chosen listing, rated or not, in the columns of
    :data:`FILM_COLUMNS` (title is the base title, source_title the raw title)."""
    resolved = resolve_titles(chosen.withColumnRenamed("title", "source_title"), hits)
    attached = attach_page_metadata(resolved.drop("title"), metadata)
    return attached.select(
        F.col("base_title").alias("title"), "source_title", "channel", "topic",
        duration_minutes("duration").alias("duration_min"),
        added_date("timestamp", tz).alias("added_on"),
        F.col("url_website").alias("source_url"),
        "film_id", "slug", "year", "directors", "description", "rating", "votes", "page_url",
        "first_listing_id", "found",
    )


def filter_rated(films: DataFrame) -> DataFrame:
    """Films with a community rating; a rating of 0 counts as unrated."""
    return films.filter(F.col("rating").isNotNull() & (F.col("rating") != 0))


def enrichment_coverage(candidates: DataFrame) -> DataFrame:
    """Candidate films, those resolved to an id, those with page facts, and those rated."""
    return candidates.agg(
        F.count(F.lit(1)).cast("long").alias("candidates"),
        F.count_if(F.col("film_id").isNotNull()).cast("long").alias("resolved"),
        F.count_if(F.col("found")).cast("long").alias("parsed"),
        F.count_if(F.col("rating").isNotNull() & (F.col("rating") != 0)).cast("long").alias("rated"),
    )
