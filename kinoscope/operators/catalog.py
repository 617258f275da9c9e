"""Catalog listings: search matching, per-search caps, version choice, counts.

A listing is one broadcast of one language version of a film on a channel:
``listing_id, title, channel, topic, timestamp, duration, url_website``.
Exact re-deliveries of a listing share its ``listing_id``; the aggregations
here (newest, smallest id) are insensitive to such copies, so the version
choice needs no separate de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.functions import base_title, genre_tail, version_class
from kinoscope.functions.titles import version_rank
from kinoscope.operators.common import BROADCAST_ROW_LIMIT, fits_broadcast
from kinoscope.operators.matching import containing_pairs
from kinoscope.operators.ranking import desc0, with_position

# Defaults of a weekly run.
MIN_DURATION_SECONDS = 3600
LISTINGS_PER_SOURCE = 150
LOOKUP_BUDGET = 500
# Largest per-group top-n that Spark plans with a partial per-task limit
# (spark.sql.optimizer.windowGroupLimitThreshold); larger n use a distributed rank.
_WINDOW_GROUP_LIMIT = 1000


def distinct_listings(listings: DataFrame) -> DataFrame:
    """One row per ``listing_id`` (re-delivered copies are identical)."""
    return listings.dropDuplicates(["listing_id"])


def filter_min_duration(listings: DataFrame, seconds: int = MIN_DURATION_SECONDS) -> DataFrame:
    """Listings at least ``seconds`` long; a missing duration is dropped."""
    return listings.filter(F.col("duration") >= F.lit(seconds))


def filter_not_future(listings: DataFrame, as_of: int) -> DataFrame:
    """Listings broadcast at or before ``as_of`` (epoch seconds)."""
    return listings.filter(F.col("timestamp") <= F.lit(as_of))


def with_version(listings: DataFrame) -> DataFrame:
    """Add ``base_title`` and ``version`` (``original``/``deutsch``/``skip``)."""
    return (listings.withColumn("base_title", base_title("title"))
            .withColumn("version", version_class("title")))


def drop_skipped_versions(listings: DataFrame) -> DataFrame:
    """Listings whose version is reported: drops subtitled-only, audio-described and plain originals."""
    versioned = listings if "version" in listings.columns else with_version(listings)
    return versioned.filter(F.col("version") != "skip")


def _search_text(c: str) -> F.Column:
    return F.lower(F.col(c))


def match_sources(listings: DataFrame, sources: DataFrame, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Listings matching a configured search, once per matching search.

    A search matches when the listing's channel contains ``channel_query`` and
    its topic contains ``topic_query`` (one leading ``#`` removed), both as
    case-insensitive substrings.  The configured searches are few, so they are
    broadcast (after a row-count check) and every listing is tested in place
    without a shuffle.  A large search table instead meets the distinct
    (channel, topic) pairs on the rarest piece of each search's texts, and the
    pairs found join back to the listings.
    """
    searches = sources.select(
        "source_rank",
        F.lower("channel_query").alias("_cq"),
        F.lower(F.regexp_replace("topic_query", "^#", "")).alias("_tq"),
    )

    def cond_on(ch: str, tp: str) -> F.Column:
        return F.col(ch).contains(F.col("_cq")) & F.col(tp).contains(F.col("_tq"))

    if fits_broadcast(searches, max_broadcast_rows):
        low = listings.withColumn("_ch", _search_text("channel")).withColumn("_tp", _search_text("topic"))
        matched = low.join(F.broadcast(searches), cond_on("_ch", "_tp"), "inner")
        return matched.drop("_ch", "_tp", "_cq", "_tq")
    pairs = (listings.select("channel", "topic").where("channel is not null and topic is not null").distinct()
             .withColumn("_ch", _search_text("channel")).withColumn("_tp", _search_text("topic")))
    pair_hits = containing_pairs(pairs, searches, {"_ch": "_cq", "_tp": "_tq"}).select("channel", "topic", "source_rank")
    return listings.join(pair_hits, ["channel", "topic"], "inner")


def newest_per_source(matched: DataFrame, n: int = LISTINGS_PER_SOURCE) -> DataFrame:
    """The ``n`` newest matched listings per search, ties to the smaller ``listing_id``.

    Adds ``rank`` (1..n within the search).  For ``n`` up to the window group
    limit Spark keeps only the top ``n`` per task before the shuffle, so a search
    that matches most of the catalog still ships just ``n`` rows per task.
    """
    order = [F.coalesce(F.col("timestamp"), F.lit(0)).desc(), F.col("listing_id").asc()]
    if n <= _WINDOW_GROUP_LIMIT:
        w = Window.partitionBy("source_rank").orderBy(*order)
        return matched.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    ranked = with_position(matched, order, name="rank", group=["source_rank"])
    return ranked.filter(F.col("rank") <= n)


def best_version(listings: DataFrame) -> DataFrame:
    """One listing per (base title, channel): subtitled original before German, then newest.

    Within a class the greatest timestamp wins (missing counts as 0) and ties go
    to the smaller ``listing_id``.  ``first_listing_id`` is the smallest id of the
    group's kept listings.  Groups of only skipped versions vanish.  The winner
    is a ``min`` over an ordered struct, aggregated partially on every task, so a
    film listed on every channel in every version does not overload one task.
    """
    kept = drop_skipped_versions(listings)
    winner = F.min(F.struct(
        version_rank("version").alias("_vr"),
        (-F.coalesce(F.col("timestamp"), F.lit(0))).alias("_nts"),
        F.col("listing_id"), F.col("title"), F.col("version"), F.col("timestamp"),
        F.col("duration"), F.col("topic"), F.col("url_website"),
    ))
    grouped = kept.groupBy("base_title", "channel").agg(
        winner.alias("_w"), F.min("listing_id").alias("first_listing_id"))
    return grouped.select(
        "base_title", "channel",
        *[F.col(f"_w.{c}").alias(c) for c in
          ("listing_id", "title", "version", "timestamp", "duration", "topic", "url_website")],
        "first_listing_id",
    )


def latest_per_version(listings: DataFrame) -> DataFrame:
    """Newest kept listing per (base title, channel, version); ties to the smaller id."""
    kept = drop_skipped_versions(listings)
    winner = F.min(F.struct(
        (-F.coalesce(F.col("timestamp"), F.lit(0))).alias("_nts"),
        F.col("listing_id"), F.col("timestamp")))
    return (kept.groupBy("base_title", "channel", "version").agg(winner.alias("_w"))
            .select("base_title", "channel", "version", "_w.listing_id", "_w.timestamp"))


def version_stats(listings: DataFrame, best: DataFrame) -> DataFrame:
    """Raw listings, kept groups, and groups won by each class, in one row."""
    raw = listings.agg(F.countDistinct("listing_id").alias("raw_rows"))
    groups = best.agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("version") == "original").alias("original_groups"),
        F.count_if(F.col("version") == "deutsch").alias("deutsch_groups"),
    )
    return raw.crossJoin(groups).select(
        F.col("raw_rows").cast("long"), F.col("groups").cast("long"),
        F.col("original_groups").cast("long"), F.col("deutsch_groups").cast("long"))


def longest_films(best: DataFrame, k: int | None = LOOKUP_BUDGET) -> DataFrame:
    """The ``k`` longest chosen listings (all when ``k`` is 0 or None), with ``rank``.

    Order: duration descending (missing as 0), then ``first_listing_id``.  A
    bounded ``k`` plans as a per-task top-k followed by one merge of ``k`` rows
    per task; the unbounded case ranks with a distributed sort.
    """
    order = [desc0("duration"), F.col("first_listing_id").asc()]
    if k:
        top = best.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return with_position(best, order, name="rank")


def stated_years(listings: DataFrame) -> DataFrame:
    """``title`` (base title), ``stated_year`` and the number of ``listings`` that state this year in their genre tail."""
    years = F.regexp_extract_all(genre_tail("title"), F.lit(r"(?<![0-9])([0-9]{4})(?![0-9])"))
    stated = listings.select("listing_id", base_title("title").alias("title"), F.try_element_at(years, F.lit(-1)).cast("int").alias("stated_year"))
    return stated.where("stated_year is not null").groupBy("title", "stated_year").agg(F.countDistinct("listing_id").alias("listings"))


def first_run_listings(listings: DataFrame, as_of: int, every: int = 7 * 86_400) -> DataFrame:
    """The listings that the first run to see a (base title, channel) finds, with ``run`` (epoch seconds).

    Runs take place at ``as_of`` and every ``every`` seconds before; a run sees what was
    broadcast and had landed by then.
    """
    seen = F.greatest(F.col("timestamp").cast("decimal(20,6)"), F.col("landed_at").cast("decimal(20,6)"))
    run = as_of + every * F.ceil((seen - as_of) / every)
    kept = drop_skipped_versions(listings.withColumn("run", run.cast("long")).where(F.col("run") <= as_of))
    first = kept.groupBy("base_title", "channel").agg(F.min("run").alias("run"))
    return kept.join(first, ["base_title", "channel", "run"])
