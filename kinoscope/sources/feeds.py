"""Users' paged feeds (watchlist ``wishes`` and ``ratings``), landed page by page.

A client walks a feed by cursor: page 1, 2, ... until a page is empty, a page
has no cursor or repeats the previous cursor, or the page cap is reached.  The
landed log holds every fetched page, re-fetched copies included.  The walk is a
prefix computation over pages in ``page_no`` order, expressed with running
window aggregates per ``(user_id, feed)``.  Pages above the cap can never be
reached, so they are filtered before the shuffle; each window partition then
holds at most ``max_pages`` pages, however large one user's feed log grows, and
re-fetched copies are combined on the map side before any shuffle.
A page that fails (HTTP error or a body that is not a JSON object) fails the
whole feed: it yields no entries and is recorded as failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinoscope import schemas
from kinoscope.functions import join_names
from kinoscope.functions.text import begins_json
from kinoscope.session import materialize

MAX_PAGES = 50
_PARSE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT}
_ENTRIES = f"array<struct<{schemas.FEED_ENTRY}>>"


def _latest_copies(pages: DataFrame, max_pages: int) -> DataFrame:
    """Latest copy of each page (greatest ``fetched_at``, then ``page_id``), pages 1..cap only.

    The aggregation runs partially on every task before its shuffle, so however
    many times one user's pages were re-fetched, only one copy per page and task
    is shipped; the walk's windows then see at most ``max_pages`` pages per feed.
    """
    capped = pages.filter((F.col("page_no") >= 1) & (F.col("page_no") <= max_pages))
    latest = capped.groupBy("user_id", "feed", "page_no").agg(
        F.max(F.struct("fetched_at", "page_id", "status", "body")).alias("_p"))
    return latest.select("user_id", "feed", "page_no", "_p.page_id", "_p.status", "_p.body")


def walk_feeds(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Every page the client reaches, with ``kept``, ``failed`` and its parsed ``entries``.

    Columns: ``user_id, feed, page_no, page_id, failed, kept, entries,
    feed_failed`` where ``entries`` is the page's entry array (JSON elements as
    parsed structs) and ``feed_failed`` marks every page of a failed feed.
    """
    latest = _latest_copies(pages, max_pages).withColumn(
        "_body", F.from_json("body", schemas.FEED_BODY, _PARSE))
    body = F.col("_body")
    is_object = body.isNotNull() & body[schemas.CORRUPT].isNull() & begins_json(F.col("body"), "{")
    failed = (F.col("status") >= 400) | ~F.coalesce(is_object, F.lit(False))
    entries_text = F.when(F.col("feed") == "wishes", body["wishes"]).otherwise(body["ratings"])
    entries = F.when(begins_json(entries_text, "["), F.from_json(entries_text, _ENTRIES))
    cursor = F.get_json_object(body["meta"], "$.next_cursor")
    parsed = latest.select(
        "user_id", "feed", "page_no", "page_id",
        failed.alias("failed"),
        entries.alias("entries"),
        F.when(begins_json(body["meta"], "{"), cursor).alias("cursor"),
    )
    feed = Window.partitionBy("user_id", "feed").orderBy("page_no")
    before = feed.rowsBetween(Window.unboundedPreceding, -1)
    empty = F.coalesce(F.size("entries") <= 0, F.lit(True))
    prev_cursor = F.lag("cursor").over(feed)
    stop_after = F.col("cursor").isNull() | (F.col("page_no") > 1) & (F.col("cursor") == prev_cursor)
    terminal = F.col("failed") | empty | stop_after
    walked = (parsed
              .withColumn("_seq", F.row_number().over(feed))
              .withColumn("_terminal", terminal)
              .withColumn("_ended", F.coalesce(F.max(F.col("_terminal").cast("int")).over(before), F.lit(0)))
              .filter((F.col("_seq") == F.col("page_no")) & (F.col("_ended") == 0)))
    whole_feed = Window.partitionBy("user_id", "feed")
    return walked.select(
        "user_id", "feed", "page_no", "page_id", "failed",
        (~F.col("failed") & ~empty).alias("kept"), "entries",
        F.max(F.col("failed").cast("int")).over(whole_feed).cast("boolean").alias("feed_failed"))


def failed_feeds(walked: DataFrame) -> DataFrame:
    """``user_id, feed`` of every feed that reached a failing page."""
    return walked.filter("failed").select("user_id", "feed").distinct()


def kept_pages(walked: DataFrame) -> DataFrame:
    """Pages whose entries count: kept pages of feeds that did not fail."""
    return walked.filter(F.col("kept") & ~F.col("feed_failed"))


def scan_paged_feed(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """One row per kept page: ``user_id, feed, page_no, entries`` (entry count)."""
    return kept_pages(walk_feeds(pages, max_pages)).select(
        "user_id", "feed", "page_no", F.size("entries").cast("int").alias("entries"))


def feed_entries(walked: DataFrame) -> DataFrame:
    """One row per entry of a kept page, flattened (see :func:`ingest_feed_pages`)."""
    rows = kept_pages(walked).select(
        "user_id", "feed", "page_no", F.posexplode("entries").alias("pos", "e"))
    film = F.col("e.film")
    return rows.select(
        "user_id", "feed", "page_no", F.col("pos").cast("int").alias("pos"),
        F.col("e.id").try_cast("long").alias("entry_id"),
        film["id"].try_cast("long").alias("feed_film_id"),
        F.coalesce(film["title"], F.lit("")).alias("title"),
        F.coalesce(film["original_title"], F.lit("")).alias("original_title"),
        F.coalesce(film["year"], F.lit("")).alias("year"),
        join_names(film["directors"]).alias("directors"),
        F.when(F.col("feed") == "ratings", F.col("e.overall").try_cast("int")).alias("stars"),
    )


def ingest_feed_pages(pages: DataFrame, max_pages: int = MAX_PAGES,
                      watchlist_path: str | None = None, ratings_path: str | None = None,
                      failed_path: str | None = None) -> DataFrame:
    """Flatten every kept feed entry: ``user_id, feed, page_no, pos, entry_id,
    feed_film_id, title, original_title, year, directors, stars``.

    Titles keep their case and white space; null or absent titles become ''.
    With paths given, writes the watchlist and ratings tables and the failed
    feeds (``user_id, feed``).
    """
    walked = walk_feeds(pages, max_pages)
    if watchlist_path or ratings_path or failed_path:
        walked = materialize(walked)  # several tables come from one walk
    entries = feed_entries(walked)
    if watchlist_path:
        entries.filter(F.col("feed") == "wishes").write.mode("errorifexists").parquet(watchlist_path)
    if ratings_path:
        entries.filter(F.col("feed") == "ratings").write.mode("errorifexists").parquet(ratings_path)
    if failed_path:
        failed_feeds(walked).write.mode("errorifexists").parquet(failed_path)
    return entries
