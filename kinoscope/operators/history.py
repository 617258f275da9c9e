"""The cumulative film history: novelty check, history rows and the insert-only merge.

Novelty compares loosely (``match_key`` of title and channel), the merge
exactly: a case variant of a stored key is therefore not new, yet it is
appended.  Stored rows always win a merge, so ratings are never refreshed and
``watched_on`` survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.functions import added_text, display_title, match_key, report_rating, strip_white_space, url_slug
from kinoscope.operators.ranking import with_position

HISTORY_COLUMNS = [
    "title", "channel", "directors", "year", "rating", "user_rating", "votes", "duration_min",
    "added_on", "description", "source_url", "page_url", "watched_on",
]
HISTORY_TYPES = {
    "title": "string", "channel": "string", "directors": "string", "year": "string",
    "rating": "double", "user_rating": "int", "votes": "bigint", "duration_min": "bigint",
    "added_on": "string", "description": "string", "source_url": "string", "page_url": "string",
    "watched_on": "string",
}
REPORT_FIELDS = [
    "title", "channel", "year", "directors", "rating", "user_rating", "votes", "duration_min",
    "added_on", "description", "source_url", "page_url",
]


def film_order() -> list:
    """Order of films within a run: longer first (missing as 0), then smaller first listing id."""
    return [F.coalesce(F.col("duration_min"), F.lit(0)).desc(), F.col("first_listing_id").asc()]


def known_keys(history: DataFrame) -> DataFrame:
    """Distinct loose keys ``(title_key, channel_key)`` of the stored history."""
    return history.select(match_key("title").alias("title_key"),
                          match_key("channel").alias("channel_key")).distinct()


def with_film_key(films: DataFrame) -> DataFrame:
    """Add the loose key a film is stored and compared under."""
    return (films.withColumn("title_key", match_key(display_title("title", "source_title")))
            .withColumn("channel_key", match_key("channel")))


def new_films(films: DataFrame, history: DataFrame) -> DataFrame:
    """Films whose loose (title, channel) key is not yet in the history.

    No de-duplication within the run: two spellings of one unseen key are both new.
    The history side is not broadcast by hint, as it grows every week; adaptive
    execution broadcasts it at run time while it is small.
    """
    return with_film_key(films).join(known_keys(history), ["title_key", "channel_key"], "left_anti") \
        .drop("title_key", "channel_key")


def to_history_rows(films: DataFrame, user_rating: str | None = None) -> DataFrame:
    """The thirteen stored columns of each film; ``added_on`` as ``dd.MM.yyyy`` text."""
    ur = F.col(user_rating).cast("int") if user_rating else F.lit(None).cast("int")
    return films.select(
        display_title("title", "source_title").alias("title"), "channel", "directors", "year",
        F.col("rating").cast("double").alias("rating"), ur.alias("user_rating"),
        F.col("votes").cast("bigint").alias("votes"), F.col("duration_min").cast("bigint").alias("duration_min"),
        added_text("added_on").alias("added_on"), "description", "source_url", "page_url",
        F.lit("").alias("watched_on"),
        # kept for ordering later reports; not part of the stored layout
        "first_listing_id",
    )


def conform_history(history: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """The stored history with ``row_no`` and every history column present and typed
    (absent ones null), plus the ``extra`` columns (name to type) when asked for."""
    wanted = {"row_no": "bigint", **HISTORY_TYPES, **(extra or {})}
    return history.select(*[
        (F.col(name) if name in history.columns else F.lit(None)).cast(t).alias(name)
        for name, t in wanted.items()])


def append_history(stored: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Stack stored rows (generation 0, ``seq`` by ``row_no``) and this run's rows
    (generation 1, ``seq`` by film order), by column name, without de-duplication."""
    old = with_position(conform_history(stored), [F.col("row_no").asc()], name="seq", as_type="bigint")
    new = with_position(run_rows, film_order(), name="seq", as_type="bigint")
    both = (old.withColumn("generation", F.lit(0))
            .unionByName(new.withColumn("generation", F.lit(1)), allowMissingColumns=True))
    return both.select(F.col("generation").cast("int"), "seq", *HISTORY_COLUMNS)


_ORDERING = {"generation": "int", "first_listing_id": "bigint"}


def merge_history(stored: DataFrame, run_rows: DataFrame, generation: int = 1) -> DataFrame:
    """Insert-only merge on the exact ``(title, channel)``: the first candidate wins,
    stored rows (by generation, then ``row_no``) before this run's rows (in film order).

    Output: the thirteen history columns, ``generation`` (0 for rows of the
    imported history) and the ordering columns ``row_no`` (imported rows) and
    ``first_listing_id`` (rows added by runs).  Merging the same run again changes
    nothing.  The winner is a partially aggregated ``min`` over an ordered struct,
    so repeated keys never gather in one task.
    """
    old = conform_history(stored, _ORDERING).withColumn(
        "generation", F.coalesce(F.col("generation"), F.lit(0))).withColumn("_added", F.lit(0))
    new = conform_history(run_rows, _ORDERING).withColumn("generation", F.lit(generation)).withColumn("_added", F.lit(1))
    candidates = old.unionByName(new)
    order_key = F.struct(
        F.col("_added"),  # a stored row wins whatever its generation says
        F.col("generation").alias("_g"),
        F.coalesce(F.col("row_no"), F.lit(0)).alias("_r"),
        F.coalesce(-F.col("duration_min"), F.lit(0)).alias("_d"),
        F.coalesce(F.col("first_listing_id"), F.lit(0)).alias("_f"),
    )
    carried = [c for c in candidates.columns if c not in ("title", "channel", "_added")]
    winner = candidates.groupBy("title", "channel").agg(
        F.min(F.struct(order_key.alias("_k"), F.struct(*carried).alias("_v"))).alias("_w"))
    return winner.select("title", "channel", *[F.col(f"_w._v.{c}").alias(c) for c in carried]) \
        .select(*HISTORY_COLUMNS, "generation", "row_no", "first_listing_id")


def history_to_films(history: DataFrame) -> DataFrame:
    """Stored history rows as report fields: not-a-number ratings become null and a
    field absent from an older history becomes a typed null; text is unchanged."""
    h = conform_history(history)
    return h.select(
        "row_no",
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c == "rating" else F.col(c)
          for c in REPORT_FIELDS])


def report_numbers(rows: DataFrame) -> DataFrame:
    """Display numbers: rating to two decimals, user stars and votes as whole numbers."""
    return rows.select(
        "row_no", report_rating("rating").alias("rating"),
        F.col("user_rating").cast("bigint").alias("user_rating"),
        F.col("votes").cast("bigint").alias("votes"))


def compact_history(history: DataFrame) -> DataFrame:
    """One row for each loose (title, channel) key: the first stored one, with ``merged``, the rows that it stands for.

    What users enter is kept: ``user_rating`` and ``watched_on`` are the first given ones of all spellings.
    """
    keys = [match_key("title").alias("_title_key"), match_key("channel").alias("_channel_key")]

    def first_given(column: str, given: Column) -> Column:
        return F.min(F.when(given, F.struct("row_no", column)))[column]

    merged = history.groupBy(*keys).agg(
        F.min(F.struct("row_no", F.struct(*history.columns).alias("row"))).alias("kept"), F.count(F.lit(1)).alias("merged"),
        first_given("user_rating", F.col("user_rating").isNotNull()).alias("stars"),
        first_given("watched_on", strip_white_space("watched_on") != "").alias("seen"))
    filled = {"user_rating": "stars", "watched_on": "seen"}
    return merged.select(*[F.coalesce(filled[c], f"kept.row.{c}").alias(c) if c in filled else F.col(f"kept.row.{c}") for c in history.columns], "merged")


def refresh_ratings(history: DataFrame, facts: DataFrame) -> DataFrame:
    """The stored rows with ratings and votes of the newest rated crawl of their page, ``old_rating`` and ``changed``.

    Pages (see ``enrich.page_facts``) are found by the last part of their address; a newer
    crawl without a rating does not hide an older one.  Rows without a page stay as stored.
    """
    rated = facts.filter(F.col("eligible") & (F.col("facts.rating") != 0)).withColumn("_slug", url_slug("url")).where("_slug <> ''")
    newest = rated.groupBy("_slug").agg(F.max_by(F.struct("facts.rating", "facts.votes"), F.struct("fetched_at", "page_id")).alias("_page"))
    found = history.withColumn("_slug", url_slug("page_url")).join(newest, "_slug", "left")
    new = {"rating": F.coalesce("_page.rating", "rating"), "votes": F.coalesce("_page.votes", "votes")}
    changed = ~(new["rating"].eqNullSafe(F.col("rating")) & new["votes"].eqNullSafe(F.col("votes")))
    return found.select(*[new.get(c, F.col(c)).alias(c) for c in history.columns], F.col("rating").alias("old_rating"), changed.alias("changed"))
