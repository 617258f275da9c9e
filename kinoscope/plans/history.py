"""History jobs: stored-history views, novelty, the merge and the archive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.functions import added_date, match_key as key_of, split_names as split_of
from kinoscope.operators import catalog, enrich, history, reports
from kinoscope.plans import inputs
from kinoscope.plans.inputs import AS_OF, MIN_DURATION, TZ, RunParams
from kinoscope.session import materialize, work_dir
from kinoscope.sources import exports
from kinoscope.sources.history import HistoryStore, scan_history as read_history
from kinoscope.sources.storage import path_exists
from kinoscope.sources.tables import Landed, table_path


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history, typed; a missing history is an empty table."""
    return read_history(spark, table_path(data_dir, "film_history"))


def known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.known_keys(inputs.stored_history(spark, data_dir))


def match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    titles = inputs.stored_history(spark, data_dir).select("title").distinct()
    return titles.select("title", key_of("title").alias("title_key"))


def approx_known_key_count(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct loose (title, channel) keys (HyperLogLog++)."""
    h = inputs.stored_history(spark, data_dir)
    key = F.concat_ws("\u0000", key_of("title"), key_of("channel"))
    return h.agg(F.approx_count_distinct(key, rsd).cast("long").alias("known_keys"))


def split_names(spark: SparkSession, data_dir: str) -> DataFrame:
    h = inputs.stored_history(spark, data_dir)
    return h.select("row_no", F.posexplode(split_of("directors")).alias("idx", "name")).select(
        "row_no", F.col("idx").cast("int"), "name")


def history_to_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_to_films(inputs.stored_history(spark, data_dir))


def report_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.report_numbers(history.history_to_films(inputs.stored_history(spark, data_dir)))


def rank_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = reports.rank_archive(inputs.stored_history(spark, data_dir))
    return ranked.select("rank", "row_no", "directors", "rating")


def new_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.new_films(spark, data_dir).select("title", "channel", "rating", "first_listing_id")


def new_films_report(spark: SparkSession, data_dir: str, as_of: int = AS_OF,
                     min_duration: int = MIN_DURATION, tz: str = TZ) -> DataFrame:
    """Which rated films are new this week, best rated first, with their rating tier."""
    new = inputs.new_films(spark, data_dir, RunParams(as_of=as_of, min_duration=min_duration, tz=tz))
    ranked = reports.with_tier(reports.rank_by_rating(new))
    return ranked.select("rank", "title", "channel", "rating", "tier")


def rank_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rank_by_rating(inputs.new_films(spark, data_dir)).select("rank", "title", "channel", "rating")


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_counts(inputs.new_films(spark, data_dir))


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    run_rows = history.to_history_rows(inputs.films(spark, data_dir))
    return history.append_history(inputs.stored_history(spark, data_dir), run_rows)


def merged_history(spark: SparkSession, data_dir: str, stored: DataFrame | None = None, generation: int = 1) -> DataFrame:
    run_rows = history.to_history_rows(inputs.films(spark, data_dir))
    return history.merge_history(inputs.stored_history(spark, data_dir) if stored is None else stored, run_rows, generation)


def merge_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge this run's rated films into the history as a new committed snapshot and return it.

    The history is the latest snapshot below ``out_dir``, or the landed table when there
    is none; neither is touched."""
    store = HistoryStore(spark, out_dir or work_dir(spark, "history"))
    latest = store.latest()
    stored = None if latest is None else store.read(latest)
    number = (latest or 0) + 1
    path = store.write(merged_history(spark, data_dir, stored, number), number)
    return spark.read.parquet(path).select(*history.HISTORY_COLUMNS, "generation")


def publish_archive_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole merged history, ranked by director and rating, written as the archive table.

    Without a stored history there is nothing to archive yet: nothing is written and the
    result is empty."""
    merged = merged_history(spark, data_dir)
    ranked = reports.rank_archive(merged)
    rows = reports.to_report_rows(ranked, keep=("rank",))
    if not path_exists(spark, table_path(data_dir, "film_history")):
        return rows.limit(0)
    target = exports.new_publication(spark, out_dir or work_dir(spark, "archive"), "archive")
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def publish_new_films_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the week's new films as the weekly CSV (display labels, BOM) and return its rows with their rank."""
    new = reports.rank_by_rating(inputs.new_films(spark, data_dir))
    rows = materialize(reports.to_report_rows(new, keep=("rank",)))
    exports.write_report_csv(rows, out_dir or work_dir(spark, "weekly-csv"), "new")
    return _typed_report(rows)


def _typed_report(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("rank").cast("int"), "title", "channel", "year", "directors",
        F.col("rating").try_cast("double").alias("rating"),
        F.col("user_rating").try_cast("bigint").alias("user_rating"),
        F.col("votes").try_cast("bigint").alias("votes"),
        F.col("duration_min").try_cast("bigint").alias("duration_min"),
        "added_on", "description", "source_url", "page_url")


def export_history_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the merged history as one CSV file, stored rows first, and return what the file holds."""
    merged = merged_history(spark, data_dir)
    order = [F.col("generation").asc(), F.col("row_no").asc(), *history.film_order()]
    path = exports.write_history_csv(merged, order, out_dir or work_dir(spark, "history-csv"))
    return read_history(spark, path, "csv").select(*history.HISTORY_COLUMNS)


def _next_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None, purpose: str, change: Callable[[DataFrame], DataFrame],
                   report: tuple[str, ...]) -> DataFrame:
    """Commit the history as ``change`` leaves it as the next snapshot; its rows with the ``report`` columns that are no part of it.

    The history is the latest snapshot below ``out_dir`` or else the landed table, and stays as it is.
    """
    store = HistoryStore(spark, out_dir or work_dir(spark, purpose))
    latest = store.latest()
    changed = materialize(change(inputs.stored_history(spark, data_dir) if latest is None else store.read(latest)))
    store.write(changed.drop(*report), (latest or 0) + 1)
    return changed


def compact_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the spellings of one film and channel in the stored history and commit the result as the next snapshot."""
    rows = _next_snapshot(spark, data_dir, out_dir, "compact-history", history.compact_history, ("merged",))
    return rows.select("row_no", "title", "channel", "rating", "user_rating", "watched_on", "merged")


def refresh_history_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring ratings and votes of the stored history up to the newest crawled pages, as the next snapshot."""
    facts = inputs.page_facts(spark, data_dir)
    rows = _next_snapshot(spark, data_dir, out_dir, "refresh-history", lambda stored: history.refresh_ratings(stored, facts), ("old_rating", "changed"))
    return rows.select("row_no", "title", "channel", "old_rating", "rating", "votes", "changed")


def backfill_history(spark: SparkSession, data_dir: str, as_of: int = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Build a first history from the landed catalog, as if every week up to ``as_of`` had had its run.

    Each film is kept as the first run to see it found it, with today's search hits and page
    facts.  Writes a first snapshot below ``out_dir``, unless one is there.
    """
    landed = catalog.filter_min_duration(Landed(spark, data_dir).broadcasts)
    seen = catalog.first_run_listings(landed, as_of)
    best = catalog.best_version(catalog.with_version(seen))
    rated = enrich.filter_rated(enrich.build_film_rows(best, inputs.hits(spark, data_dir), inputs.metadata(spark, data_dir)))
    runs = seen.groupBy(F.col("base_title").alias("title"), "channel").agg(F.min("run").alias("run"))
    films = materialize(rated.join(runs, ["title", "channel"]).join(best.select(F.col("base_title").alias("title"), "channel", "listing_id"), ["title", "channel"]))
    keyed = history.with_film_key(films)
    earliest = keyed.groupBy("title_key", "channel_key").agg(F.min("run").alias("earliest"))
    HistoryStore(spark, out_dir or work_dir(spark, "backfill")).write(history.conform_history(history.to_history_rows(films)).drop("row_no"), 1)
    return keyed.join(earliest, ["title_key", "channel_key"]).select(
        "title", "channel", added_date("run").alias("first_run"), "listing_id", "added_on", "rating", (F.col("run") == F.col("earliest")).alias("reported"))
