"""The weekly run: listings to published reports and a merged history.

Flow of one run (``as_of`` is the run time):

1. listings accepted by a configured search, long enough and already broadcast;
2. the best version per (base title, channel), enriched and rated;
3. the personalised user's own stars attached (before novelty, so new films
   carry them too);
4. new films: those whose loose (title, channel) key is not in the history
   snapshot read at the start of the run;
5. three report sections: all new films, new films by a favourite director
   (hand-kept names plus names derived from the user's ratings), new films on
   the user's watchlist;
6. publications: the weekly CSV, the report table by run date and section, the
   run snapshot, the user's derived favourite names, the merged history as the
   next snapshot, and the archive report from it.

The history snapshot is read once at the start and the merge writes a new one,
so novelty never sees the run's own merge; a rerun of the same data finds
nothing new and writes a snapshot equal to the previous one.  If either of the
user's feeds failed, the run continues without user stars, without the
watchlist section and with hand-kept names only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.functions import display_title, run_stamp, utc_date
from kinoscope.operators import catalog, history, personal, reports
from kinoscope.plans import inputs
from kinoscope.plans.inputs import AS_OF, TZ, USER_ID, RunParams
from kinoscope.session import materialize, work_dir
from kinoscope.sources import exports, feeds
from kinoscope.sources.history import HistoryStore
from kinoscope.sources.tables import Landed


@dataclass
class WeekPlan:
    """The lazily planned frames of one run (nothing is written)."""

    films: DataFrame
    new: DataFrame
    by_favourites: DataFrame
    watchlist: DataFrame
    watchlist_new: DataFrame
    wishes: DataFrame
    ratings: DataFrame
    derived: DataFrame
    merged: DataFrame
    user_ok: bool
    params: RunParams


def plan_week(spark: SparkSession, data_dir: str, p: RunParams, stored: DataFrame,
              checkpoint: bool = False, matched_only: bool = True, generation: int = 1) -> WeekPlan:
    """Plan one run over all listings, or (``matched_only``) those that a configured search accepts."""
    films = inputs.films(spark, data_dir, p, matched_only)
    # The run personalises one user: read only that user's feed pages (the filter
    # reaches the scan) and walk them once for every use below.
    user_pages = Landed(spark, data_dir).feed_pages.filter(F.col("user_id") == p.user_id)
    walked = materialize(feeds.walk_feeds(user_pages))
    user_ok = walked.filter("feed_failed").limit(1).count() == 0
    entries = feeds.feed_entries(walked)
    ratings = personal.flatten_ratings(entries)
    wishes = personal.flatten_watchlist(entries)
    if user_ok:
        stars = personal.attach_user_ratings(films, personal.rating_lookup(ratings)).drop("user_id")
        films = films.join(stars, ["title", "channel"], "left")
    else:
        films = films.withColumn("user_rating", F.lit(None).cast("int"))
    if checkpoint:
        films = materialize(films)
    new = history.new_films(films, stored)
    derived = personal.favourite_directors(ratings) if user_ok else \
        spark.createDataFrame([], "user_id BIGINT, name STRING, liked_count BIGINT")
    names = (Landed(spark, data_dir).hand_favourites.select("name")
             .unionByName(derived.select("name")))
    fav_keys = personal.films_by_names(new, names)
    by_favourites = new.join(fav_keys, ["title", "channel"], "left_semi")
    if user_ok:
        watch_all = personal.watchlist_matches(films, personal.watchlist_keys(wishes))
    else:
        watch_all = spark.createDataFrame([], "user_id BIGINT, title STRING, channel STRING")
    watchlist_new = new.join(watch_all.select("title", "channel"), ["title", "channel"], "left_semi")
    run_rows = history.to_history_rows(films, user_rating="user_rating")
    merged = history.merge_history(stored, run_rows, generation)
    return WeekPlan(films, new, by_favourites, watch_all, watchlist_new, wishes, ratings, derived, merged, user_ok, p)


def _stored(spark: SparkSession, data_dir: str, store: HistoryStore) -> tuple[DataFrame, int]:
    """The history to compare against: the latest committed snapshot, or the landed
    history table as snapshot 0 when the store is still empty."""
    latest = store.latest()
    if latest is None:
        return inputs.stored_history(spark, data_dir), 0
    return store.read(latest), latest


def weekly_report_frame(plan: WeekPlan) -> DataFrame:
    run_date = utc_date(plan.params.as_of)
    return reports.weekly_report(plan.new, plan.by_favourites, plan.watchlist_new, run_date)


def publish_weekly_report(spark: SparkSession, data_dir: str, as_of: int = AS_OF, user_id: int = USER_ID,
                          tz: str = TZ, out_dir: str | None = None) -> DataFrame:
    """Write the three ranked sections, partitioned by run date and section, into a
    folder named by the run stamp; return the table as written."""
    p = RunParams(as_of=as_of, user_id=user_id, tz=tz)
    plan = plan_week(spark, data_dir, p, inputs.stored_history(spark, data_dir), checkpoint=True, matched_only=False)
    return _write_report(spark, weekly_report_frame(plan), out_dir or work_dir(spark, "weekly-report"), as_of)


def _write_report(spark: SparkSession, report: DataFrame, out: str, as_of: int) -> DataFrame:
    stamp = spark.range(1).select(run_stamp(utc_date(as_of))).first()[0]
    target = exports.new_publication(spark, f"{out}/report", stamp)
    report.write.mode("errorifexists").partitionBy("run_date", "section").parquet(target)
    # read back with the explicit schema: an empty report has no files to infer it from
    back = spark.read.schema(report.schema).parquet(target)
    return back.select(F.col("run_date").cast("date"), "section", *[c for c in report.columns
                                                                     if c not in ("run_date", "section")])


def weekly_run(spark: SparkSession, data_dir: str, as_of: int = AS_OF, user_id: int = USER_ID,
               tz: str = TZ, out_dir: str | None = None) -> DataFrame:
    """Run one week end to end and return the weekly report as published.

    ``out_dir`` holds the history snapshots and all publications; rerunning with
    the same folder continues from its latest committed history snapshot.
    """
    out = out_dir or work_dir(spark, "weekly-run")
    p = RunParams(as_of=as_of, user_id=user_id, tz=tz)
    store = HistoryStore(spark, f"{out}/history")
    stored, number = _stored(spark, data_dir, store)
    plan = plan_week(spark, data_dir, p, stored, checkpoint=True, generation=number + 1)
    stamp = spark.range(1).select(run_stamp(utc_date(as_of))).first()[0]

    # Everything that depends on novelty is published before the history moves on.
    report = _write_report(spark, weekly_report_frame(plan), out, as_of)
    # the "new" section is already ranked by rating, then film order: the weekly CSV rows
    exports.write_report_csv(report.filter(F.col("section") == "new"), f"{out}/weekly_csv", stamp)
    snapshot_rows = plan.films.select(display_title("title", "source_title").alias("title"), "channel")
    snapshot_rows.write.mode("errorifexists").parquet(exports.new_publication(spark, f"{out}/run_snapshot", stamp))
    if plan.user_ok:
        exports.write_name_lists(plan.derived, f"{out}/favourites", stamp)

    merged_path = store.write(plan.merged, number + 1)
    merged = spark.read.parquet(merged_path)
    archive = reports.to_report_rows(reports.rank_archive(merged), keep=("rank",))
    archive.write.mode("errorifexists").parquet(exports.new_publication(spark, f"{out}/archive", stamp))
    return report


def run_summary(spark: SparkSession, data_dir: str, as_of: int = AS_OF, user_id: int = USER_ID,
                tz: str = TZ) -> DataFrame:
    """Sizes of one weekly run as ``metric, value`` rows; its sections count as the run publishes them."""
    p = RunParams(as_of=as_of, user_id=user_id, tz=tz)
    plan = plan_week(spark, data_dir, p, inputs.stored_history(spark, data_dir), checkpoint=True)
    week = catalog.distinct_listings(inputs.week_listings(spark, data_dir, p))
    sources = Landed(spark, data_dir).search_sources
    matched = catalog.match_sources(week, sources)
    per_source = (sources.select("source_rank")
                  .join(matched.groupBy("source_rank").agg(F.count(F.lit(1)).alias("n")), "source_rank", "left")
                  .select(F.concat(F.lit("listings_source_"), F.col("source_rank").cast("string")).alias("metric"),
                          F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("value")))
    total = matched.agg(F.count(F.lit(1)).cast("long").alias("value")).select(
        F.lit("listings_total").alias("metric"), "value")
    counts = reports.metric_rows([
        ("rated", plan.films),
        ("new", plan.new),
        ("history", plan.merged),
        ("wishes", plan.wishes),
        ("ratings", plan.ratings),
        ("derived_directors", plan.derived),
        ("watchlist_hits", plan.watchlist),
        ("new_watchlist_hits", plan.watchlist_new),
        ("favourite_films", plan.by_favourites),
    ])
    return per_source.unionByName(total).unionByName(counts)
