"""The weekly run end to end: publications, history snapshots and a rerun."""

from __future__ import annotations

from pathlib import Path

from kinoscope.operators import history
from kinoscope.plans import history as jobs
from kinoscope.plans import inputs, weekly
from kinoscope.session import work_dir
from kinoscope.sources.history import HistoryStore
from tests.conftest import rows


def test_report_covers_all_new_films(spark, tiny_dir):
    report = weekly.publish_weekly_report(spark, tiny_dir)
    assert rows(report.where("section = 'new'"), "channel", "rating") == [
        (c, None if r is None else float(f"{r:.2f}")) for c, r in rows(inputs.new_films(spark, tiny_dir), "channel", "rating")]


def test_two_different_weeks_keep_every_stored_row(spark, tiny_dir):
    out = work_dir(spark, "two-weeks")
    weekly.weekly_run(spark, tiny_dir, as_of=inputs.AS_OF - 60 * 86400, out_dir=out)
    weekly.weekly_run(spark, tiny_dir, out_dir=out)
    store = HistoryStore(spark, f"{out}/history")
    before, after = (set(rows(store.read(n), *history.HISTORY_COLUMNS)) for n in (1, 2))
    assert before < after


def test_first_run_without_a_history(spark, tiny_dir, tmp_path):
    for table in Path(tiny_dir).iterdir():
        if table.name != "film_history.parquet":
            (tmp_path / table.name).symlink_to(table)
    folder = str(tmp_path)
    films = inputs.films(spark, folder).count()
    assert jobs.new_films(spark, folder).count() == films
    assert jobs.merge_history(spark, folder).count() == films
    assert jobs.publish_archive_report(spark, folder).count() == 0
    assert weekly.weekly_run(spark, folder).count() > 0


def test_a_user_whose_feed_failed_gets_no_watchlist(spark, tiny_dir):
    failed = inputs.failed_feed_users(spark, tiny_dir).first()
    assert failed is not None
    plan = weekly.plan_week(spark, tiny_dir, inputs.RunParams(user_id=failed[0]), inputs.stored_history(spark, tiny_dir))
    assert not plan.user_ok and plan.watchlist_new.count() == 0 and plan.derived.count() == 0
    assert plan.films.where("user_rating is not null").count() == 0


def test_summary_counts_the_sections_of_the_run(spark, tiny_dir):
    failed = inputs.failed_feed_users(spark, tiny_dir).first()[0]
    working = inputs.ratings(spark, tiny_dir).first()["user_id"]
    for user in (failed, working):
        summary = dict(rows(weekly.run_summary(spark, tiny_dir, user_id=user)))
        report = dict(rows(weekly.weekly_run(spark, tiny_dir, user_id=user).groupBy("section").count()))
        assert (summary["new"], summary["favourite_films"], summary["new_watchlist_hits"]) == tuple(report.get(s, 0) for s in ("new", "favourites", "watchlist"))
        if user == failed:
            assert summary["derived_directors"] == summary["watchlist_hits"] == 0
