"""Keeping the stored history: the exchanged CSV file, compacting, refreshed ratings, backfill."""

from __future__ import annotations

import glob
from datetime import datetime

from kinoscope.operators import history
from kinoscope.plans import history as jobs, inputs
from kinoscope.session import work_dir
from kinoscope.sources.history import HistoryStore, scan_history
from tests.conftest import rows

# Texts made up to be hard to keep in a CSV file.
HARD = ["NA", "None", "null", " padded\t", 'say "hi"', '"', '""', "a,b;c", "back\\slash", '\\"', "two\nlines", "old\r\nstyle", "bare\rreturn", "\n", "ß–漢𝄞", "#x", "'", "\\", ",", "﻿mark"]


STORED = "row_no bigint, title string, channel string, rating double, votes bigint, page_url string, user_rating int, watched_on string"


def test_compacting_keeps_what_users_entered(spark):
    stored = spark.createDataFrame(
        [(3, "film ", "4PLUS", 1.0, 1, "u", 5, None), (1, "Film", "4plus", None, 2, "v", None, " "), (2, "FILM", "4Plus", 3.0, 3, "w", 4, "01.02.2026"),
         (4, "Other", "K", 2.0, 4, "x", None, "")], STORED)
    once = history.compact_history(stored)
    assert rows(once) == [(1, "Film", "4plus", None, 2, "v", 4, "01.02.2026", 3), (4, "Other", "K", 2.0, 4, "x", None, "", 1)]
    assert rows(history.compact_history(once.drop("merged")).drop("merged")) == rows(once.drop("merged"))
    assert rows(history.known_keys(once)) == rows(history.known_keys(stored))


def test_refreshed_ratings_come_from_the_newest_rated_page(spark):
    def page(i, day, url, rating, votes, eligible=True):
        return (i, i, datetime(2026, 1, day), url, eligible, (rating, votes))
    facts = spark.createDataFrame([page(1, 1, "https://x/a/", 3.0, 10), page(2, 2, "https://x/a", 3.5, None), page(3, 3, "https://y/a//", None, 9), page(4, 4, "https://x/a", 0.0, 9),
                                   page(5, 5, "https://x/a", 1.0, 1, False), page(6, 1, "https://x/b", 2.0, 5), page(7, 1, "///", 1.0, 1)],
                                  "page_id bigint, film_id bigint, fetched_at timestamp, url string, eligible boolean, facts struct<rating:double,votes:bigint>")
    stored = spark.createDataFrame([(1, "A", "K", 3.0, 10, "https://x/a/", None, ""), (2, "B", "K", 2.0, 5, "https://old/b", 3, "x"), (3, "C", "K", None, None, None, None, None),
                                    (4, "D", "K", 1.0, 1, "", None, None), (5, "B", "K", None, 5, "b", 1, "")], STORED)
    got = history.refresh_ratings(stored, facts)
    assert rows(got, "row_no", "old_rating", "rating", "votes", "changed") == [
        (1, 3.0, 3.5, 10, True), (2, 2.0, 2.0, 5, False), (3, None, None, None, False), (4, 1.0, 1.0, 1, False), (5, None, 2.0, 5, True)]
    assert history.refresh_ratings(got.drop("old_rating", "changed"), facts).where("changed").count() == 0


def test_upkeep_jobs_commit_snapshots_on_top_of_each_other(spark, tiny_dir):
    out = work_dir(spark, "upkeep")
    compact = jobs.compact_history(spark, tiny_dir, out_dir=out)
    refreshed = jobs.refresh_history_ratings(spark, tiny_dir, out_dir=out)
    store = HistoryStore(spark, out)
    assert store.committed() == [1, 2]
    assert rows(store.read(1), "row_no") == rows(compact, "row_no") == rows(refreshed, "row_no")
    assert set(history.HISTORY_COLUMNS) <= set(store.read(2).columns)
    merged = jobs.merge_history(spark, tiny_dir, out_dir=out)
    assert store.committed() == [1, 2, 3] and merged.count() >= compact.count()


def test_backfilled_history_serves_the_next_run(spark, tiny_dir):
    out = work_dir(spark, "backfill-test")
    films = jobs.backfill_history(spark, tiny_dir, out_dir=out)
    earlier = jobs.backfill_history(spark, tiny_dir, as_of=inputs.AS_OF - 10 * 7 * 86_400)
    assert set(rows(earlier)) < set(rows(films))  # later runs only add films
    stored = HistoryStore(spark, out).read()
    assert stored.count() == films.count()
    assert jobs.history.new_films(inputs.films(spark, tiny_dir), stored).count() == 0 or films.where("added_on > '2026-12-04'").count() == 0
