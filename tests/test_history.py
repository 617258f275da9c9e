"""Novelty, the insert-only merge and committed history snapshots."""

from __future__ import annotations

from datetime import date

import pytest

from kinoscope.operators import history
from kinoscope.session import work_dir
from kinoscope.sources.history import HistoryStore
from tests.conftest import rows

FILM = ("title string, source_title string, channel string, directors string, year string, rating double, "
        "votes bigint, duration_min bigint, added_on date, description string, source_url string, "
        "page_url string, first_listing_id bigint")
STORED = ("row_no bigint, title string, channel string, directors string, year string, rating double, "
          "user_rating int, votes bigint, duration_min bigint, added_on string, description string, "
          "source_url string, page_url string, watched_on string")


def _films(spark, data):
    return spark.createDataFrame(
        [(t, s, ch, "D", "", r, 1, 90, date(2026, 1, 2), "", "", "", i) for t, s, ch, r, i in data], FILM)


def _stored(spark, data):
    return spark.createDataFrame(
        [(n, t, ch, "D", "", r, None, 1, 90, "01.01.2026", "", "", "", w) for n, t, ch, r, w in data], STORED)


def test_loose_novelty_and_exact_merge(spark):
    stored = _stored(spark, [(1, "NORDLICHT ", "zdf", 3.1, "03.03.2026"), (2, "NA", "ARD", 2.0, None),
                             (3, "NORDLICHT ", "zdf", 1.0, "")])
    films = _films(spark, [("Nordlicht", "Nordlicht (Englisch)", "ZDF", 3.9, 10), ("NA", "NA", "ARD", 3.0, 11),
                           ("Neu", "Neu", "ARD", 4.2, 12), ("neu", "neu", "ARD", 4.1, 13)])
    new = history.new_films(films, stored)
    assert rows(new, "title") == [("Neu",), ("neu",)]
    merged = history.merge_history(stored, history.to_history_rows(films))
    got = {(r["title"], r["channel"]): r for r in merged.collect()}
    assert len(got) == 5
    assert got[("NORDLICHT ", "zdf")]["rating"] == 3.1
    assert got[("NORDLICHT ", "zdf")]["watched_on"] == "03.03.2026"
    assert got[("Nordlicht", "ZDF")]["generation"] == 1
    assert got[("NA", "ARD")]["rating"] == 2.0
    again = history.merge_history(merged, history.to_history_rows(films))
    assert rows(again, "title", "channel", "rating", "generation") == rows(merged, "title", "channel", "rating",
                                                                          "generation")
    assert history.new_films(films, merged).count() == 0


def test_history_store_commits_snapshots_without_overwriting(spark):
    store = HistoryStore(spark, work_dir(spark, "history-test"))
    assert store.latest() is None and store.read().count() == 0
    first = _stored(spark, [(1, "A", "Z", 1.0, "")])
    store.write(first, 1)
    store.write(_stored(spark, [(1, "B", "Z", 1.0, "")]), 1)
    assert store.latest() == 1
    assert rows(store.read(), "title") == [("A",)]


def test_history_to_films_turns_nan_into_null(spark):
    h = spark.createDataFrame([(1, "A", "Z", float("nan"))], "row_no bigint, title string, channel string, rating double")
    out = history.history_to_films(h).first()
    assert out["rating"] is None and out["votes"] is None and out["title"] == "A"


def test_stored_row_wins_over_a_longer_listing_of_a_later_week(spark):
    first = history.merge_history(_stored(spark, []), history.to_history_rows(_films(spark, [("A", "A", "Z", 3.0, 9)])), 1)
    longer = _films(spark, [("A", "A", "Z", 4.0, 1)]).selectExpr("* except (duration_min)", "bigint(200) duration_min")
    for generation in (1, 2):
        again = history.merge_history(first, history.to_history_rows(longer), generation)
        assert rows(again, "rating", "duration_min") == [(3.0, 90)]


def test_missing_snapshot_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        HistoryStore(spark, work_dir(spark, "empty")).read(3)
