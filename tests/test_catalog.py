"""Catalog operators on small listings built here, odd rows included."""

from __future__ import annotations

from kinoscope.operators import catalog
from tests.conftest import rows

LISTING = "listing_id bigint, title string, channel string, topic string, timestamp bigint, duration bigint, url_website string"


def _listings(spark, data):
    return spark.createDataFrame(
        [(i, t, ch, tp, ts, du, None) for i, t, ch, tp, ts, du in data], LISTING)


def test_old_original_beats_new_german_version(spark):
    df = _listings(spark, [(1, "Nordlicht (Originalversion mit Untertitel)", "ZDF", "film", 1, 4000),
                           (2, "Nordlicht", "ZDF", "film", 9, 4000)])
    best = catalog.best_version(catalog.with_version(df))
    assert rows(best, "listing_id", "version", "first_listing_id") == [(1, "original", 1)]


def test_ties_go_to_the_smaller_listing_id_and_copies_do_not_matter(spark):
    df = _listings(spark, [(7, "Nordlicht", "ZDF", "film", 5, 4000), (3, "Nordlicht", "ZDF", "film", 5, 4000),
                           (7, "Nordlicht", "ZDF", "film", 5, 4000)])
    best = catalog.best_version(catalog.with_version(df))
    assert rows(best, "listing_id", "first_listing_id") == [(3, 3)]


def test_language_label_counts_as_german_and_newest_wins(spark):
    df = _listings(spark, [(1, "Nordlicht", "ZDF", "film", 1, 4000),
                           (2, "Nordlicht (Englisch)", "ZDF", "film", 2, 4000)])
    best = catalog.best_version(catalog.with_version(df))
    assert rows(best, "base_title", "listing_id") == [("Nordlicht", 2)]


def test_only_skipped_versions_vanish_and_channels_stay_apart(spark):
    df = _listings(spark, [(1, "A (Audiodeskription)", "ZDF", "film", 1, 4000),
                           (2, "B", "ZDF", "film", 1, 4000), (3, "B", "zdf", "film", 2, 4000),
                           (4, "B", None, "film", 3, 4000)])
    best = catalog.best_version(catalog.with_version(df))
    assert set(rows(best, "base_title", "channel")) == {("B", None), ("B", "ZDF"), ("B", "zdf")}


def test_match_sources_is_a_case_insensitive_substring_match(spark):
    df = _listings(spark, [(1, "x", "ZDF", "Spielfilm", 1, 1), (2, "x", "ZDFneo", "Filme", 1, 1),
                           (3, "x", "ARD", "film", 1, 1), (4, "x", None, "film", 1, 1), (5, "x", "zdf", None, 1, 1)])
    sources = spark.createDataFrame([(1, "ZDF", "film"), (2, "3sat", "#Spielfilm"), (3, "zd", "#FILM")],
                                    "source_rank int, channel_query string, topic_query string")
    matched = catalog.match_sources(df, sources)
    assert rows(matched, "source_rank", "listing_id") == [(1, 1), (1, 2), (3, 1), (3, 2)]


def test_newest_per_source_counts_per_search(spark):
    df = _listings(spark, [(i, "x", "ZDF", "film", ts, 4000) for i, ts in [(1, 5), (2, 9), (3, 9), (4, 1)]])
    df = df.withColumn("source_rank", df.listing_id * 0 + 1)
    top = catalog.newest_per_source(df, n=3)
    assert rows(top, "rank", "listing_id") == [(1, 2), (2, 3), (3, 1)]
    assert rows(catalog.newest_per_source(df, n=2000), "rank", "listing_id")[-1] == (4, 4)


def test_longest_films_cap_and_tie_order(spark):
    df = _listings(spark, [(1, "A", "ZDF", "f", 1, 5000), (2, "B", "ZDF", "f", 1, 5000),
                           (3, "A", "ZDF", "f", 2, 5000), (4, "C", "ZDF", "f", 1, None)])
    best = catalog.best_version(catalog.with_version(df))
    assert rows(catalog.longest_films(best, 1), "rank", "base_title", "listing_id") == [(1, "A", 3)]
    assert [r[1] for r in sorted(rows(catalog.longest_films(best, 0), "rank", "base_title"))] == ["A", "B", "C"]


def test_filters_are_inclusive(spark):
    df = _listings(spark, [(1, "x", "Z", "f", 100, 3600), (2, "x", "Z", "f", 101, 3599), (3, "x", "Z", "f", 99, None)])
    kept = catalog.filter_not_future(catalog.filter_min_duration(df, 3600), 100)
    assert rows(kept, "listing_id") == [(1,)]


def test_many_searches_match_like_few(spark):
    df = _listings(spark, [(1, "x", "ARD", "Film", 1, 1), (2, "x", "ard alpha", "#Film spezial", 1, 1), (3, "x", None, "Film", 1, 1), (4, "x", "4", "x", 1, 1),
                           (5, "x", "", "", 1, 1), (6, "x", "ZDFneo", "Krimi", 1, 1), (6, "x", "ZDFneo", "Krimi", 1, 1)])
    sources = spark.createDataFrame([(1, "ard", "#film"), (2, "", ""), (3, "4", "X"), (4, "neo", "krimi"), (5, "neo", "nothing"), (6, "ARD alph", "#"), (7, None, "film"), (8, "ard", "#film")],
                                    "source_rank int, channel_query string, topic_query string")
    many = catalog.match_sources(df, sources, max_broadcast_rows=3)
    assert rows(many, "source_rank", "listing_id") == rows(catalog.match_sources(df, sources), "source_rank", "listing_id")
    assert "NestedLoop" not in many._jdf.queryExecution().executedPlan().toString()
