"""Quality checks equal a brute-force computation in plain Python."""

from __future__ import annotations

from datetime import datetime

from kinoscope.functions import base_title, version_class
from kinoscope.operators import enrich, quality
from kinoscope.plans import quality as quality_jobs
from kinoscope.sources.tables import read_table
from tests.conftest import rows

PAGES = "page_id bigint, film_id bigint, fetched_at timestamp, status int, url string, html string"


def _page(rating):
    block = '{"@type": "Movie", "name": "X"' + (f', "aggregateRating": {{"ratingValue": {rating}}}' if rating else "") + "}"
    return f'<script type="application/ld+json">{block}</script>'


def test_rating_drift_on_built_pages(spark):
    def t(day):
        return datetime(2026, 1, day)

    pages = spark.createDataFrame([
        (1, 10, t(1), 200, "u", _page(3.0)), (2, 10, t(2), 200, "u", _page(3.5)),   # drift 0.5
        (3, 11, t(1), 200, "u", _page(4.0)), (4, 11, t(2), 200, "u", _page(4.0)),   # same rating
        (5, 12, t(1), 200, "u", _page(2.0)), (6, 12, t(3), 500, "u", _page(1.0)),   # failed crawl ignored
        (7, 13, t(1), 200, "u", _page(2.0)), (8, 13, t(2), 200, "u", _page(None)),  # unrated crawl ignored
        (9, 14, t(1), 200, "u", _page(1.0)), (10, 14, t(2), 200, "u", _page(2.0)), (11, 14, t(3), 200, "u", _page(2.5)),
    ], PAGES)
    got = rows(quality.rating_drift(enrich.page_facts(pages)))
    assert got == [(10, 1, 3.0, 2, 3.5, 0.5), (14, 10, 2.0, 11, 2.5, 0.5)]


def test_rating_drift_equals_brute_force(spark, small_dir):
    facts = enrich.page_facts(read_table(spark, small_dir, "film_pages")).filter(
        "eligible AND facts.rating IS NOT NULL").select("film_id", "page_id", "fetched_at", "facts.rating").collect()
    by_film = {}
    for r in facts:
        by_film.setdefault(r["film_id"], []).append((r["fetched_at"], r["page_id"], r["rating"]))
    want = set()
    for film, crawls in by_film.items():
        crawls.sort()
        if len(crawls) >= 2 and crawls[-1][2] != crawls[-2][2]:
            want.add((film, crawls[-2][1], crawls[-1][1]))
    got = {(r[0], r[1], r[3]) for r in quality_jobs.rating_drift(spark, small_dir).collect()}
    assert got == want


def test_unmatched_searches_equals_brute_force(spark, small_dir):
    queries = {r[0] for r in read_table(spark, small_dir, "search_responses").select("query").collect()}
    b = read_table(spark, small_dir, "broadcasts")
    listed = {r[0] for r in b.select(base_title("title"), version_class("title").alias("v"))
              .filter("v <> 'skip'").collect()}
    want = {("search_without_listing", q) for q in queries - listed} | \
           {("listing_without_search", t) for t in listed - queries}
    assert set(rows(quality_jobs.unmatched_searches(spark, small_dir))) == want


def test_channel_weeks_counts_films_in_each_week(spark):
    # Sunday 2026-01-04 and Monday 2026-01-05 lie in different weeks.
    sunday, monday = 1767484800, 1767571200
    listings = spark.createDataFrame(
        [("K", sunday, "A", "deutsch"), ("K", monday, "A", "original"), ("K", monday, "A", "deutsch"), ("K", monday, "B", "skip"), ("k", monday, "C", "deutsch")],
        "channel string, timestamp bigint, base_title string, version string")
    rated = spark.createDataFrame([("A", "K"), ("B", "K")], "title string, channel string")
    got = quality.channel_weeks(listings, rated, rated.where("title = 'A'"))
    assert [(r[0], str(r[1]), *r[2:]) for r in got.orderBy("channel", "week_start").collect()] == [
        ("K", "2025-12-29", 1, 1, 1, 1), ("K", "2026-01-05", 3, 1, 1, 1), ("k", "2026-01-05", 1, 1, 0, 0)]


def test_weeks_do_not_follow_the_session_time_zone(spark, tiny_dir):
    want = rows(quality_jobs.channel_week_summary(spark, tiny_dir))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert rows(quality_jobs.channel_week_summary(spark, tiny_dir)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
