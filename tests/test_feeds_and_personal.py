"""Paged feeds and personalisation on small made-up feed pages."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from kinoscope.operators import personal
from kinoscope.sources import feeds
from tests.conftest import rows

PAGES = "page_id bigint, user_id bigint, feed string, page_no int, fetched_at timestamp, status int, body string"


def _entry(i, title, stars=None, directors=None, original=None):
    film = {"id": 100 + i, "title": title, "original_title": original if original is not None else title,
            "year": 2000 + i, "directors": directors if directors is not None else [{"name": "D"}]}
    return {"id": i, "overall": stars, "film": film}


def _body(feed, entries, cursor, meta=True):
    body = {feed: entries}
    if meta:
        body["meta"] = {"next_cursor": cursor, "per_page": 24}
    return json.dumps(body)


def _pages(spark, data):
    t = datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(pid, u, f, n, t + timedelta(minutes=m), st, b) for pid, u, f, n, m, st, b in data], PAGES)


def test_paging_stop_rules(spark):
    e = [_entry(1, "A", 5)]
    pages = _pages(spark, [
        # repeated cursor: the second page is kept, then the walk stops
        (1, 1, "ratings", 1, 0, 200, _body("ratings", e, "9")),
        (2, 1, "ratings", 2, 0, 200, _body("ratings", e, "9")),
        (3, 1, "ratings", 3, 0, 200, _body("ratings", e, "7")),
        # an empty page stops the walk and is not kept
        (4, 2, "ratings", 1, 0, 200, _body("ratings", e, "a")),
        (5, 2, "ratings", 2, 0, 200, _body("ratings", [], "b")),
        (6, 2, "ratings", 3, 0, 200, _body("ratings", e, None)),
        # a failing page fails the whole feed
        (7, 3, "wishes", 1, 0, 200, _body("wishes", e, "a")),
        (8, 3, "wishes", 2, 0, 503, "upstream unavailable"),
        # the latest copy of a page counts; a missing cursor keeps the page and stops
        (9, 4, "wishes", 1, 0, 200, _body("wishes", [], "x")),
        (10, 4, "wishes", 1, 60, 200, _body("wishes", e, None, meta=False)),
        (11, 4, "wishes", 2, 0, 200, _body("wishes", e, None)),
        # a gap stops the walk
        (12, 5, "wishes", 1, 0, 200, _body("wishes", e, "a")),
        (13, 5, "wishes", 3, 0, 200, _body("wishes", e, "b")),
    ])
    kept = rows(feeds.scan_paged_feed(pages), "user_id", "page_no")
    assert kept == [(1, 1), (1, 2), (2, 1), (4, 1), (5, 1)]
    assert rows(feeds.failed_feeds(feeds.walk_feeds(pages))) == [(3, "wishes")]


def test_page_cap(spark):
    e = [_entry(1, "A", 5)]
    pages = _pages(spark, [(i, 1, "ratings", i, 0, 200, _body("ratings", e, f"c{i}")) for i in range(1, 56)])
    assert feeds.scan_paged_feed(pages, max_pages=50).count() == 50


def test_ratings_lookup_favourites_and_matching(spark):
    ratings_page = _body("ratings", [
        _entry(1, "Nordlicht", 5, [{"name": "A"}, "B"]),
        _entry(2, "Nordlicht", None, [{"name": "A"}]),
        _entry(3, "Nordlicht (Englisch)", 3, [{"name": "B"}], original=""),
        _entry(4, "Other", 4, [{"name": "A"}]),
        _entry(5, "C film", 5, ["C"]),
        _entry(6, "C film", 5, ["C"]),
        _entry(7, " ", 4, [{"name": ""}]),
    ], None)
    wishes_page = _body("wishes", [_entry(8, "NORDLICHT", None), _entry(9, "", None, original="x")], None)
    pages = _pages(spark, [(1, 1, "ratings", 1, 0, 200, ratings_page), (2, 1, "wishes", 1, 0, 200, wishes_page)])
    entries = feeds.feed_entries(feeds.walk_feeds(pages))
    ratings = personal.flatten_ratings(entries)
    lookup = dict(rows(personal.rating_lookup(ratings), "title_key", "stars"))
    assert lookup == {"nordlicht": None, "nordlicht (englisch)": 3, "other": 4, "c film": 5, "": 4}
    fav = rows(personal.favourite_directors(ratings), "name", "liked_count")
    assert fav == [("A", 2), ("C", 2)]
    films = spark.createDataFrame([("Nordlicht", "Nordlicht (Englisch)", "ZDF"), ("X", "Other", "ARD")],
                                  "title string, source_title string, channel string")
    stars = rows(personal.attach_user_ratings(films, personal.rating_lookup(ratings)), "title", "user_rating")
    assert stars == [("Nordlicht", 3), ("X", 4)]
    keys = personal.watchlist_keys(personal.flatten_watchlist(entries))
    assert rows(keys, "title_key") == [("nordlicht",), ("x",)]
    assert rows(personal.watchlist_matches(films, keys), "title") == [("Nordlicht",), ("X",)]


def test_director_substring_match_small_and_large_name_lists(spark):
    films = spark.createDataFrame([("F1", "Z", "Joann Leeds"), ("F2", "Z", ""), ("F3", "Z", None),
                                   ("F4", "Z", "Bo Ek, Ann Lee")], "title string, channel string, directors string")
    names = spark.createDataFrame([("Ann Lee",), ("Ann Lee",)], "name string")
    assert rows(personal.films_by_names(films, names), "title") == [("F1",), ("F4",)]
    empty = spark.createDataFrame([("",)], "name string")
    assert rows(personal.films_by_names(films, empty), "title") == [("F1",), ("F4",)]
    from kinoscope.operators.matching import substring_semi_join
    per_user = spark.createDataFrame([(1, "ann lee"), (1, "BO"), (2, "eeds"), (2, "nobody"), (3, "k")],
                                     "user_id bigint, name string")
    with_dirs = films.filter("directors IS NOT NULL AND directors <> ''")
    small = substring_semi_join(with_dirs, "directors", per_user, "name", ("title",), ("user_id",))
    large = substring_semi_join(with_dirs, "directors", per_user, "name", ("title",), ("user_id",),
                                max_broadcast_rows=0)
    expected = [(1, "F1"), (1, "F4"), (2, "F1"), (3, "F4")]
    assert rows(small) == expected and rows(large) == expected


def test_everyone_with_films_takes_little_space(spark, tmp_path):
    users = spark.range(1000).withColumnRenamed("id", "user_id")
    films = spark.range(2000).selectExpr("concat('Made-up film ', sha(string(id))) AS title", "'Z' AS channel")
    personal.everyone_with_films(users, films).write.parquet(str(tmp_path / "pairs"))
    pairs = spark.read.parquet(str(tmp_path / "pairs"))
    assert pairs.count() == pairs.distinct().count() == 2_000_000
    assert pairs.join(films, ["title", "channel"], "left_semi").join(users, "user_id", "left_semi").count() == 2_000_000
    assert sum(f.stat().st_size for f in (tmp_path / "pairs").glob("*.parquet")) < 2_000_000  # under a byte for each pair
