"""Search hits and JSON-LD film facts from small landed rows built here."""

from __future__ import annotations

import json

from kinoscope.operators import enrich
from tests.conftest import rows

SEARCH = "search_id bigint, query string, fetched_at timestamp, status int, body string"
PAGES = "page_id bigint, film_id bigint, fetched_at timestamp, status int, url string, html string"


def _search(spark, data):
    from datetime import datetime, timedelta
    base = datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, q, base + timedelta(hours=h), st, b) for i, q, h, st, b in data], SEARCH)


def test_first_hit_rules(spark):
    two = json.dumps({"results": [{"id": 5, "original_title": "Orig", "release_date": "2001-02-03", "overview": "O"},
                                  {"id": 6}]})
    no_orig = json.dumps({"results": [{"id": 7, "release_date": None}]})
    df = _search(spark, [
        (1, "failed", 0, 500, '{"status_message": "Internal error"}'),
        (2, "empty", 0, 200, '{"results": []}'),
        (3, "two", 0, 200, two),
        (4, "two", 5, 429, None),
        (5, "zero", 0, 200, '{"results": [{"id": 0}]}'),
        (6, "noorig", 0, 200, no_orig),
        (7, "truncated", 0, 200, '{"results": [{"id": 9'),
        (8, "again", 0, 200, json.dumps({"results": [{"id": 1}]})),
        (9, "again", 3, 200, json.dumps({"results": [{"id": 2}]})),
    ])
    hits = enrich.first_search_hit(df)
    assert rows(hits) == [("again", 2, "again", "", ""), ("noorig", 7, "noorig", "", ""),
                          ("two", 5, "Orig", "2001", "O")]


def _page(blocks, director_html=""):
    parts = [f'<script type="application/ld+json">{b}</script>' for b in blocks]
    return "<html><head>" + "".join(parts) + "</head><body>" + director_html + "</body></html>"


def test_first_valid_movie_block_wins(spark):
    movie_a = '/* <![CDATA[ */{"@type": "Movie", "name": "A", "aggregateRating": {"ratingValue": "3.5", "ratingCount": 10}}/* ]]> */'
    movie_b = '{"@type": "Movie", "name": "B", "aggregateRating": {"ratingValue": 4.5}}'
    html = _page(['{"@type": "Movie", "name": "broken", ', '{"@type": "Person", "name": "P"}', movie_a, movie_b])
    single_director = _page(['{"@type": "Movie", "name": "C", "director": {"name": "D"}, "aggregateRating": null}'])
    as_list = _page(['[{"@type": "Movie", "name": "E"}]', '{"@type": "TVSeries", "name": "F"}'])
    upper = ("<SCRIPT data-x='1' TYPE='application/ld+json' id=\"ld\">"
             '{"@type": "Movie", "name": "G", "director": [{"name": "X"}, "Y", {"name": ""}], '
             '"datePublished": "2019-05-01"}</SCRIPT>')
    from datetime import datetime
    t = datetime(2026, 1, 1)
    pages = spark.createDataFrame([
        (1, 10, t, 200, "https://f.example/film/a/", html),
        (2, 11, t, 200, "https://f.example/film/c", single_director),
        (3, 12, t, 200, "https://f.example/film/e", as_list),
        (4, 13, t, 200, "https://f.example/film/g//", upper),
        (5, 14, t, 404, "https://f.example/film/h", "<html>Sorry</html>"),
        (6, 15, t, 200, "https://f.example/film/i", None),
    ], PAGES)
    meta = enrich.extract_movie_metadata(pages)
    got = {r["film_id"]: r for r in meta.collect()}
    assert set(got) == {10, 11, 13}
    assert (got[10]["title"], got[10]["rating"], got[10]["votes"], got[10]["slug"]) == ("A", 3.5, 10, "a")
    assert (got[11]["directors"], got[11]["rating"], got[11]["year"]) == ("", None, "")
    assert (got[13]["directors"], got[13]["year"], got[13]["slug"]) == ("X, Y", "2019", "g")
    reasons = dict(rows(enrich.unparsed_film_pages(enrich.page_facts(pages)), "page_id", "reason"))
    assert reasons == {3: "no_movie_block", 5: "http_error", 6: "empty"}
    blocks = rows(enrich.jsonld_block_report(pages.filter("page_id = 1")), "idx", "valid", "type")
    assert blocks == [(0, False, None), (1, True, "Person"), (2, True, "Movie"), (3, True, "Movie")]


def test_latest_page_wins_even_without_a_movie_block(spark):
    from datetime import datetime
    movie = _page(['{"@type": "Movie", "name": "old", "aggregateRating": {"ratingValue": 3}}'])
    pages = spark.createDataFrame([
        (1, 10, datetime(2026, 1, 1), 200, "u1", movie),
        (2, 10, datetime(2026, 2, 1), 200, "u2", "<html>no data</html>"),
        (3, 10, datetime(2026, 3, 1), 500, "u3", movie),
    ], PAGES)
    assert rows(enrich.latest_film_pages(pages), "film_id", "page_id") == [(10, 2)]
    assert enrich.extract_movie_metadata(pages).count() == 0
    assert rows(enrich.unparsed_film_pages(enrich.page_facts(pages)), "page_id", "reason") == [
        (1, "superseded"), (2, "no_movie_block"), (3, "http_error")]


def test_description_falls_back_to_the_overview_only_where_a_page_was_parsed(spark):
    resolved = spark.createDataFrame([("A", "Z", 1, "ov"), ("B", "Z", 2, None), ("C", "Z", 3, "ov3")],
                                     "base_title string, channel string, film_id bigint, hit_overview string")
    meta = spark.createDataFrame([(1, "", 3.0), (2, "", 2.0)], "film_id bigint, description string, rating double")
    out = enrich.attach_page_metadata(resolved, meta)
    assert rows(out, "base_title", "found", "description") == [("A", True, "ov"), ("B", True, ""), ("C", False, None)]


def test_odd_numbers_attributes_and_white_space(spark):
    from pyspark.sql import functions as F

    from kinoscope.functions.jsonld import first_movie_block, movie_facts

    def page(kind, rating):
        return f'<script {kind}="application/ld+json">\n{{"@type": "Movie", "name": "A", "aggregateRating": {{"ratingValue": "{rating}"}}}}</script>'

    df = spark.createDataFrame([(i, page(*p)) for i, p in enumerate([("type", "3.5"), ("type", "NaN"), ("type", "3.5d"), ("data-type", "3.5")])], "i int, html string")
    got = df.select("i", first_movie_block("html").alias("m")).select("i", movie_facts("m", F.lit("u")).alias("f")).select("i", "f.title", "f.rating")
    assert sorted(map(tuple, got.collect())) == [(0, "A", 3.5), (1, "A", None), (2, "A", None), (3, None, None)]
