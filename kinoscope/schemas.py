"""Explicit schemas of every landed table and of the JSON bodies inside them.

Every read uses one of these, never inference: a schema drift in the landing
zone then shows up as nulls in a known column instead of a changed plan.
Numbers inside JSON bodies are read as text and cast with ``try_cast`` so a
number that arrives as a string, or text where a number belongs, costs one
field, never the record.
"""

from __future__ import annotations

BROADCASTS = (
    "listing_id BIGINT, title STRING, channel STRING, topic STRING, `timestamp` BIGINT, "
    "duration BIGINT, url_website STRING, landed_at TIMESTAMP"
)
CATALOG_RESPONSES = (
    "response_id BIGINT, source_rank INT, fetched_at TIMESTAMP, page_offset INT, status INT, body STRING"
)
SEARCH_RESPONSES = "search_id BIGINT, query STRING, fetched_at TIMESTAMP, status INT, body STRING"
FILM_PAGES = "page_id BIGINT, film_id BIGINT, fetched_at TIMESTAMP, status INT, url STRING, html STRING"
FEED_PAGES = (
    "page_id BIGINT, user_id BIGINT, feed STRING, page_no INT, fetched_at TIMESTAMP, status INT, body STRING"
)
FILM_HISTORY = (
    "row_no BIGINT, title STRING, channel STRING, directors STRING, year STRING, rating DOUBLE, "
    "user_rating INT, votes BIGINT, duration_min BIGINT, added_on STRING, description STRING, "
    "source_url STRING, page_url STRING, watched_on STRING"
)
SEARCH_SOURCES = "source_rank INT, channel_query STRING, topic_query STRING"
HAND_FAVOURITES = "name STRING"

TABLES = {
    "broadcasts": BROADCASTS,
    "catalog_responses": CATALOG_RESPONSES,
    "search_responses": SEARCH_RESPONSES,
    "film_pages": FILM_PAGES,
    "feed_pages": FEED_PAGES,
    "film_history": FILM_HISTORY,
    "search_sources": SEARCH_SOURCES,
    "hand_favourites": HAND_FAVOURITES,
}

# Name of the column that receives text which is not valid JSON.
CORRUPT = "_corrupt"

# Catalog search envelope: {"err": ..., "result": {"results": [...], "queryInfo": {...}}}.
# ``err`` and ``result`` stay text so any JSON value parses; they are parsed again below.
CATALOG_ITEM = (
    "title STRING, channel STRING, topic STRING, `timestamp` STRING, duration STRING, url_website STRING"
)

# Film-database title search: {"page", "results": [{"id", "original_title", "release_date", "overview", ...}]}.
SEARCH_BODY = f"results STRING, {CORRUPT} STRING"
SEARCH_HIT = "id STRING, original_title STRING, release_date STRING, overview STRING"

# One JSON-LD block of a film page; nested values stay text and are parsed on demand.
JSONLD_BLOCK = (
    f"`@type` STRING, name STRING, datePublished STRING, description STRING, director STRING, "
    f"aggregateRating STRING, {CORRUPT} STRING"
)
JSONLD_RATING = "ratingValue STRING, ratingCount STRING"

# A page of a user feed: {"wishes"|"ratings": [...], "meta": {"next_cursor", "per_page"}}.
FEED_BODY = f"wishes STRING, ratings STRING, meta STRING, {CORRUPT} STRING"
FEED_ENTRY = (
    "id: STRING, overall: STRING, film: STRUCT<id: STRING, title: STRING, original_title: STRING, "
    "year: STRING, directors: ARRAY<STRING>>"
)
