"""Reference SQL (DuckDB dialect) stating the expected result of jobs.

Each constant below selects, from views named after the landed tables, exactly
the rows one job must return, written directly from the rules of the job with
window functions and JSON functions, independently of the Spark plans.  Tests
run both and compare.  Jobs whose result SQL cannot state (approximate counts,
files written, streams) have no entry.
"""

from __future__ import annotations

# Unicode white space as text tools strip it (RE2 \s covers ASCII only).
WS = r"[\t\n\x{0B}\x{0C}\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

AS_OF = 1796342400
USER_ID = 10000001


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def _match_key(expr: str) -> str:
    return _strip(f"lower({expr})")


_GENRE_TAIL = f"'(?is){WS}*[-–]{WS}*(Spielfilm|Fernsehfilm|Drama|Krimi|Komödie|Dokumentarfilm)\\b.*$'"


def _without_label(expr: str) -> str:
    labels = ("Originalversion mit Untertitel|Originalversion|mit Untertitel|Audiodeskription|"
              "Französisch|Englisch|Italienisch|Spanisch|mit Gebärdensprache")
    return f"regexp_replace({expr}, '(?i){WS}*\\(({labels})\\){WS}*$', '')"


def _base_title(expr: str) -> str:
    return _strip(f"regexp_replace({_without_label(expr)}, {_GENRE_TAIL}, '')")


def _version(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '(?i)\\(Originalversion mit Untertitel\\)') THEN 'original' "
            f"WHEN regexp_matches({expr}, '(?i)\\(mit Untertitel\\)|\\(Audiodeskription\\)|\\(Originalversion\\)') "
            f"THEN 'skip' ELSE 'deutsch' END")


# Base title of every distinct raw listing title.
BASE_TITLE = f"""
SELECT title, {_base_title('title')} AS base_title
FROM (SELECT DISTINCT title FROM broadcasts)
"""

# Version class of every distinct raw listing title.
VERSION_CLASS = f"""
SELECT title, {_version('title')} AS version
FROM (SELECT DISTINCT title FROM broadcasts)
"""

# One row per listing id, with base title and version class.
_LISTINGS = f"""
listings AS (
  SELECT DISTINCT ON (listing_id) listing_id, title, channel, topic, "timestamp", duration, url_website
  FROM broadcasts ORDER BY listing_id
),
versioned AS (
  SELECT *, {_base_title('title')} AS base_title, {_version('title')} AS version FROM listings
)"""


def _best_from(source: str) -> str:
    return f"""
kept AS (SELECT * FROM {source} WHERE version <> 'skip'),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY base_title, channel
      ORDER BY CASE version WHEN 'original' THEN 0 ELSE 1 END, coalesce("timestamp", 0) DESC, listing_id) AS rn,
    min(listing_id) OVER (PARTITION BY base_title, channel) AS first_listing_id
  FROM kept
),
best AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)"""


# Best version per (base title, channel) over all listings.
BEST_VERSION = f"""
WITH {_LISTINGS}, {_best_from('versioned')}
SELECT base_title, channel, listing_id, title, version, "timestamp", first_listing_id FROM best
"""

# Newest kept listing per (base title, channel, version).
LATEST_PER_VERSION = f"""
WITH {_LISTINGS}
SELECT base_title, channel, version, listing_id, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY base_title, channel, version
                               ORDER BY coalesce("timestamp", 0) DESC, listing_id) AS rn
  FROM versioned WHERE version <> 'skip') WHERE rn = 1
"""

# First search hit of each searched title.
_HITS = """
searches AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type,
            CASE WHEN json_valid(body) THEN json_type(body, '$.results') END AS results_type
  FROM search_responses
),
usable AS (
  SELECT * FROM searches
  WHERE status < 400 AND body_type = 'OBJECT' AND results_type = 'ARRAY' AND ltrim(body) LIKE '{%'
),
latest_search AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, search_id DESC) AS rn
                 FROM usable) WHERE rn = 1
),
hits AS (
  SELECT query,
    TRY_CAST(json_extract_string(body, '$.results[0].id') AS BIGINT) AS film_id,
    coalesce(json_extract_string(body, '$.results[0].original_title'), query) AS original_title,
    substr(coalesce(json_extract_string(body, '$.results[0].release_date'), ''), 1, 4) AS year,
    coalesce(json_extract_string(body, '$.results[0].overview'), '') AS overview
  FROM latest_search
  WHERE coalesce(TRY_CAST(json_extract_string(body, '$.results[0].id') AS BIGINT), 0) <> 0
)"""

FIRST_SEARCH_HIT = f"""
WITH {_HITS}
SELECT query, film_id, original_title, year, overview FROM hits
"""

_BLOCK_PATTERN = (r"""(?is)<script\b[^>]*?\btype\s*=\s*["']?(?-i:application/ld\+json)["']?[^>]*>(.*?)</script\s*>""")

def _page_facts(pages: str) -> str:
    """Film facts from the first valid Movie block of each of the ``pages``."""
    return f"""
eligible_pages AS (
  SELECT * FROM film_pages WHERE status < 400 AND html IS NOT NULL
),
latest_pages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY fetched_at DESC, page_id DESC) AS rn
                 FROM eligible_pages) WHERE rn = 1
),
page_blocks AS (
  SELECT film_id, page_id, fetched_at, url,
    list_transform(regexp_extract_all(html, '{_BLOCK_PATTERN.replace("'", "''")}', 1),
                   lambda b: regexp_replace(b, '(?s)/\\*.*?\\*/', '', 'g')) AS blocks
  FROM {pages}
),
movie_blocks AS (
  SELECT film_id, page_id, fetched_at, url,
    list_filter(blocks, lambda b: CASE WHEN json_valid(b) AND json_type(b) = 'OBJECT'
                                   THEN coalesce(json_extract_string(b, '$."@type"') = 'Movie', false)
                                   ELSE false END)[1] AS m
  FROM page_blocks
),
metadata AS (
  SELECT film_id, page_id, fetched_at,
    regexp_extract(url, '([^/]*)/*$', 1) AS slug,
    coalesce(json_extract_string(m, '$.name'), '') AS title,
    substr(coalesce(json_extract_string(m, '$.datePublished'), ''), 1, 4) AS year,
    CASE WHEN json_type(m, '$.director') = 'ARRAY' THEN
      coalesce(array_to_string(list_filter(list_transform(json_extract(m, '$.director[*]'),
          lambda d: CASE WHEN json_type(d) = 'OBJECT' THEN json_extract_string(d, '$.name')
                         WHEN json_type(d) = 'VARCHAR' THEN json_extract_string(d, '$') END),
        lambda n: n IS NOT NULL AND n <> ''), ', '), '')
    ELSE '' END AS directors,
    coalesce(json_extract_string(m, '$.description'), '') AS description,
    TRY_CAST(json_extract_string(m, '$.aggregateRating.ratingValue') AS DOUBLE) AS rating,
    TRY_CAST(json_extract_string(m, '$.aggregateRating.ratingCount') AS BIGINT) AS votes,
    url AS page_url
  FROM movie_blocks WHERE m IS NOT NULL
)"""


# Film facts of each film's latest page.
_METADATA = _page_facts("latest_pages")

EXTRACT_MOVIE_METADATA = f"""
WITH {_METADATA}
SELECT film_id, slug, title, year, directors, description, rating, votes, page_url FROM metadata
"""

LATEST_FILM_PAGES = """
SELECT film_id, page_id, url, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM film_pages WHERE status < 400 AND html IS NOT NULL) WHERE rn = 1
"""


_MATCHED = """
  AND EXISTS (SELECT 1 FROM search_sources s
              WHERE contains(lower(versioned.channel), lower(s.channel_query))
                AND contains(lower(versioned.topic), lower(regexp_replace(s.topic_query, '^#', ''))))"""


def _films_ctes(as_of: int = AS_OF, min_duration: int = 3600, matched: bool = False) -> str:
    return f"""
{_LISTINGS},
week AS (SELECT * FROM versioned WHERE duration >= {min_duration} AND "timestamp" <= {as_of}
         {_MATCHED if matched else ''}),
{_best_from('week')},
{_HITS},
{_METADATA},
candidates AS (
  SELECT b.base_title AS title, b.title AS source_title, b.channel, b.topic,
    CAST(floor(coalesce(b.duration, 0) / 60) AS BIGINT) AS duration_min,
    CAST(to_timestamp(coalesce(b."timestamp", 0)) AT TIME ZONE 'UTC' AS DATE) AS added_on,
    b.url_website AS source_url, h.film_id, m.slug, m.year, m.directors,
    CASE WHEN m.film_id IS NULL THEN NULL
         WHEN m.description = '' THEN coalesce(h.overview, '') ELSE m.description END AS description,
    m.rating, m.votes, m.page_url, b.first_listing_id,
    m.film_id IS NOT NULL AS found
  FROM best b LEFT JOIN hits h ON b.base_title = h.query
  LEFT JOIN metadata m ON h.film_id = m.film_id
),
films AS (SELECT * FROM candidates WHERE rating IS NOT NULL AND rating <> 0)"""


_FILM_COLUMNS = ("title, source_title, channel, topic, duration_min, added_on, source_url, film_id, slug, year, "
                 "directors, description, rating, votes, page_url, first_listing_id")

ENRICH_CATALOG = f"""
WITH {_films_ctes()}
SELECT {_FILM_COLUMNS} FROM films
"""

BUILD_FILM_ROWS = f"""
WITH {_films_ctes()}
SELECT {_FILM_COLUMNS} FROM candidates
"""

ENRICHMENT_COVERAGE = f"""
WITH {_films_ctes()}
SELECT count(*) AS candidates, count(film_id) AS resolved, count(*) FILTER (WHERE found) AS parsed,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating <> 0) AS rated
FROM candidates
"""

_KNOWN = f"""
known AS (
  SELECT DISTINCT {_match_key('title')} AS title_key, {_match_key('channel')} AS channel_key FROM film_history
),
new_films AS (
  SELECT f.* FROM films f
  WHERE NOT EXISTS (
    SELECT 1 FROM known k
    WHERE k.title_key = {_match_key("coalesce(nullif(f.title, ''), f.source_title, '')")}
      AND k.channel_key = {_match_key('f.channel')})
)"""

KNOWN_KEYS = f"""
SELECT DISTINCT {_match_key('title')} AS title_key, {_match_key('channel')} AS channel_key FROM film_history
"""

NEW_FILMS = f"""
WITH {_films_ctes()}, {_KNOWN}
SELECT title, channel, rating, first_listing_id FROM new_films
"""

_TIER = ("CASE WHEN rating > 4.0 THEN 'very_good' WHEN rating >= 3.66 THEN 'good' "
         "WHEN rating >= 3.4 THEN 'ok' END")

NEW_FILMS_REPORT = f"""
WITH {_films_ctes()}, {_KNOWN}
SELECT CAST(row_number() OVER (ORDER BY coalesce(rating, 0) DESC, coalesce(duration_min, 0) DESC,
                               first_listing_id) AS INTEGER) AS rank,
       title, channel, rating, {_TIER} AS tier
FROM new_films
"""

TIER_COUNTS = f"""
WITH {_films_ctes()}, {_KNOWN}
SELECT count(*) AS total,
  count(*) FILTER (WHERE rating > 4.0) AS very_good,
  count(*) FILTER (WHERE rating >= 3.66 AND rating <= 4.0) AS good,
  count(*) FILTER (WHERE rating >= 3.4 AND rating < 3.66) AS ok,
  count(*) FILTER (WHERE rating IS NULL OR rating < 3.4) AS untiered
FROM new_films
"""

VERSION_STATS = f"""
WITH {_LISTINGS}, {_best_from('versioned')}
SELECT (SELECT count(*) FROM listings) AS raw_rows, count(*) AS groups,
       count(*) FILTER (WHERE version = 'original') AS original_groups,
       count(*) FILTER (WHERE version = 'deutsch') AS deutsch_groups
FROM best
"""

MATCH_SOURCES = f"""
WITH {_LISTINGS}
SELECT s.source_rank, l.listing_id, l.channel, l.topic
FROM listings l JOIN search_sources s
  ON contains(lower(l.channel), lower(s.channel_query))
 AND contains(lower(l.topic), lower(regexp_replace(s.topic_query, '^#', '')))
"""

NEWEST_PER_SOURCE = f"""
WITH {_LISTINGS},
matched AS (
  SELECT s.source_rank, l.* FROM listings l JOIN search_sources s
    ON contains(lower(l.channel), lower(s.channel_query))
   AND contains(lower(l.topic), lower(regexp_replace(s.topic_query, '^#', '')))
  WHERE l.duration >= 3600 AND l."timestamp" <= {AS_OF}
)
SELECT source_rank, CAST(rank AS INTEGER) AS rank, listing_id, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY source_rank ORDER BY coalesce("timestamp", 0) DESC, listing_id) AS rank
  FROM matched) WHERE rank <= 150
"""

LONGEST_FILMS = f"""
WITH {_LISTINGS},
week AS (SELECT * FROM versioned WHERE duration >= 3600 AND "timestamp" <= {AS_OF}),
{_best_from('week')}
SELECT CAST(rank AS INTEGER) AS rank, base_title, channel, duration, first_listing_id FROM (
  SELECT *, row_number() OVER (ORDER BY coalesce(duration, 0) DESC, first_listing_id) AS rank FROM best)
WHERE rank <= 500
"""

# Every feed page the client reaches, following the paging rules.
_FEEDS = """
latest_copies AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, feed, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM feed_pages WHERE page_no BETWEEN 1 AND 50) WHERE rn = 1
),
typed_pages AS (
  SELECT *, CASE WHEN json_valid(body) AND ltrim(body) LIKE '{%' THEN json_type(body) END AS body_type
  FROM latest_copies
),
parsed_pages AS (
  SELECT user_id, feed, page_no, page_id, body,
    status >= 400 OR body_type IS DISTINCT FROM 'OBJECT' AS failed,
    CASE WHEN body_type = 'OBJECT' THEN
      CASE WHEN json_type(body, '$.' || feed) = 'ARRAY' THEN json_array_length(body, '$.' || feed) ELSE 0 END
    ELSE 0 END AS n_entries,
    CASE WHEN body_type = 'OBJECT' THEN json_extract_string(body, '$.meta.next_cursor') END AS cursor
  FROM typed_pages
),
ordered AS (
  SELECT *,
    row_number() OVER w AS seq,
    lag(cursor) OVER w AS prev_cursor
  FROM parsed_pages WINDOW w AS (PARTITION BY user_id, feed ORDER BY page_no)
),
flagged AS (
  SELECT *, (failed OR n_entries = 0 OR cursor IS NULL OR (page_no > 1 AND cursor = prev_cursor)) AS terminal
  FROM ordered
),
walked AS (
  SELECT * FROM (
    SELECT *, coalesce(max(CAST(terminal AS INTEGER)) OVER (PARTITION BY user_id, feed ORDER BY page_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ended
    FROM flagged) WHERE seq = page_no AND ended = 0
),
bad_feeds AS (SELECT DISTINCT user_id, feed FROM walked WHERE failed),
kept_pages AS (
  SELECT w.* FROM walked w
  WHERE NOT w.failed AND w.n_entries > 0
    AND NOT EXISTS (SELECT 1 FROM bad_feeds b WHERE b.user_id = w.user_id AND b.feed = w.feed)
),
entries AS (
  SELECT user_id, feed, page_no, CAST(i - 1 AS INTEGER) AS pos,
         json_extract(body, '$.' || feed || '[' || (i - 1) || ']') AS e
  FROM kept_pages, range(1, CAST(n_entries AS BIGINT) + 1) AS r(i)
),
flat AS (
  SELECT user_id, feed, page_no, pos,
    TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS entry_id,
    TRY_CAST(json_extract_string(e, '$.film.id') AS BIGINT) AS feed_film_id,
    coalesce(json_extract_string(e, '$.film.title'), '') AS title,
    coalesce(json_extract_string(e, '$.film.original_title'), '') AS original_title,
    coalesce(json_extract_string(e, '$.film.year'), '') AS year,
    coalesce(array_to_string(list_filter(list_transform(
        CASE WHEN json_type(e, '$.film.directors') = 'ARRAY' THEN json_extract(e, '$.film.directors[*]') END,
        lambda d: CASE WHEN json_type(d) = 'OBJECT' THEN json_extract_string(d, '$.name')
                       ELSE json_extract_string(d, '$') END),
      lambda n: n IS NOT NULL AND n <> ''), ', '), '') AS directors,
    CASE WHEN feed = 'ratings' THEN TRY_CAST(json_extract_string(e, '$.overall') AS INTEGER) END AS stars
  FROM entries
)"""

SCAN_PAGED_FEED = f"""
WITH {_FEEDS}
SELECT user_id, feed, page_no, CAST(n_entries AS INTEGER) AS entries FROM kept_pages
"""

INGEST_FEED_PAGES = f"""
WITH {_FEEDS}
SELECT * FROM flat
"""

FLATTEN_RATINGS = f"""
WITH {_FEEDS}
SELECT user_id, page_no, pos, stars, title, original_title, directors FROM flat WHERE feed = 'ratings'
"""

RATING_LOOKUP = f"""
WITH {_FEEDS},
writes AS (
  SELECT user_id, {_match_key('title')} AS title_key, stars, page_no, pos, 0 AS k FROM flat
  WHERE feed = 'ratings' AND title <> ''
  UNION ALL
  SELECT user_id, {_match_key('original_title')}, stars, page_no, pos, 1 FROM flat
  WHERE feed = 'ratings' AND original_title <> ''
)
SELECT user_id, title_key, stars FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, title_key ORDER BY page_no DESC, pos DESC, k DESC) AS rn
  FROM writes) WHERE rn = 1
"""

FAVOURITE_DIRECTORS = f"""
WITH {_FEEDS},
liked AS (SELECT * FROM flat WHERE feed = 'ratings' AND coalesce(stars, 0) >= 4 AND directors <> ''),
names AS (SELECT user_id, {_strip('part')} AS name FROM liked, unnest(string_split(directors, ',')) AS t(part))
SELECT user_id, name, count(*) AS liked_count FROM names WHERE name <> ''
GROUP BY user_id, name HAVING count(*) >= 2
"""

WATCHLIST_KEYS = f"""
WITH {_FEEDS}
SELECT DISTINCT user_id, title_key FROM (
  SELECT user_id, {_match_key('title')} AS title_key FROM flat WHERE feed = 'wishes' AND title <> ''
  UNION ALL
  SELECT user_id, {_match_key('original_title')} FROM flat WHERE feed = 'wishes' AND original_title <> '')
"""

WATCHLIST_MATCHES = f"""
WITH {_films_ctes()}, {_FEEDS},
wish_keys AS (
  SELECT DISTINCT user_id, title_key FROM (
    SELECT user_id, {_match_key('title')} AS title_key FROM flat WHERE feed = 'wishes' AND title <> ''
    UNION ALL
    SELECT user_id, {_match_key('original_title')} FROM flat WHERE feed = 'wishes' AND original_title <> '')
)
SELECT DISTINCT w.user_id, f.title, f.channel FROM films f JOIN wish_keys w
  ON w.title_key = {_match_key('f.title')} OR w.title_key = {_match_key('f.source_title')}
"""

FAILED_RESPONSES = """
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(body) AND ltrim(body) LIKE '{%' THEN json_type(body) END AS body_type
  FROM catalog_responses
),
typed AS (
  SELECT *, CASE WHEN body_type = 'OBJECT' THEN json_type(body, '$.err') END AS err_type,
            CASE WHEN body_type = 'OBJECT' THEN json_extract(body, '$.err') END AS err_json
  FROM parsed
),
classified AS (
  SELECT response_id, source_rank, status, err_type, err_json,
    CASE WHEN status >= 400 THEN 'http_error'
         WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
         WHEN err_type IS NULL OR err_type = 'NULL' THEN NULL
         WHEN err_type = 'BOOLEAN' AND CAST(err_json AS VARCHAR) = 'false' THEN NULL
         WHEN err_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(CAST(err_json AS VARCHAR) AS DOUBLE) = 0 THEN NULL
         WHEN err_type = 'VARCHAR' AND json_extract_string(err_json, '$') = '' THEN NULL
         WHEN err_type = 'ARRAY' AND json_array_length(err_json) = 0 THEN NULL
         WHEN err_type = 'OBJECT' AND CAST(err_json AS VARCHAR) = '{}' THEN NULL
         ELSE 'api_error' END AS reason
  FROM typed
)
SELECT response_id, source_rank, status, reason,
  CASE WHEN reason = 'api_error' THEN
    CASE WHEN err_type = 'VARCHAR' THEN json_extract_string(err_json, '$') ELSE CAST(err_json AS VARCHAR) END
  END AS err
FROM classified WHERE reason IS NOT NULL
"""

SCAN_LISTINGS = """
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(body) AND ltrim(body) LIKE '{%' THEN json_type(body) END AS body_type
  FROM catalog_responses
),
usable AS (
  SELECT * FROM parsed
  WHERE status < 400 AND body_type = 'OBJECT'
    AND NOT (coalesce(json_type(body, '$.err'), 'NULL') <> 'NULL'
             AND NOT (json_type(body, '$.err') = 'BOOLEAN' AND json_extract_string(body, '$.err') = 'false')
             AND NOT (json_type(body, '$.err') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      AND TRY_CAST(json_extract_string(body, '$.err') AS DOUBLE) = 0)
             AND NOT (json_type(body, '$.err') = 'VARCHAR' AND json_extract_string(body, '$.err') = '')
             AND NOT (json_type(body, '$.err') = 'ARRAY' AND json_array_length(body, '$.err') = 0)
             AND NOT (json_type(body, '$.err') = 'OBJECT' AND CAST(json_extract(body, '$.err') AS VARCHAR) = '{}'))
),
items AS (
  SELECT response_id, source_rank, fetched_at, page_offset, i - 1 AS pos,
         json_extract(body, '$.result.results[' || (i - 1) || ']') AS item
  FROM usable,
       range(1, CAST(CASE WHEN json_type(body, '$.result.results') = 'ARRAY'
                          THEN json_array_length(body, '$.result.results') ELSE 0 END AS BIGINT) + 1) AS r(i)
)
SELECT response_id, source_rank, fetched_at, CAST(pos AS INTEGER) AS pos, CAST(page_offset + pos AS INTEGER) AS list_pos,
  json_extract_string(item, '$.title') AS title, json_extract_string(item, '$.channel') AS channel,
  json_extract_string(item, '$.topic') AS topic,
  TRY_CAST(json_extract_string(item, '$.timestamp') AS BIGINT) AS "timestamp",
  TRY_CAST(json_extract_string(item, '$.duration') AS BIGINT) AS duration,
  json_extract_string(item, '$.url_website') AS url_website
FROM items
"""

RANK_ARCHIVE = f"""
SELECT row_number() OVER (
    ORDER BY CASE WHEN {_strip("coalesce(directors, '')")} = '' THEN 1 ELSE 0 END,
             lower(coalesce(directors, '')), coalesce(rating, 0) DESC, row_no) AS rank,
  row_no, directors, rating
FROM film_history
"""

SPLIT_NAMES = f"""
WITH parts AS (
  SELECT row_no, {_strip('part')} AS name, ord
  FROM film_history, unnest(string_split(directors, ',')) WITH ORDINALITY AS t(part, ord)
  WHERE directors IS NOT NULL
)
SELECT row_no, CAST(row_number() OVER (PARTITION BY row_no ORDER BY ord) - 1 AS INTEGER) AS idx, name
FROM parts WHERE name <> ''
"""

MATCH_KEY = f"""
SELECT title, {_match_key('title')} AS title_key FROM (SELECT DISTINCT title FROM film_history)
"""


DROP_SKIPPED_VERSIONS = f"""
WITH {_LISTINGS}
SELECT listing_id, title, version FROM versioned WHERE version <> 'skip'
"""

FILTER_MIN_DURATION = f"""
WITH {_LISTINGS}
SELECT listing_id, duration FROM listings WHERE duration >= 3600
"""

FILTER_NOT_FUTURE = f"""
WITH {_LISTINGS}
SELECT listing_id, "timestamp" FROM listings WHERE "timestamp" <= {AS_OF}
"""

DURATION_MINUTES = f"""
WITH {_LISTINGS}
SELECT listing_id, duration, CAST(floor(coalesce(duration, 0) / 60) AS BIGINT) AS duration_min FROM listings
"""

ADDED_DATE = f"""
WITH {_LISTINGS}
SELECT listing_id, CAST(to_timestamp(coalesce("timestamp", 0)) AT TIME ZONE 'UTC' AS DATE) AS added_on,
       strftime(CAST(to_timestamp(coalesce("timestamp", 0)) AT TIME ZONE 'UTC' AS DATE), '%d.%m.%Y') AS added_text
FROM listings
"""

UNION_SOURCES = f"""
WITH {_LISTINGS},
matched AS (
  SELECT s.source_rank, l.* FROM listings l JOIN search_sources s
    ON contains(lower(l.channel), lower(s.channel_query))
   AND contains(lower(l.topic), lower(regexp_replace(s.topic_query, '^#', '')))
  WHERE l.duration >= 3600 AND l."timestamp" <= {AS_OF}
)
SELECT source_rank, CAST(pos AS INTEGER) AS pos, listing_id, title, channel, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY source_rank ORDER BY coalesce("timestamp", 0) DESC, listing_id) AS pos
  FROM matched) WHERE pos <= 150
"""

RESOLVE_TITLES = f"""
WITH {_LISTINGS}, {_best_from('versioned')}, {_HITS}
SELECT b.base_title, b.channel, b.listing_id, h.film_id, h.overview
FROM best b LEFT JOIN hits h ON b.base_title = h.query
"""

ATTACH_PAGE_METADATA = f"""
WITH {_LISTINGS}, {_best_from('versioned')}, {_HITS}, {_METADATA}
SELECT b.base_title, b.channel, h.film_id, m.film_id IS NOT NULL AS found,
  CASE WHEN m.film_id IS NULL THEN NULL WHEN m.description = '' THEN coalesce(h.overview, '')
       ELSE m.description END AS description,
  m.rating
FROM best b LEFT JOIN hits h ON b.base_title = h.query LEFT JOIN metadata m ON h.film_id = m.film_id
"""

DISPLAY_TITLE = f"""
WITH {_films_ctes()}
SELECT title, source_title, coalesce(nullif(title, ''), source_title, '') AS display FROM candidates
"""

FILTER_RATED = f"""
WITH {_films_ctes()}
SELECT title, channel, rating FROM films
"""

PAGE_REQUEST_URLS = f"""
WITH {_LISTINGS}, {_best_from('versioned')}, {_HITS},
ids AS (SELECT DISTINCT h.film_id FROM best b JOIN hits h ON b.base_title = h.query),
crawled AS (SELECT DISTINCT film_id FROM film_pages WHERE status < 400 AND html IS NOT NULL)
SELECT i.film_id, printf('https://filmlog.example/by-id/%d/', i.film_id) AS url, c.film_id IS NOT NULL AS crawled
FROM ids i LEFT JOIN crawled c ON i.film_id = c.film_id
"""

_REPORT_SELECT = """coalesce(nullif(title, ''), source_title, '') AS title, channel, year, directors,
  round(rating, 2) AS rating, CAST(NULL AS BIGINT) AS user_rating, votes, duration_min,
  strftime(added_on, '%d.%m.%Y') AS added_on, description, source_url, page_url"""

TO_REPORT_ROWS = f"""
WITH {_films_ctes()}
SELECT {_REPORT_SELECT} FROM films
"""

TO_HISTORY_ROWS = f"""
WITH {_films_ctes()}
SELECT coalesce(nullif(title, ''), source_title, '') AS title, channel, directors, year, rating,
  CAST(NULL AS INTEGER) AS user_rating, votes, duration_min, strftime(added_on, '%d.%m.%Y') AS added_on,
  description, source_url, page_url, '' AS watched_on
FROM films
"""

WRITE_RUN_SNAPSHOT = f"""
WITH {_films_ctes()}
SELECT coalesce(nullif(title, ''), source_title, '') AS title, channel FROM films
"""

SCAN_HISTORY = """
SELECT * FROM film_history
"""

HISTORY_TO_FILMS = """
SELECT row_no, title, channel, year, directors, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
  user_rating, votes, duration_min, added_on, description, source_url, page_url
FROM film_history
"""

REPORT_NUMBERS = """
SELECT row_no, round(CASE WHEN isnan(rating) THEN NULL ELSE rating END, 2) AS rating,
  CAST(user_rating AS BIGINT) AS user_rating, CAST(votes AS BIGINT) AS votes
FROM film_history
"""

RANK_BY_RATING = f"""
WITH {_films_ctes()}, {_KNOWN}
SELECT CAST(row_number() OVER (ORDER BY coalesce(rating, 0) DESC, coalesce(duration_min, 0) DESC,
                               first_listing_id) AS INTEGER) AS rank, title, channel, rating
FROM new_films
"""

URL_SLUG = """
SELECT page_id, url, regexp_extract(url, '([^/]*)/*$', 1) AS slug FROM film_pages
"""

RATING_TIER = f"""
WITH {_METADATA}
SELECT film_id, rating, {_TIER} AS tier FROM metadata
"""

YEAR_PREFIX = """
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(body) AND ltrim(body) LIKE '{%' THEN json_type(body) END AS body_type
  FROM search_responses
)
SELECT search_id, json_extract_string(body, '$.results[0].release_date') AS release_date,
  substr(coalesce(json_extract_string(body, '$.results[0].release_date'), ''), 1, 4) AS year
FROM parsed
WHERE body_type = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0
"""

FLATTEN_WATCHLIST = f"""
WITH {_FEEDS}
SELECT user_id, page_no, pos, feed_film_id, title, original_title, year, directors FROM flat WHERE feed = 'wishes'
"""

JOIN_NAMES = f"""
WITH {_FEEDS}
SELECT user_id, feed, page_no, pos, directors FROM flat
"""

FILTER_LIKED = f"""
WITH {_FEEDS}
SELECT user_id, page_no, pos, stars, directors FROM flat
WHERE feed = 'ratings' AND coalesce(stars, 0) >= 4 AND directors <> ''
"""

PREVIEW_RATINGS = f"""
WITH {_FEEDS}
SELECT user_id, CAST(rank AS INTEGER) AS rank, title, directors, stars FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY page_no, pos) AS rank
  FROM flat WHERE feed = 'ratings' AND directors <> '') WHERE rank <= 5
"""

_DERIVED = f"""
liked AS (SELECT * FROM flat WHERE feed = 'ratings' AND coalesce(stars, 0) >= 4 AND directors <> ''),
name_parts AS (SELECT user_id, {_strip('part')} AS name FROM liked, unnest(string_split(directors, ',')) AS t(part)),
derived AS (
  SELECT user_id, name, count(*) AS liked_count FROM name_parts WHERE name <> ''
  GROUP BY user_id, name HAVING count(*) >= 2
)"""

SORT_FAVOURITES = f"""
WITH {_FEEDS}, {_DERIVED}
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY name) AS INTEGER) AS rank, name FROM derived
"""

REFRESH_FAVOURITE_DIRECTORS = f"""
WITH {_FEEDS}, {_DERIVED}
SELECT user_id, name, liked_count FROM derived
"""

ALL_FAVOURITES = f"""
WITH {_FEEDS}, {_DERIVED},
users AS (SELECT DISTINCT user_id FROM feed_pages)
SELECT u.user_id, 'hand' AS source, h.name FROM users u CROSS JOIN hand_favourites h
UNION ALL
SELECT user_id, 'derived', name FROM derived
"""

_RATING_LOOKUP = f"""
writes AS (
  SELECT user_id, {_match_key('title')} AS title_key, stars, page_no, pos, 0 AS k FROM flat
  WHERE feed = 'ratings' AND title <> ''
  UNION ALL
  SELECT user_id, {_match_key('original_title')}, stars, page_no, pos, 1 FROM flat
  WHERE feed = 'ratings' AND original_title <> ''
),
lookup AS (
  SELECT user_id, title_key, stars FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, title_key ORDER BY page_no DESC, pos DESC, k DESC) AS rn
    FROM writes) WHERE rn = 1
),
user_stars AS (
  SELECT user_id, title, channel, user_rating FROM (
    SELECT u.user_id, f.title, f.channel,
      coalesce(l1.stars, l2.stars) AS user_rating
    FROM films f CROSS JOIN (SELECT DISTINCT user_id FROM lookup) u
    LEFT JOIN lookup l1 ON l1.user_id = u.user_id AND l1.title_key = {_match_key('f.title')}
    LEFT JOIN lookup l2 ON l2.user_id = u.user_id AND l2.title_key = {_match_key('f.source_title')}
  ) WHERE user_rating IS NOT NULL
)"""

ATTACH_USER_RATINGS = f"""
WITH {_films_ctes()}, {_FEEDS}, {_RATING_LOOKUP}
SELECT user_id, title, channel, user_rating FROM user_stars
"""

_WISH_MATCHES = f"""
wish_keys AS (
  SELECT DISTINCT user_id, title_key FROM (
    SELECT user_id, {_match_key('title')} AS title_key FROM flat WHERE feed = 'wishes' AND title <> ''
    UNION ALL
    SELECT user_id, {_match_key('original_title')} FROM flat WHERE feed = 'wishes' AND original_title <> '')
),
wish_matches AS (
  SELECT DISTINCT w.user_id, f.title, f.channel FROM films f JOIN wish_keys w
    ON w.title_key = {_match_key('f.title')} OR w.title_key = {_match_key('f.source_title')}
)"""

NEW_WATCHLIST_MATCHES = f"""
WITH {_films_ctes()}, {_KNOWN}, {_FEEDS}, {_WISH_MATCHES}
SELECT m.user_id, m.title, m.channel, n.rating FROM wish_matches m
JOIN new_films n ON n.title = m.title AND n.channel = m.channel
"""

RANK_WATCHLIST = f"""
WITH {_films_ctes()}, {_FEEDS}, {_RATING_LOOKUP}, {_WISH_MATCHES}
SELECT m.user_id,
  CAST(row_number() OVER (PARTITION BY m.user_id ORDER BY coalesce(s.user_rating, 0) DESC, coalesce(f.rating, 0) DESC,
                          coalesce(f.duration_min, 0) DESC, f.first_listing_id) AS INTEGER) AS rank,
  m.title, m.channel, s.user_rating, f.rating
FROM wish_matches m JOIN films f ON f.title = m.title AND f.channel = m.channel
LEFT JOIN user_stars s ON s.user_id = m.user_id AND s.title = m.title AND s.channel = m.channel
"""

_HAND_MATCHED = """
hand_matched AS (
  SELECT f.* FROM films f
  WHERE coalesce(f.directors, '') <> ''
    AND EXISTS (SELECT 1 FROM hand_favourites h WHERE contains(lower(f.directors), lower(h.name)))
)"""

FILMS_BY_FAVOURITES = f"""
WITH {_films_ctes()}, {_HAND_MATCHED}
SELECT title, channel, directors FROM hand_matched
"""

RANK_FAVOURITES = f"""
WITH {_films_ctes()}, {_HAND_MATCHED}
SELECT CAST(row_number() OVER (ORDER BY coalesce(directors, ''), coalesce(rating, 0) DESC,
                               coalesce(duration_min, 0) DESC, first_listing_id) AS INTEGER) AS rank,
  title, channel, directors, rating
FROM hand_matched
"""

FAVOURITE_FILMS_PER_USER = f"""
WITH {_films_ctes()}, {_FEEDS}, {_DERIVED},
users AS (SELECT DISTINCT user_id FROM feed_pages),
names AS (SELECT u.user_id, h.name FROM users u CROSS JOIN hand_favourites h
          UNION SELECT user_id, name FROM derived)
SELECT DISTINCT n.user_id, f.title, f.channel FROM films f JOIN names n
  ON coalesce(f.directors, '') <> '' AND contains(lower(f.directors), lower(n.name))
"""

MERGE_HISTORY = f"""
WITH {_films_ctes()},
run_rows AS (
  SELECT coalesce(nullif(title, ''), source_title, '') AS title, channel, directors, year, rating,
    CAST(NULL AS INTEGER) AS user_rating, votes, duration_min, strftime(added_on, '%d.%m.%Y') AS added_on,
    description, source_url, page_url, '' AS watched_on, 1 AS generation,
    CAST(NULL AS BIGINT) AS row_no, duration_min AS d, first_listing_id
  FROM films
),
merge_candidates AS (
  SELECT title, channel, directors, year, rating, user_rating, votes, duration_min, added_on, description,
    source_url, page_url, watched_on, 0 AS generation, row_no, 0 AS d, CAST(NULL AS BIGINT) AS first_listing_id
  FROM film_history
  UNION ALL SELECT * FROM run_rows
)
SELECT title, channel, directors, year, rating, user_rating, votes, duration_min, added_on, description,
  source_url, page_url, watched_on, CAST(generation AS INTEGER) AS generation FROM (
  SELECT *, row_number() OVER (PARTITION BY title, channel
    ORDER BY generation, row_no, d DESC, first_listing_id) AS rn FROM merge_candidates) WHERE rn = 1
"""


def _weekly_report(user_id: int = USER_ID, matched: bool = False) -> str:
    return f"""
WITH {_films_ctes(matched=matched)}, {_FEEDS}, {_RATING_LOOKUP}, {_WISH_MATCHES}, {_DERIVED},
user_ok AS (SELECT NOT EXISTS (SELECT 1 FROM bad_feeds WHERE user_id = {user_id}) AS ok),
week_films AS (
  SELECT f.*, CASE WHEN (SELECT ok FROM user_ok) THEN s.user_rating END AS user_rating
  FROM films f LEFT JOIN user_stars s ON s.user_id = {user_id} AND s.title = f.title AND s.channel = f.channel
),
known AS (
  SELECT DISTINCT {_match_key('title')} AS title_key, {_match_key('channel')} AS channel_key FROM film_history
),
week_new AS (
  SELECT f.* FROM week_films f
  WHERE NOT EXISTS (SELECT 1 FROM known k
    WHERE k.title_key = {_match_key("coalesce(nullif(f.title, ''), f.source_title, '')")}
      AND k.channel_key = {_match_key('f.channel')})
),
fav_names AS (
  SELECT name FROM hand_favourites
  UNION ALL SELECT name FROM derived WHERE user_id = {user_id} AND (SELECT ok FROM user_ok)
),
sections AS (
  SELECT 'new' AS section, n.*, '' AS k_text, -coalesce(rating, 0) AS k1, 0.0 AS k2 FROM week_new n
  UNION ALL
  SELECT 'favourites', n.*, coalesce(directors, ''), -coalesce(rating, 0), 0.0 FROM week_new n
  WHERE coalesce(directors, '') <> ''
    AND EXISTS (SELECT 1 FROM fav_names h WHERE contains(lower(n.directors), lower(h.name)))
  UNION ALL
  SELECT 'watchlist', n.*, '', -coalesce(user_rating, 0), -coalesce(rating, 0) FROM week_new n
  WHERE (SELECT ok FROM user_ok)
    AND EXISTS (SELECT 1 FROM wish_matches w WHERE w.user_id = {user_id} AND w.title = n.title
                AND w.channel = n.channel)
)
SELECT DATE '2026-12-04' AS run_date, section,
  CAST(row_number() OVER (PARTITION BY section ORDER BY k_text, k1, k2, coalesce(duration_min, 0) DESC,
                          first_listing_id) AS INTEGER) AS rank,
  {_TIER} AS tier,
  coalesce(nullif(title, ''), source_title, '') AS title, channel, year, directors, round(rating, 2) AS rating,
  CAST(user_rating AS BIGINT) AS user_rating, votes, duration_min, strftime(added_on, '%d.%m.%Y') AS added_on,
  description, source_url, page_url
FROM sections
"""


PERSONALISE_FILMS = f"""
WITH {_films_ctes()}, {_FEEDS}, {_RATING_LOOKUP}, {_WISH_MATCHES},
user_ok AS (SELECT NOT EXISTS (SELECT 1 FROM bad_feeds WHERE user_id = {USER_ID}) AS ok)
SELECT f.title, f.channel,
  CASE WHEN (SELECT ok FROM user_ok) THEN s.user_rating END AS user_rating,
  (SELECT ok FROM user_ok) AND EXISTS (SELECT 1 FROM wish_matches w WHERE w.user_id = {USER_ID}
                                       AND w.title = f.title AND w.channel = f.channel) AS on_watchlist
FROM films f LEFT JOIN user_stars s ON s.user_id = {USER_ID} AND s.title = f.title AND s.channel = f.channel
"""


def _run_summary(user_id: int = USER_ID) -> str:
    return f"""
WITH {_films_ctes(matched=True)}, {_FEEDS}, {_DERIVED}, {_WISH_MATCHES},
known AS (
  SELECT DISTINCT {_match_key('title')} AS title_key, {_match_key('channel')} AS channel_key FROM film_history
),
week_new AS (
  SELECT f.* FROM films f
  WHERE NOT EXISTS (SELECT 1 FROM known k
    WHERE k.title_key = {_match_key("coalesce(nullif(f.title, ''), f.source_title, '')")}
      AND k.channel_key = {_match_key('f.channel')})
),
matched AS (
  SELECT s.source_rank, l.listing_id FROM listings l JOIN search_sources s
    ON contains(lower(l.channel), lower(s.channel_query))
   AND contains(lower(l.topic), lower(regexp_replace(s.topic_query, '^#', '')))
  WHERE l.duration >= 3600 AND l."timestamp" <= {AS_OF}
),
run_rows AS (
  SELECT DISTINCT coalesce(nullif(title, ''), source_title, '') AS title, channel FROM films
  UNION SELECT title, channel FROM film_history
),
user_ok AS (SELECT NOT EXISTS (SELECT 1 FROM bad_feeds WHERE user_id = {user_id}) AS ok),
own_derived AS (SELECT name FROM derived WHERE user_id = {user_id} AND (SELECT ok FROM user_ok)),
own_matches AS (SELECT * FROM wish_matches WHERE user_id = {user_id} AND (SELECT ok FROM user_ok)),
names AS (SELECT name FROM hand_favourites UNION ALL SELECT name FROM own_derived)
SELECT 'listings_source_' || CAST(s.source_rank AS VARCHAR) AS metric,
       (SELECT count(*) FROM matched m WHERE m.source_rank = s.source_rank) AS value
FROM search_sources s
UNION ALL SELECT 'listings_total', (SELECT count(*) FROM matched)
UNION ALL SELECT 'rated', (SELECT count(*) FROM films)
UNION ALL SELECT 'new', (SELECT count(*) FROM week_new)
UNION ALL SELECT 'history', (SELECT count(*) FROM run_rows)
UNION ALL SELECT 'wishes', (SELECT count(*) FROM flat WHERE user_id = {user_id} AND feed = 'wishes')
UNION ALL SELECT 'ratings', (SELECT count(*) FROM flat WHERE user_id = {user_id} AND feed = 'ratings')
UNION ALL SELECT 'derived_directors', (SELECT count(*) FROM own_derived)
UNION ALL SELECT 'watchlist_hits', (SELECT count(*) FROM own_matches)
UNION ALL SELECT 'new_watchlist_hits', (SELECT count(*) FROM week_new n WHERE EXISTS (
    SELECT 1 FROM own_matches w WHERE w.title = n.title AND w.channel = n.channel))
UNION ALL SELECT 'favourite_films', (SELECT count(*) FROM week_new n WHERE coalesce(n.directors, '') <> ''
    AND EXISTS (SELECT 1 FROM names h WHERE contains(lower(n.directors), lower(h.name))))
"""


RUN_SUMMARY = _run_summary()


INGEST_CATALOG_RESPONSES = f"""
SELECT * EXCLUDE (fetched_at) FROM ({SCAN_LISTINGS})
"""

PUBLISH_NEW_FILMS_CSV = f"""
WITH {_films_ctes()}, {_KNOWN}
SELECT CAST(row_number() OVER (ORDER BY coalesce(rating, 0) DESC, coalesce(duration_min, 0) DESC,
                               first_listing_id) AS INTEGER) AS rank,
  {_REPORT_SELECT}
FROM new_films
"""

_MERGED = """
run_rows AS (
  SELECT coalesce(nullif(title, ''), source_title, '') AS title, channel, directors, year, rating,
    CAST(NULL AS INTEGER) AS user_rating, votes, duration_min, strftime(added_on, '%d.%m.%Y') AS added_on,
    description, source_url, page_url, '' AS watched_on, 1 AS generation,
    CAST(NULL AS BIGINT) AS row_no, duration_min AS d, first_listing_id
  FROM films
),
merge_candidates AS (
  SELECT title, channel, directors, year, rating, user_rating, votes, duration_min, added_on, description,
    source_url, page_url, watched_on, 0 AS generation, row_no, 0 AS d, CAST(NULL AS BIGINT) AS first_listing_id
  FROM film_history
  UNION ALL SELECT * FROM run_rows
),
merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY title, channel
      ORDER BY generation, row_no, d DESC, first_listing_id) AS rn FROM merge_candidates) WHERE rn = 1
)"""

PUBLISH_ARCHIVE_REPORT = f"""
WITH {_films_ctes()}, {_MERGED}
SELECT row_number() OVER (
    ORDER BY CASE WHEN {_strip("coalesce(directors, '')")} = '' THEN 1 ELSE 0 END,
             lower(coalesce(directors, '')), coalesce(rating, 0) DESC, generation, row_no NULLS LAST,
             coalesce(duration_min, 0) DESC, first_listing_id) AS rank,
  title, channel, year, directors, round(CASE WHEN isnan(rating) THEN NULL ELSE rating END, 2) AS rating,
  CAST(user_rating AS BIGINT) AS user_rating, votes, duration_min, added_on, description, source_url, page_url
FROM merged
"""

APPEND_HISTORY = f"""
WITH {_films_ctes()}
SELECT 0 AS generation, row_number() OVER (ORDER BY row_no) AS seq, title, channel, directors, year, rating,
  user_rating, votes, duration_min, added_on, description, source_url, page_url, watched_on
FROM film_history
UNION ALL
SELECT 1, row_number() OVER (ORDER BY coalesce(duration_min, 0) DESC, first_listing_id),
  coalesce(nullif(title, ''), source_title, ''), channel, directors, year, rating, CAST(NULL AS INTEGER), votes,
  duration_min, strftime(added_on, '%d.%m.%Y'), description, source_url, page_url, ''
FROM films
"""

SCAN_FAVOURITES = f"""
WITH {_FEEDS}, {_DERIVED}
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY name) - 1 AS INTEGER) AS pos, name
FROM derived
"""

PARSE_JSONLD = f"""
WITH blocks AS (
  SELECT page_id, list_transform(regexp_extract_all(coalesce(html, ''), '{_BLOCK_PATTERN.replace("'", "''")}', 1),
                                 lambda b: regexp_replace(b, '(?s)/\\*.*?\\*/', '', 'g')) AS bl
  FROM film_pages
),
one AS (SELECT page_id, CAST(i - 1 AS INTEGER) AS idx, bl[i] AS b FROM blocks, range(1, len(bl) + 1) AS r(i))
SELECT page_id, idx, coalesce(CASE WHEN json_valid(b) THEN json_type(b) END = 'OBJECT', false) AS valid,
  CASE WHEN CASE WHEN json_valid(b) THEN json_type(b) END = 'OBJECT'
       THEN json_extract_string(b, '$."@type"') END AS type
FROM one
"""

UNPARSED_FILM_PAGES = f"""
WITH {_METADATA},
latest AS (SELECT film_id, page_id AS latest_page FROM latest_pages)
SELECT p.page_id, p.film_id, p.status,
  CASE WHEN p.status >= 400 THEN 'http_error'
       WHEN p.html IS NULL OR p.html = '' THEN 'empty'
       WHEN p.page_id <> l.latest_page THEN 'superseded'
       WHEN m.film_id IS NULL THEN 'no_movie_block' END AS reason
FROM film_pages p LEFT JOIN latest l ON l.film_id = p.film_id LEFT JOIN metadata m ON m.film_id = p.film_id
WHERE p.status >= 400 OR p.html IS NULL OR p.html = '' OR p.page_id <> l.latest_page OR m.film_id IS NULL
"""


WEEKLY_REPORT = _weekly_report()
WEEKLY_RUN = _weekly_report(matched=True)

FILM_FACT_PERIODS = f"""
WITH {_page_facts("eligible_pages")},
crawls AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY film_id, fetched_at ORDER BY page_id DESC) AS rn FROM metadata) WHERE rn = 1
),
changes AS (
  SELECT *, row_number() OVER w = 1 OR (title, year, directors, description) IS DISTINCT FROM (lag(title) OVER w, lag(year) OVER w, lag(directors) OVER w, lag(description) OVER w)
    OR rating IS DISTINCT FROM lag(rating) OVER w OR votes IS DISTINCT FROM lag(votes) OVER w AS changed
  FROM crawls WINDOW w AS (PARTITION BY film_id ORDER BY fetched_at)
),
numbered AS (SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY film_id ORDER BY fetched_at) AS period FROM changes)
SELECT film_id, min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER (PARTITION BY film_id ORDER BY period) AS valid_to,
  any_value(title) AS title, any_value(year) AS year, any_value(directors) AS directors, any_value(description) AS description,
  any_value(rating) AS rating, any_value(votes) AS votes, count(*) AS crawls
FROM numbered GROUP BY film_id, period
"""

_FILM_LISTINGS = """
film_listings AS (
  SELECT w.*, f.film_id, f.rating FROM week w JOIN films f ON f.title = w.base_title AND f.channel = w.channel WHERE w.version <> 'skip'
)"""

FILM_GUIDE = f"""
WITH {_films_ctes()}, {_FILM_LISTINGS},
watch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY film_id
    ORDER BY CASE version WHEN 'original' THEN 0 ELSE 1 END, "timestamp" DESC, listing_id) AS rn FROM film_listings) WHERE rn = 1
),
totals AS (
  SELECT film_id, list_sort(list(DISTINCT channel)) AS channels, count(*) AS listings, min("timestamp") AS first_shown, max("timestamp") AS last_shown
  FROM film_listings GROUP BY film_id
)
SELECT film_id, w.base_title AS title, t.channels, t.listings, t.first_shown, t.last_shown, w.listing_id, w.channel, w.url_website AS source_url, w.rating
FROM totals t JOIN watch w USING (film_id)
"""

FILM_RUNS = f"""
WITH {_films_ctes()}, {_FILM_LISTINGS},
gaps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY film_id ORDER BY "timestamp", listing_id) AS gap FROM film_listings
),
numbered AS (
  SELECT *, 1 + count(*) FILTER (WHERE gap >= 2419200) OVER (PARTITION BY film_id ORDER BY "timestamp", listing_id ROWS UNBOUNDED PRECEDING) AS run FROM gaps
)
SELECT film_id, CAST(run AS INTEGER) AS run, arg_min(base_title, (-"timestamp", listing_id)) AS title, min("timestamp") AS first_shown,
  max("timestamp") AS last_shown, count(*) AS listings, count(DISTINCT channel) AS channels, max(gap) FILTER (WHERE gap >= 2419200) // 86400 AS absent_days
FROM numbered GROUP BY film_id, run
"""

RATINGS_WHEN_SHOWN = f"""
WITH {_films_ctes()}, {_FILM_LISTINGS}, periods AS ({FILM_FACT_PERIODS})
SELECT l.listing_id, l.film_id, l.base_title AS title, l.channel, l."timestamp", p.rating AS rating_then, p.votes AS votes_then,
  p.valid_from AS known_since, l.rating AS rating_now
FROM film_listings l ASOF LEFT JOIN periods p ON l.film_id = p.film_id AND l."timestamp" >= epoch(p.valid_from)
"""

SOURCE_GAPS = f"""
WITH {_films_ctes()}, {_FILM_LISTINGS},
accepted AS (
  SELECT DISTINCT l.base_title, l.channel FROM film_listings l JOIN search_sources s
    ON contains(lower(l.channel), lower(s.channel_query)) AND contains(lower(l.topic), lower(regexp_replace(s.topic_query, '^#', '')))
),
places AS (
  SELECT DISTINCT l.base_title, l.channel, coalesce(l.topic, '') AS topic, a.channel IS NULL AS missed
  FROM film_listings l LEFT JOIN accepted a ON a.base_title = l.base_title AND a.channel = l.channel
)
SELECT 'topic' AS level, channel, topic, count(*) AS films, count(*) FILTER (WHERE missed) AS missed FROM places GROUP BY channel, topic
UNION ALL SELECT 'channel', channel, '', count(DISTINCT base_title), count(DISTINCT base_title) FILTER (WHERE missed) FROM places GROUP BY channel
UNION ALL SELECT 'all', '', '', count(DISTINCT (base_title, channel)), count(DISTINCT (base_title, channel)) FILTER (WHERE missed) FROM places
"""

# Late for the weekly run: the first run at or after the broadcast lies before the landing.
STREAM_LATE_LISTINGS = f"""
SELECT channel, CAST(landed_at AS DATE) AS landed_on, count(DISTINCT listing_id) AS listings,
  count(DISTINCT listing_id) FILTER (WHERE {AS_OF} + 604800 * ceil(("timestamp" - {AS_OF}) / 604800) < epoch(landed_at)) AS late
FROM broadcasts GROUP BY ALL
"""


def _bare_title(expr: str) -> str:
    """Base title applied three times, which is more often than any title here needs."""
    return _base_title(_base_title(_base_title(expr)))


UNRESOLVED_TITLE_MATCHES = f"""
WITH {_LISTINGS}, {_best_from('versioned')}, {_HITS},
unresolved AS (
  SELECT base_title AS title, count(*) AS channels, {_match_key(_bare_title('base_title'))} AS key FROM best
  WHERE base_title NOT IN (SELECT query FROM hits) GROUP BY base_title
),
known AS (SELECT query, film_id, {_match_key(_bare_title('query'))} AS key FROM hits),
pairs AS (
  SELECT u.title, k.query, k.film_id, u.channels, damerau_levenshtein(u.key, k.key) AS distance FROM unresolved u, known k
  WHERE u.key <> '' AND k.key <> '' AND abs(length(u.key) - length(k.key)) <= 1
)
SELECT title, query, film_id, CAST(distance AS INTEGER) AS distance, channels FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY distance, query) AS rn FROM pairs WHERE distance <= 1) WHERE rn = 1
"""

RECOMMEND_FILMS = f"""
WITH {_films_ctes()}, {_FEEDS}, {_RATING_LOOKUP},
rated AS (SELECT user_id, title, max(user_rating) >= 4 AS liked FROM user_stars GROUP BY user_id, title),
likes AS (SELECT user_id, title FROM rated WHERE liked),
shared AS (
  SELECT a.user_id AS u, b.user_id AS v, count(*) AS n FROM likes a JOIN likes b ON a.title = b.title AND a.user_id <> b.user_id GROUP BY 1, 2
),
scores AS (SELECT s.u AS user_id, l.title, sum(s.n) AS score FROM shared s JOIN likes l ON l.user_id = s.v GROUP BY 1, 2),
film_ratings AS (SELECT title, max(rating) AS rating FROM films GROUP BY title)
SELECT user_id, CAST(rank AS INTEGER) AS rank, title, CAST(score AS BIGINT) AS score FROM (
  SELECT s.*, row_number() OVER (PARTITION BY s.user_id ORDER BY score DESC, f.rating DESC, s.title) AS rank
  FROM scores s JOIN film_ratings f USING (title)
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = s.user_id AND r.title = s.title)) WHERE rank <= 10
"""

MISSED_WATCHLIST_FILMS = f"""
WITH {_films_ctes()}, {_FEEDS}, {_WISH_MATCHES},
film_keys AS (
  SELECT f.title, f.channel, h.original_title, {_match_key('h.original_title')} AS key, {_match_key('d.name')} AS name
  FROM films f JOIN hits h ON h.query = f.title, unnest(string_split(f.directors, ',')) AS d(name)
),
wish_names AS (
  SELECT w.user_id, {_match_key('w.original_title')} AS key, {_match_key('d.name')} AS name
  FROM flat w, unnest(string_split(w.directors, ',')) AS d(name) WHERE w.feed = 'wishes'
)
SELECT DISTINCT w.user_id, f.title, f.channel, f.original_title FROM film_keys f JOIN wish_names w ON w.key = f.key AND w.name = f.name
WHERE f.key <> '' AND f.name <> ''
  AND NOT EXISTS (SELECT 1 FROM wish_matches m WHERE m.user_id = w.user_id AND m.title = f.title AND m.channel = f.channel)
"""

REFRESH_HISTORY_RATINGS = f"""
WITH {_page_facts("eligible_pages")},
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY slug ORDER BY fetched_at DESC, page_id DESC) AS rn FROM metadata
                 WHERE rating <> 0 AND slug <> '') WHERE rn = 1
),
refreshed AS (
  SELECT h.row_no, h.title, h.channel, h.rating AS old_rating, h.votes AS old_votes, coalesce(n.rating, h.rating) AS rating, coalesce(n.votes, h.votes) AS votes
  FROM film_history h LEFT JOIN newest n ON n.slug = regexp_extract(h.page_url, '([^/]*)/*$', 1)
)
SELECT row_no, title, channel, old_rating, rating, votes, rating IS DISTINCT FROM old_rating OR votes IS DISTINCT FROM old_votes AS changed FROM refreshed
"""

COMPACT_HISTORY = f"""
WITH keyed AS (SELECT *, {_match_key('title')} AS title_key, {_match_key('channel')} AS channel_key FROM film_history)
SELECT min(row_no) AS row_no, arg_min(title, row_no) AS title, arg_min(channel, row_no) AS channel, arg_min(struct_pack(v := rating), row_no).v AS rating,
  arg_min(user_rating, row_no) FILTER (WHERE user_rating IS NOT NULL) AS user_rating,
  coalesce(arg_min(watched_on, row_no) FILTER (WHERE {_strip('watched_on')} <> ''), arg_min(struct_pack(v := watched_on), row_no).v) AS watched_on,
  count(*) AS merged
FROM keyed GROUP BY title_key, channel_key
"""

WRONG_FILM_SUSPECTS = f"""
WITH {_LISTINGS}, {_HITS},
tails AS (
  SELECT base_title, listing_id, regexp_extract_all(regexp_extract({_without_label('title')}, {_GENRE_TAIL}), '[0-9]+') AS digits FROM versioned
),
stated AS (
  SELECT base_title AS title, CAST(list_filter(digits, lambda d: length(d) = 4)[-1] AS INTEGER) AS stated_year, count(*) AS listings FROM tails GROUP BY ALL
)
SELECT s.title, s.stated_year, h.film_id, CAST(h.year AS INTEGER) AS hit_year, s.listings
FROM stated s JOIN hits h ON h.query = s.title WHERE regexp_full_match(h.year, '[0-9]{{4}}') AND abs(s.stated_year - TRY_CAST(h.year AS INTEGER)) > 1
"""

EXPORT_HISTORY_CSV = f"""
WITH {_films_ctes()}, {_MERGED}
SELECT title, channel, coalesce(directors, '') AS directors, coalesce(year, '') AS year, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
  user_rating, votes, duration_min, coalesce(added_on, '') AS added_on, coalesce(description, '') AS description,
  coalesce(source_url, '') AS source_url, coalesce(page_url, '') AS page_url, coalesce(watched_on, '') AS watched_on
FROM merged
"""

BACKFILL_HISTORY = f"""
WITH {_HITS}, {_METADATA},
landed AS (
  SELECT DISTINCT ON (listing_id) listing_id, title, channel, "timestamp", {_base_title('title')} AS base_title, {_version('title')} AS version,
    {AS_OF} + 604800 * CAST(ceil((greatest("timestamp", epoch(landed_at)) - {AS_OF}) / 604800) AS BIGINT) AS run
  FROM broadcasts WHERE duration >= 3600
),
kept AS (SELECT *, min(run) OVER (PARTITION BY base_title, channel) AS first_run FROM landed WHERE version <> 'skip' AND run <= {AS_OF}),
found AS (
  SELECT k.*, m.rating FROM (
    SELECT *, row_number() OVER (PARTITION BY base_title, channel
      ORDER BY CASE version WHEN 'original' THEN 0 ELSE 1 END, "timestamp" DESC, listing_id) AS rn FROM kept WHERE run = first_run) k
  JOIN hits h ON h.query = k.base_title JOIN metadata m ON m.film_id = h.film_id WHERE k.rn = 1 AND m.rating <> 0
)
SELECT base_title AS title, channel, CAST(to_timestamp(first_run) AT TIME ZONE 'UTC' AS DATE) AS first_run, listing_id,
  CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) AS added_on, rating,
  first_run = min(first_run) OVER (PARTITION BY {_match_key("coalesce(nullif(base_title, ''), title, '')")}, {_match_key('channel')}) AS reported
FROM found
"""


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL for every job the SQL above states."""
    return {
        "base_title": BASE_TITLE,
        "version_class": VERSION_CLASS,
        "best_version": BEST_VERSION,
        "latest_per_version": LATEST_PER_VERSION,
        "version_stats": VERSION_STATS,
        "match_sources": MATCH_SOURCES,
        "newest_per_source": NEWEST_PER_SOURCE,
        "longest_films": LONGEST_FILMS,
        "first_search_hit": FIRST_SEARCH_HIT,
        "latest_film_pages": LATEST_FILM_PAGES,
        "extract_movie_metadata": EXTRACT_MOVIE_METADATA,
        "build_film_rows": BUILD_FILM_ROWS,
        "enrich_catalog": ENRICH_CATALOG,
        "enrichment_coverage": ENRICHMENT_COVERAGE,
        "known_keys": KNOWN_KEYS,
        "match_key": MATCH_KEY,
        "new_films": NEW_FILMS,
        "new_films_report": NEW_FILMS_REPORT,
        "tier_counts": TIER_COUNTS,
        "flatten_ratings": FLATTEN_RATINGS,
        "rating_lookup": RATING_LOOKUP,
        "favourite_directors": FAVOURITE_DIRECTORS,
        "watchlist_keys": WATCHLIST_KEYS,
        "watchlist_matches": WATCHLIST_MATCHES,
        "rank_archive": RANK_ARCHIVE,
        "split_names": SPLIT_NAMES,
        "drop_skipped_versions": DROP_SKIPPED_VERSIONS,
        "filter_min_duration": FILTER_MIN_DURATION,
        "filter_not_future": FILTER_NOT_FUTURE,
        "duration_minutes": DURATION_MINUTES,
        "added_date": ADDED_DATE,
        "union_sources": UNION_SOURCES,
        "resolve_titles": RESOLVE_TITLES,
        "attach_page_metadata": ATTACH_PAGE_METADATA,
        "display_title": DISPLAY_TITLE,
        "filter_rated": FILTER_RATED,
        "page_request_urls": PAGE_REQUEST_URLS,
        "to_report_rows": TO_REPORT_ROWS,
        "to_history_rows": TO_HISTORY_ROWS,
        "write_run_snapshot": WRITE_RUN_SNAPSHOT,
        "scan_history": SCAN_HISTORY,
        "history_to_films": HISTORY_TO_FILMS,
        "report_numbers": REPORT_NUMBERS,
        "rank_by_rating": RANK_BY_RATING,
        "url_slug": URL_SLUG,
        "rating_tier": RATING_TIER,
        "year_prefix": YEAR_PREFIX,
        "flatten_watchlist": FLATTEN_WATCHLIST,
        "filter_liked": FILTER_LIKED,
        "preview_ratings": PREVIEW_RATINGS,
        "sort_favourites": SORT_FAVOURITES,
        "refresh_favourite_directors": REFRESH_FAVOURITE_DIRECTORS,
        "all_favourites": ALL_FAVOURITES,
        "attach_user_ratings": ATTACH_USER_RATINGS,
        "new_watchlist_matches": NEW_WATCHLIST_MATCHES,
        "rank_watchlist": RANK_WATCHLIST,
        "films_by_favourites": FILMS_BY_FAVOURITES,
        "rank_favourites": RANK_FAVOURITES,
        "favourite_films_per_user": FAVOURITE_FILMS_PER_USER,
        "merge_history": MERGE_HISTORY,
        "publish_weekly_report": WEEKLY_REPORT,
        "weekly_run": WEEKLY_RUN,
        "personalise_films": PERSONALISE_FILMS,
        "run_summary": RUN_SUMMARY,
        "publish_new_films_csv": PUBLISH_NEW_FILMS_CSV,
        "publish_archive_report": PUBLISH_ARCHIVE_REPORT,
        "append_history": APPEND_HISTORY,
        "scan_favourites": SCAN_FAVOURITES,
        "parse_jsonld": PARSE_JSONLD,
        "unparsed_film_pages": UNPARSED_FILM_PAGES,
        "film_fact_periods": FILM_FACT_PERIODS,
        "unresolved_title_matches": UNRESOLVED_TITLE_MATCHES,
        "recommend_films": RECOMMEND_FILMS,
        "missed_watchlist_films": MISSED_WATCHLIST_FILMS,
        "refresh_history_ratings": REFRESH_HISTORY_RATINGS,
        "compact_history": COMPACT_HISTORY,
        "wrong_film_suspects": WRONG_FILM_SUSPECTS,
        "export_history_csv": EXPORT_HISTORY_CSV,
        "backfill_history": BACKFILL_HISTORY,
    }
