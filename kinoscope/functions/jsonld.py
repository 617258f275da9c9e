"""Structured data (JSON-LD) in crawled film pages, without an HTML parser.

A film page carries its facts in ``<script type="application/ld+json">``
blocks.  The tag may use any attribute order, either quote style and any tag
case; the pattern below accepts all of them.  Unlike an HTML parser it also sees
a script inside an HTML comment; such blocks are reported like any other.
Comments ``/* ... */`` are removed from a block before parsing, even inside
JSON strings, as the pages wrap their JSON in them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinoscope import schemas
from kinoscope.functions.names import join_names
from kinoscope.functions.text import begins_json, url_slug, year_prefix
from kinoscope.functions.titles import _col

_SCRIPT_BLOCK = (
    r"(?is)<script\b[^>]*?[\s\"']type\s*=\s*([\"']?)(?-i:application/ld\+json)\1(?=[\s>/])[^>]*>(.*?)</script\s*>"
)
_COMMENT = r"(?s)/\*.*?\*/"
_PARSE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT}


def jsonld_blocks(html: Column | str) -> Column:
    """Texts of all JSON-LD script blocks of a page, in page order, comments removed."""
    raw = F.regexp_extract_all(F.coalesce(_col(html), F.lit("")), F.lit(_SCRIPT_BLOCK), 2)
    return F.transform(raw, lambda b: F.regexp_replace(b, _COMMENT, ""))


def _shape(parsed: Column) -> Column:
    valid = parsed.isNotNull() & parsed[schemas.CORRUPT].isNull()
    return F.struct(
        valid.alias("valid"),
        F.when(valid, parsed["@type"]).alias("type"),
        parsed["name"].alias("name"),
        parsed["datePublished"].alias("datePublished"),
        parsed["description"].alias("description"),
        parsed["director"].alias("director"),
        parsed["aggregateRating"].alias("aggregateRating"),
    )


def parse_block(block: Column) -> Column:
    """Parse one block into ``struct<valid, type, name, ..., aggregateRating>``.

    ``valid`` is true when the text is one JSON object; arrays, scalars and
    broken text are invalid.
    """
    return _shape(F.from_json(block, schemas.JSONLD_BLOCK, _PARSE))


def parsed_blocks(html: Column | str) -> Column:
    """All blocks of a page, parsed (see :func:`parse_block`).

    Each block is parsed once: the inner ``transform`` materialises the parsed
    structs, the outer one only reads their fields.
    """
    parsed = F.transform(jsonld_blocks(html), lambda b: F.from_json(b, schemas.JSONLD_BLOCK, _PARSE))
    return F.transform(parsed, _shape)


def first_movie_block(html: Column | str) -> Column:
    """The first valid ``Movie`` block of a page (null when there is none)."""
    return F.get(F.filter(parsed_blocks(html), lambda b: b["valid"] & (b["type"] == "Movie")), 0)


def _number(text: Column, kind: str) -> Column:
    """A JSON number or numeric text as ``double`` or ``long``; anything else is null."""
    text = F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text)
    if kind == "double":
        return text.try_cast("double")
    return F.coalesce(text.try_cast("long"), text.try_cast("double").try_cast("long"))


def movie_facts(movie: Column | str, url: Column | str) -> Column:
    """Facts of a page's first ``Movie`` block (see :func:`first_movie_block`), or null.

    ``struct<slug, title, year, directors, description, rating, votes, page_url>``:
    missing text becomes ''; ``directors`` joins the names of a director list
    ('' for a single object or no director); rating and votes accept numbers
    and numeric text, anything else is null.  Pass the block as a column that
    was computed in an earlier projection, so the page is parsed only once.
    """
    m = _col(movie)
    director = m["director"]
    directors = F.when(
        begins_json(director, "["),
        join_names(F.from_json(director, "array<string>")),
    ).otherwise(F.lit(""))
    rating_block = F.when(begins_json(m["aggregateRating"], "{"),
                          F.from_json(m["aggregateRating"], schemas.JSONLD_RATING))
    return F.when(m.isNotNull(), F.struct(
        url_slug(url).alias("slug"),
        F.coalesce(m["name"], F.lit("")).alias("title"),
        year_prefix(m["datePublished"]).alias("year"),
        directors.alias("directors"),
        F.coalesce(m["description"], F.lit("")).alias("description"),
        _number(rating_block["ratingValue"], "double").alias("rating"),
        _number(rating_block["ratingCount"], "long").alias("votes"),
        _col(url).alias("page_url"),
    ))
