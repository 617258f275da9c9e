"""Small text extractors: years, URL slugs, crawler URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinoscope.functions.titles import _col

# Where the film-page crawler looks a film up by its film-database id.
DEFAULT_PAGE_TEMPLATE = "https://filmlog.example/by-id/%d/"


def year_prefix(date_text: Column | str) -> Column:
    """First four characters of a release date, unvalidated; '' when absent."""
    return F.substring(F.coalesce(_col(date_text), F.lit("")), 1, 4)


def begins_json(text: Column, opener: str) -> Column:
    """Whether a JSON text begins with ``opener`` after any white space that JSON allows."""
    return text.rlike(r"^[ \t\r\n]*\%s" % opener)


def url_slug(url: Column | str) -> Column:
    """Last path segment of a URL, ignoring any number of trailing slashes."""
    return F.substring_index(F.regexp_replace(_col(url), "/+$", ""), "/", -1)


def page_request_url(film_id: Column | str, template: str = DEFAULT_PAGE_TEMPLATE) -> Column:
    """Film-page URL for a film id (``%d`` in the template takes the id)."""
    return F.format_string(template, _col(film_id))
