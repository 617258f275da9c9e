"""``Column -> Column`` expressions; all run JVM-side inside whole-stage codegen."""

from kinoscope.functions.dates import added_date, added_text, run_stamp, utc_date
from kinoscope.functions.names import join_names, split_names
from kinoscope.functions.numbers import duration_minutes, rating_tier, report_rating, whole_number
from kinoscope.functions.text import page_request_url, url_slug, year_prefix
from kinoscope.functions.titles import (
    bare_title, base_title, display_title, genre_tail, match_key, strip_white_space, version_class,
)

__all__ = [
    "added_date", "added_text", "bare_title", "base_title", "display_title", "duration_minutes", "genre_tail",
    "match_key", "page_request_url", "rating_tier", "report_rating", "run_stamp", "split_names",
    "strip_white_space", "url_slug", "utc_date", "version_class", "whole_number", "year_prefix",
]
