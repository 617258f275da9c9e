"""Durations, rating tiers and report numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinoscope.functions.titles import _col

# Rating tiers of the report: above 4.0 is very good, from 3.66 good, from 3.4 ok.
VERY_GOOD_ABOVE = 4.0
GOOD_FROM = 3.66
OK_FROM = 3.4


def duration_minutes(seconds: Column | str) -> Column:
    """Whole minutes (floor division), a missing duration counting as 0."""
    return F.floor(F.coalesce(_col(seconds), F.lit(0)) / F.lit(60)).cast("long")


def rating_tier(rating: Column | str) -> Column:
    """``very_good``, ``good``, ``ok`` or null, from the unrounded rating."""
    r = _col(rating)
    return (F.when(r > F.lit(VERY_GOOD_ABOVE), F.lit("very_good"))
            .when(r >= F.lit(GOOD_FROM), F.lit("good"))
            .when(r >= F.lit(OK_FROM), F.lit("ok")))


def report_rating(rating: Column | str) -> Column:
    """Rating rounded to two decimals, halves away from zero on the decimal value."""
    return F.round(_col(rating), 2)


def whole_number(value: Column | str) -> Column:
    """A number truncated toward zero to ``bigint``; nulls stay null."""
    return _col(value).cast("long")
