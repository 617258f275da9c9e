"""Dates: broadcast day in a time zone, report stamps.

Conversions go through ``TIMESTAMP_NTZ`` and ``convert_timezone`` so the result
does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinoscope.functions.titles import _col

def _utc_wall_clock(epoch_seconds: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return epoch + F.make_dt_interval(secs=epoch_seconds.cast("decimal(20,6)"))


def added_date(epoch_seconds: Column | str, tz: str = "UTC") -> Column:
    """Calendar date in ``tz`` of an epoch-second time; a missing time counts as 0."""
    wall = _utc_wall_clock(F.coalesce(_col(epoch_seconds), F.lit(0)))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), wall))


def added_text(date: Column | str) -> Column:
    """A date as ``dd.MM.yyyy`` text."""
    return F.date_format(_col(date), "dd.MM.yyyy")


def utc_date(epoch_seconds: int) -> Column:
    """The UTC calendar date of a fixed epoch second, as a literal date."""
    return added_date(F.lit(epoch_seconds).cast("long"), "UTC")


def run_stamp(run_date: Column | str) -> Column:
    """The ``yyyyMMdd`` label of a report."""
    return F.date_format(_col(run_date), "yyyyMMdd")
