"""Jobs equal their DuckDB reference SQL on the landed test tables."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import pytest

duckdb = pytest.importorskip("duckdb")

from kinoscope.plans import catalog, history, weekly
from kinoscope.plans.oracles import _weekly_report

TABLES = ["broadcasts", "catalog_responses", "search_responses", "film_pages", "feed_pages", "film_history",
          "search_sources", "hand_favourites"]
_RENAMED = {"added_date": catalog.added_dates}


def _norm(v):
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def tiny_con(tiny_dir):
    return _duck(tiny_dir)


def test_weekly_report_for_a_user_with_working_feeds(spark, tiny_dir, tiny_con):
    got = weekly.publish_weekly_report(spark, tiny_dir, user_id=10000002)
    want = Counter(tuple(_norm(x) for x in r) for r in tiny_con.execute(_weekly_report(10000002)).fetchall())
    have = Counter(tuple(_norm(x) for x in r) for r in got.collect())
    assert have == want
    assert {r[1] for r in want} == {"new", "favourites", "watchlist"}
