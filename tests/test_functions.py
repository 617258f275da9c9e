"""Scalar expressions: title cleaning, keys, dates, numbers, name lists."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kinoscope.functions import (
    added_date, added_text, base_title, display_title, duration_minutes, join_names, match_key,
    rating_tier, report_rating, run_stamp, split_names, url_slug, version_class, year_prefix,
)

TITLES = [
    ("Nordlicht", "Nordlicht", "deutsch"),
    ("Nordlicht (Originalversion mit Untertitel)", "Nordlicht", "original"),
    ("Nordlicht (Originalversion)", "Nordlicht", "skip"),
    ("Nordlicht (mit Untertitel)", "Nordlicht", "skip"),
    ("Nordlicht (Audiodeskription)", "Nordlicht", "skip"),
    ("Nordlicht (FRANZÖSISCH)", "Nordlicht", "deutsch"),
    ("Nordlicht (mit Gebärdensprache)", "Nordlicht", "deutsch"),
    ("Nordlicht - Spielfilm, Norwegen 2005", "Nordlicht", "deutsch"),
    ("Nordlicht – KOMÖDIE (Audiodeskription)", "Nordlicht", "skip"),
    ("Nordlicht - Kriminalfall", "Nordlicht - Kriminalfall", "deutsch"),
    ("Ein Harz-Krimi: Nebel", "Ein Harz", "deutsch"),
    ("Nordlicht (Englisch) - Drama", "Nordlicht (Englisch)", "deutsch"),
    ("Nordlicht (Englisch) (mit Untertitel)", "Nordlicht (Englisch)", "skip"),
    ("\tNordlicht  (spanisch)  ", "Nordlicht", "deutsch"),
    ("Nordlicht-Dokumentarfilmer", "Nordlicht-Dokumentarfilmer", "deutsch"),
]


@pytest.mark.parametrize("title,base,version", TITLES)
def test_base_title_and_version(spark, title, base, version):
    df = spark.createDataFrame([(title,)], "title string")
    got = df.select(base_title("title"), version_class("title")).first()
    assert tuple(got) == (base, version)


def test_null_title(spark):
    df = spark.createDataFrame([(None,)], "title string")
    assert tuple(df.select(base_title("title"), version_class("title")).first()) == (None, "deutsch")


def test_match_key_strips_unicode_white_space_and_is_idempotent(spark):
    df = spark.createDataFrame([("\tNORDLICHT Über ",), ("nordlicht über",), ("  ",)], "t string")
    keys = [r[0] for r in df.select(match_key("t")).collect()]
    assert keys == ["nordlicht über", "nordlicht über", ""]
    twice = df.select(match_key(match_key("t"))).collect()
    assert [r[0] for r in twice] == keys


def test_display_title(spark):
    df = spark.createDataFrame([("A", "raw"), ("", "raw"), (None, "raw"), (None, None)], "t string, s string")
    assert [r[0] for r in df.select(display_title("t", "s")).collect()] == ["A", "raw", "raw", ""]


def test_rating_tiers_use_the_unrounded_value(spark):
    values = [4.01, 4.0, 3.66, 3.659, 3.4, 3.39, None]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    got = [r[0] for r in df.select(rating_tier("r")).collect()]
    assert got == ["very_good", "good", "good", "ok", "ok", None, None]


def test_added_date_in_time_zones(spark):
    df = spark.createDataFrame([(1785882600,), (None,)], "e bigint")
    utc = df.select(added_text(added_date("e", "UTC"))).collect()
    berlin = df.select(added_text(added_date("e", "Europe/Berlin"))).collect()
    assert [r[0] for r in utc] == ["04.08.2026", "01.01.1970"]
    assert berlin[0][0] == "05.08.2026"


def test_added_date_ignores_the_session_zone(spark):
    df = spark.createDataFrame([(1785882600,)], "e bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(added_text(added_date("e", "UTC"))).first()[0] == "04.08.2026"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_run_stamp(spark):
    df = spark.createDataFrame([(1796342400,)], "e bigint")
    assert df.select(run_stamp(added_date("e"))).first()[0] == "20261204"


def test_durations_and_report_numbers(spark):
    df = spark.createDataFrame([(3599, 2.675), (3600, 3.1), (None, None), (0, 4.005)], "d bigint, r double")
    got = df.select(duration_minutes("d"), report_rating("r")).collect()
    assert [tuple(r) for r in got] == [(59, 2.68), (60, 3.1), (0, None), (0, 4.01)]


def test_url_slug_and_year_prefix(spark):
    df = spark.createDataFrame(
        [("https://x.example/film/a-b/", "2019-04-01"), ("https://x.example/film/a-b//", "19"),
         ("https://x.example/film/a-b", None), ("noslash", "")], "u string, d string")
    got = df.select(url_slug("u"), year_prefix("d")).collect()
    assert [tuple(r) for r in got] == [("a-b", "2019"), ("a-b", "19"), ("a-b", ""), ("noslash", "")]


def test_join_names_accepts_objects_and_bare_names(spark):
    df = spark.createDataFrame(
        [(['{"id":1,"name":"Lee, Ann"}', "Ana Rell", '{"id":2,"name":""}', None, '{"id":3}'],), ([],), (None,)],
        "p array<string>")
    assert [r[0] for r in df.select(join_names("p")).collect()] == ["Lee, Ann, Ana Rell", "", ""]


def test_split_names(spark):
    df = spark.createDataFrame([("Lee, Ann, , Bo ",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(split_names("t")).collect()] == [["Lee", "Ann", "Bo"], [], None]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("Nordlicht (Englisch)", 1)], "t string, e bigint")
    plan = df.select(base_title("t"), version_class("t"), match_key("t"), added_date("e"),
                     F.col("t"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEval" not in plan
