"""Landed-table sources: strict ingest, missing history, catalog stream restarts,
approximate counts."""

from __future__ import annotations

import pytest

from kinoscope.functions import base_title, match_key
from kinoscope.plans import catalog as catalog_jobs, history as history_jobs
from kinoscope.session import work_dir
from kinoscope.sources import catalog_responses as cr
from kinoscope.sources.history import scan_history
from kinoscope.sources.tables import read_table
from tests.conftest import rows

RESPONSES = "response_id bigint, source_rank int, fetched_at timestamp, page_offset int, status int, body string"


def _responses(spark):
    from datetime import datetime
    t = datetime(2026, 1, 1)
    good = '{"result": {"results": [{"title": "A", "channel": "ZDF", "topic": "film", "timestamp": 5, "duration": "x"}]}}'
    return spark.createDataFrame([
        (1, 1, t, 0, 200, good), (2, 1, t, 150, 500, "<html>502</html>"), (3, 2, t, 0, 200, '{"err": "timed out"}'),
        (4, 2, t, 0, 200, '{"err": false, "result": {"results": []}}'), (5, 3, t, 0, 200, '{"result": {"resul'),
        (6, 3, t, 0, 200, '{"err": "false"}'), (7, 3, t, 0, 200, '{"err": 0, "result": {}}'),
    ], RESPONSES)


def test_failure_reasons_and_strict_mode(spark):
    responses = _responses(spark)
    failed = rows(cr.failed_responses(responses), "response_id", "reason", "err")
    assert failed == [(2, "http_error", None), (3, "api_error", "timed out"), (5, "bad_body", None),
                      (6, "api_error", "false")]
    listed = rows(cr.scan_listings(responses), "response_id", "pos", "list_pos", "title", "timestamp", "duration")
    assert listed == [(1, 0, 0, "A", 5, None)]
    with pytest.raises(RuntimeError, match="catalog response 2 failed"):
        cr.ingest_catalog_responses(responses, strict=True)


def test_missing_history_is_an_empty_typed_table(spark):
    empty = scan_history(spark, work_dir(spark, "no-history") + "/absent")
    assert empty.count() == 0
    assert [n for n, _ in empty.dtypes][:3] == ["row_no", "title", "channel"]


def test_approximate_counts_are_within_six_percent(spark, small_dir):
    b = read_table(spark, small_dir, "broadcasts")
    exact = dict(rows(b.groupBy("channel").agg({"*": "count"}).select("channel").join(
        b.select("channel", base_title("title").alias("t")).distinct().groupBy("channel").count(), "channel")))
    approx = dict(rows(catalog_jobs.approx_titles_per_channel(spark, small_dir)))
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.06 * exact[c] for c in exact)
    h = read_table(spark, small_dir, "film_history")
    keys = h.select(match_key("title"), match_key("channel")).distinct().count()
    est = history_jobs.approx_known_key_count(spark, small_dir).first()[0]
    assert abs(est - keys) <= 0.06 * keys


def test_bodies_may_begin_with_a_line_break(spark):
    body = '\n\t{"result": {"results": [{"title": "A"}]}}'
    responses = spark.createDataFrame([(1, 1, None, 0, 200, body)], "response_id bigint, source_rank int, fetched_at timestamp, page_offset int, status int, body string")
    assert cr.failed_responses(responses).count() == 0
    assert [r["title"] for r in cr.scan_listings(responses).collect()] == ["A"]
