"""Distributed positions equal a single-task row_number on random data."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from kinoscope.operators.ranking import with_position


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5) | st.none()), min_size=0, max_size=300),
       st.integers(1, 9))
def test_positions_match_row_number(spark, data, parts):
    rows = [(g, v, i) for i, (g, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "g int, v int, id int").repartition(parts)
    order = [F.coalesce(F.col("v"), F.lit(0)).desc(), F.col("id").asc()]
    got = with_position(df, order, name="pos")
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert sorted(got.select("id", "pos").collect()) == sorted(want.select("id", "pos").collect())
    got_g = with_position(df, order, name="pos", group=["g"])
    want_g = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got_g.select("id", "pos").collect()) == sorted(want_g.select("id", "pos").collect())
