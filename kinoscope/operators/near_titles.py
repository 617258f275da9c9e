"""Titles that differ by one typing slip, found on a deletion index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _slips(key: Column) -> Column:
    """``key`` as it is and without each of its characters: the text left, the place and the character taken out."""
    whole = F.struct(key.alias("left"), F.lit(0).alias("at"), F.lit("").alias("cut"))
    cuts = F.transform(F.sequence(F.lit(1), F.length(key)), lambda i: F.struct(
        F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key))).alias("left"), i.alias("at"), F.substring(key, i, F.lit(1)).alias("cut")))
    return F.concat(F.array(whole), cuts)


def one_slip_apart(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ``asked.title`` and ``known.query`` whose ``key`` columns differ by one slip at most.

    A slip is one character inserted, deleted or replaced, or two neighbours swapped; adds
    ``distance`` (0 or 1).  Two such keys have a text in common after taking one character
    out of each, so they meet in an equi-join and never as all pairs.  Empty keys match nothing.
    """
    def indexed(side: DataFrame, mark: str) -> DataFrame:
        rows = side.where("key <> ''").withColumn("s", F.explode(_slips(F.col("key"))))
        return rows.select(*[F.col(c).alias(mark if c == "key" else c) for c in side.columns], "s.left", F.col("s.at").alias(f"{mark}_at"), F.col("s.cut").alias(f"{mark}_cut"))

    at, other = F.col("a_at"), F.col("b_at")
    equal = F.col("a") == F.col("b")
    swapped = (F.abs(at - other) == 1) & (F.col("a_cut") == F.col("b_cut"))
    met = indexed(asked, "a").join(indexed(known, "b"), "left").where(equal | (at == 0) | (other == 0) | (at == other) | swapped)
    return met.withColumn("distance", F.when(equal, 0).otherwise(1)).drop("left", "a", "b", "a_at", "b_at", "a_cut", "b_cut").distinct()
