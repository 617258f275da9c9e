"""Gapless 1-based positions over a total order, computed without one-task windows.

``row_number()`` over an unpartitioned window moves every row into a single
task, and over ``partitionBy(group)`` it moves a whole group into one task,
which fails when one group holds a large share of the rows.  Here the rows are
range-partitioned and sorted by the order (a distributed sort), each row gets
its position inside its sorted partition, and a tiny table of per-partition
row counts (one row per shuffle partition, so its size is bounded by the
partition count) turns local positions into global ones.  Positions within a
group are global positions minus the group's first position.

The sorted, tagged rows are materialised once with a reliable ``checkpoint()``
(into ``spark.checkpoint.dir``) before they are counted and placed: re-running
the sort for the counts could lay the rows out differently (adaptive execution
coalesces partitions by byte size, and the count needs fewer columns), and a
lost executor must not change positions either.

The order passed in must be total (end with a unique key); every caller does so.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "rank",
                  group: Sequence[str] = (), as_type: str = "int") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (within ``group``)."""
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    tagged = materialize(df.orderBy(*keys).withColumn("_pos_id", F.monotonically_increasing_id()))
    tagged = (tagged.withColumn("_pos_part", F.shiftright("_pos_id", _LOCAL_BITS))
              .withColumn("_pos_local", F.col("_pos_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    counts = tagged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pos_part", F.coalesce(F.sum("_pos_n").over(before), F.lit(0)).alias("_pos_off"))
    placed = (tagged.join(F.broadcast(offsets), "_pos_part")
              .withColumn("_pos_global", F.col("_pos_off") + F.col("_pos_local") + F.lit(1)))
    if group:
        firsts = placed.groupBy(*group).agg(F.min("_pos_global").alias("_pos_first"))
        placed = (placed.join(firsts, list(group))
                  .withColumn("_pos_global", F.col("_pos_global") - F.col("_pos_first") + F.lit(1)))
    return (placed.withColumn(name, F.col("_pos_global").cast(as_type))
            .drop("_pos_id", "_pos_part", "_pos_local", "_pos_off", "_pos_global", "_pos_first"))


def desc0(c: str) -> Column:
    """Descending on a value whose null counts as 0."""
    return F.coalesce(F.col(c), F.lit(0)).desc()


def highest(values: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` highest positive integers in ``values``, in no order; of equal ones the first count."""
    least = max(1, np.partition(values, -k)[-k]) if len(values) > k else 1
    above = np.flatnonzero(values > least)
    return np.append(above, np.flatnonzero(values == least)[:k - len(above)])
