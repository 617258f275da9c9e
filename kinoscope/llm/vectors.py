"""Integer vectors, and searches of many vectors against many others in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int, *more: Column) -> DataFrame:
    """``id``, ``vector`` (each component times ``scale``, rounded down) and ``more`` of the usable rows.

    Rows without an id or a vector, and vectors with a null or non-finite component, are left out.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (rows.where(F.col(f"`{id_col}`").isNotNull() & vector.isNotNull() & finite)
            .select(F.col(f"`{id_col}`").cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"), *more))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column as rows; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def widened(*parts: np.ndarray) -> list[np.ndarray]:
    """The matrices with as many columns as the widest; new ones hold zeros."""
    width = max(p.shape[1] for p in parts)
    return [np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts]


def exact_type(*parts: np.ndarray) -> type:
    """The fastest type in which no inner product of rows of two integer matrices is rounded."""
    longest = np.prod([np.sqrt(np.square(p.astype(np.float64)).sum(axis=1).max(initial=0)) for p in parts])
    return np.float32 if longest < 2**24 else np.float64 if longest < 2**53 else np.int64


def search_in_blocks(asks: DataFrame, rows: DataFrame, by: list[str], search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                     block: int = 16_384, part: int = 4_096) -> DataFrame:
    """Hold every row of ``asks`` against all ``rows`` with equal ``by`` columns.

    ``search`` gets at most about ``part`` of the one and ``block`` of the other at a time,
    however many share a key.  Both sides have an ``id``.
    """
    sizes = (rows.groupBy(*by).agg(F.ceil(F.count("*") / block).cast("int").alias("_blocks"))
             .join(asks.groupBy(*by).agg(F.ceil(F.count("*") / part).cast("int").alias("_parts")), by))

    def placed(side: DataFrame, own: str, other: str) -> DataFrame:
        out = (side.join(sizes, by).withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("_blocks", "_parts"))
        return out.select(*[F.col(c).alias(c) for c in out.columns])  # both sides may come from one table

    keys = [*by, "_block", "_part"]
    return (placed(asks, "_part", "_block").groupBy(*keys).cogroup(placed(rows, "_block", "_part").groupBy(*keys))
            .applyInArrow(search, schema))


def first_of_each(found: DataFrame, group: list[str], k: int, score: str, ident: str) -> DataFrame:
    """The ``k`` rows of each ``group`` with the highest ``score``, ties by lower ``ident``, numbered in ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), ident)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
