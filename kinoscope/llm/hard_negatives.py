"""Hard negatives for training embeddings, by bounds from segment summaries.

Of each segment of a vector only its mean and its deviation are compared at first: the
products of the means, give or take the products of the deviations, enclose the inner
product.  Pairs that may still matter are compared on shorter segments, and only the few
left after that component by component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.llm.common import saved
from kinoscope.llm.vectors import exact_type, first_of_each, integer_vectors, matrix, search_in_blocks, widened

SEGMENTS = (16, 4)  # components of a segment, level by level


class Summaries:
    """Means and deviations of the segments of all vectors of a block, for every level."""

    def __init__(self, vectors: np.ndarray):
        self.levels = []
        for size in SEGMENTS:
            parts = np.pad(vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % size))).reshape(len(vectors), -1, size)
            self.levels.append((parts.mean(axis=2) * np.sqrt(size), parts.std(axis=2) * np.sqrt(size)))

    def bounds(self, level: int, rows: np.ndarray, other: Summaries, one: int) -> tuple[np.ndarray, np.ndarray]:
        """Between which values the inner products of ``rows`` with vector ``one`` of ``other`` lie."""
        (mean, spread), (mean1, spread1) = self.levels[level], other.levels[level]
        middle, around = mean[rows] @ mean1[one], spread[rows] @ spread1[one]
        around += 1e-9 * (np.abs(mean[rows]) @ np.abs(mean1[one]) + around) + 1e-6  # for rounding
        return middle - around, middle + around


def scored(asks: np.ndarray, rows: np.ndarray, open_rows: Callable[[int], np.ndarray],
           may_matter: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each vector of ``asks`` its place, the rows that its bounds leave open, and their exact inner products."""
    asks, rows = widened(asks, rows)
    kind = exact_type(asks, rows)
    one, other, left, right = Summaries(asks), Summaries(rows), asks.astype(kind), rows.astype(kind)
    for i in range(len(asks)):
        near = open_rows(i)
        for level in range(len(SEGMENTS)):
            near = near[may_matter(i, *other.bounds(level, near, one, i))]
        yield i, near, (right[near] @ left[i]).astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _positives(k: int):
    def run(asks: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, ids = asks["id"].to_numpy(), rows["id"].to_numpy()

        def reaches(_: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return high >= np.partition(low, -k)[-k] if len(low) > k else np.ones(len(low), bool)

        out = [(np.zeros(0, np.int64),) * 3]
        if len(asks) and len(rows):
            for i, near, score in scored(matrix(asks["vector"]), matrix(rows["vector"]), lambda i: np.flatnonzero(ids != anchors[i]), reaches):
                first = _best(ids[near], score, k)
                out.append((np.full(len(first), anchors[i]), ids[near][first], score[first]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return run


def _negatives(k: int, low_percent: int, high_percent: int):
    def run(asks: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        anchors, own = asks["id"].to_numpy(), asks["label"].to_numpy()
        positives = asks["positives"].to_pylist()
        limits = np.array([(min(p["positive_score"] for p in ps) * low_percent / 100, max(p["positive_score"] for p in ps) * high_percent / 100) for ps in positives]).reshape(-1, 2)

        def in_reach(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return (high >= limits[i, 0]) & (low <= limits[i, 1])

        out = [(np.zeros(0, np.int64),) * 5]
        if len(asks) and len(rows):
            for i, near, score in scored(matrix(asks["vector"]), matrix(rows["vector"]), lambda i: np.flatnonzero(labels != own[i]), in_reach):
                for positive in positives[i]:
                    p = positive["positive_score"]
                    fits = np.flatnonzero((low_percent * p <= 100 * score) & (100 * score <= high_percent * p))
                    first = fits[_best(ids[near[fits]], score[fits], k)]
                    out.append((np.full(len(first), anchors[i]), np.full(len(first), positive["positive_id"]), np.full(len(first), p), ids[near[first]], score[first]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return run


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   scale: int = 256, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``anchors`` marks the rows to mine for.  The positives of an anchor are the rows of its own
    label with the highest inner products, without itself; for each the first rows of other
    labels follow whose score is ``low_percent`` to ``high_percent`` of the positive's.  Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; ties go to the lower id.  Components count in steps of 1 / ``scale``.
    Rows without id, label, vector or finite components take no part, repeated rows count
    once, and vectors of unlike length are compared as if the shorter ended in zeros.
    """
    known = rows.where(F.col(f"`{label_col}`").isNotNull()).withColumn("_anchor", F.coalesce(anchors, F.lit(False)))
    known = saved(integer_vectors(known, id_col, vector_col, scale, F.col(f"`{label_col}`").cast("long").alias("label"), F.col("_anchor")).distinct())
    rows, asked = known.drop("_anchor"), known.where("_anchor").drop("_anchor")
    near = search_in_blocks(asked, rows, ["label"], _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = first_of_each(near, ["anchor_id"], positives, "positive_score", "positive_id")
    asks = saved(asked.join(near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "id"))
    found = search_in_blocks(asks.withColumn("all", F.lit(0)), rows.withColumn("all", F.lit(0)), ["all"], _negatives(negatives, low_percent, high_percent),
                             "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first_of_each(found, ["anchor_id", "positive_id"], negatives, "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
