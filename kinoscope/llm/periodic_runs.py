"""Runs of words that repeat with a short period, found with a suffix array.

A run holds a square, some words twice in a row, at its very end.  Its two halves lie in
one interval of the suffix array whose common prefix is as long as a half, but in unlike
parts of it; so for each interval the suffixes of the smaller part are tried with their
neighbours at that distance.  Squares are then moved to the left while they stay squares,
which gives the whole run.  All texts of a batch share one array and never mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.llm.common import keyed, map_rows
from kinoscope.llm.fingerprints import mix, text_words

TRIED = 1 << 21  # suffixes tried at a time
RUNS = "array<struct<start:long,length:long,period:long>>"


def suffix_ranks(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The place of each suffix in the sorted order, and for ``l`` = 0, 1, ... ranks by the first ``2**l`` words.

    Equal ranks mean equal words within one text.  Words are in the order of their fingerprints.
    """
    n = len(words)
    end = np.searchsorted(owner, owner, side="right")
    active = np.argsort(words, kind="stable")
    ranks, levels, keys, group = np.zeros(n, np.int64), [], words[active], np.zeros(n, np.int64)
    while True:
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
        # A group keeps its place in the order, and its parts line up behind each other.
        start = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1])[: len(group)], np.arange(len(group)), 0))
        ranks[active] = group + first - start
        levels.append(np.append(ranks, -1).astype(np.int32))
        alone = new & np.append(new[1:], True)
        active = active[~alone]
        if not len(active):
            return ranks, levels
        after = active + 2 ** (len(levels) - 1)
        keys = ranks[active] * (n + 1) + np.where(after < end[active], ranks[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(keys, kind="stable")
        active, keys = active[order], keys[order]
        group = ranks[active]


def common_words(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from ``one`` on equal those from ``other`` on, or before them if ``back``."""
    total = np.zeros(len(one), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        step, ranks = 2**level, levels[level]
        a, b = (one - total - step, other - total - step) if back else (one + total, other + total)
        inside = np.minimum(a, b) >= 0
        total += step * (inside & (ranks[np.where(inside, a, -1)] == ranks[np.where(inside, b, -1)]))
    return total


def _extents(depth: np.ndarray, asked: np.ndarray, widest: int) -> tuple[np.ndarray, np.ndarray]:
    """The interval around each ``asked`` border in which neighbours share as many words, earlier equals included."""
    lows = [depth]
    while 2 ** len(lows) <= widest:
        half = 2 ** (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    left, right, own = asked.copy(), asked + 1, depth[asked]
    for level in range(len(lows) - 1, -1, -1):
        step, low = 2**level, lows[level]
        at = left - step
        left -= step * ((at >= 0) & (low[np.maximum(at, 0)] >= own))
        fits = right < len(low)
        right += step * (fits & (low[np.where(fits, right, 0)] > own))
    return left, right


def text_runs(words: np.ndarray, owner: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs of at least ``least`` words and ``times`` periods, in order."""
    found = [(np.zeros(0, np.int64),) * 3]
    if len(words):
        place, levels = suffix_ranks(mix(words ^ mix(owner.astype(np.uint64) + np.uint64(1))), owner)
        order = np.empty(len(words), np.int64)
        order[place] = np.arange(len(words))
        depth = np.zeros(len(words), np.int64)  # words that the suffix at a place shares with the one before
        groups = levels[0][order]
        near = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        depth[near] = common_words(levels, order[near - 1], order[near])
        left, right = _extents(depth, near, int(np.bincount(groups).max()))
        # Places left - 1 to border - 1 are one part of an interval, border to right - 1 the other.
        many = right - left + 1 >= times  # a run's first word occurs once in each period
        near, left, right = near[many], left[many] - 1, right[many]
        smaller = near - left <= right - near
        count = np.where(smaller, near - left, right - near)
        total = np.concatenate([[0], np.cumsum(count)])
        cuts = np.unique(np.searchsorted(total, np.arange(0, total[-1] + TRIED, TRIED), side="left").clip(0, len(near)))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            found.append(_squares(place, order, levels, depth, *(x[a:b] for x in (near, left, right, smaller, count)), least, times))
    start, length, period = (np.concatenate(x) for x in zip(*found, strict=True))
    by = np.lexsort((period, length, start))  # multiples of a period give the same run again
    start, length, period = start[by], length[by], period[by]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def _squares(place, order, levels, depth, near, left, right, smaller, count, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Try the suffixes of each smaller part and grow the squares found to whole runs."""
    border = np.repeat(np.arange(len(near)), count)
    at = np.arange(len(border)) - np.repeat(np.cumsum(count) - count, count) + np.where(smaller, left, near)[border]
    suffix, half = order[at], depth[near][border]
    low, high = np.where(smaller, near, left)[border], np.where(smaller, right, near)[border]
    found = []
    for side in (1, -1):
        other = suffix + side * half
        inside = (other >= 0) & (other < len(order))
        where = place[np.where(inside, other, 0)]
        square = inside & (low <= where) & (where < high)
        start, period = np.minimum(suffix, other)[square], half[square]
        start = start - (before := common_words(levels, start, start + period, back=True))
        length = before + 2 * period
        long = length >= np.maximum(least, times * period)
        found.append((start[long], length[long], period[long]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _kept(n: int, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Mark the words outside all runs, or in the first period of those that hold them."""
    change = np.bincount(start + period, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(change)[:n] == 0


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """Find stretches of words that repeat with a period, and collapse them to their first period.

    A run has at least ``least`` words and ``times`` periods and is as long as it can be;
    its period is the smallest.  Returns for each row ``id``, ``runs`` (``start`` as a word
    number from 0, ``length``, ``period``; by start, then period) and ``collapsed``: the
    words that stay, joined by one space.  Null and empty texts have no words; repeated
    rows get a result each.  Memory grows with the longest text, by some 300 bytes a word.
    """
    rows = keyed(docs, id_col, text_col).select("id", "text")

    def find(batch: dict[str, list]) -> dict[str, list]:
        words, bounds = text_words(batch["text"])
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        start, length, period = text_runs(words, owner, least, times)
        ends = np.searchsorted(start, bounds)
        kept = _kept(len(words), start, length, period)
        runs, texts = [], []
        for i, text in enumerate(batch["text"]):
            a, b = ends[i], ends[i + 1]
            own = zip((start[a:b] - bounds[i]).tolist(), length[a:b].tolist(), period[a:b].tolist(), strict=True)
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
            split = (text or b"").split()
            texts.append(b" ".join(split if a == b else _chosen(split, kept[bounds[i] : bounds[i + 1]])))
        return {"id": batch["id"], "runs": runs, "collapsed": texts}

    return (map_rows(rows, find, f"id {dict(rows.dtypes)['id']}, runs {RUNS}, collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))


def _chosen(words: list[bytes], kept: np.ndarray) -> Iterator[bytes]:
    return (words[i] for i in np.flatnonzero(kept))


def most_periodic(runs: Column) -> Column:
    """The run with the greatest length for its period, the first of equals; null if there is none."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of every document in ``docs`` (doc_id, text): their number, the most periodic one, and digests.

    ``runs_sha256`` covers one line ``start,length,period`` for each run, ``collapsed_sha256``
    the text without the repeats.
    """
    found = periodic_runs(docs).withColumn("best", most_periodic(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
