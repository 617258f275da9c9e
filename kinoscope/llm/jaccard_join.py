"""Similarity join of texts on their sets of word n-grams by chosen paths.

Each set follows the tokens that a shared random choice picks from it, on average
``1 / similarity`` at every step, so similar sets keep meeting on a path while others
part.  Buckets that are still large are split again on further tokens; small ones are
compared by brute force, and independent runs repeat until the target recall.  All
this works on a small coordinated sample of each set.  Whatever may be linked is then
compared exactly, over the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoscope.llm.common import keyed, lookup, map_rows, read, row_key, saved, with_facts, without
from kinoscope.llm.fingerprints import text_windows, text_words, window_hashes
from kinoscope.llm.groups import connected

WHOLE_BLOCK, SAMPLE_BLOCK = 512, 4096  # whole sets, or samples of them, that one comparison holds against as many others


def ngrams(texts: list[bytes | None], n: int) -> list[np.ndarray]:
    """Sorted distinct fingerprints of each text's word n-grams; a shorter text is one n-gram."""
    words, bounds = text_words(texts)
    hashes, owner, _ = text_windows(words, bounds, n)
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        hashes[a:b].sort()
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    sets = np.split(hashes[new], np.searchsorted(owner[new], np.arange(1, len(texts))))
    for i in np.flatnonzero((np.diff(bounds) < n) & (np.diff(bounds) > 0)):
        sets[i] = window_hashes(words[bounds[i] : bounds[i + 1]], int(bounds[i + 1] - bounds[i]))
    return sets


def sampling(similarity: float, recall: float, depth: int) -> tuple[int, float, int]:
    """How to find a pair at the limit with a chance of ``recall`` though its paths are split at all of ``depth`` steps.

    Returns the tokens that stand for a set, the similarity that two samples need, and the
    number of runs.  Samples share fewest tokens if one set contains the other: each token
    is then shared with a chance of ``similarity``.
    """
    size, rate = 32, min(similarity, 1 - 1e-9)
    while True:
        chance = np.exp([math.lgamma(size + 1) - math.lgamma(k + 1) - math.lgamma(size - k + 1) + k * math.log(rate) + (size - k) * math.log1p(-rate)
                         for k in range(size + 1)])
        least = int(np.searchsorted(np.cumsum(chance), (1 - recall) / 2, side="right"))
        if least >= 0.7 * similarity * size:  # else unlike texts would pass too
            break
        size *= 2
    meet = 1.0  # the chance that samples which share only so many tokens stay together in one run
    for _ in range(depth):
        meet = 1 - (1 - min(1.0, 1 / (size * similarity)) * meet) ** least
    return size, least / (2 * size - least), math.ceil(math.log((1 - recall) / 2) / math.log(1 - meet))


def _sketches(n: int, sample: int):
    def rows(batch: dict[str, list]) -> dict[str, list]:
        sets = ngrams(batch["text"], n)
        return {c: batch[c] for c in ("id", "key", "part")} | {
            "node": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            # Fingerprints are random, so the lowest are a sample; half of their bits tell them apart.
            "tokens": [s[:sample].astype(np.uint32).view(np.int32) for s in sets]}

    return rows


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    sets = left + right
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, times = np.unique(flat, return_inverse=True, return_counts=True)
    common = times > 1
    column = np.cumsum(common) - 1
    keep = common[token]
    owner, column = owner[keep], column[token[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(common.sum()), 1024):
        a, b = np.searchsorted(column, [at, at + 1024])
        grid = np.zeros((len(sets), 1024), np.float32)
        grid[owner[a:b], column[a:b] - at] = 1
        out += grid[: len(left)] @ grid[len(left) :].T
    return out


def _groups(linked: np.ndarray, one: bool) -> np.ndarray:
    """For each row, then for each column unless both sides are ``one``, the first row that links lead to, over any number of steps."""
    rows, across = len(linked), linked if one else np.ascontiguousarray(linked.T)
    group = np.full(rows if one else sum(linked.shape), -1)
    for first in range(rows):
        if group[first] < 0:
            group[first], stack = first, [first]
            while stack:
                at = stack.pop()
                near = np.flatnonzero(linked[at] if at < rows else across[at - rows]) + (rows if at < rows and not one else 0)
                near = near[group[near] < 0]
                group[near] = first
                stack += near.tolist()
    return group


def _compare(members: list[tuple], first: int, second: int, similarity: float) -> Iterator[tuple]:
    """Links (node, node of its group, linked weight) among the members of one pair of blocks.

    All nodes that are linked, directly or through others, name the same node of their group.
    """
    left = [m for m in members if m[1] == first]
    right = left if first == second else [m for m in members if m[1] == second]
    if len(members) < 2 or not right or not left:
        return
    a, b = [m[2] for m in left], [m[2] for m in right]
    shared = _shared(a, b)
    sizes = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b])[None, :]
    linked = shared >= similarity * (sizes - shared) - 1e-6
    if first == second:
        np.fill_diagonal(linked, False)
    group = _groups(linked, first == second)
    for rows, columns, near, groups in ((left, right, linked, group), (right, left, linked.T, group[len(left) :]))[: 1 + (first != second)]:
        weight = near @ np.array([m[3] for m in columns], np.int64)
        for i in np.flatnonzero(near.any(axis=1)):
            yield rows[i][0], left[groups[i]][0], int(weight[i])


def links(members: DataFrame, similarity: float, block: int) -> DataFrame:
    """Compare the sets of each bucket: (bucket, node, tokens, weight) to (a, b, weight) rows.

    Each node with links in a pair of blocks gets one row: itself, a node that stands for all
    that links connect there, and the total weight of those it is linked to.  Buckets of any size are cut
    into blocks of about ``block`` sets, and each pair of blocks is compared in a task of
    its own choice, so no bucket has to fit into one.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    placed = (members.join(sizes, "bucket").withColumn("blocks", blocks)
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "tokens", "weight"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []

        def flush() -> Iterator[pa.RecordBatch]:
            found = list(_compare(held, at[1], at[2], similarity)) if len(held) > 1 else []
            if found:
                a, b, weight = zip(*found, strict=True)
                yield pa.record_batch([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(weight, pa.int64())], ["a", "b", "weight"])

        for batch in batches:
            bucket, i, j, own, node, tokens, weight = batch.columns
            flat, offsets = tokens.values.to_numpy(zero_copy_only=False), tokens.offsets.to_numpy()
            for k, place in enumerate(zip(bucket.to_pylist(), i.to_pylist(), j.to_pylist(), strict=True)):
                if place != at:
                    yield from flush()
                    at, held = place, []
                held.append((node[k].as_py(), own[k].as_py(), flat[offsets[k] : offsets[k + 1]].copy(), weight[k].as_py()))
        yield from flush()

    return (placed.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
            .mapInArrow(run, "a binary, b binary, weight long"))


def _buckets(sets: DataFrame, similarity: float, runs: int, small: int, depth: int) -> DataFrame:
    """(bucket, node) rows: where the paths of ``sets`` (node, tokens) end."""
    def step(paths: DataFrame) -> DataFrame:
        chosen = F.filter("tokens", lambda t: F.pmod(F.xxhash64("path", t), F.lit(1 << 30))
                          * F.size("tokens") * similarity < F.lit(float(1 << 30)))
        return paths.select(F.explode(chosen).alias("token"), "path", "node", "tokens").select(
            F.xxhash64("path", "token").alias("path"), "node", "tokens")

    paths = step(sets.select(F.explode(F.sequence(F.lit(1), F.lit(runs)).cast("array<long>")).alias("path"), "node", "tokens"))
    paths = saved(paths.select("path", "node"))
    ended = []
    for level in range(depth):
        sizes = paths.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        last = level == depth - 1
        met = saved(paths.select("path", "node").join(sizes, "path"))
        # The same few sets meet in many runs; they are compared once.
        few = met.where(F.col("n") <= small).groupBy("path").agg(F.sort_array(F.collect_list("node")).alias("nodes")).select("nodes").distinct()
        ended.append(few.select(F.xxhash64("nodes").alias("bucket"), F.explode("nodes").alias("node")))
        wide = met.where(F.col("n") > small).select("path", "node")
        if wide.isEmpty():
            break
        if last:
            ended.append(wide.withColumnRenamed("path", "bucket"))
        else:
            paths = step(wide.join(sets, "node"))
    return reduce(DataFrame.unionAll, ended)


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, similarity: float = 0.8,
                  recall: float = 0.9999, small: int = 256, depth: int = 3) -> DataFrame:
    """Group the rows of ``docs`` whose sets of word ``n``-grams have a Jaccard similarity of ``similarity``.

    Returns for each row ``id``, ``key`` and ``part`` (see ``keyed``), ``n_links`` (other rows
    that similar) and ``first``: the lowest (key, part, id) of the rows it is linked to,
    directly or through others.  Equal sets are compared once and count as many times as
    they occur, so repeated rows are links.  A text of fewer words is one n-gram; null and
    empty texts have no links.  ``recall`` is the chance to find a pair just at the limit;
    buckets of over ``small`` sets are split up to ``depth`` times, then compared in blocks.
    """
    kind = dict(docs.select(F.col(f"`{id_col}`").alias("id")).dtypes)["id"]
    rows = keyed(docs, id_col, text_col)
    sample, alike, runs = sampling(similarity, recall, depth)
    known = saved(map_rows(rows, _sketches(n, sample), f"id {kind}, key {kind}, part int, node binary, tokens array<int>"))
    sets = saved(known.where("node is not null").groupBy("node").agg(
        F.min(F.struct("key", "part", "id")).alias("one"), F.count("*").alias("weight"), F.any_value("tokens").alias("tokens")))
    near = _buckets(sets.select("node", "tokens"), similarity, runs, small, depth)
    maybe = connected(links(near.join(sets.select("node", "tokens", "weight"), "node"), alike, SAMPLE_BLOCK).select("a", "b"))
    asked = lookup(maybe.join(sets, "node").select("one.key", "one.part", "node", F.col("root").alias("bucket"), "weight"))

    def whole(batch: dict[str, list]) -> dict[str, list]:
        return {c: batch[c] for c in ("bucket", "node", "weight")} | {"tokens": [s.view(np.int64) for s in ngrams(batch["text"], n)]}

    texts = rows.drop("id").join(asked, ["key", "part"])
    full = map_rows(texts.select("bucket", "node", "weight", "text"), whole, "bucket binary, node binary, weight long, tokens array<long>")
    linked = saved(links(full, similarity, WHOLE_BLOCK))
    group = connected(linked.select("a", "b"))
    counts = linked.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("others"))
    found = sets.select("node", "one", "weight").join(counts, "node", "left").join(group, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = found.groupBy("root").agg(F.min("one").alias("first"))
    classes = found.join(first, "root").select("node", "first", (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return known.join(classes, "node", "left").select(
        "id", "key", "part", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("first", F.struct("key", "part", "id")).alias("first"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row, the first by id, of each group that ``similar_texts`` finds; unlinked rows stay."""
    found = similar_texts(docs, id_col, text_col, **options)
    first = F.col("first.key").eqNullSafe(F.col("key")) & (F.col("first.part") == F.col("part"))
    names = saved(found.groupBy("key", "part").agg(F.bool_or(first).alias("kept"), F.count("*").alias("rows")))
    out = without(docs, names.where("not kept"), id_col, text_col)
    repeated = names.where("kept and rows > 1")
    if repeated.isEmpty():
        return out
    # Exact repeats of a row have one name; only they are compared with each other.
    copies = with_facts(out, repeated, id_col, text_col).select("row.*")
    key, part = row_key(docs, id_col, text_col)
    one = copies.select(F.struct("*").alias("row"), F.row_number().over(Window.partitionBy(key, part).orderBy(F.lit(0))).alias("n")).where("n = 1").select("row.*")
    return without(out, repeated, id_col, text_col).unionAll(one)


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the lowest id of its group of near copies and its number of near copies."""
    found = similar_texts(read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("first.id").alias("class_id"), "n_links")
