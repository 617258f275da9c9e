"""Mixing the sources of a corpus to target weights.

The documents of a source are dealt into blocks by a seeded hash.  Every source draws
whole passes over its blocks and then as many further blocks as bring it to its target.
A splitting tree halves the output shards again and again and deals each half its part
of every source's draws by a multivariate hypergeometric choice, so the shards are
random samples of the mix, share the draws exactly and never the same draw twice.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoscope.llm.common import WORD, read, row_key, saved
from kinoscope.operators.common import checked_broadcast

# The drawing plan has a row for each block, so it stays small beside the corpus.
LEAST_BLOCKS, BLOCKS_A_SHARD = 2048, 32  # of each source


def capped_shares(sizes: Mapping, weights: Mapping, total: float, limit: float) -> dict:
    """Share ``total`` by weight; no share exceeds ``limit`` times its size, the excess is shared again."""
    shares, open_ = {}, {s for s in sizes if weights[s] > 0}
    while open_:
        left, weight = total - sum(shares.values()), sum(weights[s] for s in sorted(open_, key=repr))
        over = {s for s in open_ if left * weights[s] / weight > limit * sizes[s]}
        if not over:
            return dict.fromkeys(sizes, 0.0) | shares | {s: left * weights[s] / weight for s in open_}
        shares |= {s: float(limit * sizes[s]) for s in over}
        open_ -= over
    return dict.fromkeys(sizes, 0.0) | shares


def split_tree(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal ``quotas`` (draws of each source) to ``shards``; rows are shards, columns sources."""
    rng = np.random.default_rng(seed)
    out = np.zeros((shards, len(quotas)), np.int64)
    nodes = [(0, shards, quotas.astype(np.int64))]
    while nodes:
        low, high, held = nodes.pop()
        if high - low == 1:
            out[low] = held
            continue
        middle = (low + high) // 2
        left = rng.multivariate_hypergeometric(held, int(held.sum()) * (middle - low) // (high - low), method="marginals")
        nodes += [(middle, high, held - left), (low, middle, left)]
    return out


def _draws(blocks: DataFrame, seed: int) -> DataFrame:
    """How often each block (source, block, size, target, source_size) is drawn.

    After the whole passes, blocks join in random order while they fit into what is left
    of the target; a few rounds fill the gap that a large block leaves, and one more block
    may go beyond the target if that is nearer to it.
    """
    source = Window.partitionBy("source")
    order = source.orderBy(F.xxhash64("block", F.lit(seed)), "block")
    out = (blocks.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
           .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")).withColumn("more", F.lit(False)))
    for _ in range(4):
        fits = ~F.col("more") & (F.col("size") <= F.col("left"))
        out = (out.withColumn("left", F.col("rest") - F.sum(F.when(F.col("more"), F.col("size")).otherwise(0)).over(source))
               .withColumn("upto", F.sum(F.when(fits, F.col("size")).otherwise(0)).over(order))
               .withColumn("more", F.col("more") | (fits & (F.col("upto") <= F.col("left")))))
    left = F.col("rest") - F.sum(F.when(F.col("more"), F.col("size")).otherwise(0)).over(source)
    nearer = F.when(~F.col("more") & (F.col("size") > 0) & (F.col("size") < 2 * left), F.struct("size", "block"))
    out = out.withColumn("nearer", nearer).withColumn("more", F.col("more") | F.coalesce(F.col("nearer") == F.min("nearer").over(source), F.lit(False)))
    return out.select("source", "block", (F.col("passes") + F.col("more").cast("int")).cast("int").alias("times"))


def mixing_plan(docs: DataFrame, weights, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                share: float = 1.0, limit: float = 3.0, shards: int | None = None, shard_words: int = 50_000_000, seed: int = 7) -> tuple[DataFrame, DataFrame, int]:
    """Plan a mix; ``weights`` gives the weight of each source from the sorted list of sources (null last).

    Returns the documents (``id``, ``key``, ``part``, ``source``, ``block``, ``size`` in words,
    ``source_size``, ``target``), the draws (``source``, ``block``, ``pass``, ``shard``) and the
    number of blocks.  The mix has ``share`` of all words; no document is drawn more than
    ``limit`` times.  There are 64 shards or one for every ``shard_words``, unless ``shards`` is given.
    Null and empty texts have size 0; rows without a source are a source of their own;
    repeated rows are drawn together.  The driver holds, for each source, its size and its
    quota in every shard.
    """
    key, part = row_key(docs, id_col, text_col)
    rows = saved(docs.select(
        F.col(f"`{id_col}`").alias("id"), key, part, F.col(f"`{source_col}`").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sizes = {r[0]: r[1] for r in rows.groupBy("source").agg(F.sum("size")).collect()}
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    total = share * sum(sizes.values())
    shards = shards or max(64, int(-(-total // shard_words)))
    n_blocks = max(LEAST_BLOCKS, BLOCKS_A_SHARD * shards)
    target = capped_shares(sizes, weights(names), total, limit)
    kind = dict(rows.dtypes)["source"]
    goals = docs.sparkSession.createDataFrame([(s, sizes[s], float(target[s])) for s in names], f"name {kind}, source_size long, target double")
    rows = (rows.withColumn("block", block_of(F.col("key"), F.col("part"), seed, n_blocks))
            .join(checked_broadcast(goals), F.col("source").eqNullSafe(F.col("name")), "left").drop("name"))
    blocks = rows.groupBy("source", "block", "source_size", "target").agg(F.sum("size").alias("size"))
    times = saved(_draws(blocks, seed))
    drawn = {r[0]: r[1] for r in times.groupBy("source").agg(F.sum("times")).collect()}
    ends = split_tree(np.array([drawn.get(s) or 0 for s in names]), shards, seed).cumsum(axis=0)
    quotas = docs.sparkSession.createDataFrame([(s, [0, *map(int, ends[:, i])]) for i, s in enumerate(names)], f"name {kind}, ends array<long>")
    # Each shard takes its quota from the permuted draws, behind those of the shards before it.
    held = (quotas.select("name", "ends", F.explode(F.sequence(F.lit(1), F.size("ends") - 1)).alias("n"))
            .select("name", (F.col("n") - 1).alias("shard"), F.get("ends", F.col("n") - 1).alias("before"), F.get("ends", "n").alias("upto")).where("upto > before")
            .select("name", "shard", F.explode(F.sequence(F.col("before") + 1, F.col("upto"))).alias("at")))
    order = Window.partitionBy("source").orderBy("pass", F.xxhash64("block", "pass", F.lit(seed)), "block")
    draws = (times.where("times > 0").select("source", "block", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("pass"))
             .withColumn("place", F.row_number().over(order)).join(held, F.col("source").eqNullSafe(F.col("name")) & (F.col("place") == F.col("at")))
             .select("source", "block", "pass", "shard"))
    return rows, draws, n_blocks


def block_of(key: Column, part: Column, seed: int, n_blocks: int) -> Column:
    """The block that a row with this name (see ``row_key``) falls into."""
    return F.pmod(F.xxhash64(key, part, F.lit(seed)), F.lit(n_blocks)).cast("int")


def mixed(docs: DataFrame, weights, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as it is drawn, with ``mix_shard`` and ``mix_place``.

    Rows of a shard lie together, shuffled by ``mix_place``.  Columns of ``docs`` with these
    two names are replaced.
    """
    _, draws, n_blocks = mixing_plan(docs, weights, id_col, text_col, source_col, seed=seed, **options)
    draws = saved(draws.withColumnsRenamed({"source": "of_source", "block": "of_block"}))
    shards = draws.agg(F.max("shard")).first()[0] or 0
    key, part = row_key(docs, id_col, text_col)
    rows = docs.select(F.struct("*").alias("row"), key, part, F.col(f"`{source_col}`").alias("source")).withColumn("block", block_of(F.col("key"), F.col("part"), seed, n_blocks))
    return (rows.join(checked_broadcast(draws, 500_000), F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))
            .select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c.lower() not in ("mix_shard", "mix_place")],
                    F.col("shard").alias("mix_shard"), F.xxhash64("key", "part", "pass", F.lit(seed)).alias("mix_place"))
            .repartition(shards + 1, "mix_shard").sortWithinPartitions("mix_shard", "mix_place"))


def rising(names: list) -> dict:
    """Weights 1, 2, 3 and again from 1, in the order of the sources."""
    return {s: 1 + i % 3 for i, s in enumerate(names)}


def document_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the shards of a mix with rising source weights hold, and which shards."""
    rows, draws, _ = mixing_plan(read(spark, data_dir, "documents"), rising)
    held = draws.groupBy(F.col("source").alias("name"), F.col("block").alias("at")).agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    return (rows.join(held, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("at")), "left")
            .withColumn("shards", F.coalesce("shards", F.array().cast("array<int>")))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"))
