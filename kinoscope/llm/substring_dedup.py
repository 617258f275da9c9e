"""Removal of word passages that occur more than once in a corpus.

Windows that repeat at one length are the only ones extended to the next, twice as
long, until the wanted length is reached or nothing repeats.  The first level looks
only at windows with the lowest fingerprint of a neighbourhood: every longer
window holds one of them, and equal windows hold equal ones, so no repeat is lost
while a small part of all windows is counted.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.llm.common import keyed, lookup, map_rows, read, saved, with_facts, without
from kinoscope.llm.fingerprints import mix, slide, text_windows, text_words, word_edges

KEY = ["key", "part"]


def _lowest(hashes: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Mark the windows that are lowest among some ``width`` neighbours of the same text."""
    order = mix(hashes) | np.uint64(1)
    lowest = slide(np.minimum, order, width)
    lowest[owner[: len(lowest)] != owner[len(owner) - len(lowest) :]] = 0
    edge = np.zeros(min(width - 1, len(order)), np.uint64)
    return slide(np.maximum, np.concatenate([edge, lowest, edge]), width)[: len(order)] == order if len(lowest) else np.zeros(len(order), bool)


def _among(hashes: np.ndarray, owner: np.ndarray, found: list[list[int]]) -> np.ndarray:
    """Mark the windows whose fingerprint is in the list of their own text."""
    known = np.concatenate([np.zeros(0, np.int64), *(np.array(f, np.int64) for f in found)]).view(np.uint64)
    of = mix(np.arange(1, len(found) + 1).astype(np.uint64))
    return np.isin(hashes ^ of[owner], known ^ np.repeat(of, [len(f) for f in found]))


def _holding(marked: np.ndarray, n_words: int, start: np.ndarray, reach: int) -> np.ndarray:
    """Mark the windows in which a shorter one, at most ``reach`` words later, begins at a ``marked`` word."""
    total = np.concatenate([[0], np.cumsum(np.bincount(marked, minlength=n_words + reach))])
    return total[start + reach + 1] > total[start]


def _level(length: int, size: int, before: int | None):
    """Rows of (document, fingerprint, times) for the windows of ``size`` words still in question."""
    def rows(batch: dict[str, list]) -> dict[str, list]:
        words, bounds = text_words(batch["text"])
        hashes, owner, start = text_windows(words, bounds, size)
        if before is None:
            asked = _lowest(hashes, owner, length - size + 1)
        else:
            short, of, at = text_windows(words, bounds, before)
            asked = _holding(at[_among(short, of, batch["found"])], len(words), start, size - before)
        hashes, owner = hashes[asked], owner[asked]
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)])
        of = owner[first].tolist()
        return {"key": [batch["key"][i] for i in of], "part": [batch["part"][i] for i in of],
                "hash": hashes[first].view(np.int64), "times": np.diff(np.append(first, len(hashes)))}

    return rows


def _covered(length: int):
    """Drop the words below repeated windows and digest what is left."""
    def rows(batch: dict[str, list]) -> dict[str, list]:
        words, bounds = text_words(batch["text"])
        hashes, owner, start = text_windows(words, bounds, length)
        start = start[_among(hashes, owner, batch["found"])]
        change = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
        gone = np.cumsum(change) > 0
        spans, removed, digests = [], [], []
        for i, text in enumerate(batch["text"]):
            own = gone[bounds[i] : bounds[i + 1]]
            edge = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(edge[::2], edge[1::2], strict=True)])
            removed.append(int(own.sum()))
            digests.append(sha256(b" ".join(compress(text.split(), (~own).tolist()))).hexdigest())
        return {c: batch[c] for c in KEY} | {"spans": spans, "n_removed": removed, "kept_sha256": digests}

    return rows


def _digests(batch: dict[str, list]) -> dict[str, list]:
    words = [(text or b"").split() for text in batch["text"]]
    return {c: batch[c] for c in ("id", *KEY)} | {
        "n_words": [len(w) for w in words], "sha": [sha256(b" ".join(w)).hexdigest() for w in words]}


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35,
                      levels: int = 2) -> DataFrame:
    """Find the words covered by windows of ``length`` words that occur more than once.

    Returns a row for each row of ``docs``: ``id``, ``key`` and ``part`` (see ``keyed``),
    ``n_words``, ``n_removed``, ``spans`` (word positions ``start`` to before ``end``; null
    if the whole text goes because another row has the same words) and ``kept_sha256`` of
    the words left, joined by one space.  Repeats within one document count.  Null, empty
    and shorter texts have no window and lose nothing; a repeated row is a copy.
    """
    kind = dict(docs.select(F.col(f"`{id_col}`").alias("id")).dtypes)["id"]
    rows = keyed(docs, id_col, text_col)
    known = saved(map_rows(rows, _digests, f"id {kind}, key {kind}, part int, n_words long, sha string"))
    # Of texts with the same words one stays in question; the others are repeats as a whole.
    texts = (known.where(F.col("n_words") >= length).groupBy("sha")
             .agg(F.count("*").alias("copies"), F.min(F.struct(*KEY)).alias("one")).where("copies > 1"))
    copied = saved(known.select("sha", *KEY).join(texts.select("sha", "one"), "sha").select("sha", *KEY, (F.struct(*KEY) == F.col("one")).alias("stays")))
    text = rows.drop("id").join(lookup(copied.where("not stays").select(*KEY).distinct()), KEY, "left_anti")
    sizes = [-(-length // 2**k) for k in range(levels - 1, -1, -1)]
    found, before = None, None
    for size in sizes:
        source = text if found is None else text.join(found.hint("shuffle_hash"), KEY)
        windows = map_rows(source.select(*KEY, "text", *(["found"] if found is not None else [])),
                           _level(length, size, before), f"key {kind}, part int, hash long, times long")
        repeated = windows.groupBy("hash").agg(F.sum("times").alias("n")).where("n > 1").select("hash")
        found = windows.select(*KEY, "hash").join(repeated, "hash").groupBy(*KEY).agg(F.collect_list("hash").alias("found"))
        before = size
    found = found.join(copied.select(*KEY), KEY, "left_anti")
    cut = map_rows(text.select(*KEY, "text").join(found.hint("shuffle_hash"), KEY), _covered(length),
                   f"key {kind}, part int, spans array<struct<start:long,end:long>>, n_removed long, kept_sha256 string").dropDuplicates(KEY)
    copied = copied.select("sha", F.lit(True).alias("copied")).distinct()
    nothing = F.lit(sha256(b"").hexdigest())
    return (known.join(copied, "sha", "left").join(cut, KEY, "left").select(
        "id", *KEY, "n_words",
        F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied").isNull(), F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>"))).alias("spans"),
        F.when(F.col("copied"), nothing).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256")))


def without_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35) -> DataFrame:
    """``docs`` without the words that ``repeated_passages`` finds; other words keep their layout.

    Rows that lose all their words go; rows that had none stay as they are.
    """
    found = saved(repeated_passages(docs, id_col, text_col, length).where("n_removed > 0").select(*KEY, "n_words", "n_removed", "spans").dropDuplicates(KEY))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, gone in zip(texts, spans, strict=True):
            if text is not None:
                data = text.encode()
                start, _ = word_edges(np.frombuffer(data, np.uint8))
                start, at, kept = np.append(start, len(data)), 0, []
                for span in gone:
                    kept.append(data[at : start[span["start"]]])
                    at = start[span["end"]]
                text = b"".join([*kept, data[at:]]).decode()
            out.append(text)
        return pd.Series(out, dtype=object)

    left = without(docs, found.where("n_removed = n_words"), id_col, text_col)
    text, spans = F.col(f"row.`{text_col}`"), F.col("facts.spans")
    shorter = F.coalesce(cut(F.when(spans.isNotNull(), text), spans), text)
    return with_facts(left, found.where("n_removed < n_words").select(*KEY, "spans"), id_col, text_col, "left").select(
        *[(shorter if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeated 35-word passages cover, and a digest of the rest."""
    found = repeated_passages(read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")
