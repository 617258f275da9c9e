"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits back to the letters
that they stand for.  An Aho-Corasick automaton then finds all terms of the lexicon in
one pass.  Phrases known to be harmless cancel the terms inside them, and the weights are
set against the length of the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.llm.common import keyed, map_rows, read, saved

# Cyrillic and Greek letters that look like Latin ones, and digits and signs used for letters.
FOLD = str.maketrans("авеіјкмнорстухѕαεικνορτυχ013457@$", "abeijkmhopctyxsaeiknoptuxoieasta" + "s")
_WORDS = re.compile(r"[^\W_]+").findall


def folded(text: str | None) -> list[str]:
    return _WORDS((text or "").lower().translate(FOLD))


def _terms(words: list[str]) -> set[str]:
    """Whole words, and beginnings of four to eight letters of longer ones; a blank marks a border."""
    distinct = set(words)
    return {f" {w} " for w in distinct if len(w) > 2} | {f" {w[:n]}" for w in distinct for n in range(4, min(len(w), 9))}


class Lexicon:
    """Term weights, harmless phrases and the scale that turns them into a probability."""

    def __init__(self, weights: dict[str, float], harmless: tuple[str, ...] = (), scale: tuple[float, float, float] = (-2.0, 1.0, 0.0)):
        self.weights, self.harmless, self.scale, self._found = weights, harmless, scale, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_found": None}  # each worker builds its own automaton

    def hits(self, text: str) -> list[tuple[int, str]]:
        """(end, term) of the terms in a folded text that no harmless phrase covers."""
        import ahocorasick

        if self._found is None:
            self._found = ahocorasick.Automaton()
            for term in [*self.weights, *(f" {' '.join(folded(p))} " for p in self.harmless)]:
                self._found.add_word(term, term)
            self._found.make_automaton()
        if not len(self._found):
            return []
        found = list(self._found.iter(text))
        free = [(end - len(p) + 1, end) for end, p in found if p not in self.weights]
        return [(end, t) for end, t in found if t in self.weights and not any(a <= end - len(t) + 1 and end <= b for a, b in free)]

    def features(self, text: str | None) -> tuple[float, float]:
        """The weight of the distinct terms found, and the weight of all hits for each hundred words."""
        words = folded(text)
        hits = self.hits(f" {' '.join(words)} ") if words else []
        total = sum(self.weights[t] for _, t in hits)
        return sum(self.weights[t] for t in {t for _, t in hits}), math.log1p(100 * total / max(len(words), 1))

    def score(self, text: str | None) -> float:
        distinct, dense = self.features(text)
        a, b, c = self.scale
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * distinct + c * dense))))


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   sample: int = 20_000) -> DataFrame:
    """``text`` and ``toxic`` of about ``sample`` labelled documents, chosen by a hash of their id.

    Only the sampled ids, a bounded number, are joined with the documents, by broadcast.
    """
    known = labels.where(F.col(f"`{label_col}`").isNotNull()).select(F.col(f"`{id_col}`").alias("key"), F.col(f"`{label_col}`").alias("toxic"))
    chosen = saved(known.where(F.pmod(F.xxhash64("key"), F.lit(max(known.count(), 1))) < sample))
    return docs.select(F.col(f"`{id_col}`").alias("key"), F.col(f"`{text_col}`").alias("text")).join(F.broadcast(chosen), "key").drop("key")


def learn_lexicon(labelled: DataFrame, text: Column, toxic: Column, least: int = 5, odds: float = 8.0, size: int = 2000) -> Lexicon:
    """Learn a lexicon from a bounded number of labelled rows (see ``labelled_texts``), which are read once.

    Terms are kept that occur in at least ``least`` toxic texts and are ``odds`` times as
    common there as in others, the ``size`` most telling ones at most.  Two-word phrases
    with such a term that only occur in harmless texts become exceptions.
    """
    chosen = saved(labelled.select(text.alias("text"), (toxic == 1).alias("toxic")))
    counts = {bool(k): n for k, n in chosen.where("toxic is not null").groupBy("toxic").count().collect()}
    bad, good = counts.get(True, 0), counts.get(False, 0)
    if not bad or not good:
        return Lexicon({}, scale=(-4.0 if good else 0.0, 0.0, 0.0))

    def count(make):
        def rows(batch: dict[str, list]) -> dict[str, list]:
            found: dict[bool, Counter] = {True: Counter(), False: Counter()}
            for t, label in zip(batch["text"], batch["toxic"], strict=True):
                if label is not None:
                    found[label].update(make(t))
            terms = list(found[True] | found[False])
            return {"term": terms, "bad": [found[True][t] for t in terms], "good": [found[False][t] for t in terms]}

        return (map_rows(chosen, rows, "term string, bad long, good long").groupBy("term")
                .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))

    ratio = (F.col("bad") + 0.1) / bad / ((F.col("good") + 0.5) / good)
    telling = (count(lambda t: _terms(folded(t))).where((F.col("bad") >= least) & (ratio >= odds)).withColumn("weight", F.ln(ratio))
               .orderBy(F.desc(F.col("weight") * F.sqrt("bad")), "term").limit(size).collect())
    weights: dict[str, float] = {}
    seen: dict[str, int] = {r["term"]: r["bad"] for r in telling}
    for r in sorted(telling, key=lambda r: (len(r["term"]), r["term"])):
        # A longer term adds nothing to its own beginning.
        if not any(r["term"][:n] in weights and seen[r["term"][:n]] >= r["bad"] for n in range(5, len(r["term"]))):
            weights[r["term"]] = r["weight"]
    plain = Lexicon(weights)

    def phrases(t: str | None) -> set[str]:
        words = folded(t)
        text = f" {' '.join(words)} "
        out = set()
        for end, term in plain.hits(text):
            i = text.count(" ", 0, end - len(term) + 2) - 1
            out |= {" ".join(words[a : a + 2]) for a in (i - 1, i) if 0 <= a < len(words) - 1}
        return out

    harmless = [r["term"] for r in count(phrases).where((F.col("good") >= least) & (F.col("bad") == 0)).orderBy(F.desc("good"), "term").limit(size).collect()]
    lexicon = Lexicon(weights, tuple(harmless))

    def measure(batch: dict[str, list]) -> dict[str, list]:
        pairs = [lexicon.features(t) for t in batch["text"]]
        return {"x": [p[0] for p in pairs], "y": [p[1] for p in pairs], "toxic": batch["toxic"]}

    points = np.array([(1.0, r["x"], r["y"], float(r["toxic"])) for r in map_rows(chosen.where("toxic is not null"), measure, "x double, y double, toxic boolean").collect()])
    x, y, w = points[:, :3], points[:, 3], np.zeros(3)
    for _ in range(25):  # Newton's method for a logistic curve, held back a little
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
    lexicon.scale = tuple(float(v) for v in w)
    return lexicon


def toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row, repeated ones too; null and empty texts get the score of a text without terms."""
    rows = keyed(docs, id_col, text_col).select("id", F.col("text").cast("string").alias("text"))
    return map_rows(rows, lambda b: {"id": b["id"], "score": [lexicon.score(t) for t in b["text"]]}, f"id {dict(rows.dtypes)['id']}, score double")


def held_out(doc_id: Column) -> Column:
    """Marks a fifth of all documents, which no lexicon is learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document by a lexicon learnt from four fifths of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    lexicon = learn_lexicon(labelled_texts(docs, labels.where(~held_out(F.col("doc_id")))), F.col("text"), F.col("toxic"))
    found = toxicity(docs, lexicon)
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
