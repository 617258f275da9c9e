"""Language identification by fusing evidence in Bayes' rule.

The language of a row is judged from its text, the language that its markup declares,
its address suffix and its host.  Text likelihoods come from byte trigrams.  The others
are counted over all rows: how often each declaration goes with each text language, and
how often each host has it, where hosts with few rows lean on their suffix and suffixes
on the whole corpus.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.llm.common import lookup, map_rows, read, row_key, saved, with_facts, without

BUCKETS = 4096  # hashed trigrams: the text model has this many numbers for each language


def _trigrams(text: bytes | None) -> np.ndarray:
    """How often each hashed trigram occurs in the whole text, without digits and punctuation."""
    data = np.frombuffer(text or b"", np.uint8)
    lower = data | np.uint8(32)
    letters = lower[(data >= 128) | (data == 32) | ((lower >= 97) & (lower <= 122))].astype(np.uint32)
    if len(letters) < 3:
        return np.zeros(BUCKETS, np.int64)
    code = (letters[:-2] * 65599 + letters[1:-1]) * 65599 + letters[2:]
    return np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)


def language_code(label: Column) -> Column:
    """The language that a declaration such as ``en``, ``EN`` or ``en-US`` names; null if it names none."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(label)), "^[^-_]*", 0), F.lit(""))


def text_model(docs: DataFrame, text: Column, label: Column, sample: int = 5_000, least: int = 5) -> dict[str, np.ndarray]:
    """Log probabilities of trigrams for each language that is declared on at least ``least`` rows.

    Each label has a sample of its own, about ``sample`` rows chosen by a hash of the text,
    so that rare languages are known however large the others are.
    """
    labelled = docs.select(language_code(label).alias("label"), text.cast("binary").alias("text")).where("label is not null and text is not null")
    known = lookup(labelled.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    chosen = labelled.join(known, "label").where(F.pmod(F.xxhash64("text"), F.col("n")) < sample).select("label", "text")

    def count(batch: dict[str, list]) -> dict[str, list]:
        sums: dict[str, np.ndarray] = {}
        for name, data in zip(batch["label"], batch["text"], strict=True):
            sums[name] = sums.get(name, 0) + _trigrams(data)
        return {"label": list(sums), "counts": [x.tolist() for x in sums.values()]}

    parts = map_rows(chosen, count, "label string, counts array<long>").select("label", F.posexplode("counts").alias("pos", "n"))
    sums = parts.groupBy("label", "pos").agg(F.sum("n").alias("n")).groupBy("label").agg(F.sort_array(F.collect_list(F.struct("pos", "n"))).alias("counts"))
    counts = {name: np.array(c) + 1.0 for name, c in sums.select("label", "counts.n").orderBy("label").collect()}
    return {name: np.log(c / c.sum()) for name, c in counts.items()}


def _add(*parts: Column) -> Column:
    return reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), parts)


def _shares(counts: Column, prior: Column, strength: float) -> Column:
    """Counts smoothed towards ``prior`` as if it were ``strength`` further rows."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, prior, lambda n, p: (n + strength * p) / (total + strength))


def languages(rows: DataFrame, model: dict[str, np.ndarray], strength: float = 20.0, weight: float = 0.1) -> DataFrame:
    """The most probable language of each row of (key, part, text, declared, suffix, host).

    Returns ``key``, ``part``, ``declared``, ``language``, ``probability``, ``text_language`` and ``n_trigrams``.
    Missing evidence is left out: a row without letters is judged by the rest, and one
    without any gets the commonest language.  ``weight`` tempers the trigrams, which
    overlap and so repeat each other; equal languages are ordered by name.
    """
    names = sorted(model)
    if not names:
        return rows.select("key", "part", "declared", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"),
                           F.lit(None).cast("string").alias("text_language"), F.lit(0).cast("long").alias("n_trigrams"))
    table = np.stack([model[n] for n in names], axis=1)

    def score(batch: dict[str, list]) -> dict[str, list]:
        counts = [_trigrams(text) for text in batch.pop("text")]
        return batch | {"n_trigrams": [int(c.sum()) for c in counts], "scores": [((c @ table) * weight).tolist() for c in counts]}

    kind = dict(rows.dtypes)["key"]
    scored = saved(map_rows(rows.select("key", "part", "declared", "suffix", "host", "text"), score,
                            f"key {kind}, part int, declared string, suffix string, host string, n_trigrams long, scores array<double>"))
    tongue = F.array_position("scores", F.array_max("scores")).cast("int")
    spoken = scored.where("n_trigrams > 0").select("suffix", "host", language_code(F.col("declared")).alias("declared"), tongue.alias("tongue"))

    def votes(rows: DataFrame, *by: str) -> DataFrame:
        """Rows by text language as one list of counts, gathered as rows so that many languages cost no more than few."""
        counted = rows.groupBy(*by, "tongue").agg(F.count("*").cast("double").alias("n")).groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("tongue", "n"))).alias("n"))
        return counted.withColumn("votes", F.transform(F.sequence(F.lit(1), F.lit(len(names))), lambda i: F.coalesce(F.try_element_at("n", i), F.lit(0.0)))).drop("n")

    even = F.array_repeat(F.lit(1.0 / len(names)), len(names))
    world = votes(spoken).select(_shares(F.col("votes"), even, strength).alias("world"))
    suffixes = votes(spoken, "suffix").crossJoin(F.broadcast(world)).select(F.col("suffix").alias("s"), _shares(F.col("votes"), F.col("world"), strength).alias("of_suffix"))
    hosts = (votes(spoken, "suffix", "host").join(suffixes, F.col("suffix").eqNullSafe(F.col("s")))
             .select(F.col("suffix").alias("hs"), F.col("host").alias("h"), _shares(F.col("votes"), F.col("of_suffix"), strength).alias("of_host")))
    # P(declaration | language): each language's votes for the declaration, against all its votes.
    told = spoken.where("declared is not null")
    declared = (votes(told, "declared").crossJoin(F.broadcast(votes(told).withColumnRenamed("votes", "all")))
                .select(F.col("declared").alias("d"), F.zip_with("votes", "all", lambda n, a: F.ln((n + 0.5) / (a + 1.0))).alias("of_declared")))
    zeros = F.array_repeat(F.lit(0.0), len(names))
    fused = (scored.join(hosts, F.col("host").eqNullSafe(F.col("h")) & F.col("suffix").eqNullSafe(F.col("hs")), "left")
             .join(suffixes, F.col("suffix").eqNullSafe(F.col("s")), "left").crossJoin(F.broadcast(world))
             .join(declared, language_code(F.col("declared")) == F.col("d"), "left")
             .withColumn("total", _add(F.col("scores"), F.transform(F.coalesce("of_host", "of_suffix", "world"), F.ln), F.coalesce("of_declared", zeros))))
    best = F.array_max("total")
    chance = 1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    known = F.lit(names)
    return fused.select("key", "part", "declared", F.element_at(known, F.array_position("total", best).cast("int")).alias("language"), chance.alias("probability"),
                        F.when(F.col("n_trigrams") > 0, F.element_at(known, tongue)).alias("text_language"), "n_trigrams")


def _document_rows(docs: DataFrame, id_col: str, text_col: str, declared_col: str, host_col: str) -> DataFrame:
    return docs.select(*row_key(docs, id_col, text_col), F.col(f"`{text_col}`").cast("binary").alias("text"), F.col(f"`{declared_col}`").alias("declared"),
                       F.lit(None).cast("string").alias("suffix"), F.col(f"`{host_col}`").alias("host"))


def known_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", declared_col: str = "lang",
                   host_col: str = "source", least: float = 0.5) -> DataFrame:
    """``docs`` whose text has letters and a language of at least ``least`` probability.

    ``declared_col`` becomes that language where it names another one or none.
    """
    model = text_model(docs, F.col(f"`{text_col}`"), F.col(f"`{declared_col}`"))
    found = saved(languages(_document_rows(docs, id_col, text_col, declared_col, host_col), model).dropDuplicates(["key", "part"]))
    sure = (F.col("n_trigrams") > 0) & (F.col("probability") >= least)
    kept = without(docs, found.where(~sure), id_col, text_col)
    wrong = found.where(sure & ~language_code(F.col("declared")).eqNullSafe(F.col("language"))).select("key", "part", "language")
    return with_facts(kept, wrong, id_col, text_col, "left").select(
        *[(F.coalesce("facts.language", f"row.`{c}`") if c == declared_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    docs = read(spark, data_dir, "documents")
    model = text_model(docs, F.col("text"), F.col("lang"))
    found = languages(_document_rows(docs, "doc_id", "text", "lang", "source"), model)
    return found.select(F.col("key").alias("doc_id"), "language", "probability", "text_language",
                        ((F.col("n_trigrams") > 0) & (F.col("probability") >= 0.5)).alias("kept"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, ``html lang``, address suffix and host."""
    pages = read(spark, data_dir, "pages")
    plain = F.regexp_replace("html", r"(?is)<(script|style|title|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1))
    rows = saved(pages.select(*row_key(pages, "page_id", "html"), plain.cast("binary").alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
                              F.substring_index(host, ".", -1).alias("suffix"), host.alias("host")))
    found = languages(rows, text_model(rows, F.col("text"), F.col("declared")))
    return found.select(F.col("key").alias("page_id"), "language", "probability", "text_language")
