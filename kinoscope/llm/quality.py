"""Quality rules that reject documents whose statistics lie far from their group's.

The statistics of each language and source get a robust centre and spread: the minimum
covariance determinant estimate, found by fitting mean and covariance to the closest
three quarters of the group again and again, from two starting points.  Documents beyond
a Mahalanobis distance that ordinary ones hardly ever reach are rejected; how far that is
follows from the distances of the group's inner documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.llm.common import read, row_key, saved

FEATURES = ["word_length", "symbols", "repeated_lines", "repeated_words"]
# Of the chi-squared distribution with four degrees of freedom: the median, and what 75% and 99.9% stay below.
MEDIAN, INNER, OUTER = 3.357, 5.385, 18.467
# Least spread of each feature; most groups have no symbols or repeats at all.  Short texts
# vary in their word length, and a line or phrase that occurs twice is common.
FLOOR = {"word_length": 0.15, "symbols": 0.05, "repeated_lines": 0.1, "repeated_words": 0.15}


def text_statistics(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """Counts over the whole text of each row: words and their characters, symbols, repeated lines and words.

    Null and empty texts have only zeros.  A line with a word counts as repeated when an
    earlier line equals it; a word when a window of five words around it occurs twice.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), *row_key(docs, id_col, text_col), *more,
                       F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"), lines.alias("lines"),
                       F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    windows = F.when(F.size("words") >= 5, F.transform(F.sequence(F.lit(0), F.size("words") - 5), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(5)])))
    rows = rows.withColumn("windows", windows)
    # Only texts with a repeated window are sorted: equal windows then lie side by side.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))

    def same(x: Column, j: Column) -> Column:
        return F.coalesce(F.get("sorted", j)["h"] == x["h"], F.lit(False))

    twice = F.transform("sorted", lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["at"]))
    rows = rows.withColumn("twice", F.sort_array(F.array_compact(twice)))
    covered = F.aggregate("twice", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, at: F.struct(
        (a["n"] + at + 5 - F.greatest(a["end"], at)).alias("n"), (at + 5).alias("end")))["n"]
    return rows.select("id", "key", "part", *more, F.size("words").cast("long").alias("n_words"),
                       F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"), "n_symbols",
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _spread(x: str, y: str) -> Column:
    return (F.covar_pop(x, y) + F.lit(FLOOR[x] ** 2 if x == y else 0.0)).alias(f"{x}*{y}")


def _cholesky(rows: DataFrame) -> DataFrame:
    """Add the lower triangular root ``L_i_j`` of each group's covariance matrix."""
    for i, x in enumerate(FEATURES):
        for j, y in enumerate(FEATURES[: i + 1]):
            left = F.col(f"`{y}*{x}`") - sum((F.col(f"L_{i}_{k}") * F.col(f"L_{j}_{k}") for k in range(j)), F.lit(0.0))
            rows = rows.withColumn(f"L_{i}_{j}", F.sqrt(F.greatest(left, F.lit(1e-6))) if i == j else left / F.col(f"L_{j}_{j}"))
    return rows


def _distance(rows: DataFrame, groups: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` with their squared distance from the centre of their group."""
    same = [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in group]
    near = rows.drop("d2").join(groups.withColumnsRenamed({g: f"of_{g}" for g in group}), same)
    steps: list[Column] = []
    for i, x in enumerate(FEATURES):
        steps.append((F.col(x) - F.col(f"mean_{x}") - sum((F.col(f"L_{i}_{k}") * steps[k] for k in range(i)), F.lit(0.0))) / F.col(f"L_{i}_{i}"))
    return near.select(*[c for c in rows.columns if c != "d2"], sum((s * s for s in steps), F.lit(0.0)).alias("d2"))


def robust_distances(rows: DataFrame, group: list[str], steps: int = 3, share: float = 0.75) -> DataFrame:
    """``rows`` (with the columns ``FEATURES``) with ``d2``, their squared robust distance within ``group``, and ``limit``.

    The estimate starts from the medians and from the lower quartiles, each with equal
    spreads; the fit with the smaller determinant counts.  Distances are scaled so that half
    of each group lies within the median of the distribution they have for normal data.
    ``limit`` is what 99.9% of such data stay below, and more where that ``share`` of the
    group reaches further out than of such data.
    """
    fits = []
    for quantile in (0.5, 0.25):
        fit = rows.groupBy(*group).agg(*[F.percentile_approx(x, quantile, 1000).alias(f"mean_{x}") for x in FEATURES],
                                       *[F.lit(1.0 if i == j else 0.0).alias(f"L_{i}_{j}") for i in range(4) for j in range(i + 1)])
        for _ in range(steps):
            out = saved(_distance(rows, fit, group))
            inner = out.groupBy(*group).agg(F.percentile_approx("d2", share, 1000).alias("inner")).withColumnsRenamed({g: f"in_{g}" for g in group})
            closest = out.join(inner, [F.col(g).eqNullSafe(F.col(f"in_{g}")) for g in group]).where("d2 <= inner")
            fit = saved(_cholesky(closest.groupBy(*group).agg(*[F.avg(x).alias(f"mean_{x}") for x in FEATURES],
                                                              *[_spread(x, y) for i, x in enumerate(FEATURES) for y in FEATURES[i:]])))
        fits.append(fit)
    volume = F.col("L_0_0") * F.col("L_1_1") * F.col("L_2_2") * F.col("L_3_3")
    both = fits[0].withColumn("start", F.lit(0)).unionByName(fits[1].withColumn("start", F.lit(1)))
    best = both.groupBy(*group).agg(F.min_by(F.struct(*[c for c in fits[0].columns if c not in group]), F.struct(volume, "start")).alias("fit")).select(*group, "fit.*")
    out = saved(_distance(rows, best, group))
    scale = F.greatest(F.percentile_approx("d2", 0.5, 1000) / MEDIAN, F.lit(1.0))
    reach = F.greatest(F.percentile_approx("d2", share, 1000) / scale / INNER, F.lit(1.0))
    of = out.groupBy(*group).agg(scale.alias("scale"), (OUTER * reach).alias("limit")).withColumnsRenamed({g: f"in_{g}" for g in group})
    return out.join(of, [F.col(g).eqNullSafe(F.col(f"in_{g}")) for g in group]).withColumn("d2", F.col("d2") / F.col("scale")).drop("scale", *[f"in_{g}" for g in group])


def judged_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                 least: int = 50) -> DataFrame:
    """The statistics of each row, ``base_failed`` for plain rules, ``d2``, ``limit`` and ``kept``.

    Texts of under ten words or with over a fifth of their words in repeated windows fail
    at once and do not shape the estimates.  The others are kept up to the squared distance
    ``limit`` of their group.  Sources with fewer than ``least`` such rows in a language are judged
    together.  Rows without a language or source form groups of their own;
    repeated rows are judged each.
    """
    docs = docs.withColumns({"_lang": F.col(f"`{lang_col}`"), "_source": F.col(f"`{source_col}`")})
    rows = saved(text_statistics(docs, id_col, text_col, "_lang", "_source").withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))
    words = F.col("n_words")
    sound = rows.where("not base_failed").withColumns({
        "word_length": F.ln(F.col("word_chars") / words), "symbols": F.sqrt(F.col("n_symbols") / words),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / words), "repeated_words": F.sqrt(F.col("n_repeat_words") / words)})
    large = sound.groupBy("_lang", "_source").agg(F.count("*").alias("n")).where(F.col("n") >= least).select(F.col("_lang").alias("l"), F.col("_source").alias("s"), F.lit(True).alias("large"))
    sound = (sound.join(large, F.col("_lang").eqNullSafe(F.col("l")) & F.col("_source").eqNullSafe(F.col("s")), "left")
             .withColumn("_group", F.when(F.col("large"), F.struct("_source"))).drop("l", "s", "large"))
    far = robust_distances(saved(sound), ["_lang", "_group"])
    return (rows.where("base_failed").withColumns({"d2": F.lit(None).cast("double"), "limit": F.lit(None).cast("double")}).unionByName(far.select(*rows.columns, "d2", "limit"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("d2") <= F.col("limit"))).drop("_lang", "_source"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    found = judged_texts(read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "d2")
