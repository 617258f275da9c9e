"""Finding benchmark passages in documents by a prefix-filtered containment join.

A benchmark window is contained in a text only if its rarest word is there.  So the
words of all windows are ordered by how often the documents use them, documents are
joined on that one word of each window, positions that leave no room for the window
fall away, and the words around the rest are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.llm.common import ascii_lower, keyed, lookup, read, saved, sized, without

# Everything in ASCII but letters and digits separates words; A to Z are lower-cased first.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def item_windows(items: DataFrame, item_col: str, text_col: str, length: int) -> DataFrame:
    """``item`` and ``window`` for each run of ``length`` words; a shorter item is one window."""
    words = items.select(F.col(f"`{item_col}`").alias("item"), plain_words(F.col(f"`{text_col}`")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (words.select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start"), length).alias("window")).distinct())


def contaminated_texts(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", length: int = 10) -> DataFrame:
    """Find where windows of ``length`` words of ``items`` occur in ``docs``.

    Returns ``id``, ``key``, ``part`` (see ``keyed``), ``n_words``, ``n_hit`` (words inside any
    occurrence) and ``items`` (sorted ids, as strings, of the items that occur) for each
    document, repeated rows included.  Null and empty texts have no words and no hits, such
    items no windows; an item without an id counts as a hit without a name.
    """
    windows = saved(item_windows(items, item_col, item_text_col, length))
    # An empty first word stands for the row itself, whatever its text.
    marked = F.concat(F.array(F.lit("")), F.coalesce(plain_words(F.col("text").cast("string")), F.array().cast("array<string>")))
    texts = keyed(docs, id_col, text_col).select("id", "key", "part", marked.alias("words"))
    vocabulary = lookup(windows.select(F.explode("window").alias("word")).distinct())
    # Outer explodes keep Spark from splitting each text again to test for words.
    used = texts.select(F.explode_outer("words").alias("word")).join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("n"))
    ranked = (windows.select("*", F.posexplode("window").alias("offset", "word")).join(used, "word", "left")
              .groupBy("item", "window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest")))
    rare, small = sized(ranked.where("rarest.n > 0").select("item", "window", "rarest.word", "rarest.offset"))

    words = texts.select("*", (F.size("words") - 1).alias("n_words"), F.posexplode_outer("words").alias("pos", "word"))
    if small:  # the join happens where the text is; its words are at hand
        near, first = F.col("words"), F.lit(0)
    else:  # words are shuffled, so each takes along only those that a window around it can hold
        first = F.greatest(F.col("pos") - length + 1, F.lit(1))
        words = words.withColumn("words", F.when(F.col("pos") > 0, F.slice("words", first + 1, 2 * length - 1)))
        near = F.col("words")
    start, width = F.col("pos") - F.col("offset"), F.size("window")
    fits = (start >= 1) & (start + width <= F.col("n_words") + 1)
    same = F.when(fits, F.slice(near, F.greatest(start - first, F.lit(0)) + 1, width) == F.col("window"))
    met = (words.join(rare, "word", "left")
           .select("id", "key", "part", "n_words", "pos", "item", F.when(same, F.struct(start.alias("start"), (start + width).alias("end"))).alias("span"))
           .where("span is not null or pos = 0"))
    # Spans in order of their start; each adds the words beyond those already covered.
    none = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))
    covered = F.aggregate(F.sort_array(F.col("spans")), none, lambda a, s: F.struct(
        (a["hit"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("hit"),
        F.greatest(a["end"], s["end"]).alias("end")))["hit"]
    found = met.groupBy("key", "part").agg(
        F.first("id").alias("id"), F.max("n_words").cast("long").alias("n_words"), F.count_if(F.col("pos") == 0).alias("rows"), F.collect_set("span").alias("spans"),
        F.sort_array(F.collect_set(F.when(F.col("span").isNotNull(), F.col("item").cast("string")))).alias("items"))
    return (found.select("id", "key", "part", "n_words", covered.cast("long").alias("n_hit"), "items", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("row"))
            .drop("row"))


def clean_texts(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without any passage of ``items``."""
    found = contaminated_texts(docs, items, id_col, text_col, **options)
    return without(docs, found.where("n_hit > 0"), id_col, text_col)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside ten-word benchmark passages, and the items they come from."""
    found = contaminated_texts(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
