"""Case-insensitive substring matching of names against film director texts.

"Director text contains the name" is a theta join.  A short list of names
(hand-kept favourites) is broadcast after a row-count check and tested against
every film in place.  A long list (favourites derived per user) would make that
a quadratic nested loop, so it becomes an equi-join instead:

* every film text is cut into its distinct trigrams,
* every name (three characters or more) is indexed by its *rarest* trigram,
  found by counting trigram frequencies over the film texts,
* films and names join on that trigram and the candidates are verified with
  ``contains``.

A name contained in a text shares all its trigrams with it, so the join is
exact; picking the rarest trigram keeps the candidate pairs per key small.
Names shorter than three characters (at most a few distinct values) are
matched by a broadcast nested loop over their distinct lowered forms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.operators.common import BROADCAST_ROW_LIMIT, fits_broadcast
from kinoscope.session import materialize

GRAM = 3


def _grams(text: Column) -> Column:
    n = F.length(text) - F.lit(GRAM - 1)
    return F.when(n >= 1, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substring(text, i, GRAM)))) \
        .otherwise(F.array().cast("array<string>"))


def _film_name_pairs(f: DataFrame, names: DataFrame, film_keys: tuple[str, ...],
                     max_broadcast_rows: int) -> DataFrame:
    """``film_keys + _name`` for every distinct lowered name contained in a film text."""
    if fits_broadcast(names, max_broadcast_rows):
        hits = f.join(F.broadcast(names), F.col("_text").contains(F.col("_name")), "inner")
        return hits.select(*film_keys, "_name")

    short = names.filter(F.length("_name") < GRAM)
    short_hits = f.join(F.broadcast(short) if fits_broadcast(short, max_broadcast_rows) else short,
                        F.col("_text").contains(F.col("_name")), "inner").select(*film_keys, "_name")

    long_names = names.filter(F.length("_name") >= GRAM)
    film_grams = f.select(*film_keys, "_text", F.explode(_grams(F.col("_text"))).alias("_g"))
    freq = film_grams.groupBy("_g").agg(F.count(F.lit(1)).alias("_freq"))
    name_grams = long_names.select("_name", F.explode(_grams(F.col("_name"))).alias("_g"))
    rarest = (name_grams.join(freq, "_g")
              .groupBy("_name").agg(F.min(F.struct("_freq", "_g")).alias("_r"))
              .select("_name", F.col("_r._g").alias("_g")))
    long_hits = (film_grams.join(rarest, "_g")
                 .filter(F.col("_text").contains(F.col("_name")))
                 .select(*film_keys, "_name"))
    return short_hits.unionByName(long_hits)


def substring_semi_join(films: DataFrame, text_col: str, names: DataFrame, name_col: str,
                        film_keys: tuple[str, ...], name_keys: tuple[str, ...] = (),
                        max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Distinct ``name_keys + film_keys`` rows where ``lower(text)`` contains ``lower(name)``.

    Containment is tested once per distinct lowered name (names repeat across
    users: hand-kept names for all, popular directors for many); the matches
    then join back to the keyed name rows on the name, an equi-join.
    """
    f = films.select(*film_keys, F.lower(F.col(text_col)).alias("_text"))
    keyed = names.select(*name_keys, F.lower(F.col(name_col)).alias("_name")).distinct()
    if name_keys:
        # materialised once: both the size check and the joins below read it
        keyed = materialize(keyed)
    distinct_names = materialize(keyed.select("_name").distinct())
    pairs = _film_name_pairs(f, distinct_names, film_keys, max_broadcast_rows)
    if not name_keys:
        return pairs.select(*film_keys).distinct()
    return pairs.join(keyed, "_name").select(*name_keys, *film_keys).distinct()


def _pieces(text: Column, mark: str, sizes: range) -> Column:
    """Distinct substrings of ``text`` with the given lengths, marked as from one column; '' is in every text."""
    def cut(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(text, i, size))

    found = F.flatten(F.array(F.array(F.lit("")), *map(cut, sizes)))
    return F.transform(F.array_distinct(found), lambda g: F.concat(F.lit(mark), g))


def containing_pairs(texts: DataFrame, queries: DataFrame, contained_in: dict[str, str]) -> DataFrame:
    """Rows of ``texts`` with each row of ``queries`` whose texts they contain, column by column.

    ``contained_in`` maps each text column to the query column that it must contain.  A query's
    pieces of up to three characters all occur in a text that holds it, so both sides meet
    on the query's rarest piece, whatever their lengths, and are then compared in full.
    """
    def pieces(columns: list[str]) -> Column:
        return F.concat(*[_pieces(F.col(c), f"{i}:", range(1, GRAM + 1)) for i, c in enumerate(columns)])

    indexed = texts.withColumn("_piece", F.explode(pieces(list(contained_in))))
    used = indexed.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n"))
    asked = queries.withColumn("_query", F.struct(*queries.columns)).select("_query", F.explode(pieces(list(contained_in.values()))).alias("_piece"))
    rarest = (asked.join(used, "_piece", "left").groupBy("_query")
              .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), F.col("_piece").alias("piece"))).alias("_r"))
              .where("_r.n > 0").select("_query.*", F.col("_r.piece").alias("_piece")))
    holds = [F.col(text).contains(F.col(query)) for text, query in contained_in.items()]
    return indexed.join(rarest, "_piece").where(reduce(Column.__and__, holds)).drop("_piece")
