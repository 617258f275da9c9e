"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.session import ensure_checkpoint_dir

SLICE_BYTES = 4 << 20  # of an Arrow batch that Python code works on at a time
BROADCAST_BYTES = 32 << 20  # largest table, as JSON, that every executor gets a copy of
# White space that separates words: space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and return the table read back.

    Later steps then depend on shared files, not on executors that may be lost.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame, id_col: str, text_col: str) -> tuple[Column, Column]:
    """``key`` and ``part``, which name a row of ``docs`` and are never null.

    Rows that repeat an id with another text, or have no id, keep apart; exact repeats
    of a row share both.
    """
    ident = F.col(f"`{id_col}`")
    return (F.coalesce(ident, F.lit(0).cast(docs.schema[id_col].dataType)).alias("key"),
            F.hash(ident.isNull(), F.col(f"`{text_col}`")).alias("part"))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The columns ``id``, ``key`` and ``part`` (see ``row_key``) and ``text`` (as bytes) of ``docs``."""
    return docs.select(F.col(f"`{id_col}`").alias("id"), *row_key(docs, id_col, text_col),
                       F.col(f"`{text_col}`").cast("binary").alias("text"))


def sized(table: DataFrame) -> tuple[DataFrame, bool]:
    """``table``, saved, as the smaller side of a join, and whether it is broadcast.

    It is if its measured size allows, else both sides are hashed by key.
    """
    table = saved(table)
    small = (table.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0) <= BROADCAST_BYTES
    return (F.broadcast(table) if small else table.hint("shuffle_hash")), small


def lookup(table: DataFrame) -> DataFrame:
    """The table that ``sized`` makes ready."""
    return sized(table)[0]


def with_facts(docs: DataFrame, facts: DataFrame, id_col: str, text_col: str, how: str = "inner") -> DataFrame:
    """The rows of ``docs`` as struct ``row``, with the ``facts`` (unique ``key``, ``part``) about each as struct ``facts``.

    Texts are shuffled only if there are too many facts for a broadcast, so name the few
    rows that something is to happen to rather than the others.
    """
    rows = docs.select(F.struct("*").alias("row"), *row_key(docs, id_col, text_col))
    named = facts.select("key", "part", F.struct(*[c for c in facts.columns if c not in ("key", "part")] or [F.lit(True)]).alias("facts"))
    return rows.join(lookup(named), ["key", "part"], how).select("row", "facts")


def without(docs: DataFrame, names: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that ``names`` (``key``, ``part``) does not name; see ``with_facts``."""
    rows = docs.select(F.struct("*").alias("row"), *row_key(docs, id_col, text_col))
    return rows.join(lookup(names.select("key", "part").distinct()), ["key", "part"], "left_anti").select("row.*")


def map_rows(df: DataFrame, rows: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``rows`` to column lists of a few MB at a time; it returns lists or arrays by output column."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            few = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
            for at in range(0, batch.num_rows, few):
                part = batch.slice(at, few)
                out = rows({name: part.column(i).to_pylist() for i, name in enumerate(part.schema.names)})
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
