"""Turn landed documents into a training mix.

Each stage takes the documents that the one before kept, as a table, and returns those
that it keeps; the last one returns the mix itself, with a shard and a place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.llm.common import read, saved
from kinoscope.llm.decontamination import clean_texts
from kinoscope.llm.jaccard_join import one_of_each
from kinoscope.llm.language_id import known_language
from kinoscope.llm.mixing import mixed, rising
from kinoscope.llm.substring_dedup import without_passages


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; ``lang`` becomes the language found."""
    return known_language(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that others share; ``n_chars`` follows the text."""
    return without_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return clean_texts(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: documents as often as their source's weight asks for, dealt to shuffled shards."""
    return mixed(docs, rising)


STAGES = [
    ("language ID", identify_language),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of one data folder; each stage's result is a table."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
