"""Read the landed tables of one data folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinoscope import schemas
from kinoscope.sources.storage import path_bytes


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


SPREAD_BYTES = 256 << 20  # largest table that is worth a shuffle before any work is done


def spread(df: DataFrame, size: int) -> DataFrame:
    """Spread the scan of a small table that yields fewer tasks than the cluster has cores.

    A landed table written as one file with one row group is read by a single
    task, which would also run every regex and JSON parse on it.  Such a scan is
    round-robin repartitioned to the default parallelism right after the read;
    larger tables, whose whole rows would have to move, are left as they are.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if size <= SPREAD_BYTES and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (``broadcasts``, ``film_pages``, ...) with its schema."""
    path = table_path(data_dir, name)
    return spread(spark.read.schema(schemas.TABLES[name]).parquet(path), path_bytes(spark, path))


class Landed:
    """Lazy access to the landed tables of one folder: ``Landed(spark, d).broadcasts``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
