"""Exactly-once batch outputs for ``foreachBatch``.

Each micro-batch writes to its own folder ``batch-<id>-<attempt>``; a batch
counts once it has Spark's ``_SUCCESS`` marker.  A replayed batch whose output
is already committed writes nothing, and an attempt that died half-way is
ignored, so nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from kinoscope.sources.storage import list_dir, path_exists

_BATCH = re.compile(r"^batch-(\d{9})-[0-9a-f]{8}$")


class BatchSink:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self, batch_id: int | None = None) -> dict[int, str]:
        """Folders of the committed batches by id, or of one batch only."""
        found: dict[int, str] = {}
        for name in sorted(list_dir(self.spark, self.root)):
            m = _BATCH.match(name)
            if m and batch_id in (None, int(m.group(1))) and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                found.setdefault(int(m.group(1)), f"{self.root}/{name}")
        return found

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.committed(batch_id):
            return
        df.write.mode("errorifexists").parquet(f"{self.root}/batch-{batch_id:09d}-{uuid.uuid4().hex[:8]}")

    def latest(self, schema: str) -> DataFrame:
        """The output of the last batch, for streams whose batches each hold the whole result."""
        committed = self.committed()
        return self.spark.read.schema(schema).parquet(committed[max(committed)]) if committed else self.spark.createDataFrame([], schema)

    def read(self, schema: str) -> DataFrame:
        paths = [p for _, p in sorted(self.committed().items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
