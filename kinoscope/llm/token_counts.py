"""Token counts of documents in flat token files.

Such a file is a bare run of token numbers in which one number ends each document; no
index says where.  Blocks of a file are searched for that number independently, and a
running maximum over the blocks tells each where the document that it begins in began.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.llm.common import map_rows, saved


def document_tokens(files: DataFrame, end_token: int, dtype: str = "<u2", block_tokens: int = 1 << 20) -> DataFrame:
    """Count the tokens of every document in ``files`` (path, length in bytes), without their end token.

    Returns ``path``, ``ordinal`` (from 0, in file order) and ``n_tokens``.  Two end tokens
    in a row enclose an empty document; tokens after the last one are a document too;
    an empty file has none.  Paths may lie in any store that Arrow can open.
    """
    width = np.dtype(dtype).itemsize
    tokens = F.floor(F.col("length") / width)
    blocks = (files.where(tokens > 0).distinct().select("path", tokens.alias("total"), F.explode(F.sequence(F.lit(0).cast("long"), tokens - 1, F.lit(block_tokens).cast("long"))).alias("start"))
              .repartition("path", "start"))

    def scan(batch: dict[str, list]) -> dict[str, list]:
        from pyarrow.fs import FileSystem

        found = []
        for path, start in zip(batch["path"], batch["start"], strict=True):
            store, name = FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                data = np.frombuffer(file.read_at(block_tokens * width, start * width), np.uint8)
            ids = data[: len(data) // width * width].view(dtype)
            found.append(np.flatnonzero(ids == end_token) + start)
        return batch | {"ends": found}

    ends = saved(map_rows(blocks, scan, "path string, total long, start long, ends array<long>"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = ends.select("path", "start", "total", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "start", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("before"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    inner = (ends.join(placed, ["path", "start"]).select("path", "first", F.array_insert("ends", 1, F.col("before")).alias("edges"))
             .select("path", "first", F.posexplode(F.zip_with(F.slice("edges", 2, F.size("edges")), F.slice("edges", 1, F.size("edges") - 1), lambda b, a: b - a - 1)).alias("i", "n_tokens"))
             .select("path", (F.col("first") + F.col("i")).alias("ordinal"), "n_tokens"))
    rest = (ends.groupBy("path").agg(F.sum(F.size("ends")).alias("ordinal"), (F.max("total") - 1 - F.coalesce(F.max(F.array_max("ends")), F.lit(-1))).alias("n_tokens"))
            .where("n_tokens > 0"))
    return inner.unionByName(rest)
