"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``.  Jobs
that publish files write below ``out_dir`` (default: a fresh folder below the
session's ``spark.checkpoint.dir``) and return what they wrote, read back.
"""
