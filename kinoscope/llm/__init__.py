"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and, below it, the
jobs of ``(spark, data_dir)`` that run it over whole tables.  Nothing outside
this package imports it.
"""
