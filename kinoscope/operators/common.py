"""Small shared helpers: size-checked broadcasts and the distinct-listing view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest configuration table (searches, hand-kept names) that is broadcast to
# every task.  Above it the jobs switch to a join that scales with the data.
BROADCAST_ROW_LIMIT = 10_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its row count is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
