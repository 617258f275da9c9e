"""The stored film history: typed reads, CSV import and committed snapshots.

A run must find new films against the history *before* the merge replaces it,
and a lazy plan that reads and overwrites the same folder would see its own
output.  So the history is a folder of numbered snapshots: a run reads the
latest committed snapshot ``n`` and writes ``n + 1`` next to it.  Only a
snapshot with Spark's ``_SUCCESS`` marker counts as committed, so a run that dies
mid-write leaves the previous snapshot in force, and a replayed run reads the
same ``n`` again.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope import schemas
from kinoscope.sources.storage import list_dir, path_exists

# Header labels of the exchanged history CSV file and the columns they hold, in file order.
HISTORY_CSV_COLUMNS = {
    "titel": "title", "sender": "channel", "lb_director": "directors", "lb_year": "year", "lb_rating": "rating",
    "mubi_rating": "user_rating", "lb_votes": "votes", "dauer_min": "duration_min", "hinzugefuegt_am": "added_on",
    "lb_desc": "description", "mediathek_url": "source_url", "lb_url": "page_url", "datum_gesehen": "watched_on",
}
_SNAPSHOT = re.compile(r"^snapshot-(\d{6})-[0-9a-f]+$")

# Options under which a CSV written here reads back unchanged: quotes escaped by
# doubling, nulls as empty cells, empty text as a quoted "", white space kept,
# multi-line cells allowed.
CSV_WRITE = {"header": "true", "escape": '"', "quoteAll": "false",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Reading maps a quoted "" to a marker first (Spark would read it as null, like
# an empty cell) and :func:`restore_empty` turns the marker back into ''.
_EMPTY_MARK = "\u0001"
CSV_READ = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
            "emptyValue": _EMPTY_MARK,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# The history file knows only empty cells, for null and empty text alike.  Lines end in a line
# feed; text may hold any character, line breaks included.
HISTORY_CSV = {"header": "true", "escape": '"', "multiLine": "true", "lineSep": "\n", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def restore_empty(df: DataFrame) -> DataFrame:
    """Turn the empty-text marker of :data:`CSV_READ` back into ''."""
    return df.select(*[
        F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
        for c, t in df.dtypes])


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.FILM_HISTORY)


def scan_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored history with its schema; a missing path is an empty history.

    ``fmt='csv'`` reads the exchanged CSV file (see :data:`HISTORY_CSV_COLUMNS`): empty
    cells are empty text, or null in number columns, which go through ``double`` because
    some writers render whole numbers as ``4.0``; ``row_no`` is the line order.
    """
    if not path_exists(spark, path):
        return empty_history(spark)
    if fmt == "parquet":
        return spark.read.schema(schemas.FILM_HISTORY).parquet(path)
    raw = spark.read.options(**HISTORY_CSV).schema(", ".join(f"`{c}` STRING" for c in HISTORY_CSV_COLUMNS)).csv(path)
    # A multi-line CSV file is read by one task per file, so the id follows line order.
    return raw.select(F.monotonically_increasing_id().alias("row_no"),
                      *[_csv_typed(F.col(label), name).alias(name) for label, name in HISTORY_CSV_COLUMNS.items()])


def _csv_typed(c, name: str):
    if name == "rating":
        return c.try_cast("double")
    if name == "user_rating":
        return c.try_cast("double").try_cast("int")
    if name in ("votes", "duration_min"):
        return c.try_cast("double").try_cast("bigint")
    return F.coalesce(c, F.lit(""))


class HistoryStore:
    """Numbered, committed history snapshots below one folder.

    Snapshot ``n`` lives in ``snapshot-{n:06d}-{attempt}``; each write attempt
    takes a fresh folder, so an attempt that died half-way is simply ignored and
    nothing is ever deleted or overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> dict[int, str]:
        found: dict[int, str] = {}
        for name in sorted(list_dir(self.spark, self.root)):
            m = _SNAPSHOT.match(name)
            if m and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                found.setdefault(int(m.group(1)), f"{self.root}/{name}")
        return found

    def committed(self) -> list[int]:
        return sorted(self._committed())

    def latest(self) -> int | None:
        numbers = self.committed()
        return numbers[-1] if numbers else None

    def path(self, number: int) -> str | None:
        return self._committed().get(number)

    def read(self, number: int | None = None) -> DataFrame:
        """Snapshot ``number``, which must exist, or else the latest committed; empty when there is none."""
        if number is not None and self.path(number) is None:
            raise FileNotFoundError(f"history snapshot {number} is not committed below {self.root}")
        number = self.latest() if number is None else number
        path = None if number is None else self.path(number)
        if path is None:
            return empty_history(self.spark).withColumn("generation", F.lit(0))
        return self.spark.read.parquet(path)

    def write(self, history: DataFrame, number: int) -> str:
        """Commit snapshot ``number``; when it is already committed, keep that one."""
        existing = self.path(number)
        if existing:
            return existing
        target = f"{self.root}/snapshot-{number:06d}-{uuid.uuid4().hex[:8]}"
        history.write.mode("errorifexists").parquet(target)
        return target
