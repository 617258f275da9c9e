"""Director name lists: JSON lists of names to text, text back to single names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinoscope.functions.titles import _col, _WS


def join_names(people: Column | str) -> Column:
    """Join an ``array<string>`` of JSON elements into ``"A, B"``.

    Each element is either an object with a ``name`` (it arrives as JSON text)
    or a bare name.  Null and empty names are dropped; names are not trimmed.
    A null list gives ''.
    """
    names = F.transform(
        _col(people),
        lambda e: F.when(e.startswith("{"), F.get_json_object(e, "$.name")).otherwise(e),
    )
    kept = F.filter(names, lambda n: n.isNotNull() & (n != ""))
    return F.coalesce(F.array_join(kept, ", "), F.lit(""))


def split_names(text: Column | str) -> Column:
    """Split a stored director text at every comma; parts trimmed, empty parts dropped."""
    parts = F.transform(F.split(_col(text), ","),
                        lambda p: F.regexp_replace(p, r"(?U)^" + _WS + r"+|" + _WS + r"+$", ""))
    return F.filter(parts, lambda p: p != "")
