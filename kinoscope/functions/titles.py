"""Title cleaning, version classes and loose comparison keys.

Broadcaster titles carry a version label in brackets and/or a genre tail after
a dash.  All patterns are Unicode-aware (``(?iu)``, ``(?U)``) so that labels in
upper case with umlauts (``FRANZÖSISCH``) match, and white space means Unicode
white space (tab, no-break space, line breaks), as the titles contain all of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII information separators, which text
# tools commonly treat as white space too.
_WS = r"[\s\x{1C}-\x{1F}]"

# Bracketed version labels that may end a title (step 1 of the base title).
VERSION_LABELS = [
    "Originalversion mit Untertitel",
    "Originalversion",
    "mit Untertitel",
    "Audiodeskription",
    "Französisch",
    "Englisch",
    "Italienisch",
    "Spanisch",
    "mit Gebärdensprache",
]

# Genre words that start a descriptive tail after a hyphen or en dash (step 2).
GENRE_WORDS = ["Spielfilm", "Fernsehfilm", "Drama", "Krimi", "Komödie", "Dokumentarfilm"]

_LABEL_AT_END = r"(?iuU)" + _WS + r"*\((?:" + "|".join(VERSION_LABELS) + r")\)" + _WS + r"*$"
_GENRE_TAIL = r"(?isuU)" + _WS + r"*[-–]" + _WS + r"*(?:" + "|".join(GENRE_WORDS) + r")\b.*$"
_LABELS_AT_END = r"(?iuU)(?:" + _WS + r"*\((?:" + "|".join(VERSION_LABELS) + r")\))+" + _WS + r"*$"
_OUTER_WS = r"(?U)^" + _WS + r"+|" + _WS + r"+$"

# Version classes: the subtitled original is preferred, the plain German
# version is the fallback, and these three labels mark versions never reported.
_ORIGINAL = r"(?iu)\(Originalversion mit Untertitel\)"
_SKIP = r"(?iu)\(mit Untertitel\)|\(Audiodeskription\)|\(Originalversion\)"


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` removes only spaces)."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def base_title(title: Column | str) -> Column:
    """Title without one trailing version label and without a genre tail.

    ``Nordlicht (Originalversion mit Untertitel)`` and ``Nordlicht - Spielfilm,
    Norwegen 1998`` both give ``Nordlicht``; a label before a genre tail survives
    (``Nordlicht (Englisch) - Drama`` gives ``Nordlicht (Englisch)``).
    """
    without_label = F.regexp_replace(_col(title), _LABEL_AT_END, "")
    without_tail = F.regexp_replace(without_label, _GENRE_TAIL, "")
    return strip_white_space(without_tail)


def bare_title(title: Column | str) -> Column:
    """``base_title`` applied until nothing changes: no genre tail and no version label at the end is left."""
    return strip_white_space(F.regexp_replace(F.regexp_replace(_col(title), _GENRE_TAIL, ""), _LABELS_AT_END, ""))


def genre_tail(title: Column | str) -> Column:
    """What ``base_title`` cuts off from a hyphen or en dash on, such as `` - Spielfilm, Norwegen 1998``; else ''."""
    return F.regexp_extract(F.regexp_replace(_col(title), _LABEL_AT_END, ""), _GENRE_TAIL, 0)


def version_class(title: Column | str) -> Column:
    """``original``, ``skip`` or ``deutsch`` for a raw listing title."""
    t = _col(title)
    return (F.when(t.rlike(_ORIGINAL), F.lit("original"))
            .when(t.rlike(_SKIP), F.lit("skip"))
            .otherwise(F.lit("deutsch")))


def version_rank(version: Column | str) -> Column:
    """Preference of a kept version class: the subtitled original first."""
    return F.when(_col(version) == "original", F.lit(0)).otherwise(F.lit(1))


def match_key(text: Column | str) -> Column:
    """Loose comparison key: Unicode lower case, outer white space removed; accents kept."""
    return strip_white_space(F.lower(_col(text)))


def display_title(title: Column | str, source_title: Column | str) -> Column:
    """The cleaned title, else the raw title, else the empty text."""
    return F.coalesce(F.nullif(_col(title), F.lit("")), _col(source_title), F.lit(""))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
