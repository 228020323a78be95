"""Text clean-up.

Spark's ``trim`` removes only spaces; labels from vendors also carry tabs and newlines, so
white space is matched with a regular expression instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    """Stripped text, with empty text as NULL."""
    s = strip_ws(c)
    return F.when(s != "", s)


def has_text(c) -> Column:
    """True when the value is non-NULL and has a non-white-space character."""
    x = _col(c)
    return x.isNotNull() & x.rlike(r"\S")
