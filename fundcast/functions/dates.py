"""Month parsing for vendor date texts.

Vendor payloads carry dates as ISO dates or timestamps (with or without a zone offset),
as bare ``yyyy-MM`` months, or day first as ``dd/MM/yyyy``. The month is the first day of the
calendar month named by the text; anything unparseable is NULL. The text is cut to its first
ten characters before parsing, so a time or zone part never moves the month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_MONTH = r"^[0-9]{4}-[0-9]{2}$"
_DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict_date(text: Column, pattern: str, fmt: str) -> Column:
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt))


def to_month(c, day_first: bool = True) -> Column:
    """First day of the month named by a date text, or NULL.

    Accepted: a valid ``yyyy-MM-dd`` in the first ten characters, a whole text that is a valid
    ``yyyy-MM``, and (when ``day_first``) a valid ``dd/MM/yyyy`` in the first ten characters.
    """
    text = _col(c)
    head = F.substring(text, 1, 10)
    parsed = F.coalesce(
        _strict_date(head, _ISO_DAY, "yyyy-MM-dd"),
        F.when(text.rlike(_ISO_MONTH), F.try_to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd")),
        *([_strict_date(head, _DAY_FIRST, "dd/MM/yyyy")] if day_first else []),
    )
    return F.trunc(parsed, "month")


def day_first_date(c) -> Column:
    """A whole text written ``dd/MM/yyyy`` with a real calendar date, else NULL."""
    return _strict_date(_col(c), _DAY_FIRST, "dd/MM/yyyy")


def month_label(c) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def add_months_from(start: str, steps: Column) -> Column:
    """``start`` plus ``steps`` calendar months, rolling over the year."""
    return F.add_months(F.to_date(F.lit(start)), steps)
