"""Numeric clean-up and the yield units shown to users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value is kept (Spark orders NaN above all numbers)."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def clean_number(c, places: int = 6) -> Column:
    """NaN to NULL, otherwise rounded half away from zero."""
    return F.round(nan_to_null(c), places)


def yield_units(c) -> tuple[Column, Column, Column]:
    """A monthly yield as (fraction to 6 places, monthly percent to 4, simple annual percent to 2).

    All three come from the unrounded value; the annual figure is 12 times the monthly one.
    """
    y = _col(c)
    return F.round(y, 6), F.round(y * 100, 4), F.round(y * 12 * 100, 2)


def zero_to_null(c) -> Column:
    x = _col(c)
    return F.when(x != 0, x)
