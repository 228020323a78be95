"""Column expressions shared by the operators: dates, numbers, text and catalogue keys."""

from fundcast.functions.dates import month_label, to_month
from fundcast.functions.keys import model_key
from fundcast.functions.numbers import clean_number, nan_to_null, yield_units
from fundcast.functions.text import blank_to_null, has_text, strip_ws

__all__ = [
    "blank_to_null",
    "clean_number",
    "has_text",
    "model_key",
    "month_label",
    "nan_to_null",
    "strip_ws",
    "to_month",
    "yield_units",
]
