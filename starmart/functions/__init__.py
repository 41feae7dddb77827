"""Column expressions shared by the operators and jobs."""

from starmart.functions.text import (
    UNICODE_WHITESPACE,
    label_norm,
    name_match_form,
    strip_ws,
)
from starmart.functions.numeric import fits_short, percent_half_up
from starmart.functions.dates import date_key, weekday_mon0

__all__ = [
    "UNICODE_WHITESPACE",
    "date_key",
    "fits_short",
    "label_norm",
    "name_match_form",
    "percent_half_up",
    "strip_ws",
    "weekday_mon0",
]
