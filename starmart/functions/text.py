"""Text normalisation expressions.

Labels arrive with case and white-space variants ('Turista ', 'TURISTA',
a tab or a no-break space).  Lookups and reports compare them in a normal
form; dimensions keep the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (Unicode White_Space plus the
# four ASCII information separators), in code-point order.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085  "
    "           "
    "    　"
)

_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in UNICODE_WHITESPACE) + "]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space (tab, no-break space...)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def label_norm(c: str | Column) -> Column:
    """Normal form of a label: white space stripped at both ends, upper-cased."""
    return F.upper(strip_ws(c))


def collapse_ws(c: str | Column) -> Column:
    """Strip both ends and turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), _WS_CLASS + "+", " ")


def nfc(c: str | Column) -> Column:
    """Unicode NFC form, by the ICU library that ships with Spark."""
    text = _col(c)
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    return F.when(text.isNotNull(), composed)


def name_match_form(c: str | Column) -> Column:
    """Match form of a person name: NFC, white space collapsed, lower-cased."""
    return F.lower(collapse_ws(nfc(c)))


def country_match_form(c: str | Column) -> Column:
    """Match form of a country: white space collapsed, upper-cased."""
    return F.upper(collapse_ws(c))
