"""Building blocks for the reference SQL that states what a report returns.

The reference queries are plain DuckDB SQL over the source tables registered
as views under their names.  They are kept beside each job so tests can run
both and compare; the jobs themselves never execute them.
"""

from __future__ import annotations

from starmart.functions.text import UNICODE_WHITESPACE

_WS_LITERAL = "'" + UNICODE_WHITESPACE.replace("'", "''") + "'"


def norm(expr: str) -> str:
    """Label normal form: Unicode white space trimmed at both ends, upper case."""
    return f"upper(trim({expr}, {_WS_LITERAL}))"


def cancelled(expr: str = "status") -> str:
    return f"coalesce({norm(expr)} = 'CANCELADO', false)"


def pct(n: str, d: str) -> str:
    """100 * n / d rounded half away from zero to two decimals, NULL for d = 0."""
    return (f"CAST(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL "
            f"ELSE sign(({n}) * ({d})) * ((abs(CAST({n} AS HUGEINT)) * 20000 + abs({d})) "
            f"// (2 * abs({d}))) / 100.0 END AS DECIMAL(6,2))")
