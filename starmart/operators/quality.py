"""Data-quality checks that return the violating rows instead of enforcing.

Parquet tables accept NULLs in required columns and have no primary keys, so
the checks are jobs: a load runs them first and refuses to write on any
violation, and reports list the offending values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import SHORT_MAX, SHORT_MIN


def problems_column(checks: Mapping[str, Column]) -> Column:
    """Array of the names of failed checks, distinct and ascending; empty when
    every check passes.  A check that evaluates to NULL passes."""
    names = sorted(checks)
    flagged = F.array(*[F.when(F.coalesce(checks[n], F.lit(False)), F.lit(n)) for n in names])
    return F.filter(flagged, lambda x: x.isNotNull()).cast("array<string>")


def too_long(col: str, limit: int) -> Column:
    """Longer than ``limit`` Unicode code points as stored; NULL fits."""
    return F.coalesce(F.length(F.col(col)) > limit, F.lit(False))


def length_checks(max_length: Mapping[str, int], columns: Sequence[str] | None = None,
                  prefix: str = "long_") -> dict[str, Column]:
    cols = columns if columns is not None else list(max_length)
    return {f"{prefix}{c}": too_long(c, max_length[c]) for c in cols}


def out_of_short(col: str) -> Column:
    v = F.col(col)
    return F.coalesce((v < SHORT_MIN) | (v > SHORT_MAX), F.lit(False))


def check_unique(df: DataFrame, keys: Sequence[str], ignore_null: bool = True) -> DataFrame:
    """Key values that occur more than once, with their counts."""
    keys = list(keys)
    src = df
    if ignore_null:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")) \
        .where("occurrences > 1")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: how many rows hold NULL there, in one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, null_rows)",
                             "_total as total_rows")


def unmatched_keys(child: DataFrame, parent: DataFrame, fk: str | Sequence[str],
                   pk: str | Sequence[str] | None = None) -> DataFrame:
    """Distinct non-NULL foreign keys that match no parent key exactly.

    Only distinct keys are joined, so a key that many rows share counts once.
    """
    fks = [fk] if isinstance(fk, str) else list(fk)
    pks = fks if pk is None else ([pk] if isinstance(pk, str) else list(pk))
    keys = child.select(*fks).dropna().distinct()
    return keys.join(parent.select(*[F.col(p).alias(f) for p, f in zip(pks, fks)]), fks, "left_anti")


def check_foreign_key(child: DataFrame, parent: DataFrame, fk: str | Sequence[str],
                      pk: str | Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key exactly.

    Unmatched keys are few in most tables, so Spark can send them to the child's rows.
    """
    fks = [fk] if isinstance(fk, str) else list(fk)
    return child.join(unmatched_keys(child, parent, fk, pk), fks, "left_semi")
