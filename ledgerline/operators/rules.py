"""Rule-based row splitting: valid rows go on, rejected rows carry reasons.

A rule and its negation do not cover NULL in SQL's three-valued logic, so a
row is never split by ``where(cond)`` / ``where(~cond)``. Each row's reasons
are computed once, as an array, and both sides are derived from it: every row
lands on exactly one side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = "reject_reasons"


def required(*columns: str, suffix: str = "_null") -> dict[str, Column]:
    """One rule per column: the row is rejected when the column is NULL."""
    return {f"{c}{suffix}": F.col(c).isNull() for c in columns}


def positive(column: str, reason: str = "amount_not_positive") -> dict[str, Column]:
    """Rejects NULL, NaN, zero and negative values."""
    c = F.col(column)
    return {reason: c.isNull() | F.isnan(c) | (c <= 0)}


def with_reasons(df: DataFrame, rules: Mapping[str, Column], into: str = REASONS) -> DataFrame:
    """Add the array of rule names that reject each row (empty when valid).

    ``rules`` maps a reason to a condition that is true when the row breaks
    the rule; a NULL condition counts as broken, so no row escapes both sides.
    """
    flags = [F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules.items()]
    return df.withColumn(into, F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>"))


def split(df: DataFrame, rules: Mapping[str, Column], into: str = REASONS) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(valid, rejected)``. Rejected rows keep every input
    column and gain ``into``, the array of broken rules in the order given.

    The valid side is a plain conjunction of the negated rules, so simple
    rules (a required key) reach the Parquet scan as pushed filters.
    """
    broken = [F.coalesce(cond, F.lit(True)) for cond in rules.values()]
    if not broken:
        return df, with_reasons(df.limit(0), rules, into)
    ok = ~broken[0]
    any_broken = broken[0]
    for b in broken[1:]:
        ok = ok & ~b
        any_broken = any_broken | b
    valid = df.where(ok)
    rejected = with_reasons(df.where(any_broken), rules, into)
    return valid, rejected


def reject_count(rejected: DataFrame) -> DataFrame:
    """Number of rejected rows, as a one-row DataFrame."""
    return rejected.agg(F.count(F.lit(1)).alias("row_count"))
