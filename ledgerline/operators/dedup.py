"""Deterministic, skew-safe deduplication.

"Keep the first row per key" numbers the rows of each key in order and keeps
number one. Spark drops all later rows of a key in each input partition
before it shuffles, so a key that holds a third of all rows is reduced to one
row per partition first: no task ever receives a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = str | Column | tuple[str | Column, str]


def _order_field(spec: Order) -> Column:
    if isinstance(spec, tuple):
        col, direction = spec
        c = F.col(col) if isinstance(col, str) else col
        if direction.lower() == "desc":
            return -c
        return c
    return F.col(spec) if isinstance(spec, str) else spec


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Order] = (),
    tie_break_rest: bool = True,
) -> DataFrame:
    """One row per ``keys``: the first by ``order_by``, NULLs last.

    ``order_by`` items are column names or Columns (ascending) or
    ``(column, "desc")`` for numeric descending order. When
    ``tie_break_rest`` is set, the remaining columns in table order break
    ties (ascending, NULLs last), so the survivor is fully deterministic.
    Output columns keep the input order.
    """
    keys = list(keys)
    named = [*keys, *(s for s in order_by if isinstance(s, str))]
    rest = [F.col(c) for c in df.columns if c not in named]
    order = [_order_field(s).asc_nulls_last() for s in order_by]
    order += [c.asc_nulls_last() if tie_break_rest else c.asc_nulls_first() for c in rest]
    in_order = Window.partitionBy(*keys).orderBy(*(order or keys))
    return df.withColumn("_place", F.row_number().over(in_order)).where(F.col("_place") == 1).select(*df.columns)


def dedup(df: DataFrame, keys: Sequence[str], order_by: Sequence[Order] = ()) -> DataFrame:
    """Keep one row per key, chosen deterministically (see ``first_per_key``)."""
    return first_per_key(df, keys, order_by)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of a projection."""
    return df.select(*columns).distinct()
