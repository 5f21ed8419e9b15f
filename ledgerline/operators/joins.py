"""Lookups and enrichment joins, with an explicit path for hot keys.

Facts are usually skewed on their foreign keys (a clearing account may pay a
tenth or more of all transactions). ``enrich`` first finds the keys that
carry at least ``hot_share`` of the rows; there can be at most
``1 / hot_share`` of them, so their dimension rows form a bounded set that is
broadcast. The remaining rows go through an ordinary shuffle join, where no
key is large. Adaptive skew-join splitting stays enabled as a second guard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, min_share: float = DEFAULT_HOT_SHARE) -> list:
    """Keys holding at least ``min_share`` of the rows (never more than
    ``1 / min_share`` keys). Counts are exact; the per-key count is a
    partial aggregation over one column."""
    total = df.count()
    if total == 0:
        return []
    threshold = max(1, int(min_share * total))
    rows = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= threshold)
        .select(key)
        .collect()
    )
    return [r[0] for r in rows]


def enrich(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    columns: Sequence[str] | None = None,
    hot: Sequence | None = None,
    dim_on: str | None = None,
) -> DataFrame:
    """Left join ``df`` to ``dim`` (one row per key) on ``on`` and add
    ``columns`` of ``dim``; unknown keys get NULLs.

    ``hot`` lists keys to serve from a broadcast of their dimension rows
    (see ``hot_keys``); the rest use a shuffle join.
    """
    dim_on = dim_on or on
    cols = [c for c in (columns if columns is not None else dim.columns) if c != dim_on]
    right = dim.select(F.col(dim_on).alias(on), *cols)
    if not hot:
        return df.join(right, on=on, how="left")
    is_hot = F.coalesce(F.col(on).isin(list(hot)), F.lit(False))
    hot_rows = df.where(is_hot).join(F.broadcast(right.where(is_hot)), on=on, how="left")
    cold_rows = df.where(~is_hot).join(right.where(~is_hot), on=on, how="left")
    return hot_rows.unionByName(cold_rows)


def enrich_all(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    on: str,
    hot: Sequence | None = None,
) -> DataFrame:
    """Left join ``df`` to several dimensions keyed on the same column.

    With ``hot`` keys the rows are split once: hot rows meet broadcasts of the
    hot keys' dimension rows, the rest meet each dimension through shuffle
    joins that all partition on ``on``, so the fact side is shuffled once.
    """
    rights = [dim.select(on, *[c for c in cols if c != on]) for dim, cols in lookups]
    if not hot:
        out = df
        for right in rights:
            out = out.join(right, on=on, how="left")
        return out
    is_hot = F.coalesce(F.col(on).isin(list(hot)), F.lit(False))
    hot_rows, cold_rows = df.where(is_hot), df.where(~is_hot)
    for right in rights:
        hot_rows = hot_rows.join(F.broadcast(right.where(is_hot)), on=on, how="left")
        cold_rows = cold_rows.join(right.where(~is_hot), on=on, how="left")
    return hot_rows.unionByName(cold_rows)


def join_current(fact: DataFrame, dim: DataFrame, keys: Sequence[str], flag: str = "is_current") -> DataFrame:
    """Inner join to the current versions of a type-2 dimension; facts
    without one drop out."""
    return fact.join(dim.where(F.col(flag)).drop(flag), on=list(keys), how="inner")
