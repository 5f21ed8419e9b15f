"""Ranking within groups and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str = "rn") -> DataFrame:
    """SQL ``rank()`` within each group: ties share a rank and leave gaps."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def top_k(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int, name: str = "rn") -> DataFrame:
    """Rows ranked ``1..k`` within each group, ties included.

    Written as ``rank <= k`` so Spark plans a ``WindowGroupLimit`` that keeps
    only the top rows of each group before the final window, both before and
    after the shuffle.
    """
    return rank_within(df, keys, order_by, name).where(F.col(name) <= F.lit(k))


def top_k_by_value(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    k: int,
    name: str = "rn",
    descending: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Every row of ``df`` whose SQL ``rank()`` by ``value`` within ``keys``
    is at most ``k`` (ties share a rank, the next rank skips; NULLs last),
    with the rank in ``name``.

    Ranking rows directly puts each group, and all rows tied at the top, into
    one task. Here the rank is computed from a histogram instead: rows are
    counted per (group, value) with a partial aggregation; only the first
    ``k`` distinct values of each group can hold a rank of ``k`` or less,
    and a row's rank is one plus the number of rows with a better value.
    The few winning (group, value) pairs are then joined back to the rows,
    which stay spread over all tasks. With ``weight``, each row stands for
    that many rows (a pre-aggregated input).
    """
    keys = list(keys)
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    counted = F.count(F.lit(1)) if weight is None else F.sum(weight)
    hist = df.groupBy(*keys, value).agg(counted.alias("_n"))
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    firsts = hist.withColumn("_pos", F.row_number().over(group.orderBy(order))).where(F.col("_pos") <= F.lit(k))
    before = group.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        firsts.withColumn(name, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.lit(1)).cast("int"))
        .where(F.col(name) <= F.lit(k))
        .select(*[F.col(c).alias(f"_w_{c}") for c in [*keys, value]], name)
    )
    cond = None
    for c in [*keys, value]:
        term = F.col(c).eqNullSafe(F.col(f"_w_{c}"))
        cond = term if cond is None else cond & term
    return df.join(ranked, cond, "inner").drop(*[f"_w_{c}" for c in [*keys, value]])
