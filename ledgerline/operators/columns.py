"""Thin, typed column steps: projection, casting, filters, constants, labels,
time stamps and simple grouped measures. Each is one Spark call, kept as a
named step so load jobs read as a list of operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Pick and order columns."""
    return df.select(*columns)


def conform(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Project to ``types`` (column -> Spark type name) and cast.

    ``strict`` uses ANSI casts, so a malformed value fails the job; otherwise
    ``try_cast`` turns it into NULL. Booleans follow Spark's cast: ``true``,
    ``True`` and ``1`` are true, ``false``, ``FALSE`` and ``0`` false.
    """
    cols = []
    for name, type_name in types.items():
        c = F.col(name)
        cols.append((c.cast(type_name) if strict else c.try_cast(type_name)).alias(name))
    return df.select(*cols)


def keep(df: DataFrame, equals: Mapping[str, Any]) -> DataFrame:
    """Rows whose columns equal the given values; a list or tuple means
    membership."""
    cond = F.lit(True)
    for name, value in equals.items():
        if isinstance(value, (list, tuple, set)):
            cond = cond & F.col(name).isin(list(value))
        else:
            cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def with_constants(df: DataFrame, constants: Mapping[str, tuple[Any, str]]) -> DataFrame:
    """Add literal columns, each ``(value, type)``; ``None`` gives a typed NULL."""
    return df.withColumns({name: F.lit(value).cast(type_name) for name, (value, type_name) in constants.items()})


def label(df: DataFrame, column: str, if_true: str, otherwise: str, into: str) -> DataFrame:
    """Turn a flag into one of two labels; NULL takes ``otherwise``."""
    return df.withColumn(into, F.when(F.col(column), F.lit(if_true)).otherwise(F.lit(otherwise)))


def stamp(df: DataFrame, column: str, as_of: Any = None) -> DataFrame:
    """Stamp rows with ``as_of``, or with the query's start time when absent
    (use ``as_of`` for repeatable runs)."""
    value = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return df.withColumn(column, value)


def count_by(df: DataFrame, keys: Sequence[str], column: str, into: str = "count") -> DataFrame:
    """Grouped count of non-NULL values of ``column``."""
    return df.groupBy(*keys).agg(F.count(column).cast("bigint").alias(into))


def sum_by(df: DataFrame, keys: Sequence[str], column: str, into: str = "total") -> DataFrame:
    """Grouped sum of ``column``."""
    return df.groupBy(*keys).agg(F.sum(column).alias(into))
