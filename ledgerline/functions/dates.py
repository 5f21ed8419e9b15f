"""Calendar expressions: day series, date keys and date parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Calendar origin: day keys count from this date, which is key 1.
DEFAULT_ORIGIN = "2024-01-01"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_date(d: str | dt.date) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def date_series(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    The range is generated by ``spark.range`` over day offsets, so it is
    split across tasks like any other table instead of exploding one array.
    """
    s = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    e = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    days = (e - s).days + 1
    return spark.range(0, max(days, 0)).select(F.date_add(_lit_date(s), F.col("id").cast("int")).alias(name))


def date_key(c: str | Column, origin: str = DEFAULT_ORIGIN, start: str | None = None, end: str | None = None) -> Column:
    """Days since ``origin`` plus one; NULL outside ``[start, end]`` when given."""
    d = _col(c)
    key = F.datediff(d, _lit_date(origin)) + F.lit(1)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= _lit_date(start))
    if end is not None:
        cond = cond & (d <= _lit_date(end))
    return F.when(cond, key.cast("int"))


def date_from_key(k: str | Column, origin: str = DEFAULT_ORIGIN) -> Column:
    """Inverse of ``date_key``: origin plus key minus one."""
    return F.date_add(_lit_date(origin), (_col(k) - F.lit(1)).cast("int"))


def date_parts(c: str | Column) -> dict[str, Column]:
    """Calendar parts as text, as the date dimension stores them:
    year ``2024``, month ``01``, day ``6``, quarter ``1``, month name ``Jan``
    and day name ``Sat`` for 2024-01-06."""
    d = _col(c)
    return {
        "year": F.date_format(d, "yyyy"),
        "month": F.date_format(d, "MM"),
        "day": F.date_format(d, "d"),
        "quarter": F.quarter(d).cast("string"),
        "month_name": F.date_format(d, "MMM"),
        "day_name": F.date_format(d, "E"),
    }


def date_flags(c: str | Column) -> dict[str, Column]:
    """Semester (1 for quarters 1-2, else 2) and weekend flag (Saturday or Sunday)."""
    d = _col(c)
    return {
        "semester": F.when(F.quarter(d) <= 2, F.lit(1)).otherwise(F.lit(2)),
        "is_weekend": F.weekday(d) >= 5,
    }
