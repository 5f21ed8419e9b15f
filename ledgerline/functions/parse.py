"""Typed parsing of text fields.

Spark 4 runs with ANSI casts, where one malformed value fails the whole job.
These parsers check the text's shape first and use ``try_`` casts, so a bad
value becomes NULL and the row survives for the quality checks to report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the typed parsers.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?$"
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z"  # no line end after it either, which a cast would trim
ISO_DATETIME_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Boolean spellings accepted after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

MONEY = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: str | Column) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def is_decimal_text(c: str | Column) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_integer(c: str | Column, type_name: str = "bigint") -> Column:
    """Optional sign then digits; anything else, or an overflow, is NULL."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(type_name))


def parse_decimal(c: str | Column, type_name: str = MONEY) -> Column:
    """Optional sign, digits, optional point and digits; rounded half up."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast(type_name))


def as_money(c: str | Column) -> Column:
    """A double amount as ``decimal(18,2)``, rounded half up; NaN becomes NULL."""
    col = _col(c)
    return F.when(~F.isnan(col), col.try_cast(MONEY))


def parse_boolean(c: str | Column) -> Column:
    """Trimmed, case-insensitive true/false words and 1/0; else NULL."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v.isin(TRUE_WORDS), F.lit(True)).when(v.isin(FALSE_WORDS), F.lit(False))


def parse_date(c: str | Column) -> Column:
    """A valid ``yyyy-MM-dd`` calendar date, else NULL."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def parse_mixed_date(c: str | Column) -> Column:
    """Birth-date rule: ``/`` becomes ``-``, then ``yyyy-MM-dd``, else
    ``dd-MM-yyyy`` with two-digit day and month; impossible dates are NULL."""
    v = F.regexp_replace(_col(c), "/", "-")
    return F.coalesce(
        F.when(v.rlike(ISO_DATE_PATTERN), F.try_to_date(v, "yyyy-MM-dd")),
        F.when(v.rlike(DAY_FIRST_DATE_PATTERN), F.try_to_date(v, "dd-MM-yyyy")),
    )


def is_datetime_text(c: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` optionally followed by ``Z`` or an offset, and a
    real calendar time."""
    col = _col(c)
    base = F.substring(col, 1, 19)
    return col.rlike(ISO_DATETIME_PATTERN) & F.try_to_timestamp(
        base, F.lit("yyyy-MM-dd'T'HH:mm:ss")
    ).isNotNull()


def parse_instant(c: str | Column) -> Column:
    """The instant of ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or ``+hh:mm``;
    NULL when the zone is missing or the text is malformed."""
    col = _col(c)
    return F.when(col.rlike(ISO_INSTANT_PATTERN), col.try_cast("timestamp"))


def epoch_seconds_utc(instant: Column) -> Column:
    """Seconds since the epoch of a zoned timestamp (independent of session zone)."""
    return F.unix_seconds(instant)


def epoch_seconds_wall(ts_ntz: str) -> Column:
    """Whole seconds since the epoch of the wall-clock (zone-less) UTC
    timestamp column named ``ts_ntz``, independent of the session zone."""
    name = ts_ntz.replace("`", "``")
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")


def epoch_micros_wall(ts_ntz: str) -> Column:
    """Microseconds since the epoch of the wall-clock UTC timestamp column
    named ``ts_ntz``."""
    name = ts_ntz.replace("`", "``")
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))


def local_date(c: str | Column) -> Column:
    """The date as written in a timestamp text (its first ten characters as
    ``yyyy-MM-dd``), with no zone shift."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(ISO_DATE_PATTERN), head.try_cast("date"))


def local_hour(c: str | Column) -> Column:
    """Hour of day as written, for texts that begin with a valid date-time."""
    col = _col(c)
    head = F.substring(col, 1, 19)
    valid = col.rlike(ISO_DATETIME_PREFIX_PATTERN) & F.try_to_timestamp(
        head, F.lit("yyyy-MM-dd'T'HH:mm:ss")
    ).isNotNull()
    return F.when(valid, F.substring(col, 12, 2).try_cast("int"))
