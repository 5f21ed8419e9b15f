"""Column expressions for cleaning and parsing raw feed values.

Every function here returns a ``Column`` built from Spark's built-in
expressions, so it runs inside whole-stage code generation and never leaves
the JVM.
"""

from ledgerline.functions.text import (
    clean_phone,
    map_values,
    strip_chars,
    titlecase,
    uppercase,
)
from ledgerline.functions.parse import (
    as_money,
    is_decimal_text,
    is_integer_text,
    local_date,
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_instant,
    parse_integer,
    parse_mixed_date,
)
from ledgerline.functions.dates import date_key, date_parts, date_series, date_flags, date_from_key
from ledgerline.functions.hashing import row_hash

__all__ = [
    "clean_phone",
    "map_values",
    "strip_chars",
    "titlecase",
    "uppercase",
    "as_money",
    "is_decimal_text",
    "is_integer_text",
    "local_date",
    "parse_boolean",
    "parse_date",
    "parse_decimal",
    "parse_instant",
    "parse_integer",
    "parse_mixed_date",
    "date_key",
    "date_parts",
    "date_series",
    "date_flags",
    "date_from_key",
    "row_hash",
]
