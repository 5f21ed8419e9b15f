"""Text normalisation expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uppercase(c: str | Column) -> Column:
    """Upper-case a code value without trimming it, so ``'Ativo '`` keeps its space."""
    return F.upper(_col(c))


def titlecase(c: str | Column) -> Column:
    """Title-case a name: each run of characters between spaces starts upper
    case and continues lower case; a hyphen or apostrophe does not start a word."""
    return F.initcap(_col(c))


def strip_chars(c: str | Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def clean_phone(c: str | Column) -> Column:
    """Remove parentheses, ``+``, ``-`` and whitespace from a phone number;
    dots and letters stay."""
    return F.regexp_replace(_col(c), r"[()+\s-]", "")


def map_values(c: str | Column, mapping: Mapping[str, Sequence[str]], default: str | None) -> Column:
    """Map exact raw values to a code: ``mapping`` is ``{code: [raw values]}``.
    Anything unlisted, NULL included, becomes ``default``."""
    col = _col(c)
    out = None
    for code, raws in mapping.items():
        cond = col.isin(list(raws))
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))
