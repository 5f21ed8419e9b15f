"""Row fingerprints for change tracking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str | Column], sep: str = "|") -> Column:
    """Lower-case hex MD5 of the columns as text joined by ``sep``, NULLs skipped.

    Decimals are hashed in their exact text form (``1234.50``). Because NULLs
    are skipped, ``(a, NULL, b)`` and ``(a, b, NULL)`` hash alike, so change
    detection compares the columns themselves and keeps the hash for audit.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.md5(F.concat_ws(sep, *[c.cast("string") for c in cols]))
