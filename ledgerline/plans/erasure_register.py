"""The register of customers who had their personal data erased, and its use on
any table with a ``customer_id``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parse import parse_integer

#: Columns that hold personal data, or a hash of it, in any table.
PERSONAL = ["name", "tax_id", "birth_date", "email", "phone", "row_hash"]


def customer_key(customer_id: str) -> Column:
    """Customer ids as compared by requests: as whole numbers, so that ``007`` is
    ``7``, or as exact text where they are none."""
    text = F.col(customer_id).cast("string")
    return F.coalesce(parse_integer(text).cast("string"), text)


def register_of(requests: Iterable[DataFrame]) -> DataFrame:
    """One row per customer named in any of the ``requests`` (``customer_id``)."""
    keys = None
    for frame in requests:
        named = frame.select(customer_key("customer_id").alias("customer_key"))
        keys = named if keys is None else keys.union(named)
    return keys.where(F.col("customer_key").isNotNull()).distinct()


def mark(table: DataFrame, register: DataFrame) -> DataFrame:
    """``table`` with ``_erased``, whether its customer is in the register."""
    named = register.select(F.col("customer_key").alias("_key"), F.lit(True).alias("_erased"))
    joined = table.join(named, customer_key("customer_id") == F.col("_key"), "left")
    return joined.select(*table.columns, F.coalesce("_erased", F.lit(False)).alias("_erased"))


def blank(marked: DataFrame) -> DataFrame:
    """Marked rows without their personal data, and without the mark."""
    columns = [c for c in marked.columns if c != "_erased"]
    return marked.select(*[F.when(~F.col("_erased"), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in columns])


def erase(table: DataFrame, register: DataFrame | None) -> DataFrame:
    """``table`` without the personal data of registered customers."""
    return table if register is None else blank(mark(table, register))
