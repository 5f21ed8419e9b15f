"""Bronze loads: key checks, case normalisation and keyed merges.

Each builder takes the raw rows of one or more deliveries and, optionally,
the previous bronze table, and returns ``(table, rejected)``. Deliveries
apply in ascending ``batch_no``; within one delivery a key keeps the row that
sorts first by its other columns (ascending, NULLs last). Folding several
deliveries into the previous table is one grouped aggregation per key
(latest batch wins for upserts, earliest for insert-only loads), followed by
one merge with the previous table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import titlecase, uppercase
from ledgerline.operators.dedup import first_per_key
from ledgerline.operators.merge import insert_new
from ledgerline.operators.rules import REASONS, required, split
from ledgerline.plans.feeds import ACCOUNT_COLUMNS, CARD_COLUMNS, CUSTOMER_COLUMNS, TXN_COLUMNS

CUSTOMER_BRONZE = [*CUSTOMER_COLUMNS, "batch_no"]
ACCOUNT_BRONZE = [*ACCOUNT_COLUMNS, "batch_no"]
CARD_BRONZE = [*CARD_COLUMNS, "batch_no"]
TXN_BRONZE = [*TXN_COLUMNS, "batch_no", "ingested_at"]


def normalize_customers(df: DataFrame) -> DataFrame:
    return df.withColumns({"customer_status": uppercase("customer_status"), "name": titlecase("name")})


def normalize_accounts(df: DataFrame) -> DataFrame:
    return df.withColumn("account_status", uppercase("account_status"))


def normalize_cards(df: DataFrame) -> DataFrame:
    return df.withColumns({"card_type": uppercase("card_type"), "card_status": uppercase("card_status")})


def normalize_txns(df: DataFrame) -> DataFrame:
    return df.withColumns({"txn_type": uppercase("txn_type"), "txn_status": uppercase("txn_status")})


def customer_rows(raw: DataFrame) -> DataFrame:
    """Valid customer rows, normalised, one per (customer_id, batch_no)."""
    valid = raw.where(F.col("customer_id").isNotNull()).select(*CUSTOMER_BRONZE, "landed_at")
    return first_per_key(normalize_customers(valid), ["customer_id", "batch_no"])


def _latest_batch_wins(rows: DataFrame, previous: DataFrame | None, key: str) -> DataFrame:
    """Upsert by batch order: for each key the row of the highest batch wins,
    whether it comes from the previous table or the new delivery. Applying
    deliveries in order is the ordinary upsert; a delivery replayed late, or
    twice, changes nothing."""
    columns = rows.columns
    if previous is not None:
        rows = previous.select(*columns).unionByName(rows)
    return first_per_key(rows, [key], [("batch_no", "desc")]).select(*columns)


def bronze_customers(raw: DataFrame, previous: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Require the id, upper-case status, title-case name, upsert by id.
    Rejected rows stay exactly as delivered."""
    valid, rejected = split(raw, required("customer_id"))
    return _latest_batch_wins(normalize_customers(valid.select(*CUSTOMER_BRONZE)), previous, "customer_id"), rejected


def bronze_accounts(raw: DataFrame, previous: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Require the id, upper-case status, insert unseen ids only."""
    valid, rejected = split(raw, required("account_id"))
    earliest = first_per_key(normalize_accounts(valid.select(*ACCOUNT_BRONZE)), ["account_id"], ["batch_no"])
    return insert_new(previous, earliest, ["account_id"]).select(*ACCOUNT_BRONZE), rejected


def bronze_accounts_latest(raw: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Accounts kept current by upsert: the latest batch's row wins."""
    valid = raw.where(F.col("account_id").isNotNull()).select(*ACCOUNT_BRONZE)
    return _latest_batch_wins(normalize_accounts(valid), previous, "account_id")


def bronze_cards(raw: DataFrame, previous: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Require the id, upper-case type and status, upsert by id."""
    valid, rejected = split(raw, required("card_id"))
    return _latest_batch_wins(normalize_cards(valid.select(*CARD_BRONZE)), previous, "card_id"), rejected


def first_cards(raw: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Cards as first delivered: each id keeps the row of its earliest batch."""
    valid = raw.where(F.col("card_id").isNotNull()).select(*CARD_BRONZE)
    earliest = first_per_key(normalize_cards(valid), ["card_id"], ["batch_no"])
    return insert_new(previous, earliest, ["card_id"]).select(*CARD_BRONZE)


def split_txns(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records with both keys, and the rest with one reason per missing key."""
    return split(raw, required("txn_id", "account_id"))


def new_transactions(raw: DataFrame, previous: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Require both keys, keep the first copy of each id (lowest batch, then
    earliest arrival) that ``previous`` lacks, upper-case type and status."""
    valid, rejected = split_txns(raw)
    first = first_per_key(
        normalize_txns(valid.select(*TXN_BRONZE)), ["txn_id"], ["batch_no", "ingested_at"]
    )
    if previous is not None:
        first = first.join(previous.select("txn_id"), "txn_id", "left_anti")
    return first.select(*TXN_BRONZE), rejected


def bronze_transactions(raw: DataFrame, previous: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The previous table and the new transactions. Replays and later status
    updates are ignored."""
    new, rejected = new_transactions(raw, previous)
    return new if previous is None else previous.unionByName(new).select(*TXN_BRONZE), rejected


def quarantine_rows(rejected: DataFrame, table_name: str, layer: str) -> DataFrame:
    """Tag rejected rows with where they were rejected."""
    return rejected.withColumns({"table_name": F.lit(table_name), "layer": F.lit(layer)})


__all__ = [
    "REASONS",
    "bronze_customers",
    "bronze_accounts",
    "bronze_accounts_latest",
    "bronze_cards",
    "first_cards",
    "bronze_transactions",
    "new_transactions",
    "customer_rows",
    "split_txns",
    "quarantine_rows",
]
