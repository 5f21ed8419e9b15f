"""The four raw feeds: declared schemas and loading.

Every job reads feeds through ``load_feeds`` with these schemas, so no job
depends on inference. Customer and card registers are all text, as a header
CSV delivers them; the account register and the transaction records carry
their native types, with transaction times kept as the text delivered.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sources.readers import read_any

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_COLUMNS = [
    "customer_id", "name", "tax_id", "birth_date", "gender_raw", "email", "phone",
    "city", "state", "monthly_income", "credit_score", "registered_at", "customer_status",
]
CUSTOMER_FEED = _schema(*[(c, S) for c in CUSTOMER_COLUMNS], ("batch_no", I), ("landed_at", TS))

ACCOUNT_FEED = _schema(
    ("account_id", L), ("customer_id", L), ("account_type", S), ("branch", S),
    ("account_number", L), ("balance", D), ("credit_limit", D), ("opened_on", S),
    ("closed_on", S), ("account_status", S), ("bank_code", S), ("batch_no", I), ("landed_at", TS),
)
ACCOUNT_COLUMNS = [f.name for f in ACCOUNT_FEED.fields][:11]

CARD_COLUMNS = [
    "card_id", "account_id", "card_type", "brand", "card_limit", "card_limit_used",
    "issued_on", "expires_on", "card_status", "is_international",
]
CARD_FEED = _schema(*[(c, S) for c in CARD_COLUMNS], ("batch_no", I), ("landed_at", TS))

TXN_FEED = _schema(
    ("txn_id", S), ("account_id", L), ("txn_type", S), ("amount", D), ("txn_time", S),
    ("description", S), ("category", S), ("txn_status", S), ("channel", S),
    ("dest_account_id", L), ("txn_city", S), ("batch_no", I), ("ingested_at", TS),
)
TXN_COLUMNS = [f.name for f in TXN_FEED.fields][:11]

FEED_SCHEMAS = {
    "customer_feed": CUSTOMER_FEED,
    "account_feed": ACCOUNT_FEED,
    "card_feed": CARD_FEED,
    "txn_feed": TXN_FEED,
}

# Entity names used for bronze tables, quarantine rows and reports.
ENTITY = {
    "customer_feed": "customers",
    "account_feed": "accounts",
    "card_feed": "cards",
    "txn_feed": "transactions",
}


def load_feed(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read feed ``name`` from ``<root>/<name>.<fmt>`` with its declared schema.
    A ``json_array`` feed lies in a ``.json`` file."""
    path = f"{root.rstrip('/')}/{name}.{fmt.removesuffix('_array')}"
    return read_any(spark, path, FEED_SCHEMAS[name], fmt)


@dataclass(frozen=True)
class Feeds:
    """The four raw feeds of one delivery folder (or one batch of it)."""

    customers: DataFrame
    accounts: DataFrame
    cards: DataFrame
    txns: DataFrame


def load_feeds(spark: SparkSession, root: str, fmt: str | Mapping[str, str] = "parquet") -> Feeds:
    """All four feeds of ``root``, in one format or in one for each feed's name
    (Parquet where a name is missing)."""
    formats = dict.fromkeys(FEED_SCHEMAS, fmt) if isinstance(fmt, str) else fmt
    return Feeds(*[load_feed(spark, root, name, formats.get(name, "parquet")) for name in FEED_SCHEMAS])
