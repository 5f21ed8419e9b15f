"""Silver tables: typed, cleaned dimensions, the calendar and the fact.

The customer dimension keeps type-2 history. ``customer_history`` builds the
whole history from every delivered batch in one plan; ``apply_customer_batch``
applies one batch to an existing history with the ``scd2`` merge operator.
Both give the same table: a version is created exactly when a customer's
valid row differs in a tracked column from its previous valid row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_ORIGIN, date_flags, date_key, date_parts, date_series
from ledgerline.functions.hashing import row_hash
from ledgerline.functions.parse import (
    MONEY,
    as_money,
    local_date,
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_integer,
    parse_mixed_date,
)
from ledgerline.functions.text import clean_phone, map_values, strip_chars
from ledgerline.operators.dedup import first_per_key
from ledgerline.operators.history import history_from_snapshots, scd2
from ledgerline.operators.joins import enrich_all, hot_keys
from ledgerline.operators.merge import insert_new
from ledgerline.operators.rules import REASONS, positive, split

# Raw gender spellings and the code each maps to; everything else is N/A.
GENDER_CODES = {
    "M": ["M", "Masculino", "MASCULINO", "male"],
    "F": ["F", "Feminino", "female"],
}
UNMAPPED_GENDER = "N/A"
ACCEPTED_EMAIL_SUFFIX = "@email.com"
# Columns whose change opens a new customer version.
TRACKED = ["email", "phone", "city", "state", "monthly_income", "customer_status"]

DIM_CUSTOMER = [
    "customer_id", "name", "tax_id", "birth_date", "gender_raw", "email", "phone", "city", "state",
    "monthly_income", "credit_score", "registered_at", "customer_status", "gender",
    "closed_at", "is_current", "customer_sk", "row_hash",
]
DIM_ACCOUNT = ["account_id", "account_type", "branch", "account_number", "opened_on", "closed_on", "account_status", "bank_code"]
DIM_CARD = ["card_id", "card_type", "brand", "issued_on", "expires_on", "card_status", "is_international"]
FACT = [
    "txn_id", "customer_id", "card_id", "account_id", "date_sk", "dest_account_id", "channel", "category",
    "description", "txn_city", "txn_type", "txn_status", "amount", "balance", "credit_limit",
    "card_limit_used", "card_limit",
]

CALENDAR_START = "2024-01-01"
CALENDAR_END = "2024-12-31"


# ---------------------------------------------------------------- customers

def gender_code(c: str | Column) -> Column:
    return map_values(c, GENDER_CODES, UNMAPPED_GENDER)


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Type and clean bronze customer rows. The text id is kept as
    ``source_id`` so rejected rows can be reported as delivered."""
    return bronze.select(
        F.col("customer_id").alias("source_id"),
        parse_integer("customer_id", "bigint").alias("customer_id"),
        "name",
        strip_chars("tax_id", ".-").alias("tax_id"),
        parse_mixed_date("birth_date").alias("birth_date"),
        "gender_raw",
        "email",
        clean_phone("phone").alias("phone"),
        "city",
        "state",
        parse_decimal("monthly_income", MONEY).alias("monthly_income"),
        parse_integer("credit_score", "int").alias("credit_score"),
        "registered_at",
        "customer_status",
        gender_code("gender_raw").alias("gender"),
        *[c for c in ("batch_no", "landed_at") if c in bronze.columns],
    )


def customer_rules() -> dict[str, Column]:
    """Silver customer rules, each true when the row breaks it."""
    return {
        "customer_id_invalid": F.col("customer_id").isNull(),
        "email_invalid": F.col("email").isNull() | ~F.col("email").endswith(ACCEPTED_EMAIL_SUFFIX),
        "gender_unmapped": F.col("gender") == F.lit(UNMAPPED_GENDER),
    }


def split_customers(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned valid customers, and cleaned rejected ones with reasons."""
    return split(clean_customers(bronze), customer_rules())


def customer_history(rows: DataFrame, last_batch: int | None = None, numbered: bool = True) -> DataFrame:
    """Type-2 customer history from normalised bronze rows, one per
    (customer_id, batch_no), as delivered in every batch up to ``last_batch``.

    A customer missing from a batch keeps its bronze row, so only the rows a
    batch delivers can change anything. Over each customer's valid rows in
    batch order, a version starts where the tracked columns differ
    (NULL equals NULL) from the previous valid row; it closes at the landing
    time of the customer's next version. Surrogate keys follow
    (batch, customer_id), which continues each batch's keys after the
    previous maximum; without ``numbered`` they are left out, which saves a sort
    of all versions. Windows here are per customer and hold at most one row
    per batch.
    """
    if last_batch is not None:
        rows = rows.where(F.col("batch_no") <= F.lit(last_batch))
    valid, _ = split(clean_customers(rows), customer_rules())
    # Several delivered ids can read as one number ("7", "07"): keep one per batch.
    valid = first_per_key(valid, ["customer_id", "batch_no"], ["source_id"])
    keyed = history_from_snapshots(valid, ["customer_id"], "batch_no", TRACKED, "landed_at", "customer_sk" if numbered else None)
    columns = [c for c in DIM_CUSTOMER if numbered or c != "customer_sk"]
    return keyed.withColumn("row_hash", row_hash(TRACKED)).select(*columns)


def apply_customer_batch(
    history: DataFrame | None, bronze: DataFrame, as_of: Column, cleared: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Apply the bronze customer table after one batch to the history with
    the ``scd2`` merge: close changed versions and add new ones in one plan.
    ``cleared`` removes values that the history must not hold from valid rows."""
    valid, _ = split_customers(bronze)
    valid = cleared(first_per_key(valid, ["customer_id"], ["source_id"]))
    source = valid.select(*[c for c in DIM_CUSTOMER if c not in ("closed_at", "is_current", "customer_sk", "row_hash")])
    out = scd2(
        history,
        source,
        keys=["customer_id"],
        tracked=TRACKED,
        as_of=as_of,
        sk="customer_sk",
        closed_at="closed_at",
        is_current="is_current",
        hash_col="row_hash",
    )
    return out.select(*DIM_CUSTOMER)


# ---------------------------------------------------------------- accounts and cards

def dim_account(bronze_accounts: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Eight descriptive account columns, typed; insert-only."""
    dim = bronze_accounts.select(
        "account_id",
        "account_type",
        "branch",
        F.col("account_number").cast("string").alias("account_number"),
        parse_date("opened_on").alias("opened_on"),
        parse_date("closed_on").alias("closed_on"),
        "account_status",
        "bank_code",
    )
    return insert_new(previous, dim, ["account_id"]).select(*DIM_ACCOUNT)


def dim_card(first_cards: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Seven typed card columns from each card's first delivered version;
    ids that are not integers are dropped; insert-only."""
    dim = first_cards.select(
        parse_integer("card_id", "bigint").alias("card_id"),
        "card_type",
        "brand",
        parse_date("issued_on").alias("issued_on"),
        parse_date("expires_on").alias("expires_on"),
        "card_status",
        parse_boolean("is_international").alias("is_international"),
    ).where(F.col("card_id").isNotNull())
    dim = first_per_key(dim, ["card_id"])
    return insert_new(previous, dim, ["card_id"]).select(*DIM_CARD)


# ---------------------------------------------------------------- calendar

def dim_date(
    spark: SparkSession,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    origin: str = DEFAULT_ORIGIN,
    previous: DataFrame | None = None,
) -> DataFrame:
    """One row per day with its key (days since ``origin`` plus one), text
    parts, semester and weekend flag; insert-only by date."""
    days = date_series(spark, start, end, "date")
    parts = date_parts("date")
    flags = date_flags("date")
    cal = days.select(
        "date",
        date_key("date", origin).alias("date_sk"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        parts["quarter"].alias("quarter"),
        flags["semester"].alias("semester"),
        parts["month_name"].alias("month_name"),
        parts["day_name"].alias("day_name"),
        flags["is_weekend"].alias("is_weekend"),
    )
    return insert_new(previous, cal, ["date"])


# ---------------------------------------------------------------- fact

def with_date_key(txns: DataFrame) -> DataFrame:
    """Adds ``date_sk``, the calendar key of the date as written in ``txn_time``;
    NULL outside the calendar. The text is read in a step of its own, as the key
    uses the date several times."""
    dated = txns.withColumn("_day", local_date("txn_time"))
    return dated.withColumn("date_sk", date_key("_day", DEFAULT_ORIGIN, CALENDAR_START, CALENDAR_END)).drop("_day")


def amount_rules() -> dict[str, Column]:
    return positive("amount", "amount_not_positive")


def card_per_account(bronze_cards: DataFrame, fan_out: bool = False) -> DataFrame:
    """Cards keyed by the numeric account id whose text they name.

    A card's account id is text; it matches an account only when it is the
    account number written plainly, so it is compared as a number only after
    checking that it reads back as the same text. Without ``fan_out`` each
    account keeps its lowest card id.
    """
    acct = F.col("account_id").try_cast("bigint")
    cards = bronze_cards.where(F.col("card_id").isNotNull()).select(
        F.when(acct.cast("string") == F.col("account_id"), acct).alias("account_id"),
        F.col("card_id").try_cast("bigint").alias("card_id"),
        F.col("card_id").alias("card_text"),
        parse_decimal("card_limit_used").alias("card_limit_used"),
        parse_decimal("card_limit").alias("card_limit"),
    ).where(F.col("account_id").isNotNull())
    if not fan_out:
        cards = first_per_key(cards, ["account_id"], ["card_id", "card_text"])
    return cards.drop("card_text")


def fact_rows(bronze_txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bronze transactions on the amount rule, before any join."""
    return split(bronze_txns, amount_rules())


def _own_columns() -> list[str | Column]:
    """What the fact takes from the transaction itself, once it has its date key."""
    return [
        "txn_id",
        "account_id",
        "date_sk",
        "dest_account_id",
        "channel",
        "category",
        "description",
        "txn_city",
        "txn_type",
        "txn_status",
        as_money("amount").alias("amount"),
    ]


def payments(valid_txns: DataFrame) -> DataFrame:
    """The fact's rows without what accounts and cards add to them, for
    reports that need no look-up."""
    return with_date_key(valid_txns).select(*_own_columns())


def fact_transaction(
    bronze_txns: DataFrame,
    bronze_accounts: DataFrame,
    bronze_cards: DataFrame,
    previous: DataFrame | None = None,
    fan_out: bool = False,
    hot_share: float | None = 0.01,
    carry: tuple[str, ...] = (),
    hot: list | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The transaction fact and its rejected rows.

    Transactions with a NULL, NaN, zero or negative amount are rejected
    first, so the joins only carry loadable rows. Each remaining transaction
    gets its account's owner, balance and limit and its account's card (the
    lowest card id, or every card with ``fan_out``). Both lookups join on the
    account id; accounts paying at least ``hot_share`` of the transactions
    are served from a broadcast of their few dimension rows, the rest by a
    shuffle join. ``hot`` may pass those accounts in (for instance found on
    the raw feed, which costs one column scan); otherwise they are counted
    here. The date key is arithmetic on the date as written, so the calendar
    needs no join. Insert-only against ``previous``.
    """
    valid, rejected = fact_rows(bronze_txns)
    own = with_date_key(valid).select(*_own_columns(), *carry)
    fact = with_look_ups(own, bronze_accounts, bronze_cards, fan_out, hot_share, hot)
    if previous is not None:
        fact = insert_new(previous, fact, ["txn_id"])  # a transaction comes with all its cards at once
    return fact.select(*FACT, *carry), rejected


def with_look_ups(
    own: DataFrame,
    bronze_accounts: DataFrame,
    bronze_cards: DataFrame,
    fan_out: bool = False,
    hot_share: float | None = 0.01,
    hot: list | None = None,
) -> DataFrame:
    """``payments`` with what their accounts and cards add to the fact."""
    accounts = bronze_accounts.select(
        "account_id",
        "customer_id",
        as_money("balance").alias("balance"),
        as_money("credit_limit").alias("credit_limit"),
    )
    cards = card_per_account(bronze_cards, fan_out)
    if hot is None:
        hot = hot_keys(own.select("account_id"), "account_id", hot_share) if hot_share else []
    return enrich_all(
        own,
        [(accounts, ["customer_id", "balance", "credit_limit"]), (cards, ["card_id", "card_limit_used", "card_limit"])],
        "account_id",
        hot=hot,
    )


def amount_reason(c: str | Column = "amount") -> Column:
    """Why an amount is rejected: NULL, NaN, or zero/negative."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.isNull(), F.lit("amount_null"))
        .when(F.isnan(col), F.lit("amount_nan"))
        .when(col <= 0, F.lit("amount_not_positive"))
    )


__all__ = [
    "REASONS",
    "TRACKED",
    "clean_customers",
    "customer_rules",
    "split_customers",
    "customer_history",
    "apply_customer_batch",
    "dim_account",
    "dim_card",
    "dim_date",
    "card_per_account",
    "fact_transaction",
    "amount_reason",
]


ACCOUNT_TRACKED = ["balance", "credit_limit", "account_status"]


def account_history(account_feed: DataFrame) -> DataFrame:
    """Type-2 history of account balance, limit and status over register
    batches, which the insert-only account table does not keep."""
    rows = account_feed.where(F.col("account_id").isNotNull()).withColumn("account_status", F.upper("account_status"))
    rows = first_per_key(rows, ["account_id", "batch_no"])
    typed = rows.select(
        "account_id",
        "customer_id",
        as_money("balance").alias("balance"),
        as_money("credit_limit").alias("credit_limit"),
        "account_status",
        "batch_no",
        "landed_at",
    )
    hist = history_from_snapshots(typed, ["account_id"], "batch_no", ACCOUNT_TRACKED, "landed_at", "account_sk")
    return hist.select(
        "account_sk", "account_id", "customer_id", "balance", "credit_limit", "account_status",
        F.col("landed_at").alias("valid_from"), "closed_at", "is_current",
    )
