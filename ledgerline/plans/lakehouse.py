"""The tables of one full load, built lazily from a folder of raw feeds.

``Lakehouse(spark, root)`` gives every bronze and silver table of loading all
deliveries in ``root`` at once. Each property is a lazy DataFrame: nothing
runs until a report or a writer asks for rows, and Catalyst prunes whatever
a report does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import hot_keys
from ledgerline.plans import bronze as B
from ledgerline.plans import silver as S
from ledgerline.plans.feeds import Feeds, load_feeds


HOT_SHARE = 0.01


class Lakehouse:
    def __init__(self, spark: SparkSession, root: str | None = None, feeds: Feeds | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.feeds = feeds if feeds is not None else load_feeds(spark, root, fmt)

    # bronze -------------------------------------------------------------
    @cached_property
    def _customers(self) -> tuple[DataFrame, DataFrame]:
        return B.bronze_customers(self.feeds.customers)

    @cached_property
    def _accounts(self) -> tuple[DataFrame, DataFrame]:
        return B.bronze_accounts(self.feeds.accounts)

    @cached_property
    def _cards(self) -> tuple[DataFrame, DataFrame]:
        return B.bronze_cards(self.feeds.cards)

    @cached_property
    def _txns(self) -> tuple[DataFrame, DataFrame]:
        return B.bronze_transactions(self.feeds.txns)

    @property
    def bronze_customers(self) -> DataFrame:
        return self._customers[0]

    @property
    def bronze_accounts(self) -> DataFrame:
        return self._accounts[0]

    @property
    def bronze_cards(self) -> DataFrame:
        return self._cards[0]

    @property
    def bronze_txns(self) -> DataFrame:
        return self._txns[0]

    @property
    def bronze_rejected(self) -> dict[str, DataFrame]:
        return {
            "customers": self._customers[1],
            "accounts": self._accounts[1],
            "cards": self._cards[1],
            "transactions": self._txns[1],
        }

    # silver -------------------------------------------------------------
    @cached_property
    def customer_rows(self) -> DataFrame:
        """Normalised customer rows, one per (customer_id, batch_no)."""
        return B.customer_rows(self.feeds.customers)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return S.customer_history(self.customer_rows)

    @cached_property
    def customer_versions(self) -> DataFrame:
        """The customer dimension without surrogate keys."""
        return S.customer_history(self.customer_rows, numbered=False)

    def dim_customer_until(self, last_batch: int) -> DataFrame:
        return S.customer_history(self.customer_rows, last_batch)

    @cached_property
    def customer_split(self) -> tuple[DataFrame, DataFrame]:
        return S.split_customers(self.bronze_customers)

    @cached_property
    def dim_account(self) -> DataFrame:
        return S.dim_account(self.bronze_accounts)

    @cached_property
    def first_cards(self) -> DataFrame:
        return B.first_cards(self.feeds.cards)

    @cached_property
    def dim_card(self) -> DataFrame:
        return S.dim_card(self.first_cards)

    @cached_property
    def dim_date(self) -> DataFrame:
        return S.dim_date(self.spark)

    @cached_property
    def hot_accounts(self) -> list:
        """Accounts paying at least 1% of delivered transactions, found on the
        raw feed's account column (a bounded list)."""
        return hot_keys(self.feeds.txns.select("account_id"), "account_id", HOT_SHARE)

    @cached_property
    def hot_cards(self) -> list:
        """Card ids the fact attributes to hot accounts (each account has one)."""
        if not self.hot_accounts:
            return []
        picks = S.card_per_account(self.bronze_cards).where(F.col("account_id").isin(list(self.hot_accounts)))
        return [r["card_id"] for r in picks.select("card_id").collect() if r["card_id"] is not None]

    @cached_property
    def fact(self) -> DataFrame:
        return S.fact_transaction(self.bronze_txns, self.bronze_accounts, self.bronze_cards, hot=self.hot_accounts)[0]

    @cached_property
    def payments(self) -> DataFrame:
        """The fact with the transactions' own columns only: no look-up runs."""
        return S.payments(S.fact_rows(self.bronze_txns)[0])

    @cached_property
    def fact_rejected(self) -> DataFrame:
        return S.fact_rows(self.bronze_txns)[1]

    def fact_fan_out(self) -> DataFrame:
        return S.fact_transaction(
            self.bronze_txns, self.bronze_accounts, self.bronze_cards, fan_out=True, hot=self.hot_accounts
        )[0]

    def completed_fact(self) -> DataFrame:
        return self.fact.where(F.col("txn_status") == F.lit("CONCLUIDA"))

    def completed_payments(self) -> DataFrame:
        return self.payments.where(F.col("txn_status") == F.lit("CONCLUIDA"))
