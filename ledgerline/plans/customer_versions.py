"""Customers over time: the version behind each transaction, and returns from a
pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_from_key
from ledgerline.operators.joins import enrich
from ledgerline.plans.lakehouse import Lakehouse

VERSION_COLUMNS = ["customer_sk", "city", "monthly_income", "customer_status"]


def version_in_force(rows: DataFrame, versions: DataFrame, day: str, hot: list | None = None) -> DataFrame:
    """Add to each row the version of its ``customer_id`` that was in force on the
    date column ``day``: the earliest one not closed by the end of that day.

    A customer's versions, at most one per register delivery, travel as one
    array, so each row meets one row and picks from it. ``hot`` customers are
    served from a broadcast, the others by a shuffle join.
    """
    closed_on = F.to_date("closed_at").alias("closed_on")
    listed = versions.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct(*VERSION_COLUMNS, closed_on))).alias("_versions"))
    joined = enrich(rows, listed, "customer_id", ["_versions"], hot=hot)
    date = F.col(day)
    open_then = F.filter("_versions", lambda v: v["closed_on"].isNull() | (v["closed_on"] > date))
    chosen = joined.withColumn("_version", F.when(date.isNotNull(), F.get(open_then, F.lit(0))))
    return chosen.select(*rows.columns, *[F.col(f"_version.{c}").alias(c) for c in VERSION_COLUMNS])


def fact_customer_version(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with the version of its customer on the day it happened,
    so that old spending is judged by the city, income and status of its time."""
    lh = Lakehouse(spark, root)
    owners = lh.bronze_accounts.select("account_id", "customer_id")
    hot = []
    if lh.hot_accounts:
        rows = owners.where(F.col("account_id").isin(lh.hot_accounts) & F.col("customer_id").isNotNull())
        hot = [r["customer_id"] for r in rows.select("customer_id").distinct().collect()]  # owners of at most 100 accounts
    fact = enrich(lh.payments, owners, "account_id", ["customer_id"], hot=lh.hot_accounts)
    dated = fact.select("txn_id", date_from_key("date_sk").alias("txn_date"), "customer_id", "amount")
    out = version_in_force(dated, lh.dim_customer, "txn_date", hot)
    return out.select("txn_id", "txn_date", "customer_id", *VERSION_COLUMNS, "amount")


def customer_reactivation(spark: SparkSession, root: str) -> DataFrame:
    """Customers who became active again: each unbroken run of inactive or blocked
    versions that an active one follows, with the versions involved."""
    versions = Lakehouse(spark, root).dim_customer.select("customer_id", "customer_sk", "closed_at", F.trim("customer_status").alias("status"))
    # A customer has at most one version per register delivery.
    in_order = Window.partitionBy("customer_id").orderBy("customer_sk")
    paused = F.coalesce(F.col("status").isin("INATIVO", "BLOQUEADO"), F.lit(False))
    marked = versions.withColumn("paused", paused).withColumns(
        {
            "starts": F.when(F.col("paused") & ~F.lag("paused", 1, False).over(in_order), F.col("customer_sk")),
            "next_status": F.lead("status").over(in_order),
            "next_sk": F.lead("customer_sk").over(in_order),
        }
    )
    marked = marked.withColumn("first_paused_sk", F.last("starts", ignorenulls=True).over(in_order))
    return marked.where(F.col("paused") & (F.col("next_status") == "ATIVO")).select(
        "customer_id",
        "first_paused_sk",
        F.col("customer_sk").alias("last_paused_sk"),
        F.col("next_sk").alias("reactivated_sk"),
        F.col("status").alias("last_paused_status"),
        F.col("closed_at").alias("reactivated_at"),
    )
