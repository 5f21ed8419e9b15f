"""Load jobs: bronze tables, quarantines, silver dimensions and the fact.

Each public function takes ``(spark, root)``, where ``root`` is a folder
holding the four raw feeds, and returns the table the job produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import MONEY, as_money, parse_date, parse_decimal, parse_integer
from ledgerline.operators.dedup import first_per_key
from ledgerline.operators.rules import REASONS
from ledgerline.plans import bronze as B
from ledgerline.plans import silver as S
from ledgerline.plans.lakehouse import Lakehouse


def bronze_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer register after every batch: valid ids, normalised, upserted."""
    return Lakehouse(spark, root).bronze_customers


def bronze_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account register as first delivered: valid ids, status upper-cased."""
    return Lakehouse(spark, root).bronze_accounts


def bronze_cards(spark: SparkSession, root: str) -> DataFrame:
    """Card register after every batch: valid ids, normalised, upserted."""
    return Lakehouse(spark, root).bronze_cards


def bronze_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with both keys, first copy of each id, codes upper-cased."""
    return Lakehouse(spark, root).bronze_txns


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows rejected by each bronze and silver rule, per table, layer and reason."""
    lh = Lakehouse(spark, root)
    parts = []
    for table, rejected in lh.bronze_rejected.items():
        parts.append(rejected.select(F.lit(table).alias("table_name"), F.lit("bronze").alias("layer"), REASONS))
    parts.append(lh.customer_split[1].select(F.lit("customers").alias("table_name"), F.lit("silver").alias("layer"), REASONS))
    parts.append(lh.fact_rejected.select(F.lit("transactions").alias("table_name"), F.lit("silver").alias("layer"), REASONS))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return (
        tagged.select("table_name", "layer", F.explode(REASONS).alias("reason"))
        .groupBy("table_name", "layer", "reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )


def dim_customer_initial(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension from the first batch only: every version current."""
    return Lakehouse(spark, root).dim_customer_until(1)


def dim_customer_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 customer history over every delivered batch."""
    return Lakehouse(spark, root).dim_customer


def dim_customer_as_of_batch(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The customer dimension as it stood after batch ``k``: current rows."""
    hist = Lakehouse(spark, root).dim_customer_until(k)
    return hist.where(F.col("is_current")).select(
        "customer_id", "customer_sk", "email", "city", "customer_status", "monthly_income"
    )


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).dim_account


def dim_card(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).dim_card


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).dim_date


def fact_transaction(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).fact


def fact_transaction_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """The fact repeated once per card of the paying account."""
    return Lakehouse(spark, root).fact_fan_out()


def customer_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Customers the silver layer rejects, cleaned, with sorted reasons."""
    rejected = Lakehouse(spark, root).customer_split[1]
    return rejected.select(
        F.col("source_id").alias("customer_id"),
        "name",
        "email",
        "gender_raw",
        "gender",
        F.array_sort(REASONS).alias("reasons"),
    )


def fact_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Transactions the fact rejects for a missing, NaN or non-positive amount."""
    rejected = Lakehouse(spark, root).fact_rejected
    return rejected.select(
        "txn_id", "account_id", "amount", "txn_type", "txn_status", S.amount_reason("amount").alias("reason")
    )


def accounts_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Accounts kept current by upsert, so balances and closures follow the latest batch."""
    lh = Lakehouse(spark, root)
    latest = B.bronze_accounts_latest(lh.feeds.accounts)
    return latest.select(
        "account_id",
        "customer_id",
        as_money("balance").alias("balance"),
        as_money("credit_limit").alias("credit_limit"),
        "account_status",
        parse_date("closed_on").alias("closed_on"),
        "batch_no",
    )


def card_status_latest(spark: SparkSession, root: str) -> DataFrame:
    """Cards kept current by upsert: blocks, cancellations and limit changes show."""
    return card_latest_rows(Lakehouse(spark, root)).select(
        "card_id", "card_status", "card_limit", "card_limit_used", "over_limit", "batch_no"
    )


def card_latest_rows(lh: Lakehouse) -> DataFrame:
    cards = lh.bronze_cards.select(
        parse_integer("card_id", "bigint").alias("card_id"),
        "card_status",
        "brand",
        parse_decimal("card_limit", MONEY).alias("card_limit"),
        parse_decimal("card_limit_used", MONEY).alias("card_limit_used"),
        "batch_no",
    ).where(F.col("card_id").isNotNull())
    cards = first_per_key(cards, ["card_id"], [("batch_no", "desc")])
    return cards.withColumn("over_limit", F.col("card_limit_used") > F.col("card_limit"))


def incremental_fact_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery batch of the transaction feed: rows, rows missing a key,
    copies ignored, new ids, new ids rejected for their amount, and rows
    inserted into the fact.

    Applying batches in order is equivalent to knowing, for each id, the
    first batch that delivered it with both keys: that batch inserts it (or
    rejects it), and every other keyed row is ignored. So the report is a
    handful of grouped aggregations rather than a loop over batches.
    """
    lh = Lakehouse(spark, root)
    feed = lh.feeds.txns
    keyed = F.col("txn_id").isNotNull() & F.col("account_id").isNotNull()
    per_batch = feed.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(~keyed).cast("bigint").alias("missing_key"),
        F.count_if(keyed).cast("bigint").alias("_keyed"),
    )
    bronze = lh.bronze_txns.select("batch_no", "amount")
    amt = F.col("amount")
    bad = amt.isNull() | F.isnan(amt) | (amt <= 0)
    firsts = bronze.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("new_ids"),
        F.count_if(bad).cast("bigint").alias("rejected_amount"),
    )
    out = per_batch.join(firsts, "batch_no", "left").fillna(0, ["new_ids", "rejected_amount"])
    return out.select(
        "batch_no",
        "rows",
        "missing_key",
        (F.col("_keyed") - F.col("new_ids")).cast("bigint").alias("ignored"),
        "new_ids",
        "rejected_amount",
        (F.col("new_ids") - F.col("rejected_amount")).cast("bigint").alias("inserted"),
    )


def schema_evolution_append(
    spark: SparkSession, root: str, first_batch_max: int = 26, table_path: str | None = None
) -> DataFrame:
    """Write the fact of transactions first delivered up to batch
    ``first_batch_max``, append the rest with an added ``ingested_at``
    column, and read the table back with the merged schema: older rows read
    the new column as NULL."""
    from ledgerline.session import scratch_root
    from ledgerline.sources.sinks import append, read_merged

    lh = Lakehouse(spark, root)
    path = table_path or scratch_root(spark, "fact-evolve")
    # The lowest batch of an id survives, so later batches cannot change the early rows.
    early, _ = B.bronze_transactions(lh.feeds.txns.where(F.col("batch_no") <= F.lit(first_batch_max)))
    late = lh.bronze_txns.where(F.col("batch_no") > F.lit(first_batch_max))
    first, _ = S.fact_transaction(early, lh.bronze_accounts, lh.bronze_cards, hot=lh.hot_accounts)
    second, _ = S.fact_transaction(late, lh.bronze_accounts, lh.bronze_cards, carry=("ingested_at",), hot=lh.hot_accounts)
    append(first, path)
    append(second, path, evolve=True)
    return read_merged(spark, path).select("txn_id", "account_id", "amount", "date_sk", "ingested_at")


def fact_partitioned_by_month(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Write the fact into one folder per transaction month (rows without a
    date key share one folder) and report each folder's rows and total.
    Rewriting replaces only the months present in the written rows."""
    from pyspark.sql import types as T

    from ledgerline.functions.dates import date_from_key
    from ledgerline.session import scratch_root
    from ledgerline.sources.sinks import overwrite_partitions

    path = table_path or scratch_root(spark, "fact-by-month")
    fact = Lakehouse(spark, root).fact
    monthly = fact.withColumn("month", F.date_format(date_from_key("date_sk"), "yyyy-MM"))
    overwrite_partitions(monthly, path, ["month"])
    schema = T.StructType([*monthly.drop("month").schema.fields, T.StructField("month", T.StringType())])
    back = spark.read.schema(schema).parquet(path)
    return back.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )


def account_balance_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each account's balance, limit and status across
    register batches: one row per version with its validity start, closing
    time and a dense surrogate key."""
    return S.account_history(Lakehouse(spark, root).feeds.accounts)
