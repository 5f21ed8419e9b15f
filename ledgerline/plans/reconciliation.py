"""Figures that deliveries revise: daily totals as corrected copies arrive,
balances between register deliveries, and card limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_from_key
from ledgerline.functions.parse import as_money, epoch_micros_wall, local_date, parse_decimal
from ledgerline.operators.dedup import first_per_key
from ledgerline.plans.feeds import CARD_COLUMNS, TXN_COLUMNS
from ledgerline.plans.lakehouse import Lakehouse

TOTAL = "decimal(28,2)"


def counting_copies(records: DataFrame) -> DataFrame:
    """For each transaction and delivery that changes it, the copy that counts from
    then on: the newest one, pending copies only while there is no other.

    Each delivery is first reduced to its best final and best pending copy, so a
    record repeated any number of times meets the ordered step as two rows at
    most per delivery.
    """
    keyed = records.where(F.col("txn_id").isNotNull() & F.col("account_id").isNotNull())
    final = F.coalesce(F.upper("txn_status") != "PENDENTE", F.lit(True))
    copies = first_per_key(keyed.select(*TXN_COLUMNS, "batch_no", "ingested_at", final.alias("final")), ["txn_id", "batch_no", "final"], [(epoch_micros_wall("ingested_at"), "desc")])
    counts = F.coalesce((F.upper("txn_status") == "CONCLUIDA") & (F.col("amount") > 0) & ~F.isnan("amount"), F.lit(False))
    day = F.when(counts, local_date("txn_time"))
    copies = copies.select("txn_id", "batch_no", "final", F.struct(day.alias("day"), F.when(day.isNotNull(), as_money("amount")).alias("amount")).alias("copy"))
    per_batch = copies.groupBy("txn_id", "batch_no").agg(
        F.max(F.when(F.col("final"), F.col("copy"))).alias("final"), F.max(F.when(~F.col("final"), F.col("copy"))).alias("pending")
    )
    so_far = Window.partitionBy("txn_id").orderBy("batch_no")
    newest = [F.last(name, ignorenulls=True).over(so_far) for name in ("final", "pending")]
    return per_batch.select("txn_id", "batch_no", F.coalesce(*newest).alias("copy"))


def daily_total_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each day's completed spending after every delivery that revised it: a newer
    copy of a transaction takes back what the older one added."""
    copies = counting_copies(Lakehouse(spark, root).feeds.txns)
    before = F.lag("copy").over(Window.partitionBy("txn_id").orderBy("batch_no"))
    changes = copies.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("copy")))
    moved = F.array(
        F.struct(F.col("copy.day").alias("txn_date"), F.lit(1).alias("n"), F.col("copy.amount").cast(TOTAL).alias("amount")),
        F.struct(F.col("before.day").alias("txn_date"), F.lit(-1).alias("n"), (-F.col("before.amount")).cast(TOTAL).alias("amount")),
    )
    moved = changes.select("batch_no", F.inline(moved)).where(F.col("txn_date").isNotNull())
    changed = moved.groupBy("txn_date", "batch_no").agg(F.sum("n").alias("n"), F.sum("amount").cast(TOTAL).alias("amount_change"))
    so_far = Window.partitionBy("txn_date").orderBy("batch_no")  # one row per delivery
    return changed.where((F.col("n") != 0) | (F.col("amount_change") != 0)).select(
        "txn_date",
        "batch_no",
        F.sum("n").over(so_far).alias("txn_count"),
        F.sum("amount_change").over(so_far).cast(TOTAL).alias("total_amount"),
        "amount_change",
    )


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """How far completed transactions explain the change of each account's balance
    from one register delivery to the next.

    Money in and out is summed per account and day first, so the busiest account
    meets its periods as one row per day.
    """
    lh = Lakehouse(spark, root)
    rows = first_per_key(lh.feeds.accounts.where(F.col("account_id").isNotNull()), ["account_id", "batch_no"])
    by_batch = Window.partitionBy("account_id").orderBy("batch_no")
    periods = rows.select("account_id", "batch_no", as_money("balance").alias("closing_balance"), F.to_date("landed_at").alias("ends"))
    periods = periods.withColumns(
        {"opening_balance": F.lag("closing_balance").over(by_batch), "begins": F.lag("ends").over(by_batch), "_earlier": F.lag("batch_no").over(by_batch)}
    ).where(F.col("_earlier").isNotNull())

    income, none = F.coalesce(F.col("txn_type") == "CREDITO", F.lit(False)), F.lit(0).cast("decimal(18,2)")
    sides = F.array(
        F.struct("account_id", F.when(income, F.col("amount")).otherwise(none).alias("money_in"), F.when(income, none).otherwise(F.col("amount")).alias("money_out")),
        F.struct(F.col("dest_account_id").alias("account_id"), F.col("amount").alias("money_in"), none.alias("money_out")),
    )
    daily = lh.completed_payments().where(F.col("date_sk").isNotNull()).select(date_from_key("date_sk").alias("day"), F.inline(sides))
    daily = daily.where(F.col("account_id").isNotNull()).groupBy("account_id", "day").agg(F.sum("money_in").alias("money_in"), F.sum("money_out").alias("money_out"))

    within = (F.col("p.account_id") == F.col("d.account_id")) & (F.col("day") >= F.col("begins")) & (F.col("day") < F.col("ends"))
    joined = periods.alias("p").join(daily.alias("d"), within, "left")
    total = {name: F.coalesce(F.sum(name), F.lit(0)).cast(TOTAL).alias(name) for name in ("money_in", "money_out")}
    sums = joined.groupBy("p.account_id", "batch_no", "opening_balance", "closing_balance").agg(*total.values())
    change = F.col("closing_balance") - F.col("opening_balance")
    return sums.withColumn("unexplained", (change - F.col("money_in") + F.col("money_out")).cast("decimal(30,2)"))


def card_limit_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose limit or status differs from the delivery before, with both values."""
    feed = Lakehouse(spark, root).feeds.cards.where(F.col("card_id").isNotNull())
    rows = first_per_key(feed.select(*CARD_COLUMNS, "batch_no", "landed_at"), ["card_id", "batch_no"])
    rows = rows.select("card_id", "batch_no", parse_decimal("card_limit").alias("limit_after"), F.upper("card_status").alias("status_after"))
    by_batch = Window.partitionBy("card_id").orderBy("batch_no")
    rows = rows.withColumns(
        {
            "previous_batch_no": F.lag("batch_no").over(by_batch),
            "limit_before": F.lag("limit_after").over(by_batch),
            "status_before": F.lag("status_after").over(by_batch),
        }
    )
    same = F.col("limit_before").eqNullSafe(F.col("limit_after")) & F.col("status_before").eqNullSafe(F.col("status_after"))
    return rows.where(F.col("previous_batch_no").isNotNull() & ~same).select(
        "card_id", "batch_no", "previous_batch_no", "limit_before", "limit_after", "status_before", "status_after"
    )


def channel_daily_mix(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and amounts per day and channel, with their share of the day."""
    dated = Lakehouse(spark, root).payments.where(F.col("date_sk").isNotNull())
    sums = dated.groupBy("date_sk", "channel").agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(TOTAL).alias("total_amount"))
    day = Window.partitionBy("date_sk")  # one row per channel
    return sums.select(
        date_from_key("date_sk").alias("txn_date"),
        "channel",
        "txn_count",
        "total_amount",
        (F.col("txn_count") / F.sum("txn_count").over(day)).alias("txn_share"),
        (F.col("total_amount").cast("double") / F.sum("total_amount").over(day).cast("double")).alias("amount_share"),
    )
