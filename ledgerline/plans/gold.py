"""Gold reports over the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_current
from ledgerline.operators.ranking import top_k_by_value
from ledgerline.session import materialize

COMPLETED = "CONCLUIDA"
ACTIVE_CARD = "ATIVO"
WEEKEND_LABEL = "weekend"
WEEKDAY_LABEL = "weekday"


def city_activity(fact: DataFrame) -> DataFrame:
    """Completed transactions per city and type. Cities compare exactly as
    stored; a NULL type forms its own group and counts 0."""
    return (
        fact.where(F.col("txn_status") == F.lit(COMPLETED))
        .groupBy("txn_city", "txn_type")
        .agg(F.count("txn_type").alias("txn_count"))
    )


def weekend_spend(fact: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Amount per current customer name and weekend flag, every status.

    Facts join the current customer versions (facts without one drop out)
    and the calendar (dates outside it give a NULL flag, labelled weekday).
    Customers sharing a name merge. Amounts are first summed per customer
    and day, so a customer who pays a large share of all transactions meets
    the customer table as a few rows; the calendar is one row per day of a
    bounded range and is broadcast.
    """
    per_day = fact.groupBy("customer_id", "date_sk").agg(F.sum("amount").alias("_amount"))
    current = customers.select("customer_id", "name", "is_current")
    joined = join_current(per_day, current, ["customer_id"])
    cal = F.broadcast(calendar.select("date_sk", "is_weekend"))
    with_days = joined.join(cal, "date_sk", "left")
    return (
        with_days.groupBy("name", "is_weekend")
        .agg(F.sum("_amount").cast("decimal(28,2)").alias("total_amount"))
        .withColumn(
            "day_label",
            F.when(F.col("is_weekend"), F.lit(WEEKEND_LABEL)).otherwise(F.lit(WEEKDAY_LABEL)),
        )
    )


def top_card_limits(fact: DataFrame, cards: DataFrame, k: int = 2, per_card: bool = False) -> DataFrame:
    """Fact rows (or, with ``per_card``, distinct cards) of active cards
    ranked by limit within brand, numerically descending, NULLs last; ranks
    ``1..k`` kept, ties included, so a busy card repeats at transaction grain.

    Fact rows are counted per card and part of the input, which combines map-side,
    and active cards are ranked from those counts (``top_k_by_value``). The
    counts of winning cards then turn into rows again, so the fact is read once
    and no task repeats more rows than a part of the input held.
    """
    part = F.spark_partition_id().alias("_part")
    counts = fact.where(F.col("card_id").isNotNull()).select("card_id", "card_limit", part)
    counts = materialize(counts.groupBy("card_id", "card_limit", "_part").agg(F.count(F.lit(1)).alias("_n")))
    active = cards.where(F.col("card_status") == F.lit(ACTIVE_CARD)).select("card_id", "brand")
    ranked = counts.groupBy("card_id", "card_limit").agg(F.sum("_n").alias("_rows")).join(active, "card_id")
    if per_card:
        return top_k_by_value(ranked, ["brand"], "card_limit", k, "rn").select("brand", "card_id", "card_limit", "rn")
    winners = top_k_by_value(ranked, ["brand"], "card_limit", k, "rn", weight="_rows")
    winners = winners.select(F.col("card_id").alias("_card"), F.col("card_limit").alias("_limit"), "brand", "rn")
    rows = counts.join(winners, (F.col("card_id") == F.col("_card")) & F.col("card_limit").eqNullSafe(F.col("_limit")))
    return rows.select("brand", "card_limit", "rn", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("col")


def city_activity_from_records(records: DataFrame) -> DataFrame:
    """The transaction slice of the load on bare records
    ``(txn_id, account_id, txn_type, amount, txn_status, txn_city)``: keep
    rows with both keys, one row per id (first by the other fields, NULLs
    last), positive amounts and completed status; count per city and type."""
    from ledgerline.operators.dedup import first_per_key

    cols = ["txn_id", "account_id", "txn_type", "amount", "txn_status", "txn_city"]
    keyed = records.select(*cols).where(F.col("txn_id").isNotNull() & F.col("account_id").isNotNull())
    first = first_per_key(keyed, ["txn_id"])
    amt = F.col("amount")
    loadable = first.where(amt.isNotNull() & ~F.isnan(amt) & (amt > 0))
    return city_activity(loadable)
