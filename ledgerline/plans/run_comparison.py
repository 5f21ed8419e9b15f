"""What changed in the silver tables from one run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.feeds import Feeds, load_feeds
from ledgerline.plans.lakehouse import Lakehouse

KEYS = {"dim_customer": "customer_sk", "dim_account": "account_id", "dim_card": "card_id", "fact_transaction": "txn_id"}


def differences(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """One row that compares two tables by ``key``, unique in both: rows ``added``,
    ``removed``, ``changed`` and ``unchanged``, and the ``changed_columns``.
    NULL equals NULL. Both tables are read once and meet once."""
    columns = sorted(c for c in later.columns if c != key)

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col(key).alias("key"), F.struct(*columns).alias(name))

    met = side(earlier, "before").join(side(later, "after"), "key", "full_outer")
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    differs = {c: both & ~F.col(f"before.`{c}`").eqNullSafe(F.col(f"after.`{c}`")) for c in columns}
    changed = F.greatest(F.lit(False), *differs.values())
    counts = met.agg(
        F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("after").isNull()).alias("removed"),
        F.count_if(changed).alias("changed"),
        F.count_if(both & ~changed).alias("unchanged"),
        *[F.count_if(condition).alias(f"_{c}") for c, condition in differs.items()],
    )
    names = F.array_compact(F.array(*[F.when(F.col(f"_{c}") > 0, F.lit(c)) for c in columns]))
    return counts.select("added", "removed", "changed", "unchanged", names.alias("changed_columns"))


def delivered_until(feeds: Feeds, cutoff: str) -> Feeds:
    """What had arrived by ``cutoff``, a UTC time."""
    until = F.lit(cutoff).cast("timestamp_ntz")
    registers = [table.where(F.col("landed_at") <= until) for table in (feeds.customers, feeds.accounts, feeds.cards)]
    return Feeds(*registers, feeds.txns.where(F.col("ingested_at") <= until))


def run_differences(spark: SparkSession, root: str, cutoff: str = "2024-06-30 00:00:00") -> DataFrame:
    """The silver tables as a run at ``cutoff`` left them against the latest ones."""
    feeds = load_feeds(spark, root)
    runs = [Lakehouse(spark, feeds=delivered_until(feeds, cutoff)), Lakehouse(spark, feeds=feeds)]
    out = None
    for name, key in KEYS.items():
        earlier, later = (getattr(run, "fact" if name == "fact_transaction" else name) for run in runs)
        row = differences(earlier, later, key).select(F.lit(name).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out
