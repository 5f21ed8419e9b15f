"""Money that comes back to its sender through one or two other accounts.

Cycles are found among pairs of accounts first and filled with payments only
then, so the many payments of a busy account never meet each other in vain.
Three accounts that all pay each other are found from the one with the fewest
partners: with ``m`` pairs, no account is asked for more than about ``sqrt(2m)``
of them, however busy another one is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_from_key
from ledgerline.plans.lakehouse import Lakehouse
from ledgerline.session import materialize


def _triangles(pairs: DataFrame) -> DataFrame:
    """Every three accounts that are linked with each other, once, as ``x``, ``y``, ``z``."""
    links = materialize(pairs.select(F.least("sender", "receiver").alias("a"), F.greatest("sender", "receiver").alias("b")).distinct())
    partners = links.select(F.explode(F.array("a", "b")).alias("account")).groupBy("account").agg(F.count(F.lit(1)).alias("n"))
    ranked = links.join(partners.select(F.col("account").alias("a"), F.col("n").alias("na")), "a").join(partners.select(F.col("account").alias("b"), F.col("n").alias("nb")), "b")
    fewer = F.struct("na", "a") < F.struct("nb", "b")
    outward = materialize(ranked.select(F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("x"), F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("y")))
    wedges = outward.join(outward.select("x", F.col("y").alias("z")), "x").where(F.col("y") < F.col("z"))
    return wedges.join(links.select(F.col("a").alias("y"), F.col("b").alias("z")), ["y", "z"], "left_semi")


def _legs(transfers: DataFrame, sender: str, receiver: str, leg: str) -> DataFrame:
    return transfers.select(F.col("sender").alias(sender), F.col("receiver").alias(receiver), *[F.col(c).alias(f"{c}_{leg}") for c in ("txn_id", "date_sk", "amount")])


def round_trips(transfers: DataFrame) -> DataFrame:
    """Chains of two or three ``transfers`` (``txn_id``, ``sender``, ``receiver``,
    ``date_sk``, ``amount``) that end at their first sender, none earlier than
    the one before. Chains of three pass through two different accounts."""
    transfers = materialize(transfers.where(F.col("sender") != F.col("receiver")))
    pairs = materialize(transfers.groupBy("sender", "receiver").agg(F.min("date_sk").alias("first"), F.max("date_sk").alias("last")))

    def between(sender: str, receiver: str) -> DataFrame:
        return pairs.select(F.col("sender").alias(sender), F.col("receiver").alias(receiver), F.col("first").alias(f"first_{sender}"), F.col("last").alias(f"last_{sender}"))

    returned = between("a", "b").join(between("b", "a"), ["a", "b"]).where("first_a <= last_b").select("a", "b")
    two = _legs(transfers, "a", "b", "1").join(returned, ["a", "b"], "left_semi").join(_legs(transfers, "b", "a", "3"), ["a", "b"]).where("date_sk_3 >= date_sk_1")
    two = two.withColumns({"txn_id_2": F.lit(None).cast("string"), "amount_2": F.lit(None).cast("decimal(18,2)")})

    # Either way round, and from each of the three accounts.
    orders = F.array(*[F.struct(F.col(p).alias("a"), F.col(q).alias("b"), F.col(r).alias("c")) for p, q, r in ("xyz", "yzx", "zxy", "xzy", "zyx", "yxz")])
    cycles = _triangles(pairs).select(F.inline(orders)).join(between("a", "b"), ["a", "b"]).join(between("b", "c"), ["b", "c"]).join(between("c", "a"), ["c", "a"])
    cycles = cycles.where("first_a <= last_b AND first_b <= last_c AND first_a <= last_c").select("a", "b", "c")
    three = cycles.join(_legs(transfers, "a", "b", "1"), ["a", "b"]).join(_legs(transfers, "b", "c", "2"), ["b", "c"]).where("date_sk_2 >= date_sk_1")
    three = three.join(_legs(transfers, "c", "a", "3"), ["c", "a"]).where("date_sk_3 >= date_sk_2")

    columns = [F.col("a").alias("account_id"), "txn_id_1", "txn_id_2", "txn_id_3", "date_sk_1", "date_sk_3", F.least("amount_1", "amount_2", "amount_3").alias("smallest_amount")]
    return two.select(*columns).unionByName(three.select(*columns))


def transfer_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Completed transfers that return to their sender, for money-laundering review."""
    done = Lakehouse(spark, root).completed_payments().where(F.col("date_sk").isNotNull() & F.col("dest_account_id").isNotNull())
    trips = round_trips(done.select("txn_id", F.col("account_id").alias("sender"), F.col("dest_account_id").alias("receiver"), "date_sk", "amount"))
    return trips.select(
        "account_id",
        F.col("txn_id_1").alias("first_txn_id"),
        F.col("txn_id_2").alias("via_txn_id"),
        F.col("txn_id_3").alias("last_txn_id"),
        date_from_key("date_sk_1").alias("first_date"),
        date_from_key("date_sk_3").alias("last_date"),
        "smallest_amount",
    )
