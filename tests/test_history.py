"""The customer history built in one plan equals applying the batches one at
a time with the scd2 merge, and its keys hold together."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans import bronze as B
from ledgerline.plans import silver as S
from ledgerline.plans.feeds import load_feeds
from ledgerline.plans.lakehouse import Lakehouse
from tests.helpers import data_dir


def _iterative(spark, root):
    feed = load_feeds(spark, root).customers
    batches = sorted(r[0] for r in feed.select("batch_no").distinct().collect())
    bronze, hist = None, None
    for b in batches:
        rows = feed.where(F.col("batch_no") == b)
        landed = rows.agg(F.max("landed_at")).first()[0]
        bronze = B.bronze_customers(rows, bronze)[0].checkpoint()
        hist = S.apply_customer_batch(hist, bronze, F.lit(landed)).checkpoint()
    return hist


def test_history_in_one_plan_equals_batch_by_batch(spark):
    root = data_dir("sf0.001")
    closed_form = Lakehouse(spark, root).dim_customer
    iterative = _iterative(spark, root).select(*closed_form.columns)
    assert closed_form.exceptAll(iterative).count() == 0
    assert iterative.exceptAll(closed_form).count() == 0


def test_history_keys_are_dense_and_one_current_per_customer(spark):
    hist = Lakehouse(spark, data_dir("sf0.001")).dim_customer
    n = hist.count()
    stats = hist.agg(F.max("customer_sk"), F.count_distinct("customer_sk")).first()
    assert stats[0] == n and stats[1] == n
    assert hist.groupBy("customer_id").agg(F.count_if("is_current").alias("c")).where("c != 1").count() == 0


def test_account_history_equals_batch_by_batch_scd2(spark):
    from ledgerline.functions.parse import as_money
    from ledgerline.operators.dedup import first_per_key
    from ledgerline.operators.history import scd2

    feed = load_feeds(spark, data_dir("sf0.001")).accounts
    got = S.account_history(feed)
    rows = first_per_key(
        feed.where("account_id IS NOT NULL").withColumn("account_status", F.upper("account_status")), ["account_id", "batch_no"]
    )
    hist = None
    for b in sorted(r[0] for r in rows.select("batch_no").distinct().collect()):
        batch = rows.where(F.col("batch_no") == b)
        landed = batch.agg(F.max("landed_at")).first()[0]
        snap = batch.select(
            "account_id", "customer_id", as_money("balance").alias("balance"),
            as_money("credit_limit").alias("credit_limit"), "account_status", F.col("landed_at").alias("valid_from"),
        )
        hist = scd2(hist, snap, ["account_id"], S.ACCOUNT_TRACKED, F.lit(landed), sk="account_sk").checkpoint()
    want = hist.select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
