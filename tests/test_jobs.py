"""Jobs without reference SQL: checked against exact counts, brute force,
planted anomalies and round trips through storage."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.operators.profiling import approx_distinct_by, profile
from ledgerline.plans import loads, reports
from tests.helpers import data_dir


def test_anomaly_scores_find_planted_outliers(spark):
    rnd = random.Random(1)
    rows = []
    for acct in range(20):
        base = 50 + 40 * acct
        for i in range(60):
            rows.append((f"t{acct}-{i}", acct, round(base * rnd.lognormvariate(0, 0.2), 2)))
    planted = {f"x{acct}" for acct in range(0, 20, 4)}
    for acct in range(0, 20, 4):
        rows.append((f"x{acct}", acct, 500.0 * (50 + 40 * acct)))
    fact = spark.createDataFrame(rows, "txn_id string, account_id long, amount double").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)")
    )
    scored = reports.anomaly_scores(fact)
    flagged = {r.txn_id for r in scored.where("is_anomaly").collect()}
    assert planted <= flagged
    # Held-out check: ordinary rows are rarely flagged.
    assert len(flagged - planted) <= 0.02 * len(rows)


def test_approx_distinct_within_bounds_and_exact_when_small(spark):
    txns = spark.read.parquet(f"{data_dir('sf0.01')}/txn_feed.parquet").where("account_id IS NOT NULL")
    est = {r.txn_city: (r.rows, r.accounts) for r in approx_distinct_by(txns, ["txn_city"], "account_id", "rows", "accounts").collect()}
    exact = {
        r.txn_city: (r.rows, r.accounts)
        for r in txns.groupBy("txn_city").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("account_id").alias("accounts")).collect()
    }
    assert est.keys() == exact.keys()
    for city, (rows, accounts) in exact.items():
        assert est[city][0] == rows
        if accounts < 100:
            assert est[city][1] == accounts
        else:
            assert abs(est[city][1] - accounts) <= 0.05 * accounts


def test_approx_profile_close_to_exact(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.01')}/txn_feed.parquet")
    exact = {r.column_name: r for r in profile(feed, "txn_feed", exact=True).collect()}
    approx = {r.column_name: r for r in profile(feed, "txn_feed", exact=False).collect()}
    for col, e in exact.items():
        a = approx[col]
        assert (a.row_count, a.null_count) == (e.row_count, e.null_count)
        if e.distinct_count < 100:
            assert a.distinct_count == e.distinct_count
        else:
            assert abs(a.distinct_count - e.distinct_count) <= 0.05 * e.distinct_count


def test_schema_evolution_round_trip(spark, tmp_path):
    root = data_dir("sf0.001")
    out = loads.schema_evolution_append(spark, root, table_path=str(tmp_path / "fact"))
    fact = loads.fact_transaction(spark, root)
    bronze = loads.bronze_transactions(spark, root).select("txn_id", "batch_no")
    assert out.count() == fact.count()
    joined = out.join(bronze, "txn_id")
    assert joined.where("batch_no <= 26 AND ingested_at IS NOT NULL").count() == 0
    assert joined.where("batch_no > 26 AND ingested_at IS NULL").count() == 0


def test_partitioned_fact_reads_back_whole(spark, tmp_path):
    root = data_dir("sf0.001")
    report = loads.fact_partitioned_by_month(spark, root, table_path=str(tmp_path / "by_month"))
    fact = loads.fact_transaction(spark, root)
    totals = report.agg(F.sum("row_count"), F.sum("total_amount")).first()
    want = fact.agg(F.count(F.lit(1)), F.sum("amount")).first()
    assert totals[0] == want[0] and totals[1] == want[1]
