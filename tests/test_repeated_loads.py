"""Loads that are repeated, split or fed from folders lose and repeat nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.history import scd2
from ledgerline.operators.merge import DuplicateKeyError, upsert
from ledgerline.plans.reports import anomaly_scores
from ledgerline.plans.silver import fact_transaction
from ledgerline.plans.lakehouse import Lakehouse
from ledgerline.streaming import transactions as streams

from tests.helpers import data_dir, normalized


def test_streams_read_a_folder_of_part_files(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("account_feed", "card_feed"):
        os.symlink(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    feed = spark.read.parquet(f"{source}/txn_feed.parquet").withColumn("quarter", F.quarter("ingested_at") + 4 * (F.year("ingested_at") > 2024).cast("int"))
    for quarter in range(1, 6):  # four or more micro-batches in order of arrival
        feed.where(F.col("quarter") == quarter).drop("quarter").coalesce(1).write.mode("append").parquet(f"{tmp_path}/txn_feed.parquet")
    for job in (streams.stream_bronze_transactions, streams.stream_city_activity, streams.stream_transaction_quarantine):
        assert normalized(job(spark, str(tmp_path)).collect()) == normalized(job(spark, source).collect()), job.__name__


def test_merges_refuse_repeated_source_keys(spark):
    twice = spark.createDataFrame([(1, "a"), (1, "b")], "id int, city string")
    with pytest.raises(DuplicateKeyError):
        upsert(None, twice, ["id"])
    with pytest.raises(DuplicateKeyError):
        scd2(None, twice, ["id"], ["city"], F.lit("2024-01-01"))


def test_fan_out_fact_rerun_adds_nothing(spark):
    lake = Lakehouse(spark, data_dir("sf0.001"))
    tables = lake.bronze_txns, lake.bronze_accounts, lake.bronze_cards
    first = fact_transaction(*tables, fan_out=True)[0].checkpoint()
    assert fact_transaction(*tables, previous=first, fan_out=True)[0].count() == first.count()


def test_anomalies_stand_out_from_constant_amounts(spark):
    rows = [(f"t{i}", 1, 100.0) for i in range(20)] + [("spike", 1, 90000.0), ("one", 2, 5.0), ("two a", 3, 5.0), ("two b", 3, 9.0)]
    got = {r["txn_id"]: r for r in anomaly_scores(spark.createDataFrame(rows, "txn_id string, account_id long, amount double")).collect()}
    assert got["spike"]["is_anomaly"] and not any(got[x]["is_anomaly"] for x in ("t0", "one", "two a"))
    assert got["one"]["z_score"] is None and got["two a"]["z_score"] is None
