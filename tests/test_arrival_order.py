"""Streams give the same rows whatever files the feed comes in, and bursts grow,
merge and survive a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.feeds import TXN_FEED
from ledgerline.streaming import transactions as streams
from tests.helpers import data_dir, normalized
from tests.test_deliveries import payment

JOBS = ["stream_bronze_transactions", "stream_city_activity", "stream_daily_spend_watermark", "stream_fact_enrichment", "stream_payment_bursts"]


@pytest.fixture(scope="module")
def shuffled(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shuffled")
    for name in ("customer_feed", "account_feed", "card_feed"):
        os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", folder / f"{name}.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/txn_feed.parquet").repartition(5, "txn_city").write.parquet(f"{folder}/txn_feed.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS)
def test_part_files_in_any_order(spark, shuffled, job):
    run = getattr(streams, job)
    assert normalized(run(spark, shuffled).collect()) == normalized(run(spark, data_dir("sf0.001")).collect())


def test_bursts_grow_and_merge_over_a_restart(spark, tmp_path):
    def deliver(number, *times):
        rows = [payment(f"{number}-{i}", account_id=account, txn_time=f"2024-01-06T{time}") for i, (account, time) in enumerate(times)]
        values = [tuple(row.get(field.name) for field in TXN_FEED) for row in rows]
        spark.createDataFrame(values, TXN_FEED).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        loader = streams.TransactionBatchLoader(f"{tmp_path}/out", ("bronze", "bursts"))  # as after a stop
        streams.run_stream(spark, streams.txn_stream(spark, f"{tmp_path}/feed"), loader, f"{tmp_path}/checkpoint")
        found = streams.current_bursts(spark, loader).collect()
        return sorted((r["account_id"], f"{r['started_at']:%H:%M:%S}", f"{r['ended_at']:%H:%M:%S}", r["txn_count"]) for r in found)

    first = deliver(1, (1, "10:00:00Z"), (1, "10:09:59Z"), (1, "07:19:58-03:00"), (1, "10:29:58Z"), (2, "10:00:00Z"), (2, "10:00:00Z"), (2, "10:00:00"))
    assert first == [(1, "10:00:00", "10:19:58", 3)]  # ten minutes apart is no longer together
    second = deliver(2, (2, "09:55:00Z"), (3, "10:00:00Z"))
    assert second == [(1, "10:00:00", "10:19:58", 3), (2, "09:55:00", "10:00:00", 3)]
    third = deliver(3, (1, "10:25:00Z"), (1, "10:35:00Z"))
    assert third == [(1, "10:00:00", "10:35:00", 6), (2, "09:55:00", "10:00:00", 3)]


def test_files_get_rising_times(spark, tmp_path):
    hours = [dt.datetime(2024, 1, 1, hour) for hour in (5, 3, 9, 1)]
    values = [tuple(payment(i, ingested_at=hour).get(field.name) for field in TXN_FEED) for i, hour in enumerate(hours)]
    streams.in_arrival_order(spark.createDataFrame(values, TXN_FEED).repartition(4), f"{tmp_path}/feed")
    parts = sorted((tmp_path / "feed").glob("part-*.parquet"), key=lambda part: part.stat().st_mtime)
    latest = [spark.read.parquet(str(part)).agg({"ingested_at": "max"}).first()[0] for part in parts]
    assert len(parts) == 2 and latest == sorted(latest)


def test_a_long_feed_is_caught_up_with_in_few_micro_batches(spark, monkeypatch):
    monkeypatch.setattr(streams, "RECORDS_PER_FILE", 100)
    loader = streams._run(spark, data_dir("sf0.001"), ("bronze",))
    batches = spark.read.parquet(loader.path("bronze")).select("batch_id").distinct().count()
    assert 1 < batches <= streams.CATCH_UP_BATCHES


def test_parts_of_a_feed_arrive_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "RECORDS_PER_FILE", 2)
    hours = [dt.datetime(2024, 1, 1, hour) for hour in (5, 3, 9, 1, 7, 3)]
    values = [tuple(payment(i, ingested_at=hour).get(field.name) for field in TXN_FEED) for i, hour in enumerate(hours)]
    feed = spark.createDataFrame(values, TXN_FEED).repartition(3)
    parts = [sorted(r[0] for r in spark.read.parquet(part).select("ingested_at").collect()) for part in streams.arrivals(feed, f"{tmp_path}/feed")]
    assert len(parts) > 1 and sum(parts, []) == sorted(hours)
    assert all(before[-1] < after[0] for before, after in zip(parts, parts[1:]))
    assert [spark.read.parquet(part).count() for part in streams.arrivals(feed.limit(0), f"{tmp_path}/none")] == [0]


def test_a_part_that_one_task_writes_is_read_by_many(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "RECORDS_PER_FILE", 10)
    start = dt.datetime(2024, 1, 1)
    values = [tuple(payment(i, ingested_at=start + dt.timedelta(minutes=i)).get(field.name) for field in TXN_FEED) for i in range(200)]
    parts = streams.arrivals(spark.createDataFrame(values, TXN_FEED).coalesce(1), f"{tmp_path}/feed")
    sizes = [r[0] for part in parts for r in spark.read.parquet(part).groupBy(F.input_file_name()).count().select("count").collect()]
    assert sum(sizes) == 200 and max(sizes) <= 10
