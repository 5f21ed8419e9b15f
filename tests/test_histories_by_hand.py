"""Versions, revisions, balances, round trips and run differences on small feeds
made up for these tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

from ledgerline.plans import customer_versions, reconciliation, transfers
from ledgerline.plans.run_comparison import differences
from tests.test_deliveries import LANDED, customer, payment, write_feeds

DAY = dt.date


def test_the_version_in_force_on_the_day(spark, tmp_path):
    """Customer 1 moves with the second delivery, of 1 February."""
    rows = [customer("1"), customer("1", 2, city="Natal"), customer("1", 3, city="Natal")]
    days = ["2024-01-31", "2024-02-01", "2023-05-05", None]
    paid = [payment(i, txn_time=day and f"{day}T23:59:00Z") for i, day in enumerate(days)] + [payment(9, account_id=8)]
    write_feeds(spark, tmp_path, customer_feed=rows, account_feed=[{"account_id": 1, "customer_id": 1, "batch_no": 1}], txn_feed=paid)
    got = {r["txn_id"]: (r["txn_date"], r["customer_sk"], r["city"]) for r in customer_versions.fact_customer_version(spark, str(tmp_path)).collect()}
    assert got == {
        "t0": (DAY(2024, 1, 31), 1, "Recife"),
        "t1": (DAY(2024, 2, 1), 2, "Natal"),
        "t2": (None, None, None),  # outside the calendar
        "t3": (None, None, None),
        "t9": (DAY(2024, 1, 6), None, None),
    }


def test_returns_from_a_pause(spark, tmp_path):
    rows = [customer("1"), customer("1", 2, customer_status="inativo"), customer("1", 3, customer_status="Ativo ")]
    rows += [customer("2", customer_status="bloqueado"), customer("2", 2, customer_status="inativo"), customer("3", customer_status="inativo")]
    rows += [customer("2", 3)]
    write_feeds(spark, tmp_path, customer_feed=rows)
    got = sorted(tuple(r) for r in customer_versions.customer_reactivation(spark, str(tmp_path)).collect())
    assert got == [(1, 4, 4, 6, "INATIVO", LANDED[2]), (2, 2, 5, 7, "INATIVO", LANDED[2])]


def test_a_newer_copy_takes_back_what_the_older_one_added(spark, tmp_path):
    rows = [
        payment(1, txn_status="pendente"),
        payment(1, batch_no=2),  # now it counts
        payment(1, batch_no=3),  # a replay
        payment(1, batch_no=4, txn_status="pendente"),  # a late pending copy changes nothing
        payment(1, batch_no=5, amount=12.5),
        payment(2, batch_no=5, amount=2.0),
        payment(1, batch_no=6, txn_time="2024-01-07T10:00:00Z"),
        payment(2, batch_no=7, txn_status="cancelada"),
    ]
    write_feeds(spark, tmp_path, txn_feed=rows)
    got = sorted(tuple(r) for r in reconciliation.daily_total_revisions(spark, str(tmp_path)).collect())
    six, seven = DAY(2024, 1, 6), DAY(2024, 1, 7)
    want = [(six, 2, 1, 10, 10), (six, 5, 2, 14.5, 4.5), (six, 6, 1, 2, -12.5), (six, 7, 0, 0, -2), (seven, 6, 1, 10, 10)]
    assert got == [(day, batch, n, Decimal(str(total)), Decimal(str(change))) for day, batch, n, total, change in want]


def test_balances_between_deliveries(spark, tmp_path):
    """From 1 January to 1 February account 1 gets 100, pays 30 and 5 to itself."""
    accounts = [{"account_id": 1, "balance": 50.0, "batch_no": 1, "landed_at": LANDED[0]}, {"account_id": 1, "balance": 125.0, "batch_no": 2, "landed_at": LANDED[1]}]
    accounts += [{"account_id": 2, "balance": float("nan"), "batch_no": b, "landed_at": LANDED[b - 1]} for b in (1, 3)]
    rows = [payment(1, txn_type="credito", amount=100.0), payment(2, amount=30.0, dest_account_id=2), payment(3, amount=5.0, dest_account_id=1)]
    rows += [payment(4, txn_time="2024-02-01T00:00:00Z", amount=7.0), payment(5, txn_status="erro", amount=9.0)]
    write_feeds(spark, tmp_path, account_feed=accounts, txn_feed=rows)
    got = sorted(tuple(r) for r in reconciliation.balance_reconciliation(spark, str(tmp_path)).collect())
    assert got == [(1, 2, 50, 125, 105, 35, 5), (2, 3, None, None, 30, 0, None)]


def test_round_trips_match_all_chains(spark):
    rng = random.Random(6)
    rows = [(f"t{i}", rng.choice([1, 1, 1, *range(2, 12)]), rng.choice([1, 1, *range(2, 12)]), rng.randint(1, 9), Decimal(rng.randint(1, 99))) for i in range(150)]
    sent = [r for r in rows if r[1] != r[2]]
    want = [(a[1], a[0], None, b[0]) for a, b in itertools.product(sent, repeat=2) if a[1:3] == (b[2], b[1]) and a[3] <= b[3]]
    for a, b in itertools.product(sent, repeat=2):
        if a[2] == b[1] and b[2] != a[1] and a[3] <= b[3]:
            want += [(a[1], a[0], b[0], c[0]) for c in sent if c[1:3] == (b[2], a[1]) and b[3] <= c[3]]
    trips = transfers.round_trips(spark.createDataFrame(rows, "txn_id string, sender long, receiver long, date_sk int, amount decimal(18,2)"))
    got = [(r["account_id"], r["txn_id_1"], r["txn_id_2"], r["txn_id_3"]) for r in trips.collect()]
    assert len(want) > 100 and sorted(map(str, got)) == sorted(map(str, want))


def test_differences_of_two_tables(spark):
    spec = "id int, city string, income int"
    before = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, None, 1), (4, "d", 1)], spec)
    after = spark.createDataFrame([(1, "a", None), (2, "b", 2), (3, "c", 1), (5, "e", 1)], spec)
    assert tuple(differences(before, after, "id").first()) == (1, 1, 2, 1, ["city", "income"])
    assert tuple(differences(after, after, "id").first()) == (0, 0, 0, 4, [])
