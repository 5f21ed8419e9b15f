"""Jobs on small feeds made up for these tests, with results worked out by hand."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from ledgerline.plans import audits, loads, reports, silver
from ledgerline.plans.feeds import FEED_SCHEMAS, load_feeds
from tests.helpers import data_dir


def payment(number, account=1, amount=10.0, kind="PIX", day="2024-01-05"):
    return {"txn_id": f"t{number}", "account_id": account, "txn_type": kind, "amount": amount, "txn_time": f"{day}T10:00:00", "txn_status": "CONCLUIDA", "batch_no": 1}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Account 1 has two cards and 150 of 250 payments; account 2 has changed."""
    folder = str(tmp_path_factory.mktemp("feeds"))
    account = {"customer_id": 7, "balance": 5.0, "credit_limit": 1.0, "account_status": "ATIVA"}
    rows = {
        "customer_feed": [],
        "account_feed": [account | {"account_id": a, "batch_no": b, "balance": 8.5 if (a, b) == (2, 2) else 5.0} for a in (1, 2) for b in (1, 2)],
        "card_feed": [{"card_id": card, "account_id": "1", "card_limit": "100", "batch_no": 1} for card in ("11", "12")],
        "txn_feed": [payment(i, amount=float(i + 1)) for i in range(150)] + [payment(i, account=i, kind="TED") for i in range(150, 250)],
    }
    for name, schema in FEED_SCHEMAS.items():
        values = [tuple(row.get(field.name) for field in schema) for row in rows[name]]
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_fan_out_repeats_a_payment_for_each_card(spark, root):
    fact = loads.fact_transaction_fan_out(spark, root)
    assert sorted(r.card_id for r in fact.where("txn_id = 't0'").collect()) == [11, 12]
    assert [r.card_id for r in fact.where("txn_id = 't200'").collect()] == [None]
    assert fact.count() == 2 * 150 + 100


def test_busy_accounts_and_their_share(spark, root):
    assert [tuple(r) for r in reports.heavy_hitter_accounts(spark, root).collect()] == [(1, 0.6)]


def test_amount_quantiles(spark, root):
    found = {r.txn_type: (r.n, r.p50, r.p90, r.p99) for r in reports.amount_quantiles_by_type(spark, root).collect()}
    assert found == {"PIX": (150, 75.0, 135.0, 149.0), "TED": (100, 10.0, 10.0, 10.0)}


def test_distinct_customers_of_a_month(spark, root):
    assert [tuple(r) for r in reports.approx_distinct_customers_per_month(spark, root).collect()] == [("2024-01", 150, 1)]


def test_balance_changes_between_deliveries(spark, root):
    changes = [tuple(r) for r in audits.account_balance_changes(spark, root).collect()]
    assert changes == [(2, Decimal("5.00"), Decimal("8.50"), Decimal("3.50"), "ATIVA", "ATIVA")]


def test_one_feed_as_a_json_array_over_many_lines(spark, root, tmp_path):
    (tmp_path / "txn_feed.json").write_text(json.dumps([payment(1), payment(2)], indent=2))
    for name in ("customer_feed", "account_feed", "card_feed"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{root}/{name}.parquet")
    feeds = load_feeds(spark, str(tmp_path), {"txn_feed": "json_array"})
    assert sorted(r.txn_id for r in feeds.txns.collect()) == ["t1", "t2"]
    assert feeds.accounts.count() == 4
    with pytest.raises(Exception, match="MALFORMED"):
        load_feeds(spark, str(tmp_path), {"txn_feed": "json"}).txns.collect()


def test_only_records_of_repeated_ids_are_unpivoted(spark, capsys):
    audits.conflicting_transaction_versions(spark, data_dir("sf0.001")).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.index("Generate inline") < plan.index("Join LeftSemi")  # the join comes first, further down


def test_busy_accounts_are_found_without_a_second_deduplication(spark, monkeypatch):
    monkeypatch.setattr(silver, "hot_keys", None)
    assert loads.schema_evolution_append(spark, data_dir("sf0.001")).count() == loads.fact_transaction(spark, data_dir("sf0.001")).count()
