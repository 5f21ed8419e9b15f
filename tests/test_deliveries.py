"""Loading delivered files, reports from passing rows, and erasure, on small
feeds made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from ledgerline.plans.erasure import erase_customers
from ledgerline.plans.feeds import CARD_FEED, CUSTOMER_FEED, FEED_SCHEMAS, TXN_FEED

LANDED = [dt.datetime(2024, month, 1, 6) for month in (1, 2, 3)]


def customer(number, batch=1, **other):
    row = {"customer_id": number, "name": "ana d'avila", "tax_id": "123.456.789-01", "email": "ana@email.com", "phone": "11987654321", "gender_raw": "F"}
    return row | {"city": "Recife", "monthly_income": "10.5", "customer_status": "ativo", "batch_no": batch, "landed_at": LANDED[batch - 1]} | other


def payment(number, **other):
    row = {"txn_id": f"t{number}", "account_id": 1, "txn_type": "pix", "amount": 10.0, "txn_time": "2024-01-06T10:00:00Z", "txn_status": "concluida"}
    return row | {"txn_city": "Recife", "batch_no": 1, "ingested_at": LANDED[0]} | other


def write_feeds(spark, folder, **rows):
    for name, schema in FEED_SCHEMAS.items():
        values = [tuple(row.get(field.name) for field in schema) for row in rows.get(name, [])]
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def raw(spark, tmp_path):
    """A delivery with the traps of its formats."""
    folder = tmp_path / "raw"
    folder.mkdir()
    head = ",".join(CUSTOMER_FEED.names)
    (folder / "customers.csv").write_text(
        f'{head}\n007,"a ""b"", c",,"",M, x ,"line\nbreak",São Paulo,SP,1.0,5,,ativo,1,2024-01-01T06:00:00.123456\n,no id,,,,,,,,,,,,1,2024-01-01T06:00:00\n',
        encoding="utf-8",
    )
    (folder / "cards.csv").write_text(",".join(CARD_FEED.names) + "\n")
    spark.createDataFrame([], FEED_SCHEMAS["account_feed"]).coalesce(1).write.parquet(str(tmp_path / "accounts"))
    (folder / "accounts.parquet").write_bytes(next((tmp_path / "accounts").glob("part-*.parquet")).read_bytes())
    records = [payment(1, ingested_at="2024-01-01T06:00:00", description="", amount=float("nan")), payment(2, txn_id=None, account_id=None, ingested_at="2024-01-01T06:00:00")]
    (folder / "transactions.json").write_text(json.dumps(records, indent=2))
    return folder


def test_erasure_keeps_rows_and_totals(spark, tmp_path):
    customers = [customer("1"), customer("01", batch=2, city="Natal"), customer("2", name="rui"), customer("x1", email=None)]
    accounts = [{"account_id": a, "customer_id": a, "batch_no": 1} for a in (1, 2)]
    write_feeds(spark, tmp_path, customer_feed=customers, account_feed=accounts, txn_feed=[payment(1), payment(2, account_id=2, amount=5.0)])
    requests = spark.createDataFrame([("001",), ("x1",), ("unknown",)], "customer_id string")
    report = erase_customers(spark, str(tmp_path), requests, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in report.collect()) == [("bronze_customers", 4, 3, 11), ("customer_rejects", 1, 1, 1), ("dim_customer", 3, 2, 10)]
    spend = spark.read.parquet(str(tmp_path / "out" / "report_weekend_spend")).collect()
    assert {(r["name"], float(r["total_amount"])) for r in spend} == {(None, 10.0), ("Rui", 5.0)}
    assert erase_customers(spark, str(tmp_path), requests.where("customer_id = 'unknown'")).agg({"erased_values": "sum"}).first()[0] == 0
