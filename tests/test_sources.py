"""Readers and sinks on files written here (made-up rows for the test)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from ledgerline.plans.feeds import CARD_FEED, TXN_FEED
from ledgerline.sources import readers
from ledgerline.sources.readers import read_csv, read_json


def test_csv_keeps_text_and_leading_zeros(spark, tmp_path):
    path = tmp_path / "cards.csv"
    path.write_text(
        "card_id,account_id,card_type,brand,card_limit,card_limit_used,issued_on,expires_on,card_status,is_international,batch_no,landed_at\n"
        "0001,00100,credito,visa,8000.0,,2020-01-01,2025-01-01,ativo,True,1,2024-01-02 05:00:00\n"
    )
    row = read_csv(spark, str(path), CARD_FEED).first()
    assert row.card_id == "0001" and row.account_id == "00100" and row.card_limit_used is None
    untyped = read_csv(spark, str(path)).first()
    assert untyped.batch_no == "1"


def test_json_lines_with_times_as_text(spark, tmp_path):
    path = tmp_path / "txns.json"
    path.write_text(
        '{"txn_id": "TX1", "account_id": 5, "amount": 10.5, "txn_time": "2024-01-15T10:00:00-03:00", "batch_no": 1, '
        '"ingested_at": "2024-01-15 14:00:00"}\n'
    )
    row = read_json(spark, str(path), TXN_FEED).first()
    assert row.txn_time == "2024-01-15T10:00:00-03:00" and row.account_id == 5 and row.txn_type is None


# Made up for the tests: records with brackets, commas and quotes inside their texts.
RECORDS = [{"txn_id": "t1", "description": 'a } ] , [ { "b" \\'}, {"txn_id": "t2", "amount": 1.5, "more": [1, {"x": 2}]}, {"txn_id": ",t3]"}]


@pytest.mark.parametrize("records, between, by_lines", [(RECORDS[::2], ",\n", True), (RECORDS[::2], "\n , ", True), (RECORDS, ",\n", False), (RECORDS[::2], ",", False), (RECORDS[:1], "", True)])
def test_a_json_array_reads_the_same_by_lines(spark, tmp_path, records, between, by_lines):
    path = tmp_path / "records.json"
    path.write_text("[\n" + between.join(map(json.dumps, records)) + "\n]\n")
    found = readers.read_json_array(spark, str(path), TXN_FEED)
    assert readers._is_array_by_lines(spark.read.text(str(path))) == by_lines
    assert sorted(found.collect(), key=str) == sorted(read_json(spark, str(path), TXN_FEED, multiline=True).collect(), key=str)


@pytest.mark.parametrize("text", ['[\n{"txn_id": "a"}\n{"txn_id": "b"},\n]', '[\n{"txn_id": "a"},\n{"txn_id": "b"}\n', '[\n{"txn_id": "a"},\n{"amount": "x"}\n]'])
def test_a_malformed_json_array_raises(spark, tmp_path, text):
    (tmp_path / "records.json").write_text(text)
    with pytest.raises(Exception, match="(?i)malformed"):
        readers.read_json_array(spark, str(tmp_path / "records.json"), TXN_FEED).collect()


def test_large_files_are_read_by_many_tasks(spark, tmp_path):
    # Made up for the test; the last table has a line break inside a field.
    (tmp_path / "a.json").write_text("[\n" + ",\n".join(json.dumps({"txn_id": f"t{i}"}) for i in range(20_000)) + "\n]")
    (tmp_path / "a.csv").write_text("x,y\n" + "".join(f'{i},"a, ""b"""\n' for i in range(20_000)))
    (tmp_path / "b.csv").write_text("x,y\n" + "".join(f'{i},"a\nb"\n' for i in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        array = readers.read_json_array(spark, f"{tmp_path}/a.json", TXN_FEED)
        plain, broken = (readers.read_quoted_csv(spark, f"{tmp_path}/{name}.csv", T.StructType().add("x", "integer").add("y", "string")) for name in "ab")
        assert array.rdd.getNumPartitions() > 1 and array.select("txn_id").distinct().count() == 20_000
        assert plain.rdd.getNumPartitions() > 1 and plain.where("y = 'a, \"b\"'").select("x").distinct().count() == 20_000
        assert broken.where("y = 'a\nb'").select("x").distinct().count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
