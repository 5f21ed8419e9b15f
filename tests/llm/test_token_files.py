"""Token files: round trips, places and look-ups by metadata, on made-up texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from ledgerline.llm.token_files import documents_in_token_files, read_tokens, write_tokens
from ledgerline.llm.tokens import WordTokenizer, tokenizer_file

FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["", None, "A word, and another. It's 42!", "ड़. x", "日本語 text\n\tmore", "w " * 30_000, "<|endoftext|>", "x" * 5000]
    rows = [(7 * i % 5003, texts[i % 8] if i < 16 else f"text number {i}, as it is.", "s", i, i) for i in range(5003)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int, shard int").repartition(5)


@pytest.fixture(scope="module")
def encoded(docs):
    tokenizer = WordTokenizer(tokenizer_file(FILE)).tokenizer
    return [(r["doc_id"], [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]) for r in docs.orderBy("doc_id").collect()]


def test_files_give_back_every_document_in_order(spark, docs, encoded, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want, start = [], 0
    for number, ids in encoded:
        want.append((number, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in documents_in_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()] == want


def test_look_ups_pass_over_other_row_groups(spark, docs, encoded, tmp_path):
    path = f"{tmp_path}/tokens"
    write_tokens(docs, path, tokenizer_file(FILE))
    found = read_tokens(spark, path, [4000, 17, 999_999])
    assert sorted((r["doc_id"], r["ids"]) for r in found.collect()) == [encoded[17], encoded[4000]]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        absent = spark.read.orc(path).filter("doc_id = 2500.5").count(), spark.read.orc(path).filter("doc_id = 4000").select("ids")
        plan = absent[1]._jdf.queryExecution().executedPlan()
        absent[1].collect()
        while plan.children().size():
            plan = plan.children().head()
        read_rows = plan.metrics().apply("numOutputRows").value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert absent[0] == 0 and 0 < read_rows <= 1000


def test_empty_tables_and_rows_without_id(spark, tmp_path):
    spec = "doc_id long, text string"
    write_tokens(spark.createDataFrame([], spec), f"{tmp_path}/none", tokenizer_file(FILE))
    assert read_tokens(spark, f"{tmp_path}/none").count() == 0
    write_tokens(spark.createDataFrame([(3, "b"), (None, "a"), (3, "a")], spec), f"{tmp_path}/some", tokenizer_file(FILE), end_id=9)
    got = read_tokens(spark, f"{tmp_path}/some").orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["ids"][-1]) for r in got] == [(None, 0, 9), (3, 2, 9), (3, 4, 9)] and got[0]["ids"] == got[1]["ids"]
