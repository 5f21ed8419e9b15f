"""Streaming loads give the batch results, and the watermark drops exactly
the rows a brute-force replay of the feed in arrival order drops."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from ledgerline.plans import loads, reports
from ledgerline.streaming import transactions as T
from tests.helpers import data_dir, normalized

INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_bronze_and_city_counts_equal_batch(spark):
    root = data_dir("sf0.001")
    assert _same(T.stream_bronze_transactions(spark, root), loads.bronze_transactions(spark, root))
    assert _same(T.stream_city_activity(spark, root), reports.report_city_activity(spark, root))
    fact = loads.fact_transaction(spark, root).select("txn_id", "customer_id", "card_id", "date_sk", "amount")
    assert _same(T.stream_fact_enrichment(spark, root), fact)


def _instant(text):
    if text is None or not INSTANT.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def test_watermark_matches_replay_in_arrival_order(spark):
    root = data_dir("sf0.001")
    feed = [r.asDict() for r in spark.read.parquet(f"{root}/txn_feed.parquet").collect()]
    for r in feed:
        r["event"] = _instant(r["txn_time"])
    first_ids = {r.txn_id: (r.ingested_at, r.batch_no) for r in T.stream_bronze_transactions(spark, root).collect()}
    seen_first = set()
    kept = []
    dropped = 0
    events_by_time = sorted((r["ingested_at"], r["event"]) for r in feed if r["event"] is not None)
    for r in feed:
        if r["txn_id"] is None or r["account_id"] is None or r["event"] is None:
            continue
        if first_ids.get(r["txn_id"]) != (r["ingested_at"], r["batch_no"]) or r["txn_id"] in seen_first:
            continue
        seen_first.add(r["txn_id"])
        earlier = [e for t, e in events_by_time if t < r["ingested_at"]]
        wm = max(earlier) - dt.timedelta(hours=48) if earlier else None
        day = r["event"].date()
        window_end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        if wm is not None and window_end <= wm:
            dropped += 1
            continue
        amount = r["amount"]
        if amount is None or amount != amount or amount <= 0:
            continue
        money = decimal.Decimal(repr(amount)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
        kept.append((int(r["account_id"]), day, money))
    want = {}
    for acct, day, amt in kept:
        n, s = want.get((acct, day), (0, decimal.Decimal("0")))
        want[(acct, day)] = (n + 1, s + amt)
    want_rows = [(a, d, n, s) for (a, d), (n, s) in want.items()]
    got_rows = [tuple(r) for r in T.stream_daily_spend_watermark(spark, root).collect()]
    assert dropped > 0
    assert normalized(got_rows) == normalized(want_rows)


def test_stream_quarantine_reasons(spark):
    rows = T.stream_transaction_quarantine(spark, data_dir("sf0.001")).collect()
    assert rows
    for r in rows:
        want = [x for x, missing in (("txn_id_null", r.txn_id is None), ("account_id_null", r.account_id is None)) if missing]
        assert list(r.reasons) == want
