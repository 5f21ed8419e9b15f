"""Unit tests of the generic operators on small frames built here, odd rows included."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.dedup import first_per_key
from ledgerline.operators.history import assign_keys, scd2
from ledgerline.operators.joins import enrich
from ledgerline.operators.merge import DuplicateKeyError, insert_new, update_matched, upsert
from ledgerline.operators.ranking import top_k_by_value
from ledgerline.operators.rules import positive, required, split
from ledgerline.operators.sequence import running_max_before


def test_split_covers_every_row_once(spark):
    df = spark.createDataFrame(
        [("a", 1.0), (None, 2.0), ("c", None), ("d", float("nan")), ("e", 0.0), (None, -1.0)],
        "k string, v double",
    )
    valid, rejected = split(df, {**required("k"), **positive("v")})
    assert valid.count() + rejected.count() == df.count()
    assert [r.k for r in valid.collect()] == ["a"]
    reasons = {(r.k, tuple(r.reject_reasons)) for r in rejected.collect()}
    assert (None, ("k_null", "amount_not_positive")) in reasons
    assert ("c", ("amount_not_positive",)) in reasons
    assert ("d", ("amount_not_positive",)) in reasons


def test_first_per_key_orders_nulls_last_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [
            (1, 2, "x", None),
            (1, 1, None, "b"),
            (1, 1, "a", "z"),
            (1, 1, "a", "y"),
            (2, None, "q", "q"),
            (2, 5, "r", "r"),
            (3, 7, "s", None),
            (3, 7, "s", None),
        ],
        "k int, o int, p string, q string",
    )
    out = {r.k: (r.o, r.p, r.q) for r in first_per_key(df, ["k"], ["o"]).collect()}
    assert out == {1: (1, "a", "y"), 2: (5, "r", "r"), 3: (7, "s", None)}
    latest = {r.k: r.o for r in first_per_key(df, ["k"], [("o", "desc")]).collect()}
    assert latest[1] == 2 and latest[2] == 5


def test_first_per_key_matches_window_on_random_rows(spark):
    rnd = random.Random(7)
    rows = [
        (rnd.randint(0, 30), rnd.choice([None, rnd.randint(0, 3)]), rnd.choice([None, "a", "b", "c"]), rnd.random())
        for _ in range(600)
    ]
    df = spark.createDataFrame(rows, "k int, o int, s string, v double")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["o"]).collect())
    w = Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_last() for c in ["o", "s", "v"]])
    want = sorted(
        tuple(r) for r in df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn").collect()
    )
    assert got == want


def test_upsert_and_insert_new(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "m")], "k int, v string")
    up = sorted((tuple(r) for r in upsert(target, source, ["k"]).collect()), key=str)
    assert up == sorted([(1, "a"), (2, "B"), (3, "C"), (None, "n"), (None, "m")], key=str)
    ins = sorted((tuple(r) for r in insert_new(target, source, ["k"]).collect()), key=str)
    assert ins == sorted([(1, "a"), (2, "b"), (None, "n"), (3, "C"), (None, "m")], key=str)
    # Merging the same keyed batch again changes nothing (a NULL key never
    # matches, so loaders reject such rows before merging).
    keyed = source.where("k IS NOT NULL")
    once = upsert(target, keyed, ["k"])
    twice = upsert(once, keyed, ["k"])
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_upsert_refuses_duplicate_source_keys(spark):
    source = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(DuplicateKeyError):
        upsert(None, source, ["k"], check_unique=True)


def test_update_matched(spark):
    target = spark.createDataFrame([(1, True, 10), (2, True, 20), (3, False, 30)], "k int, cur boolean, x int")
    matches = spark.createDataFrame([(2,), (3,)], "k int")
    out = update_matched(target, matches, ["k"], {"x": F.lit(0)}, where=F.col("cur"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, True, 10), (2, True, 0), (3, False, 30)]


def test_assign_keys_equals_global_row_number(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(100000), 3000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k int, v string")
    got = {r.k: r.sk for r in assign_keys(df, ["k"], "sk", start=10, partitions=7).collect()}
    want = {k: i + 11 for i, k in enumerate(sorted(keys))}
    assert got == want


def test_scd2_cases(spark):
    schema = "id int, email string, city string, score int"
    first = spark.createDataFrame([(1, "a", "X", 1), (2, "b", "Y", 1), (3, "c", None, 1)], schema)
    hist = scd2(None, first, ["id"], ["email", "city"], F.lit("2024-01-01 00:00:00"), sk="sk")
    assert sorted((r.id, r.sk, r.is_current) for r in hist.collect()) == [(1, 1, True), (2, 2, True), (3, 3, True)]
    # 1: tracked change; 2: untracked change only; 3: NULL moves to a tracked value; 4: new; 5 absent.
    second = spark.createDataFrame([(1, "a2", "X", 1), (2, "b", "Y", 9), (3, "c", "Z", 1), (4, "d", "W", 1)], schema)
    hist2 = scd2(hist, second, ["id"], ["email", "city"], F.lit("2024-02-01 00:00:00"), sk="sk")
    rows = sorted((r.id, r.sk, r.is_current, r.closed_at is not None, r.email) for r in hist2.collect())
    assert rows == [
        (1, 1, False, True, "a"),
        (1, 4, True, False, "a2"),
        (2, 2, True, False, "b"),
        (3, 3, False, True, "c"),
        (3, 5, True, False, "c"),
        (4, 6, True, False, "d"),
    ]
    # Applying the same snapshot again adds nothing.
    hist3 = scd2(hist2, second, ["id"], ["email", "city"], F.lit("2024-03-01 00:00:00"), sk="sk")
    assert hist3.count() == hist2.count()
    assert hist3.where("is_current").groupBy("id").count().where("count != 1").count() == 0


def test_enrich_hot_split_equals_plain_join(spark):
    facts = spark.createDataFrame(
        [(i, 7 if i % 3 else (i % 11), float(i)) for i in range(300)] + [(999, None, 1.0)], "t int, k int, v double"
    )
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(10)], "k int, name string")
    plain = sorted(map(tuple, enrich(facts, dim, "k", ["name"]).select("t", "k", "name").collect()), key=str)
    split_join = sorted(
        map(tuple, enrich(facts, dim, "k", ["name"], hot=[7]).select("t", "k", "name").collect()), key=str
    )
    assert plain == split_join and len(plain) == 301


def _brute_rank(rows, value_index):
    out = []
    for r in rows:
        better = sum(
            1
            for o in rows
            if o[0] == r[0]
            and o[value_index] is not None
            and (r[value_index] is None or o[value_index] > r[value_index])
        )
        out.append(better + 1)
    return out


def test_top_k_by_value_matches_brute_force_rank(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, 1, 2, 3, 3, 5, 8])) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted((r.g or "", r.v if r.v is not None else -1, r.rn) for r in top_k_by_value(df, ["g"], "v", 2).collect())
    ranks = _brute_rank(rows, 1)
    want = sorted((g or "", v if v is not None else -1, rk) for (g, v), rk in zip(rows, ranks) if rk <= 2)
    assert got == want


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 50), rnd.choice([None, rnd.randint(0, 1000)])) for _ in range(400)]
    df = spark.createDataFrame(rows, "t long, v long")
    got = [(r.t, r.v, r.m) for r in running_max_before(df, "t", "v", "m", partitions=5).collect()]
    want = []
    for t, v in rows:
        earlier = [o for ot, o in rows if ot < t and o is not None]
        want.append((t, v, max(earlier) if earlier else None))
    key = lambda x: (x[0], -1 if x[1] is None else x[1], -1 if x[2] is None else x[2])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_nan_is_not_positive(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,)], "v double")
    valid, rejected = split(df, positive("v"))
    assert [r.v for r in valid.collect()] == [1.5]
    assert math.isnan(rejected.first().v)


def test_exact_medians_match_python(spark):
    import statistics

    from ledgerline.operators.profiling import exact_medians

    rnd = random.Random(9)
    rows = [(rnd.choice([None, rnd.randint(0, 40)]), rnd.choice([None, float("nan"), rnd.random()])) for _ in range(501)]
    df = spark.createDataFrame(rows, "a long, b double")
    got = exact_medians(df, {"a": F.col("a"), "b": F.when(~F.isnan("b"), F.col("b")), "empty": F.lit(None).cast("double")}, partitions=4)
    a = [r[0] for r in rows if r[0] is not None]
    b = [r[1] for r in rows if r[1] is not None and not math.isnan(r[1])]
    assert got["a"] == statistics.median(a)
    assert abs(got["b"] - statistics.median(b)) < 1e-12
    assert got["empty"] is None


def test_window_top_k_agrees_with_histogram_top_k(spark):
    from ledgerline.operators.ranking import top_k

    rnd = random.Random(21)
    df = spark.createDataFrame([(rnd.choice("xyz"), rnd.choice([None, 1, 2, 2, 4])) for _ in range(200)], "g string, v int")
    order = [F.col("v").desc_nulls_last()]
    a = sorted(map(tuple, top_k(df, ["g"], order, 2).select("g", "v", "rn").collect()), key=str)
    b = sorted(map(tuple, top_k_by_value(df, ["g"], "v", 2).select("g", "v", "rn").collect()), key=str)
    assert a == b
