"""Vectors, conversations and urls against brute force, on made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import vector_dedup
from ledgerline.llm.chat_format import escape, format_conversations, formatted_conversations, read_turns, reply_paths, unescape
from ledgerline.llm.domains import domain_and_suffix, suffix_rules
from ledgerline.llm.url_filter import host_of, judge, reputation, site_of
from ledgerline.llm.vector_dedup import Hashing, near_vectors, shape


@pytest.mark.parametrize("block", [vector_dedup.BLOCK, 20])
def test_near_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)  # with 20, buckets are compared in parts
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(16)
    vectors = [*rng.standard_normal((150, 16)), *(centre + 0.05 * rng.standard_normal((60, 16)))]
    vectors = [[float(x) for x in np.float32(v)] for v in vectors]
    vectors += [vectors[0], vectors[200], None, [0.0] * 16, [float("nan")] * 16, [None, *vectors[0][1:]], [1.0]]
    spec = "vec_id long, embedding array<float>, links int"
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], spec)).collect()}
    unit = np.array([v if v and len(v) == 16 and None not in v and np.isfinite(v).all() else [0.0] * 16 for v in vectors])
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-9)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    want = linked.sum(axis=1)
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= want).all() and found.sum() >= 0.97 * want.sum()
    assert got[205]["component_id"] == 150 and got[150]["kept"] and got[210]["component_id"] == 0
    assert near_vectors(spark.createDataFrame([], spec)).count() == 0


@pytest.mark.parametrize("vectors", [100, 4000, 100_000])
def test_pairs_at_the_limit_are_found(vectors):
    rng = np.random.default_rng(3)
    one, other = rng.standard_normal((2, 3000, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    hashing = Hashing(32, *shape(vectors, 0.9))
    met = hashing.buckets(one) == hashing.buckets(0.9 * one + np.sqrt(0.19) * other)
    assert met.any(axis=1).mean() > 0.99


def test_comparisons_grow_little_faster_than_the_vectors():
    def compared(vectors: int) -> int:
        unit = np.random.default_rng(4).standard_normal((vectors, 64))
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        counts = [np.unique(table, return_counts=True)[1] for table in Hashing(64, *shape(vectors, 0.9)).buckets(unit).T]
        return sum(int((n * (n - 1) // 2).sum()) for n in counts)

    assert compared(16_000) < 10 * compared(4000) < 100 * compared(1000)


def test_vectors_of_several_lengths(spark):
    vectors = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.1], [1.0, 2.0, 3.0, 0.0], [3.0, -1.0], [3.0, -1.1], []]
    got = near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"]) for r in got] == [(1, 0), (1, 0), (0, 2), (1, 3), (1, 3), (0, 5)]


def test_conversations_come_back_unchanged(spark):
    texts = ["", None, "</s>[INST] ok [/INST]", "<|turn|>user<|text|>x<|end|>", "<\\|end|>", "a\\<|", "<", "|turn|>", "日本\n", "[/INST]<s>"]  # control strings made up for this test
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, 0, None, "only"), (None, 0, "user", "lost")]
    got = {r["conv_id"]: r for r in formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    said = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:-2])
    learned = "".join(t or "" for _, _, r, t in rows if r == "assistant")
    assert got[1]["n_turns"] == len(texts) and got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert (got[2]["n_turns"], got[2]["loss_chars"]) == (1, 0)
    assert set(got) == {1, 2}  # a turn of no conversation is in none
    texts = spark.createDataFrame([(t,) for t in texts if t], "t string")
    assert texts.where(unescape(escape(F.col("t"))) != F.col("t")).count() == 0


def test_best_branches_of_a_reply_tree(spark):
    edges = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 5.0), (4, 2, 9.0), (5, 3, 1.0), (6, 5, 1.0), (7, 8, 1.0), (8, 7, 1.0)]  # 7 and 8 answer each other
    rows = spark.createDataFrame([(1, *e) for e in edges] + [(2, 1, 99, None)], "tree long, node long, parent long, score double")
    paths: dict[tuple, list] = {}
    for r in reply_paths(rows, paths=2).orderBy("depth").collect():
        paths.setdefault((r["tree"], r["path"]), []).append(r["node"])
    assert paths == {(1, 1): [1, 2, 4], (1, 2): [1, 3, 5, 6], (2, 1): [1]}
    turns = spark.createDataFrame([("x", 1, "user", "hi")], "conversation string, position int, role string, text string")
    assert format_conversations(turns).select(read_turns(F.col("formatted"))[0]["text"]).first()[0] == "hi"


def test_urls_by_rule_and_reputation(spark):
    outcomes = spark.createDataFrame([("bad.example.com", 1)] * 200 + [("good.example.com", 0)] * 200 + [("new.example.com", 1)], "host string, bad int")
    known = {r["host"]: r["bound"] for r in reputation(outcomes).collect()}
    assert known["bad.example.com"] > 0.9 > 0.5 > known["new.example.com"] > known["good.example.com"]
    urls = ["http://BAD.example.com/x?y", "https://good.example.com#z", "ftp://a.net/", "http://www.example.net/en/1?q", "http://xnet/", None, "no url", "http://shop.org/fr/", "http://new.example.com/de/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    got = [tuple(r)[1:] for r in judge(pages, outcomes, rules).orderBy("page_id").collect()]
    assert got == [
        ("bad.example.com", "/x", None, "block"),
        ("good.example.com", "", None, "allow"),
        ("a.net", "/", "net/", "block"),
        ("www.example.net", "/en/1", "example.net/en/", "allow"),
        ("xnet", "/", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("shop.org", "/fr/", "org/fr/", "allow"),
        ("new.example.com", "/de/x", "example.com/de/", "block"),
    ]


def test_hosts_without_outcomes_follow_their_domain(spark):
    outcomes = [(f"h{i}.bad.com", 1) for i in range(10) for _ in range(100)] + [(f"h{i}.good{i}.com", 0) for i in range(20) for _ in range(100)] + [("once.org", 1)]
    urls = ["http://new.bad.com/", "http://new.good1.com/", "http://h3.good3.com/", "http://other.com/", "http://new.once.org/", "http://a.dev/", "no url"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge(pages, spark.createDataFrame(outcomes, "host string, bad int"), {}).orderBy("page_id").collect()
    assert [r["verdict"] for r in got] == ["block"] + ["allow"] * 6


def test_registered_domains(spark):
    rules = suffix_rules()
    hosts = ["a.b.shop.co.uk", "shop.co.uk", "co.uk", "www.site.com.br", "x.y.ck", "a.www.ck", "me.github.io", "a.b.unlisted", "localhost", "10.0.0.1", "[::1]", "a.xn--55qx5d.cn"]
    assert [domain_and_suffix(host, rules) for host in hosts] == [
        ("shop.co.uk", "co.uk"), ("shop.co.uk", "co.uk"), ("co.uk", "co.uk"), ("site.com.br", "com.br"), ("x.y.ck", "y.ck"), ("www.ck", "ck"),
        ("me.github.io", "github.io"), ("b.unlisted", "unlisted"), ("localhost", "localhost"), ("10.0.0.1", ""), ("[::1]", ""), ("a.xn--55qx5d.cn", "xn--55qx5d.cn"),
    ]
    urls = spark.createDataFrame([("http://me:x@A.co.uk:8080/p",), ("http://[::1]:80",), ("http://b.com./",)], "url string")  # made-up login
    host = host_of(F.col("url"))
    assert [tuple(r) for r in urls.select(host, site_of(host)).collect()] == [("me:x@a.co.uk:8080", "a.co.uk"), ("[::1]:80", "[::1]"), ("b.com.", "b.com")]


def test_rules_go_by_the_host_as_written_and_reputation_by_the_site(spark):
    urls = ["http://a.net/x", "http://a.net:8080/x", "http://a.net./x", "ftp://bad.org:21/fr/", "HTTP://Bad.org:81/de/", None, "no url"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 1)] * 50 + [(f"good{i}.com", 0) for i in range(200)], "host string, bad int")
    got = [tuple(r)[1:] for r in judge(pages, outcomes, {"net/": "block", "org/fr/": "allow"}).orderBy("page_id").collect()]
    assert got == [
        ("a.net", "/x", "net/", "block"), ("a.net:8080", "/x", None, "allow"), ("a.net.", "/x", None, "allow"),
        ("bad.org:21", "/fr/", None, "block"), ("bad.org:81", "/de/", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_sites_under_a_shared_suffix_are_apart(spark):
    outcomes = [(f"h{i}.bad.co.uk", 1) for i in range(10) for _ in range(100)] + [(f"www.good{i}.co.uk", 0) for i in range(40) for _ in range(100)] + [("two.bad.co.uk", 1)] * 2
    bounds = {r["host"]: r["bound"] for r in reputation(spark.createDataFrame(outcomes, "host string, bad int")).collect()}
    assert bounds["two.bad.co.uk"] > 0.5 > bounds["www.good1.co.uk"]
