"""Near-duplicate documents by MinHash with tensored banding.

A document's set of word shingles is sketched by a few small collections of
minima. A band is a pair of collections, so s collections give s * (s - 1) / 2
hash tables for the price of s: two documents are candidates if two or more of
their collections agree. Candidates form clusters, and within a cluster the full
sets decide which documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.groups import map_groups
from ledgerline.llm.tables import read, texts, without
from ledgerline.session import materialize

#: At a similarity of 0.8 a collection of 3 minima agrees with a chance of
#: 0.51, and fewer than two of 16 agree with a chance of 0.0002.
COLLECTIONS, MINIMA = 16, 3
BLOCK = 400

_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, (COLLECTIONS * MINIMA, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """64-bit hashes by word, remembered for the first words that occur."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 500_000 and len(word) < 100:
            self[word] = value
        return value


def shingles(text: str, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words, A to Z in
    lower case. A shorter text is one run; a text without words has none."""
    split = text.encode().lower().split()
    found = np.fromiter(map(hashes.__getitem__, split), np.uint64, len(split))
    size = max(1, len(found) - words + 1) if len(found) else 0
    runs = np.full(size, min(words, len(found)), np.uint64)
    for i in range(min(words, len(found))):
        runs = (runs ^ found[i : i + size]) * _FIRST
        runs = (runs ^ (runs >> np.uint64(31))) * _SECOND
    return np.unique(runs ^ (runs >> np.uint64(29)))


def _sketch(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            found = shingles(text, words, hashes)
            if not len(found):
                rows.append((doc, 0, None, None))
                continue
            minima = np.min([(found[i : i + 4096] * _MULTIPLIERS).min(axis=1) for i in range(0, len(found), 4096)], axis=0)
            collections = [xxhash.xxh3_64_intdigest(m.tobytes()) - 2**63 for m in minima.reshape(COLLECTIONS, MINIMA)]
            rows.append((doc, len(found), xxhash.xxh3_128_digest(found.tobytes()), collections))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "collections"])


def _link(rows: pd.DataFrame, words: int, percent: int) -> pd.DataFrame | None:
    """Links that connect the documents of one block, by their full sets. Sizes
    of all intersections come from products of the membership matrix, some
    columns at a time; shingles of a single document have no part in them."""
    rows = rows.drop_duplicates("doc_id")
    if len(rows) < 2:
        return None
    hashes, n = WordHashes(), len(rows)
    sets = [shingles(text, words, hashes) for text in rows["text"]]
    sizes = np.array([len(found) for found in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = uses[column] > 1
    column, owner = (np.cumsum(uses > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((n, n), np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, (first, first + 2048))
        member = np.zeros((n, min(2048, int(column[-1]) + 1 - first)), np.float32)
        member[owner[a:b], column[a:b] - first] = 1
        both += member @ member.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    ids = rows["doc_id"].to_numpy()
    least = ids.copy()
    while True:
        reached = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (reached == least).all():
            break
        least = reached
    connected = least != ids
    return pd.DataFrame({"a": least[connected], "b": ids[connected]}) if connected.any() else None


def _candidates(classes: DataFrame) -> DataFrame:
    """``(a, b)``: documents that share a band, each with the band's smallest."""
    single = classes.select("doc_id", F.posexplode("collections").alias("place", "value"))
    shared = single.groupBy("place", "value").count().filter("count > 1").drop("count")
    agreeing = single.join(shared, ["place", "value"]).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("c"))
    pairs = F.expr("flatten(transform(c, (x, i) -> transform(slice(c, i + 2, size(c)), y -> xxhash64(x.place, x.value, y.place, y.value))))")
    bands = materialize(agreeing.filter(F.size("c") > 1).select("doc_id", F.explode(pairs).alias("band")))
    smallest = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return bands.join(smallest, "band").select("a", F.col("doc_id").alias("b")).filter("a <> b").distinct()


def _links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links within each cluster, enough to connect what is linked.

    Clusters of up to one block are settled at once. In a larger one every
    block first meets a few common documents, which joins the mass of a group
    of copies; then only documents outside the largest part meet all others.
    """
    work = partial(_link, words=words, percent=percent)
    sizes = clusters.groupBy("component_id").agg(F.count(F.lit(1)).alias("n"), F.array_distinct(F.array(F.min("id"), F.max("id"), F.min_by("id", F.xxhash64("id")))).alias("common"))
    placed = clusters.join(sizes, "component_id").select(F.col("id"), "component_id", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"), F.array_contains("common", F.col("id")).alias("common"))
    members = materialize(docs.join(placed, docs["doc_id"] == placed["id"]).drop("id"))
    own = F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = members.withColumn("block", F.explode(F.when(F.col("common"), every).otherwise(F.array(own))))
    first = first.select("doc_id", "text", F.xxhash64("component_id", "block").alias("meeting"))
    links = materialize(map_groups(first, "meeting", work, "a long, b long"))

    large = members.filter("blocks > 1")
    if large.isEmpty():
        return links
    parts = components(links).toDF("part_id", "part")
    large = materialize(large.join(parts, F.col("doc_id") == F.col("part_id"), "left").withColumn("group", F.coalesce("part", "doc_id")).drop("part", "part_id"))
    counts = large.groupBy("component_id", "group").count()
    main = counts.groupBy("component_id").agg(F.max_by("group", "count").alias("main"), (F.sum("count") - F.max("count")).alias("others")).filter("others > 0")
    split = large.join(main, "component_id").withColumn("outside", F.col("group") != F.col("main")).withColumn("parts", F.ceil(F.col("others") / BLOCK).cast("int"))
    part = F.expr("cast(pmod(xxhash64(doc_id, 1), parts) as int)")
    # Documents outside the main part go to all blocks, and blocks to all parts.
    outside = split.filter("outside").withColumn("block", F.explode(every)).withColumn("part", part)
    inside = split.withColumn("block", own).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    second = outside.unionByName(inside).select("doc_id", "text", F.xxhash64("component_id", "block", "part").alias("meeting"))
    return links.union(map_groups(second, "meeting", work, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (smallest id
    reachable over links) and ``kept`` (that is its own).

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` per cent. Null texts and texts
    without words link with nothing. Equal sets are compared once. A repeated
    row has the same group; rows without an id are in no group and kept.
    """
    docs = texts(docs)
    sketches = materialize(docs.mapInPandas(partial(_sketch, words=words), "doc_id long, n_shingles long, set_key binary, collections array<long>"))
    known = sketches.filter("set_key is not null and doc_id is not null")
    classes = materialize(known.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("collections").alias("collections")))
    clusters = components(_candidates(classes))
    groups = components(_links(docs.dropna(subset=["doc_id"]), clusters, words, percent))
    judged = classes.select("set_key", F.col("doc_id").alias("id")).join(groups, "id", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.join(judged, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    return without(docs, materialize(near_duplicate_groups(docs).filter("not kept").select("doc_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group, by pairs of words."""
    return near_duplicate_groups(read(spark, folder, "documents"), words=2)
