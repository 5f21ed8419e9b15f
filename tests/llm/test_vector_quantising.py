"""Centroid clusters and vector codes against plain loops, on made-up rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.centroid_clustering import Neighbours, cluster, clustered_vectors
from ledgerline.llm.vector_codes import compress, compressed_vectors, nearest_entries
from ledgerline.llm.whole_vectors import finite, whole

SPEC = "vec_id long, embedding array<float>, label int, cluster string, code string"


def apart(one, other):
    return sum((a - b) ** 2 for a, b in zip(one, other, strict=True))


def nearest(vector, centres):
    return min(range(len(centres)), key=lambda k: (apart(vector, centres[k]), k))


def moved(vectors, centres):
    """Every centre at the mean of its vectors, rounded down."""
    mine = [[v for v in vectors if nearest(v, centres) == k] for k in range(len(centres))]
    return [[sum(column) // len(own) for column in zip(*own)] if own else centre for own, centre in zip(mine, centres, strict=True)]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    vectors = [[float(x) for x in np.float32(v)] for v in 0.2 * rng.standard_normal((300, 64))]
    vectors += [vectors[5]] * 40 + [[0.0] * 64] * 3 + [[0.25] * 64]  # equal vectors, and ties
    odd = [None, [], [1.0] * 63, [None, *vectors[0][1:]], [math.nan, *vectors[0][1:]], [math.inf, *vectors[0][1:]]]
    return [(i, v, None if i % 7 == 0 else i % 3, "x", None) for i, v in enumerate([*odd, *vectors])]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame([*rows, rows[20]], SPEC).write.parquet(f"{path}/embeddings.parquet")  # a repeated row
    return path


def kept(rows, scale):
    good = [r for r in rows if r[1] is not None and None not in r[1] and all(map(math.isfinite, r[1])) and len(r[1]) == 64]
    return {r[0]: [math.floor(scale * x) for x in r[1]] for r in good}


def test_clusters_match_plain_loops(spark, folder, rows):
    vectors = kept(rows, 64)
    every = [*vectors.values(), vectors[20]]
    first = sorted([*vectors, 20], key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centres = [vectors[i] for i in first]
    for _ in range(3):
        centres = moved(every, centres)
    own = {i: nearest(v, centres) for i, v in vectors.items()}
    distance = {i: apart(v, centres[own[i]]) for i, v in vectors.items()}
    copies = [*vectors, 20]
    want = sorted(
        (i, own[i], distance[i], sum(distance[j] for j in copies if own[j] == own[i]), sum(distance[j] for j in copies), hashlib.sha256(",".join(map(str, centres[own[i]])).encode()).hexdigest())
        for i in copies
    )
    assert sorted(map(tuple, clustered_vectors(spark, folder).collect())) == want


def test_nearest_centroid_matches_all_distances():
    rng = np.random.default_rng(3)
    for size, spread in [(1, 9), (7, 2), (60, 3), (200, 50)]:  # a small spread makes many ties
        centres, vectors = rng.integers(-spread, spread, (size, 3)), rng.integers(-spread, spread, (500, 3))
        every = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        best, distance = Neighbours(centres).nearest(vectors)
        assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_codes_match_plain_loops(spark, folder, rows):
    vectors = kept(rows, 256)
    copies = [*vectors, 20]
    first = sorted(copies)[:64]
    parts = {i: [v[4 * p : 4 * p + 4] for p in range(16)] for i, v in vectors.items()}
    codebooks = []
    for p in range(16):
        entries = [parts[i][p] for i in first]
        for _ in range(2):
            entries = moved([parts[i][p] for i in copies], entries)
        codebooks.append(entries)
    names = {i: [nearest(part, codebooks[p]) for p, part in enumerate(parts[i])] for i in parts}
    error = {i: sum(apart(part, codebooks[p][names[i][p]]) for p, part in enumerate(parts[i])) for i in parts}
    label = {r[0]: r[2] for r in rows}
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for entry in book for x in entry).encode()).hexdigest()
    want = sorted((i, "".join(f"{n:02x}" for n in names[i]), error[i], sum(error[j] for j in copies if label[j] == label[i]), digest) for i in copies)
    got = sorted(map(tuple, compressed_vectors(spark, folder).filter("code is not null").collect()))
    assert got == want


def test_vectors_of_another_length_have_no_code(spark, folder):
    out = compressed_vectors(spark, folder).filter("code is null").collect()
    assert sorted((r["vec_id"], r["error"]) for r in out) == [(1, None), (2, None)]


def test_nearest_entries_take_the_first_of_equal_ones():
    codes, errors = nearest_entries(np.array([[5, 5, 1, 1]]), np.array([[[4, 5], [6, 5]], [[1, 1], [1, 1]]]))
    assert codes.tolist() == [[0, 0]] and errors.tolist() == [[1, 0]]


def test_empty_and_small_tables(spark):
    none = spark.createDataFrame([], SPEC)
    assert cluster(none)[0].count() == 0 and compress(none)[0].count() == 0
    one = spark.createDataFrame([(None, [1.0] * 64, None, "x", "y")], SPEC)
    assert [tuple(r) for r in cluster(one)[0].collect()] == [(None, 0, 0)]
    assert [tuple(r) for r in compress(one)[0].select("code", "error").collect()] == [("00" * 16, 0)]


def test_whole_numbers_of_any_size(spark):
    frame = spark.createDataFrame([([0.99, -0.01, 3e38, -3e38],), ([math.nan],), ([None, 1.0],), (None,)], "v array<float>")
    got = frame.select(F.when(finite("v"), whole("v", 64)).alias("w")).collect()
    assert [r["w"] for r in got] == [[63, -1, 1 << 28, -(1 << 28)], None, None, None]
