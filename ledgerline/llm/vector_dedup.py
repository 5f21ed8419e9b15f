"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors are scaled to length one, where a cosine is a distance. Each of several
tables projects them on random normal directions, cuts the projections into
steps of fixed width (p-stable hashing), and buckets vectors whose steps are all
equal. Vectors of one bucket are compared exactly, in blocks, so a bucket of any
size is compared whole and none reaches a task at once.

More vectors take more projections a table, which keeps unrelated vectors in a
bucket as few as before, and more tables, which keeps the share of near pairs
that meet. Comparisons so grow with about the power 1.3 of the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.groups import map_many_groups
from ledgerline.llm.tables import read
from ledgerline.session import materialize

WIDTH = 2.0
#: Chance that two vectors at the cosine limit share no bucket; closer ones
#: miss each other less often.
MISSED = 0.002
#: Unrelated vectors a bucket holds on average.
UNRELATED = 32
BLOCK = 1024


def same_step(cosine: float) -> float:
    """Chance that one projection puts two vectors of a cosine in one step."""
    ratio = WIDTH / max(math.sqrt(2 - 2 * cosine), 1e-9)
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


def shape(vectors: int, least: float) -> tuple[int, int]:
    """Number of tables, and of projections in each, for so many vectors."""
    projections = max(4, math.ceil(math.log(max(vectors, 1) / UNRELATED) / -math.log(same_step(0))))
    return math.ceil(math.log(MISSED) / math.log1p(-(same_step(least) ** projections))), projections


class Hashing:
    """The random directions, equal in every task."""

    def __init__(self, dimensions: int, tables: int, projections: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.tables, self.projections = tables, projections
        self.directions = rng.standard_normal((dimensions, tables * projections))
        self.shifts = rng.uniform(0, WIDTH, tables * projections)
        self.mix = rng.integers(1, 2**62, projections) * 2 + 1

    def buckets(self, unit: np.ndarray, tables: int | None = None) -> np.ndarray:
        """Bucket of each row in each table, or in the first ``tables``."""
        tables = self.tables if tables is None else tables
        used = tables * self.projections
        steps = np.floor((unit @ self.directions[:, :used] + self.shifts[:used]) / WIDTH).astype(np.int64)
        return steps.reshape(len(unit), tables, self.projections) @ self.mix


@lru_cache(maxsize=8)
def _hashing(dimensions: int, tables: int, projections: int) -> Hashing:
    return Hashing(dimensions, tables, projections)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _unit(packed: pd.Series) -> np.ndarray:
    return _scaled(np.frombuffer(b"".join(packed), "<f4").reshape(len(packed), -1))


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for number, vector in zip(batch["vec_id"], batch["embedding"], strict=True):
            vector = np.array(vector, "<f4")
            if np.isfinite(vector).all() and vector.any():
                rows.append((number, (vector + np.float32(0)).tobytes()))  # -0 becomes 0
        yield pd.DataFrame(rows, columns=["vec_id", "vector"])


def _bucketed(batches: Iterator[pd.DataFrame], tables: int, projections: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for size, rows in batch.groupby(batch["vector"].map(len) // 4):
            hashing = _hashing(size, tables, projections)
            for first in range(0, len(rows), BLOCK):
                some = rows.iloc[first : first + BLOCK]
                yield pd.DataFrame({"vec_id": some["vec_id"], "size": size, "buckets": list(hashing.buckets(_unit(some["vector"])))})


def _met_before(buckets: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Which linked pairs share one of the buckets, some pairs at a time."""
    one, other = np.nonzero(np.triu(linked))
    met = np.zeros_like(linked)
    some = 2_000_000 // max(1, buckets.shape[1]) + 1
    for first in range(0, len(one), some):
        a, b = one[first : first + some], other[first : first + some]
        met[a, b] = met[b, a] = (buckets[a] == buckets[b]).any(axis=1)
    return met


def _compare(rows: pd.DataFrame, cuts: list[int], least: float, tables: int, projections: int) -> pd.DataFrame | None:
    """Links within one block, or between two, for many such meetings: per
    vector, how many vectors it links with, and the smallest id it is connected
    to there. A pair counts in the first table whose bucket it shares."""
    numbers = np.frombuffer(b"".join(rows["vector"]), "<f4")
    ends = [0, *np.cumsum(rows["vector"].map(len).to_numpy() // 4).tolist()]
    vec_ids, blocks, copies, table, crossing = (rows[name].to_numpy() for name in ("vec_id", "block", "copies", "table", "crossing"))
    found = []
    for a, b in zip(cuts, cuts[1:]):
        unit = _scaled(numbers[ends[a] : ends[b]].reshape(b - a, -1))
        linked = unit @ unit.T >= least
        np.fill_diagonal(linked, False)
        if crossing[a]:
            linked &= blocks[a:b, None] != blocks[None, a:b]
        some = np.flatnonzero(linked.any(axis=1))
        if not len(some):
            continue
        linked, unit, ids = linked[np.ix_(some, some)], unit[some], vec_ids[a:b][some]
        counted = linked & ~_met_before(_hashing(unit.shape[1], tables, projections).buckets(unit, table[a]), linked)
        least_id = ids
        while True:
            reached = np.minimum(least_id, np.where(linked, least_id[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (reached == least_id).all():
                break
            least_id = reached
        found.append((ids, counted @ copies[a:b][some], least_id))
    if not found:
        return None
    return pd.DataFrame(dict(zip(("vec_id", "links", "least_id"), map(np.concatenate, zip(*found)))))


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per vector: ``n_links`` (other vectors with a cosine of at least
    ``least`` that were found), ``component_id`` (smallest id reachable over
    links) and ``kept`` (that is its own).

    Vectors are compared with those of their own length. Those that are null,
    empty or zero, or hold null or non-finite numbers link with nothing. Equal vectors are compared
    once and counted as often as they occur; a repeated row is a further copy.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    whole = rows.filter("embedding is not null and vec_id is not null and not exists(embedding, x -> x is null)")
    packed = materialize(whole.mapInPandas(_packed, "vec_id long, vector binary"))
    classes = materialize(packed.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))

    tables, projections = shape(classes.count(), least)
    hashed = partial(_bucketed, tables=tables, projections=projections)
    buckets = classes.select("vec_id", "vector").mapInPandas(hashed, "vec_id long, size int, buckets array<long>")
    buckets = materialize(buckets.select("vec_id", "size", F.posexplode("buckets").alias("table", "bucket")))
    shared = buckets.groupBy("size", "table", "bucket").count().filter("count > 1").select("size", "table", "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    placed = buckets.join(shared, ["size", "table", "bucket"]).withColumn("block", F.expr("cast(pmod(xxhash64(vec_id), blocks) as int)"))
    # Every block meets itself and every other block of its bucket once.
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("vec_id", "table", "block", (F.col("other") != F.col("block")).alias("crossing"), F.xxhash64("size", "table", "bucket", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"))
    compare = partial(_compare, least=least, tables=tables, projections=projections)
    found = materialize(map_many_groups(met.join(classes, "vec_id"), "meeting", compare, "vec_id long, links long, least_id long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("vec_id").alias("a"), F.col("least_id").alias("b"))).withColumnRenamed("id", "vec_id")
    judged = classes.join(links, "vec_id", "left").join(reached, "vec_id", "left")
    judged = judged.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    judged = packed.join(judged, "vector").select(F.col("vec_id").alias("id"), "n_links", "component_id").distinct()
    out = rows.select("vec_id").join(judged, F.col("vec_id") == F.col("id"), "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component.eqNullSafe(F.col("vec_id"))).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates and their group."""
    return near_vectors(read(spark, folder, "embeddings"))
