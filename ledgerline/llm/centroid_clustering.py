"""Clusters of vectors around centroids, with Orchard's search for the nearest.

Every centroid has a list of all centroids by their distance from it. The search
for a vector walks down the list of the best centroid so far. When it finds a closer
one, it goes on with that one's list. It ends where the list is more than twice
as far from its centroid as the vector is: nothing beyond can be closer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.llm.whole_vectors import finite, matrix, means, whole
from ledgerline.session import materialize


class Neighbours:
    """Centroids, each with its list of centroids in order of distance."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = np.stack([((centroids - one) ** 2).sum(axis=1) for one in centroids])
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smaller one of equally
        near ones, and its squared distance. All vectors take their next
        step together."""
        n, last = len(vectors), len(self.centroids) - 1
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        seen = np.zeros((n, last + 1), bool)
        seen[:, 0] = True
        rows = np.arange(n)
        while len(rows):
            # Squares: more than twice as far is more than four times as much.
            rows = rows[self.apart[best[rows], place[rows]] <= 4 * distance[rows]]
            other = self.order[best[rows], place[rows]]
            new = ~seen[rows, other]
            asked, other = rows[new], other[new]
            seen[asked, other] = True
            found = ((vectors[asked] - self.centroids[other]) ** 2).sum(axis=1)
            closer = (found < distance[asked]) | ((found == distance[asked]) & (other < best[asked]))
            place[rows] += 1
            jumping = asked[closer]
            best[jumping], distance[jumping], place[jumping] = other[closer], found[closer], 0
            rows = rows[place[rows] <= last]
        return best, distance


def _slots(vectors: np.ndarray, neighbours: Neighbours) -> tuple[np.ndarray, np.ndarray]:
    return neighbours.nearest(vectors)[0], vectors


def _assign(batches: Iterator[pa.RecordBatch], neighbours: Neighbours) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            best, distance = neighbours.nearest(matrix(batch))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(best.astype("i4")), pa.array(distance)], names=["vec_id", "cluster", "distance"])


def cluster(vectors: DataFrame, dimensions: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` from its centroid for every
    vector of ``dimensions`` finite components, and the centroids.

    Components are multiplied by ``scale`` and rounded down. The first centroids
    are the vectors with the smallest hashes of ``seed`` and ``vec_id``; each round
    moves them to the mean of their vectors. Vectors that are null, of another
    length, or hold null or non-finite components have no row in the result.
    Repeated rows are clustered as often as they occur. With fewer vectors than
    ``clusters`` each starts a centroid; without any, the result is empty.
    """
    usable = finite("embedding") & (F.size("embedding") == dimensions)
    rows = vectors.filter(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole("embedding", scale).alias("vector"))
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(chance.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    if not first:
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = means(rows, partial(_slots, neighbours=Neighbours(centroids)), centroids)
    return rows.mapInArrow(partial(_assign, neighbours=Neighbours(centroids)), "vec_id long, cluster int, distance long"), centroids


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding of 64 components with its cluster out of 16, how tight that
    cluster and the whole clustering are, and a digest of its centroid. Sums
    beyond 64 bits are null."""
    assigned, centroids = cluster(read(spark, folder, "embeddings"))
    assigned = materialize(assigned)
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("n")).collect()
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    about = [(row["cluster"], row["n"], sum(r["n"] for r in sums), digests[row["cluster"]]) for row in sums]
    about = spark.createDataFrame(about, "cluster int, own decimal(38,0), total decimal(38,0), centroid_sha256 string")
    out = assigned.join(F.broadcast(about), "cluster")  # one row per cluster
    return out.select("vec_id", "cluster", "distance", F.expr("try_cast(own as bigint)").alias("cluster_inertia"), F.expr("try_cast(total as bigint)").alias("inertia"), "centroid_sha256")
