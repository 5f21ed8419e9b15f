"""Short codes for vectors: each part is named after its nearest codebook entry.

Components are whole numbers, and few of them differ within a dimension. The
squared difference of each distinct number to all entries is therefore tabulated
once, and the distances of a part are rows of its dimensions' tables, looked
up and added.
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
from ledgerline.operators.joins import enrich, hot_keys
from ledgerline.session import materialize

#: Vectors that are looked up at a time.
BLOCK = 4096


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the nearest entry of the part's codebook (the
    first of equally near ones) and its squared distance. ``codebooks`` holds
    parts, entries and the components of an entry."""
    parts, entries, width = codebooks.shape
    codes, errors = np.empty((2, len(vectors), parts), np.int64)
    for start in range(0, len(vectors), BLOCK):
        block = slice(start, start + BLOCK)
        for part in range(parts):
            distance = 0
            for i in range(width):
                numbers, places = np.unique(vectors[block, part * width + i], return_inverse=True)
                table = (numbers[:, None] - codebooks[part, :, i]) ** 2
                distance = distance + table[places]
            codes[block, part] = distance.argmin(axis=1)
            errors[block, part] = distance.min(axis=1)
    return codes, errors


def _slots(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts, entries, width = codebooks.shape
    codes, _ = nearest_entries(vectors, codebooks)
    return (codes + np.arange(parts) * entries).ravel(), vectors.reshape(-1, width)


def _encode(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            codes, errors = nearest_entries(matrix(batch), codebooks)
            names = [code.tobytes().hex() for code in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(names), pa.array(errors.sum(axis=1))], names=["vec_id", "label", "code", "error"])


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label`` (as JSON), ``code`` (two hex digits per part) and
    ``error`` (squared distance) for every finite vector, and the codebooks.

    Components are multiplied by ``scale`` and rounded down. The codebooks start
    from the vectors with the smallest ids; each round moves every entry to the
    mean of its parts.

    Vectors that are null or hold null or non-finite components have no row in the
    result. Codebooks are for vectors of one length: the most common one that can
    be cut into ``parts`` (the shorter of equally common ones). Vectors of another
    length have a row without code and error. Repeated rows count as often as
    they occur; an empty table gives an empty result and empty codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("two hex digits name 1 to 256 entries")
    rows = vectors.filter(finite("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.to_json(F.struct(F.col(label).alias("label"))).alias("label"), whole("embedding", scale).alias("vector")
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count().filter((F.col("size") > 0) & (F.col("size") % parts == 0))
    common = sizes.orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    of_size, others = rows.filter(F.size("vector") == size), rows.filter(F.size("vector") != size)
    others = others.select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    if not common:
        return rows.select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    first = of_size.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        moved = means(of_size, partial(_slots, codebooks=codebooks), codebooks.reshape(-1, codebooks.shape[2]))
        codebooks = moved.reshape(codebooks.shape)
    coded = of_size.mapInArrow(partial(_encode, codebooks=codebooks), "vec_id long, label string, code string, error long")
    return coded.union(others), codebooks


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its code of 16 parts, its error, the error of all
    vectors with its label (null if beyond 64 bits), and a digest of the codebooks."""
    coded, codebooks = compress(read(spark, folder, "embeddings"))
    coded = materialize(coded)
    sums = coded.groupBy("label").agg(F.expr("try_cast(sum(cast(error as decimal(38,0))) as bigint)").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    out = enrich(coded, sums, "label", hot=hot_keys(coded, "label"))
    return out.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
