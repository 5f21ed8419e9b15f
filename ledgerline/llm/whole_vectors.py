"""Vectors of whole numbers: made from embeddings, and averaged by group.

Whole numbers make sums exact, so results do not depend on how Spark deals the
rows out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def whole(vector: str, scale: int) -> Column:
    """Components times ``scale``, rounded down. Numbers too large for squared
    distances of 64 bits (67 million for 64 components) count as the largest."""
    largest = F.floor(float(1 << 29) / F.sqrt(F.size(vector)))
    return F.transform(vector, lambda x: F.greatest(-largest, F.least(largest, F.floor(x.cast("double") * scale))).cast("int"))


def matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix."""
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)


def _totals(batches: Iterator[pa.RecordBatch], slots_of: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        if batch.num_rows:
            slots, vectors = slots_of(matrix(batch))
            order = np.argsort(slots, kind="stable")
            found, starts = np.unique(slots[order], return_index=True)
            sums = np.add.reduceat(vectors[order], starts, axis=0)
            counts = np.diff([*starts, len(slots)])
            for slot, row in zip(found.tolist(), np.column_stack([sums, counts])):
                totals[slot] = totals.get(slot, 0) + row
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([row.tolist() for row in totals.values()], pa.list_(pa.int64()))], names=["slot", "totals"])


def means(vectors: DataFrame, slots_of: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], before: np.ndarray) -> np.ndarray:
    """``before`` with each row replaced by the mean of the vectors in its slot,
    rounded down; rows of empty slots stay.

    ``slots_of`` turns a matrix of vectors into slots and the vectors to count
    there. Each task adds up its own rows, so only sums are shuffled.
    """
    totals = vectors.select("vector").mapInArrow(partial(_totals, slots_of=slots_of), "slot int, totals array<long>")
    totals = totals.select("slot", F.posexplode("totals")).groupBy("slot", "pos").agg(F.sum("col").alias("total"))
    table = np.zeros((len(before), before.shape[1] + 1), np.int64)
    for slot, place, total in totals.collect():  # as many numbers as ``before`` holds
        table[slot, place] = total
    after, filled = before.copy(), table[:, -1] > 0
    after[filled] = table[filled, :-1] // table[filled, -1:]
    return after
