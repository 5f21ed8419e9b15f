"""Keyed merges on plain Parquet tables.

Each merge returns the target's new contents as a DataFrame; the caller
writes it to a new location. Keys match with ``=``, so a NULL key never
matches. No merge deletes rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A merge source holds more than one row for a key."""


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise if any key occurs twice (one aggregation; NULL keys ignored)."""
    keys = list(keys)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    dup = (
        df.where(present)
        .groupBy(*keys)
        .count()
        .where(F.col("count") > 1)
        .limit(1)
        .collect()
    )
    if dup:
        raise DuplicateKeyError(f"merge source repeats key {[dup[0][k] for k in keys]}")


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str], check_unique: bool = True) -> DataFrame:
    """Matched rows take every source column; new keys are inserted; target
    rows without a match stay. A source that repeats a key is refused; turn
    ``check_unique`` off only for a source known to hold one row per key."""
    keys = list(keys)
    if check_unique:
        assert_unique(source, keys)
    if target is None:
        return source
    kept = target.join(source.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def insert_new(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows whose key the target lacks; existing rows never change."""
    keys = list(keys)
    if target is None:
        return source
    new = source.join(target.select(*keys), on=keys, how="left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def update_matched(
    target: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    where: Column | None = None,
) -> DataFrame:
    """Set ``assignments`` on target rows whose key appears in ``matches``
    and that satisfy ``where``; every other row is returned unchanged."""
    keys = list(keys)
    hits = matches.select(*keys).distinct().withColumn("_matched", F.lit(True))
    joined = target.join(hits, on=keys, how="left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    cols = [
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c)
        if c in assignments
        else F.col(c)
        for c in target.columns
    ]
    return joined.select(*cols)
