"""Ordered surrogate keys and type-2 slowly changing dimensions.

Surrogate keys are dense and follow a sort order, like a global
``row_number()``, but they are computed without pulling the table into one
partition: rows are range-partitioned on the order, numbered inside each
partition, and shifted by the sizes of the partitions before them. Only the
per-partition sizes (one number per partition) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.merge import assert_unique
from ledgerline.functions.hashing import row_hash
from ledgerline.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its lower 33 bits


def max_key(df: DataFrame | None, column: str) -> int:
    """Highest key in ``column``, or 0 for a missing or empty table."""
    if df is None:
        return 0
    row = df.agg(F.coalesce(F.max(column), F.lit(0)).alias("m")).first()
    return int(row["m"])


def assign_keys(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows ``start + 1 .. start + n`` in ``order_by`` order.

    The order must be total (unique) for the numbering to be repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_last() for c in order_by]
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS),
        )
    )
    # Fix each row's partition and position before they are combined with the
    # partition sizes, so both sides come from the same computation.
    ranged = materialize(ranged)
    sizes = sorted((r["_part"], r["_n"]) for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], start
    for part, size in sizes:
        offsets.append((part, running))
        running += size
    schema = T.StructType([T.StructField("_part", T.IntegerType()), T.StructField("_offset", T.LongType())])
    offset_df = spark.createDataFrame(offsets, schema)
    # offset_df has one row per partition: a bounded, safe broadcast.
    numbered = ranged.join(F.broadcast(offset_df), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long")
    )
    return numbered.drop("_part", "_pos", "_offset")


def changed_rows(source: DataFrame, current: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Source rows with no current version, or whose tracked columns differ
    from it (NULL equals NULL)."""
    cur = current.select(*[F.col(c).alias(f"_cur_{c}") for c in [*keys, *tracked]])
    cond = [F.col(k) == F.col(f"_cur_{k}") for k in keys] + [F.col(c).eqNullSafe(F.col(f"_cur_{c}")) for c in tracked]
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    return source.join(cur, on=cond_all, how="left_anti")


def scd2(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    as_of: Column,
    sk: str = "sk",
    closed_at: str = "closed_at",
    is_current: str = "is_current",
    hash_col: str = "row_hash",
    hash_columns: Sequence[str | Column] | None = None,
    check_unique: bool = True,
) -> DataFrame:
    """Apply one snapshot ``source`` (one row per key) to the type-2 table
    ``target`` and return the new contents.

    A key without a current version gets one. A current version whose tracked
    columns differ from the source is closed (``is_current`` false,
    ``closed_at`` = ``as_of``) and a new current version takes every source
    column. Differences in other columns are ignored, and keys absent from
    the source stay current. New versions are numbered after the target's
    highest key in key order. Closing and adding come from one plan, so a
    single write publishes both. A source that repeats a key is refused unless
    ``check_unique`` is off.
    """
    keys = list(keys)
    if check_unique:
        assert_unique(source, keys)
    hash_columns = list(hash_columns) if hash_columns is not None else list(tracked)
    ts_type = "timestamp_ntz"
    if target is None:
        added = source
        start = 0
        kept = None
    else:
        current = target.where(F.col(is_current))
        added = changed_rows(source, current, keys, tracked)
        start = max_key(target, sk)
        close_keys = added.select(*keys).withColumn("_close", F.lit(True))
        joined = target.join(close_keys, on=keys, how="left")
        closing = F.coalesce(F.col("_close"), F.lit(False)) & F.col(is_current)
        kept = joined.select(
            *[
                F.when(closing, F.lit(False)).otherwise(F.col(c)).alias(c)
                if c == is_current
                else F.when(closing, as_of.cast(ts_type)).otherwise(F.col(c)).alias(c)
                if c == closed_at
                else F.col(c)
                for c in target.columns
            ]
        )
    versions = added.withColumns(
        {
            closed_at: F.lit(None).cast(ts_type),
            is_current: F.lit(True),
        }
    )
    versions = assign_keys(versions, keys, sk, start=start)
    versions = versions.withColumn(hash_col, row_hash(hash_columns))
    if kept is None:
        return versions
    return kept.unionByName(versions.select(*kept.columns))


def history_from_snapshots(
    rows: DataFrame,
    keys: Sequence[str],
    batch: str,
    tracked: Sequence[str],
    landed: str,
    sk: str | None,
    closed_at: str = "closed_at",
    is_current: str = "is_current",
    start: int = 0,
) -> DataFrame:
    """Type-2 history from delivered snapshots in one plan.

    ``rows`` holds one valid row per (key, batch) that a batch delivered; a
    key missing from a batch keeps its previous row. A version starts where
    a key's tracked columns differ (NULL equals NULL) from its previous row,
    and closes at the ``landed`` time of the key's next version. Keys are
    numbered in (batch, key) order after ``start``, so each batch continues
    the previous maximum, exactly as applying the batches one by one with
    ``scd2``; with ``sk`` None they are not numbered. Windows are per key and hold one row per batch.
    """
    keys = list(keys)
    by_batch = Window.partitionBy(*keys).orderBy(batch)
    same_as_previous = F.lit(True)
    for c in tracked:
        same_as_previous = same_as_previous & F.col(c).eqNullSafe(F.lag(c).over(by_batch))
    starts = rows.withColumn("_new", F.lag(batch).over(by_batch).isNull() | ~same_as_previous).where(F.col("_new")).drop("_new")
    versions = starts.withColumn(closed_at, F.lead(landed).over(by_batch)).withColumn(is_current, F.col(closed_at).isNull())
    return versions if sk is None else assign_keys(versions, [batch, *keys], sk, start=start)
