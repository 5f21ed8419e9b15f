"""Column profiles and approximate distinct counts.

The exact profile counts rows, NULLs and moments in one pass, and distinct values
and medians column by column, each from a scan of that column alone. The
approximate profile keeps partial aggregates small:

* medians come from ``percentile_approx`` (rank error 1/10,000);
* distinct counts come from theta sketches of value hashes, which are exact
  up to 2 ** ``SKETCH_BITS`` values and have a standard error of 0.8% beyond.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_COLUMNS = ["table_name", "column_name", "row_count", "null_count", "distinct_count", "mean", "stddev", "median"]
SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000  # rank error of percentile_approx is 1/accuracy of the count


def _numeric(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType))


def _distinct_estimate(c: str) -> Column:
    """Number of distinct non-NULL values of a column."""
    hashed = F.when(F.col(c).isNotNull(), F.xxhash64(c))
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(hashed, SKETCH_BITS)), F.lit(0)).cast("bigint")


def _clean_number(c: str, dt: T.DataType) -> Column:
    col = F.col(c).cast("double")
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(F.col(c)), col)
    return col


def profile(df: DataFrame, table_name: str, columns: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL values and, for
    numeric columns over non-NULL non-NaN values, mean, sample standard
    deviation and median."""
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_nul{i}"))
        if not exact:
            aggs.append(_distinct_estimate(c).alias(f"_dis{i}"))
        if _numeric(types[c]):
            v = _clean_number(c, types[c])
            aggs.append(F.avg(v).alias(f"_avg{i}"))
            aggs.append(F.stddev_samp(v).alias(f"_std{i}"))
            if not exact:
                aggs.append(F.percentile_approx(v, 0.5, QUANTILE_ACCURACY).cast("double").alias(f"_med{i}"))
    # One aggregation pass; the result is a single row of metrics.
    stats = df.agg(*aggs).first()
    values = stats.asDict()
    if exact:
        counts = [df.agg(F.count_distinct(F.col(c)).alias("n")).select(F.lit(f"_dis{i}").alias("name"), "n") for i, c in enumerate(columns)]
        values.update({r["name"]: r["n"] for r in reduce(DataFrame.union, counts).collect()})
        numeric = [(i, c) for i, c in enumerate(columns) if _numeric(types[c])]
        medians = exact_medians(df, {c: _clean_number(c, types[c]) for _, c in numeric})
        values.update({f"_med{i}": medians.get(c) for i, c in numeric})
    rows = []
    for i, c in enumerate(columns):
        num = _numeric(types[c])
        rows.append(
            (
                table_name,
                c,
                int(values["_rows"]),
                int(values[f"_nul{i}"]),
                int(values[f"_dis{i}"]),
                _float(values.get(f"_avg{i}")) if num else None,
                _float(values.get(f"_std{i}")) if num else None,
                _float(values.get(f"_med{i}")) if num else None,
            )
        )
    return df.sparkSession.createDataFrame(rows, PROFILE_SCHEMA)


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("distinct_count", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
    ]
)


def _float(v):
    return None if v is None else float(v)


def exact_medians(df: DataFrame, columns: dict[str, Column], partitions: int | None = None) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count) of
    several numeric columns, without gathering any column in one task.

    Each column's values are counted (a partial aggregation). The counts are range-partitioned on
    ``(column, value)``; the per-partition totals (one row per partition and
    column) give each partition's starting rank, and a running sum inside
    each partition places every distinct value on its rank interval. Only
    the values covering the two middle ranks come back.
    """
    from pyspark.sql import Window

    from ledgerline.session import materialize

    if not columns:
        return {}
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    each = [df.select(col.cast("double").alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("_n")).select(F.lit(name).alias("c"), "v", "_n") for name, col in columns.items()]
    hist = reduce(DataFrame.union, each)
    ranged = materialize(hist.repartitionByRange(n, "c", "v").withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part", "c").agg(F.sum("_n").alias("_s")).collect()
    totals: dict[str, int] = {}
    for r in sizes:
        totals[r["c"]] = totals.get(r["c"], 0) + int(r["_s"])
    offsets, running = [], {}
    for r in sorted(sizes, key=lambda r: (r["c"], r["_part"])):
        offsets.append((r["_part"], r["c"], running.get(r["c"], 0)))
        running[r["c"]] = running.get(r["c"], 0) + int(r["_s"])
    wanted = []
    for c, total in totals.items():
        wanted += [(c, (total - 1) // 2), (c, total // 2)]
    off_schema = T.StructType(
        [T.StructField("_part", T.IntegerType()), T.StructField("c", T.StringType()), T.StructField("_off", T.LongType())]
    )
    want_schema = T.StructType([T.StructField("c", T.StringType()), T.StructField("_rank", T.LongType())])
    # Both small tables have one row per (partition, column) or two per column.
    off_df = F.broadcast(spark.createDataFrame(offsets, off_schema))
    want_df = F.broadcast(spark.createDataFrame(wanted, want_schema))
    w = Window.partitionBy("_part", "c").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.withColumn("_cum", F.sum("_n").over(w)).join(off_df, ["_part", "c"])
    placed = placed.withColumn("_end", F.col("_off") + F.col("_cum") - 1).withColumn("_start", F.col("_end") - F.col("_n") + 1)
    hits = placed.join(want_df, "c").where((F.col("_rank") >= F.col("_start")) & (F.col("_rank") <= F.col("_end")))
    found: dict[str, list[float]] = {}
    for r in hits.select("c", "_rank", "v").collect():
        found.setdefault(r["c"], []).append((r["_rank"], r["v"]))
    out: dict[str, float | None] = {c: None for c in columns}
    for c, vals in found.items():
        by_rank = dict(vals)
        lo, hi = (totals[c] - 1) // 2, totals[c] // 2
        out[c] = (by_rank[lo] + by_rank[hi]) / 2.0
    return out


def approx_distinct_by(df: DataFrame, keys: Sequence[str], column: str, rows_name: str = "rows", name: str = "distinct") -> DataFrame:
    """Per group: exact row count and an estimate of distinct non-NULL values
    of ``column``, from one sketch a group. Sketches are merged map-side, so a
    group that holds most rows costs no more than others."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(rows_name), _distinct_estimate(column).alias(name))
