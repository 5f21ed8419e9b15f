"""Order-dependent computations over a whole table, done in parallel.

``running_max_before`` gives each row the largest value among rows strictly
earlier in a global order (a prefix maximum). Rows are range-partitioned on
the order, so equal order values share a partition; each partition computes
its own running maximum with a window, and the maxima of all earlier
partitions (one number per partition, collected) are added as a broadcast
offset. No step moves the table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import materialize


def running_max_before(
    df: DataFrame,
    order: str,
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over rows whose integral
    ``order`` is strictly smaller (NULL when there is none)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, F.col(order)).withColumn("_part", F.spark_partition_id()))
    stats = sorted(
        (r["_part"], r["_max"])
        for r in ranged.groupBy("_part").agg(F.max(value).alias("_max")).collect()
    )
    offsets, carried = [], None
    for part, part_max in stats:
        offsets.append((part, carried))
        if part_max is not None:
            carried = part_max if carried is None else max(carried, part_max)
    value_type = df.schema[value].dataType
    schema = T.StructType([T.StructField("_part", T.IntegerType()), T.StructField("_before", value_type)])
    offset_df = spark.createDataFrame(offsets, schema)
    w = Window.partitionBy("_part").orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    # offset_df holds one row per partition: a bounded broadcast.
    within = ranged.withColumn("_within", F.max(value).over(w)).join(F.broadcast(offset_df), "_part", "left")
    return within.withColumn(name, F.greatest(F.col("_within"), F.col("_before"))).drop("_part", "_within", "_before")
