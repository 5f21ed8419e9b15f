"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

LINKS_PER_TASK = 200_000


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in the links ``(a, b)``, where
    ``component_id`` is the smallest id reachable.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest neighbour, then each node hands its smaller
    neighbours to the smallest of them. The link count never grows, minima are
    aggregated before they are shuffled, and every round is checkpointed.
    """
    edges = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    state = None
    while (now := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()) != state:
        state = now
        edges = edges.coalesce(now[0] // LINKS_PER_TASK + 1)  # few links, few tasks
        both = edges.select(F.inline(F.array(F.struct(F.col("u").alias("n"), F.col("v").alias("o")), F.struct(F.col("v").alias("n"), F.col("u").alias("o")))))
        least = both.groupBy("n").agg(F.least(F.min("o"), F.col("n")).alias("m"))
        large = both.filter("o > n").join(least, "n").select(F.col("o").alias("v"), F.col("m").alias("u"))
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        # A link whose smaller end is the smallest stands for the node itself.
        small = large.join(least, "v").select(F.when(F.col("u") == F.col("m"), F.col("v")).otherwise(F.col("u")).alias("v"), F.col("m").alias("u"))
        edges = materialize(small.distinct())
    return edges.select(F.col("v").alias("id"), F.col("u").alias("component_id")).union(
        edges.select("u", F.col("u").alias("component_id")).distinct()
    )
