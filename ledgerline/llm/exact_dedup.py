"""Exact duplicate texts, with very frequent texts settled before the shuffle.

Texts are compared by their SHA-256 digest. A frequent-items sketch of the
Misra-Gries family names the digests that may have many copies; their exact
count and winner are computed by a map-side aggregate, and that small table is
broadcast, so no large group of copies meets in one task. All other digests are
bounded in size by the sketch's guarantee and take an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, texts, without
from ledgerline.session import materialize

#: Most digests settled by broadcast, and counters the sketch keeps: a digest
#: outside the sketch has at most about rows / TRACKED copies.
FREQUENT = 2_000
TRACKED = 65_536


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (largest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty; empty texts equal each other. A repeated row
    counts as a further copy; rows with a null id count in the group and are
    kept only if no copy has an id. An empty table gives no rows.
    """
    digests = materialize(texts(docs).select("doc_id", F.sha2("text", 256).alias("text_sha256")))
    copies = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]

    sketch = digests.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {TRACKED})").alias("top"))
    frequent = materialize(sketch.select(F.inline("top")).filter("count > 1").select(F.col("item").alias("text_sha256")))
    winners = digests.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256").agg(*copies)
    common = digests.join(F.broadcast(winners), "text_sha256")

    group = Window.partitionBy("text_sha256")
    rest = digests.join(F.broadcast(frequent), "text_sha256", "left_anti").select("*", *[c.over(group).alias(n) for c, n in ((F.max("doc_id"), "keep_id"), (F.count(F.lit(1)), "group_size"))])
    return common.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, all columns unchanged. Rows
    without an id are passed on; a row repeated under one id stays once."""
    groups = materialize(duplicate_groups(docs).select("doc_id", "kept").filter("doc_id is not null"))
    left = without(docs, groups.filter("not kept").select("doc_id"))
    repeated = materialize(groups.filter("kept").groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    ids = repeated.toDF("_repeated_id")
    once = left.join(ids, left["doc_id"] == ids["_repeated_id"], "left_semi").dropDuplicates(["doc_id"])
    return without(left, repeated).unionByName(once)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return duplicate_groups(read(spark, folder, "documents"))
