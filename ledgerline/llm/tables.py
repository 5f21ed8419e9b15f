"""Reading the corpus tables and picking the columns an operator needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, a null text read as empty. Other columns
    stay behind, so their names cannot clash with those an operator adds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in the one-column frame
    ``ids``; columns stay as they are and rows without an id stay."""
    gone = ids.toDF("_gone_id")
    return docs.join(gone, docs["doc_id"] == gone["_gone_id"], "left_anti")
