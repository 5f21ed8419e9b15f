"""Erasing the personal data of customers who asked for it.

Rows, keys, amounts and every other cell stay, so totals and references hold.
Requests are kept in a register beside the tables. Later runs carry it on and
apply it to whatever they load, so old deliveries bring nothing back. Landing
copies are files as delivered and are not changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import gold as G
from ledgerline.plans import loads
from ledgerline.plans.erasure_register import PERSONAL, blank, mark, register_of
from ledgerline.plans.lakehouse import Lakehouse
from ledgerline.session import materialize, scratch_root
from ledgerline.sources.sinks import overwrite


def erase_customers(spark: SparkSession, root: str, requests: DataFrame, out_root: str | None = None) -> DataFrame:
    """Writes the customer tables without the personal data of the customers in
    ``requests``, the register of requests, and the weekend report rebuilt from the
    erased dimension. Reports each table's rows, erased rows and erased values."""
    out = out_root or scratch_root(spark, "erasure")
    overwrite(register_of([requests]), f"{out}/erased_customers")
    register = spark.read.parquet(f"{out}/erased_customers")
    lh = Lakehouse(spark, root)
    report = None
    for name, table in (("bronze_customers", lh.bronze_customers), ("dim_customer", lh.dim_customer), ("customer_rejects", loads.customer_rejects(spark, root))):
        marked = materialize(mark(table, register))
        overwrite(blank(marked), f"{out}/{name}")
        values = [F.count(F.when(F.col("_erased"), F.col(c))) for c in PERSONAL if c in table.columns]
        row = marked.agg(F.count(F.lit(1)).alias("row_count"), F.count_if("_erased").alias("erased_rows"), sum(values[1:], values[0]).alias("erased_values"))
        row = row.select(F.lit(name).alias("table_name"), "*")
        report = row if report is None else report.unionByName(row)
    overwrite(G.weekend_spend(lh.fact, spark.read.parquet(f"{out}/dim_customer"), lh.dim_date), f"{out}/report_weekend_spend")
    return report
