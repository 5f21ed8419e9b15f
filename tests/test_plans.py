"""Plan shape: filters reach the Parquet scan, no Python runs inside the
load and report plans, and top-k ranking is limited before its shuffle."""

from __future__ import annotations

from ledgerline.plans import loads, reports
from tests.helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_checks_are_pushed_to_the_scan(spark):
    plan = _plan(loads.bronze_transactions(spark, data_dir("sf0.001")))
    assert "IsNotNull(txn_id)" in plan and "IsNotNull(account_id)" in plan


def test_no_python_in_job_plans(spark):
    root = data_dir("sf0.001")
    for job in (loads.fact_transaction, reports.report_city_activity, reports.customer_360, loads.quarantine_summary):
        plan = _plan(job(spark, root))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_report_reads_only_needed_columns(spark):
    plan = _plan(reports.card_expiry_by_month(spark, data_dir("sf0.001")))
    assert "description" not in plan


def test_top_k_limits_each_group_before_ranking(spark):
    from pyspark.sql import functions as F

    from ledgerline.operators.ranking import top_k_by_value

    df = spark.range(1000).select((F.col("id") % 7).alias("g"), (F.col("id") % 13).alias("v"))
    plan = top_k_by_value(df, ["g"], "v", 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_first_row_per_key_is_picked_before_the_shuffle_without_building_structs(spark):
    from ledgerline.operators.dedup import first_per_key

    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "z"), ("a", 1, "y"), (None, 5, "n")], "k string, v int, w string")
    first = first_per_key(df, ["k"], ["v"])
    plan = _plan(first)
    assert "WindowGroupLimit" in plan and "SortAggregate" not in plan
    assert sorted(map(tuple, first.collect()), key=str) == [("a", 1, "y"), (None, 5, "n")]
