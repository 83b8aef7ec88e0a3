"""Dense numbering against a brute-force ranking, and the shape of the main plans."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from wattaudit.functions.sequence import format_id, with_sequence
from wattaudit.plans import jobs


def test_sequence_matches_row_number(spark):
    df = spark.range(0, 1234).select(
        (F.col("id") % 7).alias("a"), F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") * 13 % 101).alias("b"), "id"
    ).repartition(5)
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last(), F.col("id")]
    got = with_sequence(df, order, "n").select("id", "n")
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_ids_are_padded_and_never_cut(spark):
    ids = [r.x for r in spark.range(1, 1001).select(format_id("ISS", F.col("id"), 3).alias("x")).collect()]
    assert ids[0] == "ISS001" and ids[98] == "ISS099" and ids[-1] == "ISS1000"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm_and_avoid_cartesian_products(spark, sf01):
    for name in ("rate_usage", "reconcile_billing", "monthly_kpis", "price_impact", "quarantine_usage", "validate_inputs"):
        plan = _plan(getattr(jobs, name)(spark, sf01))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
            assert bad not in plan, (name, bad)
        # A nested-loop join may only match rows against the broadcast tariff windows.
        if "BroadcastNestedLoopJoin" in plan:
            assert name == "quarantine_usage", name


def test_results_do_not_depend_on_partition_count(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(jobs.reconcile_billing(spark, sf01).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(jobs.reconcile_billing(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and len(a) > 0
    assert os.path.isdir(sf01)


def test_large_tables_are_read_and_shuffled_no_more_than_needed(spark, sf01):
    """Scans of a table's file and exchanges, planned without broadcasts, as for tables too large for them."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        scans = {name: _plan(getattr(jobs, name)(spark, sf01)).count("monthly_consumption.parquet") for name in ("price_version", "quarantine_usage", "validate_inputs", "sql_data_quality", "sql_parity_check")}
        exchanges = _plan(jobs.classify_root_cause(spark, sf01)).count("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert scans == {"price_version": 1, "quarantine_usage": 1, "validate_inputs": 4, "sql_data_quality": 3, "sql_parity_check": 4}
    assert exchanges == 2
