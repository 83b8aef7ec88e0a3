"""Jobs on large tables move keys or hashes between machines where they can, and read files in shares."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

from tests import fixtures as fx
from wattaudit.operators import billed
from wattaudit.plans import jobs
from wattaudit.sources.tables import SYSTEM_BILLING_DETAIL

NOTES = T.StructType().add("id", "integer").add("note", "string")


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _lines(spark, ids):
    """Made-up billed lines, six to a bill; the other columns are empty."""
    given = {"system_line_id": lambda i: i, "consumption_id": lambda i: f"bill {i // 6}"}
    return fx.billed(spark, [tuple(given.get(c, lambda i: None)(i) for c in SYSTEM_BILLING_DETAIL.fieldNames()) for i in ids])


def test_billed_lines_are_grouped_after_the_move_in_all_partitions(spark, scratch):
    """Hardly a line repeats, so grouping before the move, or in merged partitions, would only fill memory."""
    _lines(spark, [*range(60), 1, 1, 7]).write.parquet(os.path.join(scratch, "system_billing_detail.parquet"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for name, bills in (("classify_root_cause", 10), ("billed_line_completeness", 10), ("detect_duplicate_lines", 10), ("billed_totals", 10)):
        result = getattr(jobs, name)(spark, scratch)
        below = result._jdf.queryExecution().executedPlan().toString().rsplit("Exchange ", 1)[1]
        assert "Aggregate" not in below, name
        assert f"{partitions}), REPARTITION_BY_NUM" in below, name
        assert result.count() == bills, name


def test_lines_to_reconcile_move_once(spark):
    bills = billed.billed_bills(_lines(spark, [*range(12), 1, 1, 7]))
    assert bills._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((b.consumption_id, b.system_line_count) for b in bills.collect()) == [("bill 0", 6), ("bill 1", 6)]
