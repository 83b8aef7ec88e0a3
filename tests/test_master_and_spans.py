"""Dependencies between columns, distinct counts over spans of months, dated windows and table differences."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from tests import fixtures as fx
from wattaudit.operators import dependencies as dependency_search
from wattaudit.operators.dated_spans import equal_spans, window_changes
from wattaudit.operators.dependencies import dependencies
from wattaudit.operators.table_diff import differing_rows
from wattaudit.operators.usage_levels import usage_anomalies
from wattaudit.plans import jobs
from wattaudit.sources.tables import read_table


def _every_rule(rows: list[tuple], columns: list[str], max_share: float) -> set[tuple]:
    found: dict[tuple, int] = {}
    places = range(len(columns))
    for size in range(len(columns)):
        for a in places:
            for left in combinations([c for c in places if c != a], size):
                counts = Counter((tuple(r[c] for c in left), r[a]) for r in rows)
                best: dict[tuple, int] = {}
                for (key, _), n in counts.items():
                    best[key] = max(best.get(key, 0), n)
                broken = len(rows) - sum(best.values())
                if broken <= max_share * len(rows) and not any(b == a and set(smaller) <= set(left) for smaller, b in found):
                    found[left, a] = broken
    return {(",".join(sorted(columns[c] for c in left)), columns[a], broken) for (left, a), broken in found.items()}


def test_dependencies_equal_trying_every_set(spark):
    rng = random.Random(3)
    columns = ["key", "b", "a", "d", "c"]
    for share in (0.0, 0.01, 0.1):
        rows = []
        for i in range(200):
            b = rng.choice(["x", "y", None, ""])
            rows.append((str(i // 2), b, str(b).upper() if rng.random() < 0.97 else "odd", rng.choice("pq"), "same" if i else None))
        table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
        got = dependencies(table, share).collect()
        assert {(r.determinant, r.dependent, r.violations) for r in got} == _every_rule(rows, columns, share)
        assert all(r.violation_share == r.violations / len(rows) for r in got)
    assert dependencies(table.where("false")).count() == 0


def test_sets_within_a_failing_one_are_not_counted(spark, monkeypatch):
    tried, count = set(), dependency_search._violations
    monkeypatch.setattr(dependency_search, "_violations", lambda rows, rules: tried.update(len(left) for left, _ in rules) or count(rows, rules))
    rng = random.Random(5)
    table = spark.createDataFrame([(i, *(rng.choice("xy") for _ in range(4))) for i in range(200)], "key int, a string, b string, c string, d string")
    assert {(r.determinant, r.dependent) for r in dependencies(table).collect()} == {("key", c) for c in "abcd"}
    assert tried == {0, 1, 3, 4}


def test_connections_by_span_are_close_to_the_exact_numbers(spark, sf01, scratch):
    got = {(r.retailer_id, r.first_month, r.last_month): r.connections for r in jobs.connections_by_span(spark, sf01, scratch).collect()}
    from wattaudit.operators.master import resolved_master

    feed, icps = (read_table(spark, sf01, name) for name in ("monthly_consumption", "icp_master"))
    served = feed.join(resolved_master(icps).select("icp_id", "retailer_id"), "icp_id", "left").select("retailer_id", "billing_month", "icp_id").distinct().collect()
    months = sorted({r.billing_month for r in served})
    exact: dict[tuple, set] = {}
    for r in served:
        for i, first in enumerate(months):
            for last in months[i:]:
                if first <= r.billing_month <= last:
                    exact.setdefault((r.retailer_id, first, last), set()).add(r.icp_id)
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(ids)) <= 0.05 * len(ids) for k, ids in exact.items())


def test_touching_open_and_reversed_windows(spark):
    day = dt.date
    rows = [
        ("touching", day(2026, 1, 1), day(2026, 1, 10)), ("touching", day(2026, 1, 11), None),
        ("gap", day(2025, 1, 1), day(2026, 1, 4)), ("gap", day(2026, 1, 8), day(2026, 1, 31)),
        ("twice", day(2025, 1, 1), None), ("twice", day(2026, 1, 30), None), ("reversed", day(2026, 1, 9), day(2026, 1, 3)),
    ]
    windows = spark.createDataFrame(rows, "item string, a date, b date")
    first, last = day(2026, 1, 1), day(2026, 1, 31)
    changes = window_changes(windows, ["item"], F.col("a"), F.col("b"), "n", first, last)
    got = {tuple(r) for r in equal_spans([changes], ["item"], ["n"], windows.select("item").distinct(), first, last).where("n <> 1").collect()}
    assert got == {
        ("gap", day(2026, 1, 5), day(2026, 1, 7), 0), ("twice", day(2026, 1, 30), last, 2), ("reversed", first, last, 0),
    }


def test_differing_rows_compare_only_differing_ranges(spark):
    schema = "id string, a string, b string"
    old = spark.createDataFrame([(str(i), "v", None) for i in range(500)], schema)
    new = old.where("id <> '7'").withColumn("a", F.when(F.col("id") == "8", None).otherwise(F.col("a"))).withColumn("b", F.when(F.col("id") == "8", "v"))
    got = {r.id: (r.earlier, r.later) for r in differing_rows(old, new, "id").collect()}
    assert got == {"7": (("7", "v", None), None), "8": (("8", "v", None), ("8", None, "v"))}
    assert differing_rows(old, old.repartition(3), "id").count() == 0


def test_a_reading_exactly_at_a_limit_is_normal(spark):
    # Made-up usage of one connection: a normal month, one at five times, one above it, one at a fifth.
    month = dt.date(2025, 7, 1), dt.date(2025, 7, 31)
    levels = [3, 3, 3, 15, Decimal("15.001"), Decimal("0.6")]
    readings = [fx.reading("ICP1", *month, (n, 0, 0, 0, 0), month=f"2025-{i + 1:02d}") for i, n in enumerate(levels)]
    from wattaudit.operators.rating import expected_bills

    bills = expected_bills(fx.usage(spark, readings), fx.master(spark, [("ICP1", "RET001", "RES")]), fx.tariff(spark))
    assert [(r.consumption_id, r.direction) for r in usage_anomalies(bills).collect()] == [("ICP1-202505", "HIGH")]


def test_deliveries_do_not_depend_on_batches_and_restarts(spark, sf001, scratch):
    from tests.compare import assert_same
    from wattaudit.operators.reference_sql import reference_sql
    from wattaudit.streaming.deliveries import stream_delivery_sessions

    feed, icps = read_table(spark, sf001, "monthly_consumption"), read_table(spark, sf001, "icp_master")
    # Files that cut deliveries and bills, the latest readings first.
    folder, state = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    late = F.col("received_at") >= F.lit(dt.datetime(2026, 2, 1))
    feed.where(late).repartition(2).write.parquet(os.path.join(folder, "a"))
    stream_delivery_sessions(spark, os.path.join(folder, "*"), icps, state, max_files_per_batch=1)
    feed.where(~late).write.parquet(os.path.join(folder, "b"))
    assert_same(stream_delivery_sessions(spark, os.path.join(folder, "*"), icps, state), sf001, reference_sql("stream_delivery_sessions"))
