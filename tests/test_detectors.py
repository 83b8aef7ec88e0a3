"""Detectors added by users, and explanations of what no detector explains."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import combinations, product

import pytest

from wattaudit.operators.detectors import DEFAULT_DETECTORS, Detector, precedence
from wattaudit.operators.explanations import fewest_changes, line_changes
from wattaudit.plans import jobs


def test_without_added_detectors_the_log_is_the_usual_one(spark, sf001, scratch):
    assert sorted(jobs.added_detectors(spark, sf001, scratch, ()).collect()) == sorted(jobs.exception_log(spark, sf001).collect())
    counts = {r.detected_issue_type: r.bill_count for r in spark.read.parquet(f"{scratch}/issue_type_summary").collect()}
    assert counts["TOTAL"] == sum(n for label, n in counts.items() if label != "TOTAL")


def test_a_detector_above_a_built_in_one_gives_its_label_and_remedy(spark, sf001, scratch):
    usual = {r.consumption_id: r for r in jobs.exception_log(spark, sf001).collect()}
    always = Detector("EVERY_LINE", "Look at it", line_rule="true", above="WRONG_PRICE_CATEGORY")
    rows = jobs.added_detectors(spark, sf001, scratch, (always,)).collect()
    higher = {"INCORRECT_ICP_DAYS", "CALCULATION_ERROR", None}
    assert {r.detected_issue_type for r in rows} >= {"EVERY_LINE", "INCORRECT_ICP_DAYS"}
    for r in rows:
        before = usual[r.consumption_id]
        if before.detected_issue_type in higher:
            assert r == before
        else:
            assert (r.detected_issue_type, r.recommended_action) == ("EVERY_LINE", "Look at it")


def test_an_added_detector_costs_no_scan(spark, sf001):
    from wattaudit.operators.detectors import reconcile_with_detectors

    def scans(detectors) -> int:
        recon, _ = reconcile_with_detectors(*jobs._reconcile_inputs(spark, sf001), detectors)
        plan = recon._jdf.queryExecution().optimizedPlan().toString()
        return sum("system_line_id" in line for line in plan.splitlines() if "Relation" in line)

    assert scans(()) == scans(DEFAULT_DETECTORS) == 1


def test_precedence():
    order = precedence((Detector("A", None), Detector("B", None), Detector("C", None, above="CALCULATION_ERROR")))
    assert order[:2] == ["C", "CALCULATION_ERROR"] and order[-2:] == ["A", "B"]
    with pytest.raises(ValueError):
        precedence((Detector("NO_ISSUE", None),))


def _every_set(lines, wanted, tolerance):
    for size in range(len(lines) + 1):
        found = [
            sorted(name for _, name in changes)
            for chosen in combinations(range(len(lines)), size)
            for changes in product(*(lines[i] for i in chosen))
            if abs(sum((amount for amount, _ in changes), Decimal(0)) - wanted) <= tolerance
        ]
        if found:
            return min(found)
    return None


def test_fewest_changes_equal_trying_every_set():
    rng = random.Random(5)
    sizes = set()
    for _ in range(150):
        # Made-up lines with few different amounts, so that several sets fit.
        lines = [
            line_changes(name, Decimal(rng.randint(0, 4)), Decimal(rng.randint(0, 3)), [Decimal(rng.randint(0, 4))], [Decimal(rng.randint(0, 3)) for _ in range(2)])
            for name in "abcdef"
        ]
        wanted = sum((rng.choice(c)[0] for c in rng.sample(lines, rng.randint(0, 4)) if c), Decimal(rng.choice(["0", "0.00001", "0.00002", "50"])))
        found = fewest_changes(lines, wanted, Decimal("0.00001"))
        assert found == _every_set(lines, wanted, Decimal("0.00001"))
        sizes.add(None if found is None else len(found))
    assert {None, 0, 1, 2} <= sizes


def test_explained_bills_are_the_unlabelled_reviews(spark, sf001):
    rows = {r.consumption_id: r for r in jobs.variance_explanation(spark, sf001).collect()}
    log = jobs.exception_log(spark, sf001).where("detected_issue_type = 'NO_ISSUE' AND billing_variance IS NOT NULL").collect()
    assert set(rows) == {r.consumption_id for r in log}
    assert all(r.correction_count == (None if r.corrections is None else len(r.corrections)) for r in rows.values())
    assert any(r.corrections == ["MISSING:Weekend"] for r in rows.values())
