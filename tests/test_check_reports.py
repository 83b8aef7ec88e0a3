"""Check reports against brute-force counts computed with pandas on the same tables."""

from __future__ import annotations

import os

import pandas as pd

from wattaudit.plans import jobs

BANDS = ["weekend_kwh", "peak_kwh", "shoulder_kwh", "off_peak_kwh", "super_off_peak_kwh"]


def _pdf(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def test_input_checks_match_brute_force(spark, sf001):
    got = {r.test_id: r.failure_count for r in jobs.validate_inputs(spark, sf001).collect()}
    icps = _pdf(sf001, "icp_master")
    usage = _pdf(sf001, "monthly_consumption")
    retailers = _pdf(sf001, "retailer_master")
    prices = _pdf(sf001, "price_schedule")
    assert got["I04"] == int(icps.duplicated("icp_id").sum())
    assert got["I05"] == int(usage.duplicated("consumption_id").sum())
    known_retailers = set(retailers["retailer_id"])
    assert got["I06"] == sum(1 for r in icps["retailer_id"].unique() if r not in known_retailers)
    assert got["I07"] == len(set(usage["icp_id"]) - set(icps["icp_id"]))
    both = set(prices.loc[prices.price_year == 2025, "price_category_code"]) & set(prices.loc[prices.price_year == 2026, "price_category_code"])
    assert got["I08"] == len(set(icps["price_category_code"]) - both)
    pairs = icps[["price_category_code", "connection_group", "control_type"]].drop_duplicates()
    assert got["I09"] == int((pairs.groupby("price_category_code", dropna=False).size() > 1).sum())
    days = (pd.to_datetime(usage.billing_period_end) - pd.to_datetime(usage.billing_period_start)).dt.days + 1
    assert got["I12"] == int((days != usage.icp_days).sum())
    bands = usage[BANDS].astype(float)
    assert got["I13"] == int((~(bands >= 0).all(axis=1)).sum())
    band_sum = usage[BANDS].apply(lambda col: col.map(lambda v: v if v is not None else 0)).sum(axis=1)
    assert got["I14"] == int((band_sum.map(lambda v: round(v, 3)) != usage.total_kwh.map(lambda v: round(v, 3))).sum())


def test_rating_checks_report(spark, sf001):
    got = {r.test_id: r for r in jobs.rating_checks(spark, sf001).collect()}
    assert set(got) == {f"B{i:02d}" for i in range(1, 12)}
    for structural in ("B01", "B02", "B05", "B07", "B08", "B09", "B10"):
        assert got[structural].failure_count == 0, structural
    bills = jobs.rate_usage(spark, sf001).toPandas()
    assert got["B06"].failure_count == int((bills.component_count != 6).sum())
    conflicts = jobs.duplicate_icp_report(spark, sf001).where("conflicting").count()
    assert got["B11"].failure_count == conflicts
