"""Merges are idempotent and split-independent; streams survive a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pyarrow.compute as pc
from pyspark.sql import types as T

from wattaudit.operators import usage
from wattaudit.sources.tables import read_table


def _sorted(df):
    return sorted(df.collect())


KEYED = T.StructType().add("consumption_id", "string").add("billing_month", "string").add("n", "integer")


def test_lateness_does_not_depend_on_the_session_zone(spark, sf01):
    feed = read_table(spark, sf01, "monthly_consumption")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        counts = []
        for name in ("UTC", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", name)
            counts.append(feed.where(usage.late_arrival(feed["received_at"], feed["billing_period_end"])).count())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert counts[0] == counts[1] > 0


def _split_feed(source: str, folder: str, column: str, cuts: list[dt.datetime]) -> list[str]:
    table = pq.read_table(source)
    bounds = [None, *cuts, None]
    paths = []
    for i in range(len(bounds) - 1):
        mask = None
        lo, hi = bounds[i], bounds[i + 1]
        col = table[column]
        if lo is not None:
            mask = pc.greater_equal(col, pc.cast(lo, col.type))
        if hi is not None:
            upper = pc.less(col, pc.cast(hi, col.type))
            mask = upper if mask is None else pc.and_(mask, upper)
        part = table.filter(mask)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def _half_then_all(spark, sf001, scratch, run) -> int:
    """Drain half the readings, then all of them under a new checkpoint; the number of rows in the end."""
    half = os.path.join(scratch, "half")
    os.makedirs(half)
    source = os.path.join(sf001, "monthly_consumption.parquet")
    first, second = _split_feed(source, half, "received_at", [dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)])
    state = os.path.join(scratch, "state")
    early = run(first + "*", state).count()
    os.rename(os.path.join(state, "_checkpoint"), os.path.join(state, "_set_aside"))
    late = run(second + "*", state).count()
    assert early <= late
    return late
