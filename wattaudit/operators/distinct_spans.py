"""Distinct counts over any span of months, from one small summary per group and month.

Monthly counts of different connections can't be added up, since most recur. The
summaries are HyperLogLog sketches, which merge: the sketch of a span is the
union of its months' sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattaudit.operators.master import resolved_master

# 2^15 registers: a standard error of about 0.6%.
SKETCH_BITS = 15


def monthly_connections(consumption: DataFrame, icp_master: DataFrame) -> DataFrame:
    """(retailer_id, billing_month, connections): a sketch of the connections each retailer served in a month."""
    pairs = consumption.select("icp_id", "billing_month").distinct()
    retailers = pairs.join(resolved_master(icp_master).select("icp_id", "retailer_id"), "icp_id", "left")
    return retailers.groupBy("retailer_id", "billing_month").agg(F.hll_sketch_agg("icp_id", SKETCH_BITS).alias("connections"))


def connections_by_span(summaries: DataFrame) -> DataFrame:
    """Different connections per retailer for every pair of first and last month that holds a month of its readings."""
    months = summaries.select("billing_month").distinct()
    # Pairs of months: their number depends on the calendar only.
    spans = months.select(F.col("billing_month").alias("first_month")).join(
        months.select(F.col("billing_month").alias("last_month")), F.col("first_month") <= F.col("last_month")
    )
    held = summaries.join(spans, F.col("billing_month").between(F.col("first_month"), F.col("last_month")))
    return held.groupBy("retailer_id", "first_month", "last_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("connections")).cast("double").alias("connections")
    )
