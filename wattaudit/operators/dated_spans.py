"""Sweeps over dated windows: how many are in force on each date, as runs of equal dates.

A window adds one from its first date on and takes it away after its last. Summed
per date and accumulated in date order, these changes give the counts of every
date without listing dates. Changes are grouped before the window function, so
an item costs as many rows as it has different dates of change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattaudit.operators.master import resolved_master
from wattaudit.operators.usage import current_readings


def window_changes(windows: DataFrame, keys: list[str], start: Column, end: Column, counter: str, first: dt.date, last: dt.date) -> DataFrame:
    """(keys, day, counter): +1 where a window starts and -1 after it ends, both ends inclusive, cut to ``first`` to ``last``.

    A null end never comes; a window that ends before it starts changes nothing.
    """
    opened = F.greatest(start, F.lit(first))
    closed = F.least(F.coalesce(end, F.lit(last)), F.lit(last))
    changes = F.array(F.struct(opened.alias("day"), F.lit(1).alias(counter)), F.struct(F.date_add(closed, 1).alias("day"), F.lit(-1).alias(counter)))
    in_range = (opened <= closed) & (end.isNull() | (start <= end))
    return windows.where(in_range).select(*keys, F.inline(changes))


def equal_spans(changes: list[DataFrame], keys: list[str], counters: list[str], items: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(keys, span_start, span_end, counters): for each of ``items``, the longest runs of dates on which all counts stay the same.

    ``changes`` come from :func:`window_changes`, each with one of the counters.
    """
    edges = items.select(*keys, F.explode(F.array(F.lit(first), F.lit(last + dt.timedelta(days=1)))).alias("day"))
    events = edges
    for part in changes:
        events = events.unionByName(part, allowMissingColumns=True)
    daily = events.groupBy(*keys, "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counters])
    changed = F.lit(False)
    for c in counters:
        changed = changed | (F.col(c) != 0)
    daily = daily.where(changed | F.col("day").isin(first, last + dt.timedelta(days=1)))
    order = Window.partitionBy(*keys).orderBy("day")
    spans = daily.select(
        *keys,
        F.col("day").alias("span_start"),
        F.date_sub(F.lead("day").over(order), 1).alias("span_end"),
        *[F.sum(c).over(order).alias(c) for c in counters],
    )
    return spans.where(F.col("span_end").isNotNull())


def effective_date_gaps(price_schedule: DataFrame, retailers: DataFrame, terms: DataFrame, consumption: DataFrame) -> DataFrame:
    """Runs of billed dates on which a priced component or a retailer's billing terms have no row in force, or several."""
    first, last = consumption.agg(F.min("billing_period_start"), F.max("billing_period_end")).first()
    if first is None or last is None or first > last:
        first, last = dt.date(1, 1, 2), dt.date(1, 1, 1)  # no dates, so no spans
    parts = []
    component = F.concat_ws("|", "price_category_code", "component_name")
    prices = price_schedule.withColumn("item", component)
    for name, dated, items in (
        ("price_schedule", prices, prices.select("item").distinct()),
        ("retailer_billing_terms", terms.withColumn("item", F.col("retailer_id")), terms.select("retailer_id").union(retailers.select("retailer_id")).distinct().toDF("item")),
    ):
        changes = window_changes(dated, ["item"], F.col("effective_from"), F.col("effective_to"), "rows_in_force", first, last)
        spans = equal_spans([changes], ["item"], ["rows_in_force"], items, first, last).where("rows_in_force <> 1 AND span_start <= span_end")
        parts.append(spans.select(F.lit(name).alias("table_name"), "item", "span_start", "span_end", "rows_in_force"))
    return parts[0].unionByName(parts[1])


def _covered(periods: DataFrame) -> DataFrame:
    """Each bill's periods joined where they overlap or touch, so that a date counts once per bill."""
    order = Window.partitionBy("icp_id", "consumption_id").orderBy("billing_period_start", "billing_period_end")
    before = F.max("billing_period_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.col("billing_period_start") > F.date_add(before, 1)) | before.isNull()
    numbered = periods.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(order))
    return numbered.groupBy("icp_id", "consumption_id", "run").agg(
        F.min("billing_period_start").alias("billing_period_start"), F.max("billing_period_end").alias("billing_period_end")
    )


def connection_day_audit(icp_master: DataFrame, consumption: DataFrame, detail: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Runs of days on which a connection isn't live with one reading and one bill, nor unconnected with neither."""
    periods = ("consumption_id", "icp_id", "billing_period_start", "billing_period_end")
    connections = resolved_master(icp_master).select("icp_id", "retailer_id", "connection_start_date", "connection_end_date")
    billed = detail.select(*periods).where("billing_period_start <= billing_period_end").distinct()
    start, end = F.col("billing_period_start"), F.col("billing_period_end")
    changes = [
        window_changes(connections, ["icp_id"], F.col("connection_start_date"), F.col("connection_end_date"), "connected", first, last),
        window_changes(current_readings(consumption, periods), ["icp_id"], start, end, "readings", first, last),
        window_changes(_covered(billed), ["icp_id"], start, end, "bills", first, last),
    ]
    spans = equal_spans(changes, ["icp_id"], ["connected", "readings", "bills"], connections, first, last)
    in_order = (F.col("readings") == F.col("connected")) & (F.col("bills") == F.col("connected"))
    return spans.where(~in_order).join(connections.select("icp_id", "retailer_id"), "icp_id").select(
        "icp_id",
        "span_start",
        "retailer_id",
        "span_end",
        (F.datediff("span_end", "span_start") + 1).alias("days"),
        (F.col("connected") == 1).alias("connected"),
        "readings",
        "bills",
    )
