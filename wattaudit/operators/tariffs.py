"""Effective-dated tariffs: version choice, as-of lookup and version comparison.

The tariff is a small type-2 dimension: one row per version, category and
component, each valid over a closed date window (an open end while current).
It is broadcast to the fact rows only after its size is checked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattaudit.config import DEFAULT_RULES, AuditRules
from wattaudit.functions.expressions import half_up
from wattaudit.functions.sizing import TARIFF_ROW_BOUND, bounded_broadcast
from wattaudit.sources.tables import PRICE

TARIFF_ATTRIBUTES: tuple[str, ...] = ("component_code", "delivery_price", "unit", "effective_from", "effective_to")


def version_for_period(period_start: Column, rules: AuditRules = DEFAULT_RULES) -> Column:
    """Tariff version of a period, chosen by its start date.

    The first version prices everything before the second version's start,
    including periods older than any published window; each later version
    takes over from its own start date.
    """
    expr = F.lit(rules.base_version)
    for start, year in rules.cutovers:
        expr = F.when(period_start >= F.lit(start), F.lit(year)).otherwise(expr)
    return expr.cast("int")


def covers(effective_from: Column, effective_to: Column, start: Column, end: Column) -> Column:
    """True when a tariff window contains the whole period (an open end never expires)."""
    return (effective_from <= start) & (effective_to.isNull() | (effective_to >= end))


def in_force(effective_from: Column, effective_to: Column, day: Column) -> Column:
    """True when a tariff window contains ``day``, both ends inclusive."""
    return (effective_from <= day) & (effective_to.isNull() | (effective_to >= day))


def tariff_lookup(price_schedule: DataFrame) -> DataFrame:
    """One row per (price_year, price_category_code) with a map from component to its tariff row.

    Pivoting the six components into a map lets a bill be priced in a single
    pass over its reading, with no explode and no re-aggregation. A category
    listing a component twice with different values is ambiguous and makes
    the map build fail.
    """
    entry = F.struct(
        F.col("component_name"),
        F.struct(*[F.col(c) for c in TARIFF_ATTRIBUTES]),
    )
    # collect_set drops identical repeated rows in the same aggregate.
    wide = price_schedule.groupBy("price_year", "price_category_code").agg(
        F.map_from_entries(F.collect_set(entry)).alias("tariff")
    )
    return bounded_broadcast(wide, TARIFF_ROW_BOUND)


def tariff_rows(price_schedule: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The tariff rows, distinct, broadcast behind a size check."""
    rows = price_schedule.dropDuplicates()
    if columns:
        rows = rows.select(*columns).dropDuplicates()
    return bounded_broadcast(rows, TARIFF_ROW_BOUND)


def version_windows(price_schedule: DataFrame) -> DataFrame:
    """Distinct (price_year, effective_from, effective_to) windows."""
    return tariff_rows(price_schedule, ("price_year", "effective_from", "effective_to"))


def flag_covered(periods: DataFrame, price_schedule: DataFrame, flag: str, also: Callable[[Column], Column] = lambda window: F.lit(True)) -> DataFrame:
    """Add ``flag``: whether some tariff window covers the billing period and passes ``also``.

    ``also`` gets the window as a struct. The windows (one per version as a
    rule) come as a single array, so the periods need no join.
    """
    windows = price_schedule.agg(F.collect_set(F.struct("price_year", "effective_from", "effective_to"))).scalar()
    start, end = F.col("billing_period_start"), F.col("billing_period_end")
    found = F.exists("_windows", lambda w: covers(w["effective_from"], w["effective_to"], start, end) & also(w))
    return periods.withColumn("_windows", windows).withColumn(flag, F.coalesce(found, F.lit(False))).drop("_windows")


def price_version(current: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Each reading's version by period start, whether that version covers the whole
    period, and whether the period crosses the newest version's start."""
    readings = current.select(
        "consumption_id",
        "billing_period_start",
        "billing_period_end",
        version_for_period(F.col("billing_period_start"), rules).alias("price_year"),
    )
    readings = flag_covered(readings, price_schedule, "period_covered", lambda w: w["price_year"] == F.col("price_year"))
    change = F.lit(rules.change_date)
    return readings.select(
        "consumption_id",
        "billing_period_start",
        "billing_period_end",
        "price_year",
        "period_covered",
        ((F.col("billing_period_start") < change) & (F.col("billing_period_end") >= change)).alias("crosses_change"),
    )


def price_as_of(consumption: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Version in force on each period boundary date of the feed and on the boundary probes.

    Distinct dates are few (one per day), so the window join runs on the
    deduplicated dates against the broadcast windows.
    """
    spark = consumption.sparkSession
    probes = spark.createDataFrame([(d,) for d, _ in rules.boundary_probes], "as_of_date date")
    dates = (
        consumption.select(F.col("billing_period_start").alias("as_of_date"))
        .union(consumption.select(F.col("billing_period_end").alias("as_of_date")))
        .union(probes)
        .where(F.col("as_of_date").isNotNull())
        .distinct()
    )
    windows = version_windows(price_schedule)
    matched = dates.join(
        windows, in_force(F.col("effective_from"), F.col("effective_to"), F.col("as_of_date")), "left"
    )
    per_date = matched.groupBy("as_of_date").agg(
        F.count_distinct("price_year").alias("version_count"),
        F.min("price_year").alias("any_year"),
    )
    return per_date.select(
        "as_of_date",
        F.col("version_count").cast("bigint").alias("version_count"),
        F.when(F.col("version_count") == 1, F.col("any_year")).cast("int").alias("price_year"),
        F.when(F.col("version_count") == 1, "OK").when(F.col("version_count") == 0, "NONE").otherwise("SEVERAL").alias("status"),
    )


def boundary_checks(price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The boundary probes with the version each selects and whether it is the expected one."""
    spark = price_schedule.sparkSession
    probes = spark.createDataFrame(
        [(d, y) for d, y in rules.boundary_probes], "test_date date, expected_price_year int"
    )
    windows = version_windows(price_schedule)
    matched = probes.join(windows, in_force(F.col("effective_from"), F.col("effective_to"), F.col("test_date")), "left")
    per_date = matched.groupBy("test_date", "expected_price_year").agg(
        F.count_distinct("price_year").alias("versions"), F.min("price_year").alias("selected")
    )
    return per_date.select(
        "test_date",
        "expected_price_year",
        F.when(F.col("versions") == 1, F.col("selected")).cast("int").alias("selected_price_year"),
        ((F.col("versions") == 1) & (F.col("selected") == F.col("expected_price_year"))).alias("passed"),
    )


TARIFF_CHANGE_KEYS: tuple[str, ...] = (
    "connection_group",
    "control_type",
    "price_category_code",
    "component_name",
    "component_code",
    "unit",
)


def tariff_change_analysis(price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Old and new versions matched component by component: status, change and percent change.

    Keys compare null-safely, so a null key matches a null key rather than
    splitting into a New and a Discontinued row.
    """
    rows = price_schedule.dropDuplicates()
    old = rows.where(F.col("price_year") == rules.old_version).select(
        *[F.col(k).alias(f"o_{k}") for k in TARIFF_CHANGE_KEYS], F.col("delivery_price").alias("delivery_price_2025")
    )
    new = rows.where(F.col("price_year") == rules.new_version).select(
        *[F.col(k).alias(f"n_{k}") for k in TARIFF_CHANGE_KEYS], F.col("delivery_price").alias("delivery_price_2026"),
        F.lit(True).alias("in_new"),
    )
    old = old.withColumn("in_old", F.lit(True))
    cond = None
    for k in TARIFF_CHANGE_KEYS:
        c = F.col(f"o_{k}").eqNullSafe(F.col(f"n_{k}"))
        cond = c if cond is None else cond & c
    joined = old.join(new, cond, "full")
    p25, p26 = F.col("delivery_price_2025"), F.col("delivery_price_2026")
    change = (p26 - p25).cast(T.DecimalType(10, 5))
    pct = (
        F.when(p25.isNull() | p26.isNull(), F.lit(None))
        .when((p25 == 0) & (p26 == 0), F.lit(0))
        .when(p25 == 0, F.lit(None))
        .otherwise(change.cast(T.DecimalType(20, 5)) * 100 / p25.cast(T.DecimalType(20, 5)))
    )
    # A key column is taken from whichever side is present.
    keys = [
        F.when(F.col("in_old").isNotNull(), F.col(f"o_{k}")).otherwise(F.col(f"n_{k}")).alias(k)
        for k in TARIFF_CHANGE_KEYS
    ]
    return joined.select(
        *keys,
        p25.cast(PRICE).alias("delivery_price_2025"),
        p26.cast(PRICE).alias("delivery_price_2026"),
        F.when(F.col("in_old").isNotNull() & F.col("in_new").isNotNull(), "Existing")
        .when(F.col("in_new").isNotNull(), "New")
        .otherwise("Discontinued")
        .alias("component_status"),
        change.alias("price_change"),
        half_up(pct, 2).alias("price_change_pct"),
    )
