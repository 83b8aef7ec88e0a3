"""Rating: price every current usage reading and total each bill once.

Plan shape, per run:

1. the feed is reduced to current readings (one grouped aggregate);
2. readings are enriched with the trusted connection master (equi-join on
   ``icp_id``; Spark broadcasts the master at run time only when its measured
   size allows, else shuffles both sides);
3. each reading is matched to its version and category in the pivoted tariff
   (broadcast after a size check), and the six charges are computed on the
   reading row itself, so bill totals need no second shuffle;
4. only the line view explodes the six components into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattaudit.config import BAND_COLUMNS, BAND_KWH_COLUMNS, COMPONENTS, DEFAULT_RULES, FIXED_CHARGE, AuditRules
from wattaudit.functions.expressions import cents, dp5, exact, sql_cents, sql_count_present, sql_exact, sql_sum_present
from wattaudit.operators.master import resolved_master
from wattaudit.operators.tariffs import covers, tariff_lookup, tariff_rows, version_for_period
from wattaudit.operators.usage import current_readings
from wattaudit.sources.tables import QTY

FIXED_UNIT_LABEL = "connection days"
ENERGY_UNIT_LABEL = "kWh"

READING_FIELDS: tuple[str, ...] = (
    "consumption_id",
    "icp_id",
    "billing_month",
    "billing_period_start",
    "billing_period_end",
    "icp_days",
)
MASTER_FIELDS: tuple[str, ...] = ("retailer_id", "connection_group", "control_type", "price_category_code", "region")
# Reading columns rating carries: identity, period, quantities and the usage total.
RATED_USAGE_COLUMNS: tuple[str, ...] = READING_FIELDS + BAND_KWH_COLUMNS + ("total_kwh",)


def component_quantities() -> list[tuple[str, Column, str]]:
    """(component, quantity expression, quantity unit) for the six lines of a bill."""
    items = [(FIXED_CHARGE, F.col("icp_days").cast(QTY), FIXED_UNIT_LABEL)]
    items += [(name, F.col(column).cast(QTY), ENERGY_UNIT_LABEL) for name, column in BAND_COLUMNS]
    return items


def explode_components(df: DataFrame, keep: list[str]) -> DataFrame:
    """Six rows per input row, one per component, with its quantity and unit.

    A single generator over the row, not six scans joined by a union.
    """
    lines = F.array(
        *[
            F.struct(F.lit(name).alias("component_name"), qty.alias("quantity"), F.lit(unit).alias("quantity_unit"))
            for name, qty, unit in component_quantities()
        ]
    )
    return df.select(*keep, F.inline(lines))


def charge_quantities(current: DataFrame) -> DataFrame:
    """Each current reading as its six billable quantities."""
    out = explode_components(current, list(READING_FIELDS))
    return out.select(
        "consumption_id",
        "component_name",
        "icp_id",
        "billing_month",
        "billing_period_start",
        "billing_period_end",
        "icp_days",
        "quantity",
        "quantity_unit",
    )


def with_prices(readings: DataFrame, icp_master: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Readings with the trusted master's fields, their version and the tariff map of their category.

    Unknown or conflicting ICPs get nulls.
    """
    master = resolved_master(icp_master).select("icp_id", *MASTER_FIELDS)
    enriched = readings.join(master, "icp_id", "left").withColumn("price_year", version_for_period(F.col("billing_period_start"), rules))
    return enriched.join(tariff_lookup(price_schedule), ["price_year", "price_category_code"], "left")


def priced_readings(
    consumption: DataFrame, icp_master: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Current readings, priced by :func:`with_prices`."""
    return with_prices(current_readings(consumption, RATED_USAGE_COLUMNS), icp_master, price_schedule, rules)


def _component_sql() -> list[tuple[str, str]]:
    """(component, quantity as SQL) for the six lines of a bill."""
    return [(FIXED_CHARGE, "CAST(icp_days AS DECIMAL(12,3))")] + [(name, column) for name, column in BAND_COLUMNS]


def expected_total_sql() -> str:
    """A priced reading's bill total: the unrounded sum of its line charges, null when it has none."""
    charges = [f"CAST({qty} * tariff['{name}'].delivery_price AS DECIMAL(22,8))" for name, qty in _component_sql()]
    return sql_exact(sql_sum_present(charges))


def expected_bills_from_priced(priced: DataFrame) -> DataFrame:
    """Bill totals computed on the reading row: sum of the non-null line charges."""
    prices = [f"tariff['{name}'].delivery_price" for name in COMPONENTS]
    total = expected_total_sql()
    return priced.select(
        "consumption_id",
        "icp_id",
        "retailer_id",
        "price_category_code",
        "region",
        "billing_month",
        "billing_period_start",
        "billing_period_end",
        "icp_days",
        "price_year",
        F.expr(total).alias("expected_delivery_charge_unrounded"),
        F.expr(f"CAST({sql_count_present(prices)} AS BIGINT)").alias("component_count"),
        F.expr(sql_cents(total)).alias("expected_delivery_charge"),
        # Carried for reconciliation and reporting; dropped by rate_usage.
        "total_kwh",
        *BAND_KWH_COLUMNS,
        "connection_group",
        "control_type",
        "tariff",
    )


RATE_USAGE_COLUMNS: tuple[str, ...] = (
    "consumption_id",
    "icp_id",
    "retailer_id",
    "price_category_code",
    "region",
    "billing_month",
    "billing_period_start",
    "billing_period_end",
    "icp_days",
    "price_year",
    "expected_delivery_charge_unrounded",
    "component_count",
    "expected_delivery_charge",
)


def expected_bills(
    consumption: DataFrame, icp_master: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Expected bills with the extra columns later stages use (``total_kwh``, tariff map)."""
    return expected_bills_from_priced(priced_readings(consumption, icp_master, price_schedule, rules))


def rate_usage(
    consumption: DataFrame, icp_master: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """One expected bill per current reading, totalled once and rounded half-up to cents."""
    return expected_bills(consumption, icp_master, price_schedule, rules).select(*RATE_USAGE_COLUMNS)


EXPECTED_LINE_COLUMNS: tuple[str, ...] = (
    "consumption_id",
    "component_name",
    "icp_id",
    "retailer_id",
    "price_category_code",
    "billing_month",
    "billing_period_start",
    "billing_period_end",
    "icp_days",
    "quantity",
    "quantity_unit",
    "price_year",
    "component_code",
    "delivery_price",
    "unit",
    "effective_from",
    "effective_to",
    "price_effective_for_period",
    "expected_charge_unrounded",
    "expected_charge_display",
)


def lines_from_priced(priced: DataFrame) -> DataFrame:
    """Explode priced readings into rated lines, each with its matched tariff row."""
    keep = list(READING_FIELDS) + list(MASTER_FIELDS) + ["price_year", "tariff", "total_kwh"]
    lines = explode_components(priced, keep)
    row = F.col("tariff")[F.col("component_name")]
    lines = lines.select(
        *keep,
        "component_name",
        "quantity",
        "quantity_unit",
        row.getField("component_code").alias("component_code"),
        row.getField("delivery_price").alias("delivery_price"),
        row.getField("unit").alias("unit"),
        row.getField("effective_from").alias("effective_from"),
        row.getField("effective_to").alias("effective_to"),
    ).drop("tariff")
    charge = exact(F.col("quantity") * F.col("delivery_price"))
    return lines.withColumns(
        {
            "price_effective_for_period": F.coalesce(
                covers(F.col("effective_from"), F.col("effective_to"), F.col("billing_period_start"), F.col("billing_period_end")),
                F.lit(False),
            ),
            "expected_charge_unrounded": charge,
            "expected_charge_display": dp5(charge),
        }
    )


def expected_lines(
    consumption: DataFrame, icp_master: DataFrame, price_schedule: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Six rated lines per current reading."""
    priced = priced_readings(consumption, icp_master, price_schedule, rules)
    return lines_from_priced(priced).select(*EXPECTED_LINE_COLUMNS)


def retailer_month_revenue(bills: DataFrame) -> DataFrame:
    """Expected delivery revenue per retailer and month, rounded once after summing."""
    return bills.groupBy("retailer_id", "billing_month").agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.count("expected_delivery_charge_unrounded").alias("priced_bill_count"),
        cents(F.sum("expected_delivery_charge_unrounded")).alias("expected_revenue"),
    )


def effective_price_join(
    consumption: DataFrame, icp_master: DataFrame, price_schedule: DataFrame
) -> DataFrame:
    """Lines priced by the tariff row whose window covers the whole period.

    Readings of unknown or conflicting ICPs are dropped (inner join with the
    trusted master). The tariff is broadcast and the window test runs as the
    residual condition of the hash join on category and component, so lines
    no version fully covers simply find no partner.
    """
    master = resolved_master(icp_master).select("icp_id", "retailer_id", "price_category_code")
    readings = current_readings(consumption, RATED_USAGE_COLUMNS).join(master, "icp_id", "inner")
    lines = explode_components(
        readings,
        ["consumption_id", "icp_id", "retailer_id", "price_category_code", "billing_month", "billing_period_start", "billing_period_end"],
    )
    tariff = tariff_rows(
        price_schedule,
        ("price_year", "price_category_code", "component_name", "component_code", "delivery_price", "effective_from", "effective_to"),
    ).withColumnsRenamed({"price_category_code": "t_category", "component_name": "t_component"})
    cond = (
        (F.col("price_category_code") == F.col("t_category"))
        & (F.col("component_name") == F.col("t_component"))
        & covers(F.col("effective_from"), F.col("effective_to"), F.col("billing_period_start"), F.col("billing_period_end"))
    )
    matched = lines.join(tariff, cond, "inner")
    return matched.select(
        "consumption_id",
        "component_name",
        "icp_id",
        "retailer_id",
        "price_category_code",
        "billing_month",
        "quantity",
        "price_year",
        "component_code",
        "delivery_price",
        exact(F.col("quantity") * F.col("delivery_price")).alias("expected_charge_unrounded"),
    )
