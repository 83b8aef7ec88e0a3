"""Declared schemas of the five billing tables and their Parquet scans.

Types are declared rather than inferred, so money stays exact decimal and a
file written with another type fails the scan instead of silently changing
arithmetic downstream.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QTY = T.DecimalType(12, 3)
PRICE = T.DecimalType(9, 5)
EXACT = T.DecimalType(22, 8)
CENTS = T.DecimalType(18, 2)
DP5 = T.DecimalType(20, 5)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S = T.StringType()

PRICE_SCHEDULE = _schema(
    ("price_year", T.IntegerType()),
    ("effective_from", T.DateType()),
    ("effective_to", T.DateType()),
    ("connection_group", S),
    ("control_type", S),
    ("price_category_code", S),
    ("component_name", S),
    ("component_code", S),
    ("distribution_price", PRICE),
    ("pass_through_recoverable_price", PRICE),
    ("transmission_price", PRICE),
    ("delivery_price", PRICE),
    ("unit", S),
    ("source", S),
)

RETAILER_MASTER = _schema(
    ("retailer_id", S),
    ("retailer_name", S),
    ("billing_frequency", S),
    ("active_flag", T.BooleanType()),
    ("data_origin", S),
)

ICP_MASTER = _schema(
    ("icp_id", S),
    ("retailer_id", S),
    ("connection_group", S),
    ("control_type", S),
    ("price_category_code", S),
    ("region", S),
    ("connection_start_date", T.DateType()),
    ("connection_end_date", T.DateType()),
    ("status", S),
    ("data_origin", S),
)

MONTHLY_CONSUMPTION = _schema(
    ("consumption_id", S),
    ("icp_id", S),
    ("billing_month", S),
    ("billing_period_start", T.DateType()),
    ("billing_period_end", T.DateType()),
    ("icp_days", T.IntegerType()),
    ("weekend_kwh", QTY),
    ("peak_kwh", QTY),
    ("shoulder_kwh", QTY),
    ("off_peak_kwh", QTY),
    ("super_off_peak_kwh", QTY),
    ("total_kwh", QTY),
    ("data_origin", S),
    ("received_at", T.TimestampType()),
)

SYSTEM_BILLING_DETAIL = _schema(
    ("system_line_id", T.LongType()),
    ("consumption_id", S),
    ("icp_id", S),
    ("retailer_id", S),
    ("billing_month", S),
    ("billing_period_start", T.DateType()),
    ("billing_period_end", T.DateType()),
    ("icp_days", T.IntegerType()),
    ("component_name", S),
    ("expected_price_category_code", S),
    ("expected_price_year", T.IntegerType()),
    ("applied_price_category_code", S),
    ("applied_price_year", T.IntegerType()),
    ("system_component_code", S),
    ("system_quantity", QTY),
    ("system_delivery_price", PRICE),
    ("system_charge_unrounded", EXACT),
    ("billed_at", T.TimestampType()),
)

RETAILER_BILLING_TERMS = _schema(
    ("retailer_id", S),
    ("billing_frequency", S),
    ("effective_from", T.DateType()),
    ("effective_to", T.DateType()),
    ("data_origin", S),
)

# The inputs of an audit run.
SCHEMAS: dict[str, T.StructType] = {
    "price_schedule": PRICE_SCHEDULE,
    "retailer_master": RETAILER_MASTER,
    "icp_master": ICP_MASTER,
    "monthly_consumption": MONTHLY_CONSUMPTION,
    "system_billing_detail": SYSTEM_BILLING_DETAIL,
}


# Tables that single jobs read besides.
OTHER_SCHEMAS: dict[str, T.StructType] = {"retailer_billing_terms": RETAILER_BILLING_TERMS}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table under a folder of Parquet tables (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one billing table with its declared schema."""
    return spark.read.schema((SCHEMAS | OTHER_SCHEMAS)[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class BillingTables:
    """The five inputs of an audit run, as lazy DataFrames."""

    price_schedule: DataFrame
    retailer_master: DataFrame
    icp_master: DataFrame
    monthly_consumption: DataFrame
    system_billing_detail: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SCHEMAS}


def load_tables(spark: SparkSession, base_dir: str) -> BillingTables:
    """Lazy scans of all five tables under ``base_dir``."""
    return BillingTables(**{name: read_table(spark, base_dir, name) for name in SCHEMAS})


def load_tariffs(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Stack one file (or folder) per tariff version into one dated dimension."""
    reader = spark.read.schema(PRICE_SCHEDULE)
    if fmt == "csv":
        from wattaudit.sources.csv_io import CSV_OPTIONS

        reader = reader.options(**CSV_OPTIONS).option("emptyValue", "").option("mode", "FAILFAST")
    return reader.format(fmt).load(paths)
