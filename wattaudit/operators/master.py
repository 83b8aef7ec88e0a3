"""The connection master: one trusted row per ICP, and reports on the rest.

A connection may appear on several rows. Identical repeats are harmless and
count once; an ICP whose rows disagree cannot be trusted, so rating treats it
as unknown and the conflict is reported instead of repeating its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattaudit.sources.tables import ICP_MASTER

MASTER_COLUMNS: tuple[str, ...] = tuple(f.name for f in ICP_MASTER.fields)
MASTER_ATTRIBUTES: tuple[str, ...] = tuple(c for c in MASTER_COLUMNS if c != "icp_id")


def master_status(icp_master: DataFrame) -> DataFrame:
    """One row per ``icp_id`` with its row count and whether its rows conflict.

    The smallest and largest row of an ICP are equal exactly when all its rows
    are equal (nulls equal to nulls), so a single grouped aggregate with
    map-side combining decides it; no distinct rows are materialised.
    """
    row = F.struct(*MASTER_ATTRIBUTES)
    return icp_master.groupBy("icp_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(row).alias("low"),
        F.max(row).alias("high"),
    ).select(
        "icp_id",
        "row_count",
        (~F.col("low").eqNullSafe(F.col("high"))).alias("conflicting"),
        F.col("low").alias("row"),
    )


def resolved_master(icp_master: DataFrame) -> DataFrame:
    """The trusted master: ICPs whose rows all agree, one row each."""
    return master_status(icp_master).where(~F.col("conflicting")).select("icp_id", "row.*")


def duplicate_icp_report(icp_master: DataFrame) -> DataFrame:
    """ICPs on more than one row, how many distinct rows they have and which columns differ."""
    per_row = icp_master.groupBy(*MASTER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    aggs = [
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ]
    for c in MASTER_ATTRIBUTES:
        # Wrap in a struct so a null is an ordinary value for min and max.
        aggs.append((~F.min(F.struct(F.col(c))).eqNullSafe(F.max(F.struct(F.col(c))))).alias(f"d_{c}"))
    per_icp = per_row.groupBy("icp_id").agg(*aggs).where(F.col("row_count") > 1)
    names = F.array(*[F.when(F.col(f"d_{c}"), F.lit(c)) for c in sorted(MASTER_ATTRIBUTES)])
    return per_icp.select(
        "icp_id",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("distinct_rows") > 1).alias("conflicting"),
        F.filter(names, lambda x: x.isNotNull()).alias("conflicting_columns"),
    )


def category_mapping_conflicts(icp_master: DataFrame) -> DataFrame:
    """Price categories mapped to more than one (connection group, control type) pair."""
    pair = F.concat(
        F.coalesce(F.col("connection_group"), F.lit("null")),
        F.lit("|"),
        F.coalesce(F.col("control_type"), F.lit("null")),
    )
    # Group by the raw pair so a null group and the text 'null' stay distinct pairs.
    per_pair = icp_master.groupBy("price_category_code", "connection_group", "control_type").agg(
        F.count(F.lit(1)).alias("rows"), F.first(pair).alias("pair")
    )
    per_category = per_pair.groupBy("price_category_code").agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.sum("rows").alias("row_count"),
        F.collect_list("pair").alias("pairs"),
    )
    return per_category.where(F.col("pair_count") > 1).select(
        "price_category_code",
        F.col("pair_count").cast("bigint").alias("pair_count"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.array_sort("pairs").alias("pairs"),
    )
