"""Which rows differ between two versions of a table, found by digests of key ranges.

Keys are dealt to ranges by a hash. Two tables that hold the same rows in a range
have the same digest for it, so only ranges with different digests are compared
row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattaudit.functions.expressions import differs, row_hash
from wattaudit.functions.sizing import bounded_broadcast

RANGES = 1 << 16


def range_digests(table: DataFrame, key: str, ranges: int = RANGES) -> DataFrame:
    """(range, digest): one number for all rows of each key range, whatever their order."""
    digest = F.sum(row_hash(sorted(table.columns)).cast("decimal(38,0)"))
    return table.groupBy(key_range(key, ranges).alias("range")).agg(F.struct(F.count(F.lit(1)).alias("n"), digest.alias("sum")).alias("digest"))


def key_range(key: str, ranges: int = RANGES) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(ranges)).cast("int")


def differing_rows(earlier: DataFrame, later: DataFrame, key: str, ranges: int = RANGES) -> DataFrame:
    """(key, earlier, later) of every key whose row isn't the same on both sides, as structs; null where a side lacks it.

    Both sides have the same columns and each key once. Nulls equal each other.
    """
    old, new = (range_digests(t, key, ranges).withColumnRenamed("digest", name) for t, name in ((earlier, "old"), (later, "new")))
    unequal = bounded_broadcast(old.join(new, "range", "full").where(differs(F.col("old"), F.col("new"))).select("range"), ranges)

    def side(table: DataFrame, name: str) -> DataFrame:
        kept = table.withColumn("range", key_range(key, ranges)).join(unequal, "range", "left_semi")
        return kept.select(key, F.struct(*earlier.columns).alias(name))

    return side(earlier, "earlier").join(side(later, "later"), key, "full").where(differs(F.col("earlier"), F.col("later")))


def bill_publication_diff(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Bills added, removed or changed between two publications of the expected bills, with the columns that differ."""
    rows = differing_rows(earlier, later, "consumption_id")
    names = F.array(*[F.when(differs(F.col(f"earlier.{c}"), F.col(f"later.{c}")), F.lit(c)) for c in sorted(earlier.columns)])
    both = F.col("earlier").isNotNull() & F.col("later").isNotNull()
    return rows.select(
        "consumption_id",
        F.when(F.col("earlier").isNull(), "ADDED").when(F.col("later").isNull(), "REMOVED").otherwise("CHANGED").alias("change_type"),
        F.when(both, F.array_compact(names)).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("earlier.expected_delivery_charge").alias("earlier_charge"),
        F.col("later.expected_delivery_charge").alias("later_charge"),
    )
