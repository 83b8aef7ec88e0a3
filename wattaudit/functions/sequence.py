"""Dense sequence numbers in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order keys, the
sorted result is checkpointed so the positions cannot shift on a retry, each
partition's row count becomes an offset over a table with one row per
partition, and a row's number is its partition offset plus its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, taken from ``spark.checkpoint.dir`` when not yet set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster: sequence numbering "
            "checkpoints its sorted input there so numbers survive task retries"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def with_sequence(df: DataFrame, order: list[Column], out_col: str) -> DataFrame:
    """Add ``out_col``, 1..n in the given order (make the order total for stable numbers)."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_seq_part", F.spark_partition_id())
        .withColumn("_seq_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted data, so this window and the
    # broadcast below are bounded by the partition count, not the data.
    offsets = counts.select("_seq_part", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_offset"))
    local = F.col("_seq_pos") - F.shiftleft(F.col("_seq_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_seq_part")
        .withColumn(out_col, F.col("_seq_offset") + local + 1)
        .drop("_seq_part", "_seq_pos", "_seq_offset")
    )


def format_id(prefix: str, number: Column, min_digits: int) -> Column:
    """``prefix`` and the number zero-padded to at least ``min_digits`` digits, never cut."""
    return F.format_string(f"{prefix}%0{min_digits}d", number)
