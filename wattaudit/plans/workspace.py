"""Where jobs write: caller-given folders, or a fresh one in the shared checkpoint folder.

A job that must write (a published table, a check report, a state table)
takes its output folder as an argument. When none is given, it uses a new
folder under the cluster's ``spark.checkpoint.dir``, which every executor can
reach; a machine-local temporary folder would not survive on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wattaudit.functions.sequence import ensure_checkpoint_dir


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for ``purpose`` under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/wattaudit/{purpose}-{uuid.uuid4().hex[:12]}"


def join_path(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite a whole Parquet table, partitioned by one column when given.

    The overwrite is static whatever the session's default, so partitions
    absent from ``df`` are removed rather than left stale.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def replace_month(df: DataFrame, path: str, month: str) -> None:
    """Replace one ``billing_month`` (YYYY-MM) of a table with the rows of ``df``, also when it has none; other months stay."""
    df.drop("billing_month").write.mode("overwrite").parquet(join_path(path, f"billing_month={month}"))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_table` back under its known schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_report(report: DataFrame, path: str) -> None:
    """Write a check report (one row per check) as a single headed CSV file."""
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
