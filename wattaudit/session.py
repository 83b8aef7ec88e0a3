"""Spark settings the jobs are designed around, for a cluster's session builder.

Nothing here is applied implicitly: pass :func:`recommended_conf` to
``SparkSession.builder.config(map=...)`` or copy it into the cluster's
defaults. The checkpoint folder must be shared by every executor.
"""

from __future__ import annotations


def recommended_conf(shuffle_partitions: int = 2000, checkpoint_dir: str | None = None) -> dict[str, str]:
    """Adaptive execution with skew handling and coalescing, UTC session time, exact decimals.

    ``shuffle_partitions`` is the starting point that adaptive execution
    coalesces from; size it so one partition of the largest shuffle (the
    billed lines) stays near the advisory size.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf
