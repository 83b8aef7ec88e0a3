"""Connected components of a large graph, by alternating star contraction.

Every round relinks each node's neighbours to the smallest node it knows, first
those larger than itself, then those smaller. The number of links never grows
and the graph becomes one star per component after about log(n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattaudit.llm.storage import checkpointed


def _relink(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` on one side of it to the smallest of ``a`` and its neighbours."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = links.join(lowest, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    neighbours = joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
    return neighbours.union(lowest.select("a", F.col("low").alias("b"))).where("a > b")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that occurs in ``links``; the root is the component's smallest node.

    ``links`` has two columns of one orderable type, in any direction, repeats
    and self-links allowed; rows with a null end are ignored. An empty table
    gives an empty one.
    """
    a, b = links.columns
    current = checkpointed(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b"))).distinct()
    )
    state = None
    while True:
        both = current.union(current.select("b", "a"))
        starred = _relink(both, larger=True).distinct()
        current = checkpointed(_relink(starred, larger=False).distinct())
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
