"""Broadcast only behind a proven size bound, and keep grouped rows in enough partitions.

A dimension is broadcast to every task only after a count shows it is no
larger than the bound; otherwise the hint is withheld and Spark plans a
shuffle join (or converts it at run time under adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tariff tables hold a few rows per version, category and component; any
# tariff within this bound fits comfortably in every executor.
TARIFF_ROW_BOUND = 100_000
# Small reference tables such as retailers.
REFERENCE_ROW_BOUND = 1_000_000


_checked: dict[tuple[int, int, int, frozenset[str]], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the bound is exceeded. Its outcome is remembered for the same plan over the
    same files within the same Spark application, so a dimension used by many
    jobs is counted once, and again after files were added.
    """
    key = (id(df.sparkSession.sparkContext), df.semanticHash(), max_rows, frozenset(df.inputFiles()))
    fits = _checked.get(key)
    if fits is None:
        fits = df.limit(max_rows + 1).count() <= max_rows
        _checked[key] = fits
    return F.broadcast(df) if fits else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` together, in as many partitions as the session shuffles to.

    Adaptive execution merges other shuffles' partitions by their compressed
    size. Narrow rows take many times that in the hash tables of an aggregate,
    so for those a merged partition can be too large.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
