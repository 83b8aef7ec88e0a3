"""Joins of dated rows with the windows in force on their date, for tables of any size.

A join on the dates alone compares every row with every window of its key. Here
windows are put into bins of dates instead. A window goes to the smallest power
of two that is at least its length, so it lies in one or two bins of that width;
a date looks into the one bin that holds it, for every width in use. The dates
then decide exactly. Bins also spread a key that holds much of either table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The width of windows without a start or an end; no window of two dates reaches it.
OPEN = 31


def _bin(day: Column, width: Column) -> Column:
    return F.when(width == OPEN, 0).otherwise(F.call_function("shiftright", F.unix_date(day), width))


def join_in_force(
    rows: DataFrame, windows: DataFrame, keys: list[str], day: str, until: str | None = None, start: str = "effective_from", end: str = "effective_to"
) -> DataFrame:
    """Every row of ``rows`` with each window of its keys that holds ``day``, and ``until`` if given.

    Both ends of a window belong to it; a null start or end leaves it open. A
    row that no window holds is absent, as is one with a null key or date.
    Other than the keys, the tables share no column names. The result has the
    columns of ``rows``, then those of ``windows`` without the keys.
    """
    first, last = F.col(start), F.col(end)
    length = F.datediff(last, first)
    width = F.when(first.isNull() | last.isNull(), OPEN).otherwise(F.length(F.bin(length)))
    sized = windows.where(first.isNull() | last.isNull() | (length >= 0)).withColumn("_width", width)
    # A few whole numbers, however many windows there are.
    widths = sorted(r["_width"] for r in sized.select("_width").distinct().collect())
    places = F.when(F.col("_width") == OPEN, F.array(F.lit(0))).otherwise(F.array_distinct(F.array(_bin(first, F.col("_width")), _bin(last, F.col("_width")))))
    placed = sized.withColumn("_bin", F.explode(places))
    asked = rows.withColumn("_width", F.explode(F.array(*[F.lit(w) for w in widths]).cast("array<int>"))).withColumn("_bin", _bin(F.col(day), F.col("_width")))
    dates = [F.col(c) for c in dict.fromkeys((day, until or day))]
    holds = F.lit(True)
    for date in dates:
        holds = holds & date.isNotNull() & (first.isNull() | (first <= date)) & (last.isNull() | (last >= date))
    return asked.join(placed, [*keys, "_width", "_bin"]).where(holds).select(*rows.columns, *[c for c in windows.columns if c not in keys])
