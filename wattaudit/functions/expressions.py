"""Column expressions shared by the jobs: exact money, comparisons, labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattaudit.sources.tables import CENTS, DP5, EXACT


def dec(value: Decimal | str | int, precision: int = 22, scale: int = 8) -> Column:
    """A decimal literal, so comparisons with money never pass through floats."""
    return F.lit(str(value)).cast(T.DecimalType(precision, scale))


def exact(col: Column) -> Column:
    """An unrounded amount at the engine's money type, decimal(22,8)."""
    return col.cast(EXACT)


def cents(col: Column) -> Column:
    """Round half-up (away from zero on a tie) to cents."""
    return F.round(col, 2).cast(CENTS)


def dp5(col: Column) -> Column:
    """Round half-up to five places, the display scale of rates and line charges."""
    return F.round(col, 5).cast(DP5)


def half_up(col: Column, scale: int, precision: int = 18) -> Column:
    """Round half-up to ``scale`` places and fix the result type."""
    return F.round(col, scale).cast(T.DecimalType(precision, scale))


def differs(a: Column, b: Column) -> Column:
    """Null-safe inequality: a null differs from any value and equals another null."""
    return ~a.eqNullSafe(b)


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of a row that also tells which of its values are null."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def sum_present(cols: list[Column]) -> Column:
    """Row-wise sum that skips nulls and is null when every term is null."""
    total = F.lit(0).cast(EXACT)
    for c in cols:
        total = total + F.coalesce(c, F.lit(0))
    any_present = F.lit(False)
    for c in cols:
        any_present = any_present | c.isNotNull()
    return F.when(any_present, total)


def quotient(numerator: Column, denominator: Column, scale: int = 2, times: int = 1) -> Column:
    """``times`` x numerator / denominator, rounded half-up to ``scale`` once; null when the base is 0 or null."""
    num = numerator.cast(T.DecimalType(24, 8))
    den = denominator.cast(T.DecimalType(24, 8))
    # Whole steps of the last place by integer division: a quotient rounded twice could cross a tie.
    steps = F.call_function("div", F.abs(num) * F.lit(2 * times * 10**scale) + F.abs(den), F.abs(den) * F.lit(2))
    signed = F.when(F.signum(num) == F.signum(den), steps).otherwise(-steps)
    return F.when(den != 0, (signed.cast(T.DecimalType(18, 0)) * dec(Decimal(1).scaleb(-scale), scale + 1, scale)).cast(T.DecimalType(18, scale)))


def percent(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """100 x numerator / denominator, half-up to ``scale``; null when the base is 0 or null."""
    return quotient(numerator, denominator, scale, times=100)


def variance_direction(variance: Column, tolerance: Decimal) -> Column:
    """Overbilled above +tolerance, Underbilled below -tolerance, else no material variance."""
    tol = dec(tolerance)
    return (
        F.when(variance.isNull(), F.lit(None).cast("string"))
        .when(variance > tol, "Overbilled")
        .when(variance < -tol, "Underbilled")
        .otherwise("No material variance")
    )


def validation_status(variance: Column, tolerance: Decimal) -> Column:
    """PASS when |variance| is within the tolerance exactly; REVIEW otherwise or when unknown."""
    return F.when(F.abs(variance) <= dec(tolerance), "PASS").otherwise("REVIEW")


def material(variance: Column, tolerance: Decimal) -> Column:
    """The variance when it is material (|v| > tolerance), else 0; 0 for an unknown variance."""
    return F.when(F.abs(variance) > dec(tolerance), variance).otherwise(F.lit(0).cast(EXACT))


def priority(absolute_cents: Column, low_limit: Decimal, medium_limit: Decimal) -> Column:
    """Low up to ``low_limit``, Medium up to ``medium_limit``, High above; null when unknown."""
    return (
        F.when(absolute_cents.isNull(), F.lit(None).cast("string"))
        .when(absolute_cents <= dec(low_limit, 18, 2), "Low")
        .when(absolute_cents <= dec(medium_limit, 18, 2), "Medium")
        .otherwise("High")
    )


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Recode ``key`` through a literal map; unmapped or null keys give null."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.when(key.isNotNull(), F.try_element_at(F.create_map(*pairs), key))


def month_key(date_col: Column) -> Column:
    """The YYYY-MM billing month of a date."""
    return F.date_format(date_col, "yyyy-MM")


def inclusive_days(start: Column, end: Column) -> Column:
    """Days from start to end, both counted."""
    return F.datediff(end, start) + 1


def billing_calendar(day: Column) -> dict[str, Column]:
    """Calendar of the month holding ``day``: start, end, length in days and YYYY-MM key."""
    start = F.trunc(day, "month")
    end = F.last_day(day)
    return {
        "month_start": start,
        "month_end": end,
        "month_days": F.dayofmonth(end),
        "billing_month": month_key(day),
    }


def consumption_key(icp_id: Column, billing_month: Column) -> Column:
    """The bill key: ICP, a hyphen and the month as yyyyMM."""
    return F.concat(icp_id, F.lit("-"), F.regexp_replace(billing_month, "-", ""))


# The same rules as SQL expression text. A plan built from a few SQL
# expressions costs one call into the JVM per expression, where the same
# expression assembled from Column objects costs one per node.


def sql_cents(x: str) -> str:
    """Half-up to cents."""
    return f"CAST(round({x}, 2) AS DECIMAL(18,2))"


def sql_exact(x: str) -> str:
    """At the engine's money type."""
    return f"CAST({x} AS DECIMAL(22,8))"


def sql_half_up(x: str, scale: int, precision: int = 18) -> str:
    return f"CAST(round({x}, {scale}) AS DECIMAL({precision},{scale}))"


def sql_sum_present(terms: list[str]) -> str:
    """Row-wise sum skipping nulls; null when every term is null."""
    all_null = " AND ".join(f"({t}) IS NULL" for t in terms)
    total = " + ".join(f"coalesce({t}, 0)" for t in terms)
    return f"CASE WHEN {all_null} THEN NULL ELSE {total} END"


def sql_count_present(terms: list[str]) -> str:
    return " + ".join(f"CASE WHEN ({t}) IS NULL THEN 0 ELSE 1 END" for t in terms)


def sql_material(v: str, tolerance: Decimal) -> str:
    """The variance when |v| > tolerance, else 0 (also for an unknown variance)."""
    return f"CASE WHEN abs({v}) > CAST('{tolerance}' AS DECIMAL(22,8)) THEN {v} ELSE CAST(0 AS DECIMAL(22,8)) END"


def sql_percent(num: str, den: str, scale: int = 2) -> str:
    """100 x num / den half-up; null when den is 0 or null."""
    n, d = f"CAST({num} AS DECIMAL(24,8))", f"CAST({den} AS DECIMAL(24,8))"
    steps = f"((abs({n}) * {2 * 10 ** (2 + scale)} + abs({d})) div (abs({d}) * 2))"
    signed = f"CASE WHEN signum({n}) = signum({d}) THEN {steps} ELSE -{steps} END"
    unit = Decimal(1).scaleb(-scale)
    return f"CASE WHEN {d} <> 0 THEN CAST(CAST({signed} AS DECIMAL(18,0)) * CAST('{unit}' AS DECIMAL({scale + 1},{scale})) AS DECIMAL(18,{scale})) END"
