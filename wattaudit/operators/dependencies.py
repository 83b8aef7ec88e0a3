"""Which columns of a table determine which others, found from the data.

A set of columns determines another one when few rows break the rule: the fewest
that must go so that rows equal in the set are equal in that column too. Adding a
column to a set never breaks a rule. So sets are searched by size, one that holds
a smaller determining set is skipped, and before each size the largest sets still
open are tried: where such a set fails, so does every set within it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattaudit.functions.sequence import with_sequence


def _numbered(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with each column's values replaced by numbers, equal for equal values and for nulls.

    Every row is counted for many sets of columns, so short values save most of what moves.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("place"), F.col(f"`{c}`").cast("string").alias("value")) for i, c in enumerate(columns)])
    values = with_sequence(rows.select(F.inline(cells)).distinct(), [F.col("place"), F.col("value").asc_nulls_first()], "_number")
    numbered = rows
    for i, c in enumerate(columns):
        others = [F.col(f"`{name}`") for name in numbered.columns if name != c]
        own = values.where(F.col("place") == i).select(F.col("value").alias("_value"), "_number")
        numbered = numbered.join(own, F.col(f"`{c}`").cast("string").eqNullSafe(F.col("_value"))).select(*others, F.col("_number").alias(c))
    return numbered


def _violations(rows: DataFrame, candidates: list[tuple[tuple[str, ...], str]]) -> dict[tuple[tuple[str, ...], str], int]:
    """Rows that break each (determinant, dependent) rule, for all rules in one pass.

    ``rows`` holds different rows of numbers and how often each comes, ``n``. Each is counted once
    for every set of columns that a rule uses, then once for every rule.
    """
    used = sorted({c for left, right in candidates for c in (*left, right)})
    rules: dict[tuple[str, ...], list[str]] = {}
    for left, right in candidates:
        rules.setdefault(tuple(sorted((*left, right))), []).append(right)
    sets = list(rules)
    # A set as places in the row's values, and its dependents as places in the set.
    listed = ", ".join(
        f"named_struct('id', {i}, 'columns', array({', '.join(str(used.index(c)) for c in columns)}), "
        f"'dependents', array({', '.join(str(columns.index(c)) for c in rules[columns])}))"
        for i, columns in enumerate(sets)
    )
    cells = F.array(*[F.col(f"`{c}`") for c in used])
    narrow = rows.groupBy(cells.alias("cells")).agg(F.sum("n").alias("n"))
    counted = (
        narrow.select("cells", "n", F.expr(f"inline(array({listed}))"))
        .select("id", "dependents", F.expr("transform(columns, c -> cells[c])").alias("key"), "n")
        .groupBy("id", "dependents", "key").agg(F.sum("n").alias("n"))
    )
    per_rule = counted.select("id", F.explode("dependents").alias("at"), "key", "n")
    groups = per_rule.groupBy("id", "at", F.expr("filter(key, (v, i) -> i <> at)").alias("left")).agg((F.sum("n") - F.max("n")).alias("broken"))
    # One row per rule.
    found = groups.groupBy("id", "at").agg(F.sum("broken").alias("broken")).collect()
    result = dict.fromkeys(candidates, 0)
    for row in found:
        columns = sets[row.id]
        result[tuple(c for i, c in enumerate(columns) if i != row.at), columns[row.at]] = row.broken
    return result


def _largest(sets: set[frozenset[str]]) -> list[frozenset[str]]:
    """The sets that no other one holds."""
    largest: list[frozenset[str]] = []
    for columns in sorted(sets, key=lambda s: (-len(s), sorted(s))):
        if not any(columns < other for other in largest):
            largest.append(columns)
    return largest


def dependencies(table: DataFrame, max_share: float = 0.01) -> DataFrame:
    """All minimal rules by which columns determine another one, with the rows that break them.

    A rule holds when at most ``max_share`` of all rows break it. Nulls equal
    each other and repeated rows count each time. The search is exact; its cost
    can grow with two to the power of the number of columns, so it suits master
    tables. An empty table has no rules.
    """
    columns = sorted(table.columns)
    rows = _numbered(table.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.count(F.lit(1)).alias("n")), columns).persist()
    schema = "determinant string, dependent string, violations bigint, violation_share double"
    total = rows.agg(F.sum("n")).first()[0]
    found: dict[tuple[tuple[str, ...], str], int] = {}
    if total:
        limit = max_share * total
        tried: dict[tuple[tuple[str, ...], str], int] = {}

        def attempt(sets: dict[str, list[frozenset[str]]]) -> None:
            rules = [(tuple(sorted(left)), a) for a, lefts in sets.items() for left in lefts]
            if new := [rule for rule in rules if rule not in tried]:
                tried.update(_violations(rows, new))

        # For each column, the sets that may still be a minimal determinant of it.
        undecided = {
            a: {frozenset(left) for size in range(len(columns)) for left in combinations([c for c in columns if c != a], size)} for a in columns
        }
        for size in range(len(columns)):
            # Single columns take few and short keys; they first show which columns larger sets can do without.
            if size > 1:
                widest = {a: _largest(sets) for a, sets in undecided.items()}
                attempt(widest)
                for a, lefts in widest.items():
                    for failed in (left for left in lefts if tried[tuple(sorted(left)), a] > limit):
                        undecided[a] = {left for left in undecided[a] if not left <= failed}
            level = {a: [left for left in sets if len(left) == size] for a, sets in undecided.items()}
            attempt(level)
            for a, lefts in level.items():
                for left in lefts:
                    undecided[a].discard(left)
                    rule = tuple(sorted(left)), a
                    if tried[rule] <= limit:
                        found[rule] = tried[rule]
                        undecided[a] = {other for other in undecided[a] if not left <= other}
            if not any(undecided.values()):
                break
    rows.unpersist()
    result = [(",".join(left), a, broken, broken / total) for (left, a), broken in found.items()]
    return table.sparkSession.createDataFrame(result, schema)
