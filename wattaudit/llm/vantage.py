"""Nearest neighbours by cosine similarity, with vantage-point trees over shards.

On unit vectors the cosine is largest where the straight-line distance is
smallest, and that distance obeys the triangle inequality. Rows are dealt at
random to shards of a bounded size; each shard builds a tree whose nodes split
their rows at the median distance from one of them, the vantage point. A search
skips a subtree when the triangle inequality puts all of it farther away than
the k-th neighbour found so far. A factor below one relaxes that test, so that
more is skipped and near rows can be missed; at one, the search is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF_ROWS = 512
# Distances come from rounded products; this much slack keeps ties and the exact search whole.
SLACK = 1e-7
FOUND = "query_id long, vec_id long, score double"


def cosines(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosine of each query (axis 0) with each row (axis 1); equal vectors give equal values whatever stands beside them."""
    dots = np.einsum("qd,nd->qn", queries, rows, optimize=False)
    return dots / (np.sqrt(np.einsum("qd,qd->q", queries, queries))[:, None] * np.sqrt(np.einsum("nd,nd->n", rows, rows))[None, :])


class _Search:
    """The k nearest rows of one shard for a block of queries."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.ids, self.rows, self.query_ids, self.queries = ids, rows, query_ids, queries
        self.unit = rows / np.linalg.norm(rows, axis=1)[:, None]
        self.unit_queries = queries / np.linalg.norm(queries, axis=1)[:, None]
        self.factor = factor
        self.best = np.full((len(queries), k), -np.inf)
        self.best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def _reach(self, active: np.ndarray) -> np.ndarray:
        """Distance within which each query still takes rows."""
        return np.sqrt(np.maximum(0, 2 - 2 * np.maximum(self.best[active, -1], -1))) + SLACK

    def _scan(self, at: np.ndarray, active: np.ndarray) -> None:
        """Compare queries with all rows of a leaf and keep the k best, ties to the smaller id."""
        k = self.best.shape[1]
        scores = cosines(self.queries[active], self.rows[at])
        ids = np.broadcast_to(self.ids[at], scores.shape)
        scores = np.where(ids == self.query_ids[active][:, None], -np.inf, scores)
        scores = np.concatenate((self.best[active], scores), axis=1)
        ids = np.concatenate((self.best_ids[active], ids), axis=1)
        order = np.lexsort((ids, -scores))[:, :k]
        self.best[active] = np.take_along_axis(scores, order, axis=1)
        self.best_ids[active] = np.take_along_axis(ids, order, axis=1)

    def visit(self, at: np.ndarray, active: np.ndarray) -> None:
        """Search the rows ``at`` for the queries ``active``, building the tree on the way down.

        All queries of the block descend together, so each node is split once
        for each group of queries that reaches it.
        """
        if not len(active):
            return
        if len(at) <= LEAF_ROWS:
            self._scan(at, active)
            return
        point = self.unit[at[0]]
        spread = np.linalg.norm(self.unit[at] - point, axis=1)
        border = float(np.median(spread))
        inside = spread <= border
        if inside.all():  # more than half of the rows are equally far, such as copies of one vector
            inside = spread < border
        if not inside.any():
            for lo in range(0, len(at), LEAF_ROWS):
                self._scan(at[lo : lo + LEAF_ROWS], active)
            return
        near, far = at[inside], at[~inside]
        gap = np.linalg.norm(self.unit_queries[active] - point, axis=1) - border
        enters = gap <= 0
        self.visit(near, active[enters])
        self.visit(far, active[~enters])
        crosses = np.abs(gap) <= self.factor * self._reach(active)
        self.visit(far, active[enters & crosses])
        self.visit(near, active[~enters & crosses])


def _search_shard(k: int, factor: float):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        search = _Search(
            rows["vec_id"].to_numpy(), np.stack(rows["vector"]), queries["vec_id"].to_numpy(), np.stack(queries["vector"]), k, factor
        )
        search.visit(np.arange(len(rows)), np.arange(len(queries)))
        found = np.isfinite(search.best)
        return pd.DataFrame(
            {"query_id": np.repeat(queries["vec_id"].to_numpy(), found.sum(axis=1)), "vec_id": search.best_ids[found], "score": search.best[found]}
        )

    return run


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of rows with an id and a finite vector that is not zero; of rows that share an id, the largest vector."""
    vector = F.col(vector_col).cast("array<double>")
    sound = F.size(vector) > 0
    sound &= F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    sound &= F.exists(vector, lambda x: x != 0)
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where(F.col(id_col).isNotNull() & vector.isNotNull() & sound)
    return rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    factor: float = 0.3,
    shard_rows: int = 16_384,
    query_rows: int = 4_096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``: (query_id, rank, vec_id, score).

    The score is the cosine in double precision, the rank starts at 1 and ties
    go to the smaller id. A row is never its own neighbour. Vectors that are
    null, empty, zero or hold a null or non-finite component take no part; all
    others must have one length. With fewer than ``k`` other rows, all are
    returned; an empty table gives an empty result.

    Every shard of about ``shard_rows`` rows meets every block of about
    ``query_rows`` queries in a task of its own, so no task grows with the data.
    """
    rows, asked = usable_vectors(vectors, id_col, vector_col), usable_vectors(queries, id_col, vector_col)
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / query_rows))
    dealt = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    blocked = asked.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    )
    found = dealt.groupBy("shard", "block").cogroup(blocked.groupBy("shard", "block")).applyInPandas(_search_shard(k, factor), FOUND)
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id", "score"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.score").alias("score")
    )
