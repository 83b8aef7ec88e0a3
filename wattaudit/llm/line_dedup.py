"""Removing passages that repeat across a corpus, by winnowing over the hashes of their lines.

Every line is hashed. A window is a run of lines that just reaches the least
number of words a passage must have; one starts and one ends at each line.
Within a window, runs of lines with half as many words are its candidates, and
the one with the smallest hash is selected. Equal windows select the same run,
so each repeated passage is guaranteed to share a selected fingerprint.

Fingerprints that occur once are dropped at once, with all windows around them.
For the rest, the windows that selected a fingerprint tell its contexts apart:
each later place is joined to the first one in the same context, so links grow
in step with copies. From there the match is extended both ways, as far as the
contexts agree. The first occurrence, by document id and line, stays; later runs
are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattaudit.llm.storage import checkpointed

# An odd number has an inverse modulo 2**64, so the hash of a run of lines does not depend on where it stands.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
MINIMA = "id long, version long, fingerprint long, at int, contexts array<struct<window:long,first:int,last:int>>"


def _powers(factor: int, n: int) -> np.ndarray:
    factors = np.full(n, factor, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def selected_minima(text: str, min_words: int) -> tuple[np.ndarray, ...]:
    """The fingerprints that windows of ``min_words`` words select, and those windows; blank lines do not count.

    Returns fingerprint, line and number of windows of each selected run, then
    hash, first and last line of the windows, in the order of their runs.
    """
    lines = text.split("\n")
    words = np.array([len(line.split()) for line in lines], dtype=np.int64)
    at = np.flatnonzero(words)
    before = np.concatenate(([0], np.cumsum(words[at])))
    if before[-1] < min_words:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, none.astype(np.uint64), none, none
    hashes = np.array([xxhash.xxh64_intdigest(lines[i].strip().encode("utf-8", "surrogatepass")) for i in at.tolist()], dtype=np.uint64)
    n = len(at)
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(hashes * _powers(FACTOR, n), dtype=np.uint64)))
    shifts = _powers(INVERSE, n)

    def runs_from(starts: np.ndarray, size: int) -> np.ndarray:
        """Where the shortest run of ``size`` words from each start ends."""
        return np.searchsorted(before, before[starts] + size)

    def starts_with(size: int) -> np.ndarray:
        return np.flatnonzero(before[:-1] + size <= before[-1])

    starts = starts_with(min_words)
    closing = np.arange(1, n + 1)[before[1:] >= min_words]
    opening = np.searchsorted(before, before[closing] - min_words, side="right") - 1
    spans = np.unique(np.concatenate((starts * (n + 1) + runs_from(starts, min_words), opening * (n + 1) + closing)))
    start, end = spans // (n + 1), spans % (n + 1)

    half = max(1, min_words // 2)
    runs = starts_with(half)
    run_end = runs_from(runs, half)
    run_hash = (sums[run_end] - sums[runs]) * shifts[runs]
    # Ranks put equal hashes in the order of their lines, so that equal windows agree on the first.
    by_hash = np.argsort(run_hash, kind="stable")
    rank = np.empty(len(runs) + 1, dtype=np.int64)
    rank[by_hash] = np.arange(len(runs))
    rank[-1] = len(runs)
    inside = np.searchsorted(run_end, end, side="right")
    chosen = by_hash[np.minimum.reduceat(rank, np.column_stack((start, inside)).ravel())[::2]]

    order = np.argsort(chosen, kind="stable")
    start, end = start[order], end[order]
    selected, sizes = np.unique(chosen, return_counts=True)
    return run_hash[selected], at[selected], sizes, (sums[end] - sums[start]) * shifts[start], at[start], at[end - 1]


def _all_minima(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [selected_minima(text, min_words) for text in batch.column("text").to_pylist()]
            if not found:
                continue
            per_text = [len(f[0]) for f in found]
            fingerprint, at, sizes, window, first, last = (np.concatenate(c) for c in zip(*found))
            contexts = pa.StructArray.from_arrays(
                [pa.array(window.view(np.int64)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["window", "first", "last"]
            )
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
            ids, versions = (batch.column(c).to_numpy(zero_copy_only=False).repeat(per_text) for c in ("id", "version"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(versions), pa.array(fingerprint.view(np.int64)), pa.array(at.astype(np.int32)), pa.ListArray.from_arrays(offsets, contexts)],
                ["id", "version", "fingerprint", "at", "contexts"],
            )

    return run


def without_lines(text: str, first: np.ndarray, last: np.ndarray) -> str:
    """The text without the lines of the given spans."""
    lines = text.split("\n")
    change = np.zeros(len(lines) + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, np.asarray(last) + 1, -1)
    return "\n".join(line for line, removed in zip(lines, np.cumsum(change).tolist()) if not removed)


def _cut_column(text: Column, cuts: Column) -> Column:
    """:func:`without_lines` of a column, for an array of (first, last); texts without cuts stay as they are."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([t if f is None else without_lines(t, f, e) for t, f, e in zip(texts, first, last)], dtype=object)

    return cut(text, cuts["first"], cuts["last"])


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, text): each input row as a struct, and its text without passages that occurred before.

    A passage is a run of whole lines with ``min_words`` words or more, equal
    but for white space at the ends of lines. Every line of the corpus remains
    at least once. Texts without repeats, null and empty ones included, are
    returned as they are; a text that only repeats others becomes empty. Ids
    are whole numbers; rows that share an id are told apart by their text, and
    a row repeated as a whole counts as one document.
    """
    id_, version = F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col)).alias("version")
    texts = docs.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(id_, version, F.col(text_col).alias("text"))
    minima = checkpointed(texts.mapInArrow(_all_minima(min_words), MINIMA))
    selected = F.struct("id", "version", "at")
    repeated = minima.groupBy("fingerprint").agg(F.min(selected).alias("one"), F.max(selected).alias("other")).where("one < other").select("fingerprint")
    contexts = minima.join(repeated, "fingerprint", "left_semi").select("id", "version", "at", "fingerprint", F.inline("contexts"))
    # A key of its own, so that the contexts of a frequent fingerprint are dealt to many tasks.
    contexts = contexts.withColumn("check", F.col("fingerprint").bitwiseXOR(F.col("window"))).drop("fingerprint")
    place = F.struct("id", "version", "first")
    firsts = contexts.groupBy("window", "check").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin < latest")
    matches = contexts.join(firsts.select("window", "check", "origin"), ["window", "check"]).where(place > F.col("origin"))
    # All contexts of a place hold its fingerprint, so together they are one run of lines.
    extended = matches.repartition("id", "version").groupBy("id", "version", "at").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    cuts = extended.groupBy("id", "version").agg(F.collect_set(F.struct("first", "last")).alias("cuts"))
    rows = docs.select(F.struct("*").alias("doc"), id_, version)
    joined = rows.join(cuts, ["id", "version"], "left")
    return joined.select("doc", _cut_column(F.col("doc")[text_col], F.col("cuts")).alias("text"))
