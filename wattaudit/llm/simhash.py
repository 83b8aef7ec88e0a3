"""Near-duplicate documents by SimHash fingerprints and a grid over their bit counts.

A document's fingerprint sums up the hashes of its word shingles, so similar
texts get fingerprints that differ in few bits. To find all pairs within a
distance of d bits, each fingerprint is mapped to the number of one-bits in
each of 32 two-bit segments. The Manhattan distance between two such count
vectors is a lower bound of the bit distance: if it is at most d, and the
vectors are cut into b bands, b - d bands at least are equal. Each choice of so
many bands is therefore a grid whose cells hold all candidates; those are
compared by the bound and then by the exact bit distance. More bands make more
grids with smaller cells, so their number rises slowly with that of fingerprints.

Only links that join two groups for the first time leave a cell, so a group of
n near copies yields about n links, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb
from operator import or_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattaudit.llm.components import connected_components
from wattaudit.llm.storage import checkpointed

HASH_SEED = 42
SEGMENTS = 32
EVEN_BITS = 0x5555555555555555
CELL_ROWS = 64
MOST_GRIDS = 1_000
# Shingles hashed at a time, which bounds the memory that one long text takes.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of the text's lower-cased word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n], ends[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """:func:`fingerprint` of a text column, as a signed long holding the same 64 bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def _segment_counts(bits: Column) -> Column:
    """One-bits of each two-bit segment, each count in the place of its segment."""
    one, other = bits.bitwiseAND(F.lit(EVEN_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(EVEN_BITS))
    return one.bitwiseXOR(other).bitwiseOR(F.shiftleft(one.bitwiseAND(other), 1))


def _band_masks(bands: int) -> list[int]:
    """Bit masks of ``bands`` runs of segments, of nearly equal length, as signed longs."""
    edges = [2 * (SEGMENTS * i // bands) for i in range(bands + 1)]
    return [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]


def band_number(fingerprints: int, max_bits: int) -> int:
    """The fewest bands for which a cell holds about ``CELL_ROWS`` unrelated fingerprints or fewer, within ``MOST_GRIDS``."""
    bands = max_bits + 2
    # Two random segments have the same count in 3 of 8 cases.
    while fingerprints * 0.375 ** (SEGMENTS * (bands - max_bits) / bands) > CELL_ROWS and bands < SEGMENTS and comb(bands + 1, max_bits) <= MOST_GRIDS:
        bands += 1
    return bands


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _counts(bits: np.ndarray) -> np.ndarray:
    even = np.uint64(EVEN_BITS)
    return (bits & even) + ((bits >> np.uint64(1)) & even)


def _manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of the absolute differences of two packed count vectors (fields of 0, 1 or 2)."""
    low = np.uint64(EVEN_BITS)
    gap = a ^ b
    # Fields differ by 2 only where one is 00 and the other 10; every other difference is 1.
    two = (gap >> np.uint64(1)) & ~gap & low
    one = gap & low
    return np.bitwise_count(one).astype(np.int64) + 2 * np.bitwise_count(two)


def _new_links(cell: np.ndarray, bits: np.ndarray, node: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of each cell as all pairs within ``max_bits`` would.

    ``cell`` is sorted. Rows one apart are compared first, then two apart, and
    so on; pairs that are connected already are left out.
    """
    group = np.arange(len(cell))
    counts = _counts(bits)
    members: dict[int, list[int]] = {}
    links = []
    rows = np.arange(len(cell))
    for lag in range(1, len(cell)):
        rows = rows[rows < len(cell) - lag]
        rows = rows[cell[rows] == cell[rows + lag]]
        if not len(rows):
            break
        apart = rows[group[rows] != group[rows + lag]]
        near = apart[_manhattan(counts[apart], counts[apart + lag]) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + lag]) <= max_bits]
        for i in near.tolist():
            a, b = int(group[i]), int(group[i + lag])
            if a == b:
                continue
            links.append((int(node[i]), int(node[i + lag])))
            of_a, of_b = members.pop(a, [a]), members.pop(b, [b])
            if len(of_a) < len(of_b):
                a, of_a, of_b = b, of_b, of_a
            group[of_b] = a
            of_a.extend(of_b)
            members[a] = of_a
    return links


def _link_cells(max_bits: int):
    """For ``mapInPandas`` over rows sorted by cell: the new links of each whole cell."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def links(frame: pd.DataFrame) -> pd.DataFrame:
            keys = frame[["grid", "cell", "part"]].to_numpy()
            changed = np.concatenate(([False], (keys[1:] != keys[:-1]).any(axis=1)))
            found = _new_links(np.cumsum(changed), frame["bits"].to_numpy().view(np.uint64), frame["node"].to_numpy(), max_bits)
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

        for frame in frames:
            if not len(frame):
                continue
            last = frame[["grid", "cell", "part"]].iloc[-1]
            open_rows = (frame[["grid", "cell", "part"]] == last).all(axis=1).to_numpy()
            if open_rows.all() and held and (held[-1][["grid", "cell", "part"]].iloc[-1] == last).all():
                held.append(frame)
                continue
            yield links(pd.concat([*held, frame[~open_rows]]))
            held = [frame[open_rows]]
        if held:
            yield links(pd.concat(held))

    return run


def similar_fingerprints(nodes: DataFrame, max_bits: int, part_rows: int, bands: int | None = None) -> DataFrame:
    """Links (a, b) between nodes, enough to connect all whose fingerprints differ in ``max_bits`` bits or fewer.

    ``nodes`` holds distinct fingerprints: (bits long, node long). A cell of
    more than ``part_rows`` rows is cut into parts, and every two parts are
    compared in a task of their own. ``bands`` changes the work, not the links'
    groups; by default it follows from the number of nodes.
    """
    bands = bands or band_number(nodes.count(), max_bits)
    grids = [reduce(or_, masks) for masks in combinations(_band_masks(bands), bands - max_bits)]
    counts = _segment_counts(F.col("bits"))
    cells = nodes.select(
        "bits", "node", F.posexplode(F.array(*[counts.bitwiseAND(F.lit(_signed(grid))) for grid in grids])).alias("grid", "cell")
    )
    sizes = cells.groupBy("grid", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    split = (
        cells.join(sizes, ["grid", "cell"])
        .withColumn("parts", F.ceil(F.col("n") / part_rows).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select("bits", "node", "grid", "cell", (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("part"))
    )
    keys = ["grid", "cell", "part"]
    return split.repartition(*keys).sortWithinPartitions(*keys, "bits").mapInPandas(_link_cells(max_bits), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    part_rows: int = 4096,
) -> DataFrame:
    """Each document's fingerprint and the smallest id among those it is linked to, itself included.

    Returns (id, fingerprint, component_id), one row per input row. Documents
    link when their fingerprints differ in ``max_bits`` bits or fewer, and
    groups are what links reach. Texts that are null, empty or all white space
    have the fingerprint zero and link like any other. A repeated row is
    returned as often as it occurs. Ids are whole numbers; a row without one
    belongs to its group but never names it. An empty table gives an empty one.
    """
    prints = checkpointed(docs.select(F.col(id_col).cast("long").alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("bits")))
    nodes = checkpointed(prints.groupBy("bits").agg(F.min("id").alias("node")))
    roots = connected_components(similar_fingerprints(nodes.where("node is not null"), max_bits, part_rows))
    groups = nodes.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "bits", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id names their group in ``groups``; of rows that share an id, one.

    Rows without an id are kept, since no other row can stand for them.
    """
    chosen = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).cast("long").alias("chosen_id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("chosen_id"))
    named = rows.join(chosen, "chosen_id").groupBy("chosen_id").agg(F.min_by("doc", F.xxhash64("doc")).alias("doc"))
    return named.select("doc.*").union(rows.where("chosen_id is null").select("doc.*"))
