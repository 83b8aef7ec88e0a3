"""Stretches of a text that repeat the same words over and over.

Each document is read word by word. An earlier occurrence of the current word
lies on a diagonal: all pairs of words the same distance (lag) apart. While a
diagonal is active, every further pair of equal words lengthens its match; when
a pair differs, the diagonal ends and, if it matched for a whole period or more,
is a run. The diagonals are sparse: one is started only where the next six words
also occurred before, and, as a run of lag q matches for q words or more, larger
lags are looked for only at every second, fourth, eighth ... word. So the time
grows with n log n even where one word fills the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least this many words, so at least half of them match an earlier one.
SHORTEST_RUN = 12
CONTEXT = SHORTEST_RUN // 2


def periodic_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run, by start, then period.

    A run keeps its smallest period q, and is at least max(12, 2q) words long.
    """
    contexts = list(zip(*(words[k:] for k in range(CONTEXT))))
    if len(set(contexts)) == len(contexts):
        return []
    earlier = defaultdict(list)
    active: dict[int, int] = {}  # lag -> number of words matched so far
    runs: dict[tuple[int, int], int] = {}  # (start, end) -> smallest period

    def finish(lag: int, end: int) -> None:
        matched = active.pop(lag)
        if matched >= max(lag, SHORTEST_RUN - lag):
            span = (end - matched - lag, end)
            runs[span] = min(lag, runs.get(span, lag))

    for i, word in enumerate(words):
        for lag in [lag for lag in active if words[i - lag] != word]:
            finish(lag, i)
        for lag in active:
            active[lag] += 1
        if i >= len(contexts):
            continue
        places = earlier[contexts[i]]
        # The furthest lag to look for at this word: 4 times the largest power of two that divides i.
        reach = max(16, 4 * (i & -i)) if i else 0
        # Within a run of period q, lags that are multiples of q match by themselves and end with it.
        running = [(lag, i + 1 - matched - lag) for lag, matched in active.items() if matched >= lag]
        for j in reversed(places):
            lag = i - j
            if lag > reach:
                break
            if lag in active or any(j >= start and lag % period == 0 for period, start in running):
                continue
            half = lag // 2
            if words[i : i + half] == words[j : j + half]:
                before = 0
                while before < j and words[i - 1 - before] == words[j - 1 - before]:
                    before += 1
                active[lag] = before + 1
        places.append(i)
    for lag in list(active):
        finish(lag, len(words))
    return sorted(((start, end - start, period) for (start, end), period in runs.items()), key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run holds after its first period."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return kept + words[done:]


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed): each document's runs, and its text with every run cut to one period.

    Words are separated by ASCII white space. ``runs`` holds structs of start
    (a word number from 0), length and period, by start, then period.
    ``collapsed`` joins the remaining words by one space. A null text counts as
    empty: no runs and an empty text. Rows are treated one by one, so repeated
    rows and null ids stay as they are; other columns are dropped.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                words = text.split()  # of bytes: at ASCII white space only
                runs = periodic_runs(words)
                spans = [{"start": start, "length": length, "period": period} for start, length, period in runs]
                found.append((doc_id, len(words), spans, b" ".join(without_repeats(words, runs))))
            yield pd.DataFrame(found, columns=["doc_id", "n_words", "runs", "collapsed"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    schema = f"doc_id {doc_id}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    return texts.mapInPandas(search, schema).withColumn("collapsed", F.col("collapsed").cast("string"))
