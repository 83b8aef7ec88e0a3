"""Collocations: phrases of two to four words that occur more often than their parts suggest.

Every word of a piece of text starts a suffix of up to four words. Tasks sort the
suffixes of their share of the texts and merge equal ones, then route them by
their leading words, in ranges of about equal size that a sample of the texts
sets. Within a range, a multikey three-way quicksort partitions pointers to the
suffixes, one word deeper each time: the size of an equal partition is the count
of its phrase, and partitions that are too small are abandoned. A phrase that a
range's end cuts in two is counted on both sides and summed afterwards.

A frequent leading word thus spreads over as many ranges as it needs, and copies
of a text count once per task, with their number.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattaudit.llm.storage import checkpointed

LONGEST = 4
# No UTF-8 text holds this byte: it stands for the end of a piece.
BREAK = b"\xff"
PIECES = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + BREAK * 10)
# Bytes of text whose suffixes a task sorts at once, which takes about 70 times as much memory, and that one range holds on average.
SORTED_BYTES = 1_000_000
RANGE_BYTES = 8_000_000
# Suffixes sampled for each range, to set where it ends.
SAMPLED_PER_RANGE = 50
# Slices in which a language's phrases are ranked before the best of all slices are.
RANKED_SLICES = 64


def _chunks(texts: Iterable[bytes], limit: int = SORTED_BYTES) -> Iterator[list[bytes]]:
    """Words and breaks of the texts, in chunks of about ``limit`` bytes that end where a piece does."""
    held, size = [], 0
    for text in texts:
        text = text.lower().translate(PIECES)
        at = 0
        while at < len(text):
            end = text.find(BREAK, at + limit)
            end = len(text) if end < 0 else end
            held.append(text[at:end])
            size += end - at
            at = end + 1
            if size >= limit:
                yield BREAK.join(held).replace(BREAK, b" \xff ").split()
                held, size = [], 0
    if held:
        yield BREAK.join(held).replace(BREAK, b" \xff ").split()


def _suffixes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vocabulary in byte order, the different suffixes as sorted rows of places in it, and how often each occurs.

    Place 0 is the empty word, which fills suffixes that the end of a piece cuts short.
    """
    vocabulary = [BREAK, *sorted(set(words) - {BREAK})]
    place = {word: i for i, word in enumerate(vocabulary)}
    ids = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
    ids = np.concatenate([ids, np.zeros(LONGEST - 1, np.int64)])
    columns = [ids[: len(words)]]
    for k in range(1, LONGEST):
        columns.append(np.where(columns[-1] == 0, 0, ids[k : k + len(words)]))
    starts = columns[0] > 0
    head, tail = ((columns[i][starts] << 32) | columns[i + 1][starts] for i in (0, 2))
    order = np.lexsort((tail, head))
    head, tail = head[order], tail[order]
    changes = np.ones(len(head), bool)
    changes[1:] = (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])
    first = np.flatnonzero(changes)
    counts = np.diff(first, append=len(head)).astype(np.int32)
    low = (1 << 32) - 1
    rows = np.stack([head[first] >> 32, head[first] & low, tail[first] >> 32, tail[first] & low], axis=1)
    vocabulary[0] = b""
    return np.array(vocabulary, dtype=object), rows, counts


def _by_language(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            for words in _chunks(texts):
                yield lang, *_suffixes(words)


def _range_ends(texts: DataFrame, range_bytes: int) -> list[tuple]:
    """Sorted (lang, word, word, word, word) at which one range ends and the next starts.

    They come from a sample of about ``SAMPLED_PER_RANGE`` suffixes a range and
    decide only how evenly the work is spread.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = -(-size // range_bytes)
    if ranges < 2:
        return []
    wanted = ranges * SAMPLED_PER_RANGE
    # Whole texts are drawn for about 20 times as many suffixes, of which each 20th or so is kept.
    share = min(1.0, 20 * wanted * 6 / size)

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, vocabulary, rows, counts in _by_language(frames):
            picked = vocabulary[rows[np.random.default_rng(len(rows)).random(len(rows)) < 1 / 20]]
            if len(picked):
                yield pd.DataFrame({"lang": lang, "words": picked.tolist()})

    drawn = texts.sample(share, seed=7).mapInPandas(sample, "lang string, words array<binary>").collect()
    keys = sorted((row.lang, *map(bytes, row.words)) for row in drawn)
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def _frequent(table: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Phrases that start at least ``least`` suffixes, with their number, by multikey three-way quicksort."""
    waiting = [(np.arange(len(table)), ())]
    while waiting:
        pointers, phrase = waiting.pop()
        words = table[pointers, len(phrase)]
        pivot = words[len(words) // 2]
        for side in (words < pivot, words > pivot):
            part = pointers[side]
            if weights[part].sum() >= least:
                waiting.append((part, phrase))
        equal = pointers[words == pivot]
        count = int(weights[equal].sum())
        if pivot and count >= least:
            longer = (*phrase, int(pivot))
            yield longer, count
            if len(longer) < LONGEST:
                waiting.append((equal, longer))


def phrase_counts(docs: DataFrame, least: int = 30, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(lang, phrase, words, count) of all phrases of one to four words that occur ``least`` times in a language.

    Phrases are lower-cased in A to Z and joined by spaces, and end where a
    piece does. ``words`` is their length; the row with 0 words counts all word
    occurrences of the language. A null language counts as ``und``; null and
    empty texts hold no words, so an empty table gives an empty one.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where("octet_length(text) > 0")
    ends = _range_ends(texts, range_bytes)

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, vocabulary, rows, counts in _by_language(frames):
            first = bisect_left(ends, (lang,))
            own = ends[first : bisect_right(ends, (lang, b"\xff"))]
            cuts = [bisect_left(range(len(rows)), end[1:], key=lambda i: tuple(vocabulary[rows[i]])) for end in own]
            for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
                if a < b:
                    words = b" ".join(vocabulary[rows[a:b].ravel()].tolist())
                    yield pd.DataFrame({"lang": [lang], "part": [first + i], "words": [words], "counts": [counts[a:b].tobytes()]})

    def count(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        lang, part = key
        place = {b"": 0}
        table = np.concatenate([
            np.fromiter((place.setdefault(word, len(place)) for word in block.split(b" ")), np.int32) for block in blocks["words"]
        ]).reshape(-1, LONGEST)
        weights = np.concatenate([np.frombuffer(block, np.int32) for block in blocks["counts"]]).astype(np.int64)
        # Phrases that an end of this range may cut are counted here whatever their number.
        cut = {end[1 : k + 1] for end in ends[max(part - 1, 0) : part + 1] if end[0] == lang for k in range(1, LONGEST) if end[k]}
        found = [("", 0, int(weights.sum()))]
        for phrase in cut:
            ids = [place.get(word, -1) for word in phrase]
            found.append((b" ".join(phrase).decode(), len(phrase), int(weights[(table[:, : len(ids)] == ids).all(axis=1)].sum())))
        words = list(place)
        for ids, number in _frequent(table, weights, least):
            phrase = tuple(words[i] for i in ids)
            if phrase not in cut:
                found.append((b" ".join(phrase).decode(), len(phrase), number))
        return pd.DataFrame(found, columns=["phrase", "words", "count"]).assign(lang=lang)

    routed = texts.mapInPandas(route, "lang string, part int, words binary, counts binary")
    counted = routed.groupBy("lang", "part").applyInPandas(count, "phrase string, words int, count long, lang string")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | (F.col("words") == 0))


def mine_phrases(docs: DataFrame, least: int = 30, contained_pct: int = 80, top: int = 2000, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is the phrase's count and ``n`` the language's number of words. Of the
    cuts of a phrase in two parts, with counts ``l`` and ``r``, the one with the
    lowest score floor(2,000,000 a / (l + r)) counts, the first of several. A
    phrase is left out when a longer frequent one that holds it has at least
    ``contained_pct`` per cent of its count. Ties in score go to the higher
    count, then to the first phrase in byte order.

    Texts and languages are read as in :func:`phrase_counts`; repeated rows
    count each time, other columns are ignored.
    """
    counts = checkpointed(phrase_counts(docs, least, range_bytes))
    split = F.split("phrase", " ")
    phrases = counts.where("words > 1").withColumn("w", split)

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("w", start, length), " ")

    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), "words", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    # In decimals, since the product may pass 64 bits.
    score = F.expr("CAST(CAST(a AS DECIMAL(20,0)) * 2000000 div (CAST(l AS DECIMAL(20,0)) + r) AS BIGINT)")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Every run of two words or more within a longer phrase, with the longer one's count.
    places = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), at -> array_join(slice(w, at, size), ' '))))"
    )
    holders = phrases.where("words > 2").select("lang", F.explode(places).alias("phrase"), F.col("count").alias("longer"))
    holders = holders.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(holders, ["lang", "phrase"], "left").where(
        F.expr(f"longer IS NULL OR CAST(longer AS DECIMAL(20,0)) * 100 < CAST(a AS DECIMAL(20,0)) * {contained_pct}")
    )
    # The best of each slice of a language come first, so that no task ranks all its phrases.
    order = (F.desc("cut.score"), F.desc("a"), "phrase")
    in_slice = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_SLICES))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(in_slice)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
