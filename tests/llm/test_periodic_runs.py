"""The sparse search against trying every period at every place."""

from __future__ import annotations

import random
import time

import pytest

from tests.llm.corpus import documents, odd_texts
from wattaudit.llm.periodic_runs import find_periodic_runs, periodic_runs, without_repeats


def every_run(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = period
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            if i - start >= max(period, 12 - period):
                found.setdefault((start - period, i), period)
            i += 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def plainly_collapsed(words: list, runs: list) -> list:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


def texts_with_runs(seed: int) -> list[str]:
    """Blocks of random words, repeated from one to eight times, in alphabets of one to many words."""
    rng = random.Random(seed)
    words = []
    for _ in range(rng.randint(1, 6)):
        block = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.randint(1, rng.choice([3, 12, 60])))]
        words += (block * 8)[: rng.randint(1, 8 * len(block))]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_equals_every_period_tried(seed):
    for k in range(60):
        words = texts_with_runs(1000 * seed + k)
        runs = periodic_runs(words)
        assert runs == every_run(words), words
        assert without_repeats(words, runs) == plainly_collapsed(words, runs)


def test_long_repetitive_texts_take_seconds():
    started = time.monotonic()
    assert periodic_runs(["x"] * 200_000) == [(0, 200_000, 1)]
    rows = [w for i in range(2000) for w in [*"-" * 20, str(i)]]
    assert len(periodic_runs(rows)) == 2000
    assert time.monotonic() - started < 60


def test_documents(spark):
    texts = [*odd_texts(), "a b c " * 9, "x\t" * 12, "x " * 11]
    rows = find_periodic_runs(documents(spark, texts)).collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts):
        words = (text or "").encode().split()
        assert row.n_words == len(words)
        if len(words) < 3000:
            runs = every_run(words)
            assert [tuple(r) for r in row.runs] == runs
            assert row.collapsed.encode() == b" ".join(plainly_collapsed(words, runs))
    assert find_periodic_runs(documents(spark, [])).count() == 0
