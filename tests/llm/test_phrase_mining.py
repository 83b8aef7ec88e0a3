"""Collocations against counting every phrase of every piece."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import documents, odd_texts
from wattaudit.llm.phrase_mining import mine_phrases, phrase_counts


def every_phrase(texts: list[tuple[str | None, str | None]]) -> Counter:
    counts = Counter()
    for lang, text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    return counts


def plain_collocations(texts, least: int, top: int) -> set[tuple]:
    f = every_phrase(texts)
    totals = Counter()
    for (lang, phrase), count in f.items():
        totals[lang] += count * (len(phrase) == 1)
    candidates = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    ranked = {}
    for (lang, w), a in candidates.items():
        score, k = min((2_000_000 * a // (f[lang, w[:k]] + f[lang, w[k:]]), k) for k in range(1, len(w)))
        held = any(
            other == lang and len(v) > len(w) and 100 * b >= 80 * a and any(v[i : i + len(w)] == w for i in range(len(v)))
            for (other, v), b in candidates.items()
        )
        if not held:
            ranked.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, rows in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    }


def chatter(seed: int, words: int) -> str:
    """Invented text of few different words, in pieces of different length."""
    rng = random.Random(seed)
    vocabulary = ["The", "of", "a", "at\x01", "Straße", "É", "new", "york", "city", "hall", "漢字", "x-1"]
    out = []
    while words > 0:
        piece = rng.choices(vocabulary, weights=range(12, 0, -1), k=rng.randint(1, 9)) + rng.choice([[], ["new", "York", "city"]])
        words -= len(piece)
        out.append(rng.choice([" ", "\t", "  "]).join(piece) + rng.choice(".,;:!?\n\r\x0b"))
    return " ".join(out)


@pytest.mark.parametrize("range_bytes", [1_500, 8_000_000])
def test_equals_plain_counts(spark, range_bytes):
    texts = [*odd_texts(), *(chatter(i, 40) for i in range(250)), *["one text that has many copies here"] * 60]
    docs = documents(spark, texts)
    rows = [(r.lang, r.text) for r in docs.collect()]
    counted = {(r.lang, tuple(r.phrase.split(" "))): r["count"] for r in phrase_counts(docs, 20, range_bytes).where("words > 0").collect()}
    assert counted == {key: a for key, a in every_phrase(rows).items() if a >= 20}
    found = [tuple(r) for r in mine_phrases(docs, least=20, top=40, range_bytes=range_bytes).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_collocations(rows, 20, 40)


def test_empty_table(spark):
    assert mine_phrases(documents(spark, [])).count() == 0
    assert mine_phrases(documents(spark, [None, "", " \n"])).count() == 0


def test_ranges_set_from_very_few_words(spark):
    docs = spark.createDataFrame([(f"l{i % 40}", "one two") for i in range(400)], "lang string, text string")
    counted = phrase_counts(docs, 10, 100).where("words = 2").collect()
    assert {(r.lang, r.phrase, r["count"]) for r in counted} == {(f"l{i}", "one two", 10) for i in range(40)}
