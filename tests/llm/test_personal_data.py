"""Fixed patterns against plain Python, and identifiers learned from contexts. All personal data here is made up."""

from __future__ import annotations

import random
import re

from tests.llm.corpus import documents, odd_texts
from wattaudit.llm.personal_data import KINDS, find_personal_data, running_totals

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text or "") if valid(kind, m[0]))


def spans(rows) -> list[tuple[int, int, int]]:
    return [(s.start, s.kind, s.end) for s in rows]


def test_base_spans_equal_plain_search(spark):
    rng = random.Random(4)
    pieces = ["a@b.c", "a@b", "x.y+z@mail-1.example.com", "%", "@", ".", "..", "-", " ", "\U0001F600", "é", "+1 (386) 555-3733", "+", "12", "255", "256", "1.2.3.4",
              "001.2.3.4", "4012888888881881", "4012 8888 8888 1881", "4111-1111-1111-1111", "(", ")", "\n", "7", "word"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(700)]
    texts += odd_texts() + ["a@b.c%d@e.f", "a" * 50_000 + "@", "1" * 50_000, "1.2.3.4 " * 700, "+1 " * 9000, "a." * 20_000 + "@x.y"]
    got = {r.doc_id: spans(r.base) for r in find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert got[i] == plain_spans(text), text and text[:80]


def test_contexts_reveal_unseen_identifiers(spark):
    seeds = [f"text {i} please call me +1 (386) 555-{1000 + i} today" for i in range(20)]
    hidden = ["you may call me 555-867-5309 tonight"]
    other = [f"the part number {70000 + i} is new" for i in range(20)]
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, seeds + hidden + other)).collect()}
    assert rows[20].base == [] and spans(rows[20].spans) == [(16, 3, 28)]
    assert all(rows[i].base == rows[i].spans for i in rows if i != 20)


def test_contexts_reveal_identifiers_written_in_groups(spark):
    def card(i: int) -> str:
        digits = f"4012{i:011d}"
        return next(digits + d for d in "0123456789" if valid("card", digits + d))

    def grouped(number: str) -> str:
        return " ".join(number[i:i + 4] for i in range(0, 16, 4))

    texts = [f"text {i} please call me +1 (386) 555-{1000 + i} today" for i in range(20)]
    texts += [f"order {i} was paid by card {(card(i), grouped(card(i)))[i % 2]}." for i in range(8)]
    hidden = {
        "you may call me (386) 555-3733.": "(386) 555-3733", "you may call me 386 555 3733 at 5": "386 555 3733", "please call me 386.555.3733, thanks": "386.555.3733",
        "it was paid by card 4012 0000 0000 0000 (old)": "4012 0000 0000 0000", "you may call me 12 34567th": None,
    }
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, texts + list(hidden))).collect()}
    found = [[text[start:end] for start, _, end in spans(rows[len(texts) + i].spans)] for i, text in enumerate(hidden)]
    assert found == [[value] if value else [] for value in hidden.values()]


def test_running_totals(spark):
    for n in (0, 1, 255, 256, 257, 1000):
        got = spark.createDataFrame([(list(range(n)),)], "x array<int>")
        assert got.select(running_totals(got["x"])).first()[0] == [i * (i + 1) // 2 for i in range(n)]


def test_empty_table(spark):
    assert find_personal_data(documents(spark, []).where("false")).count() == 0


def test_contexts_hold_whole_words_however_long(spark):
    # Made-up numbers; the word before them is longer than any usual one.
    long_word = "https://made.up.test/" + "x" * 300
    seeds = [f"see {long_word} +1 (386) 555-{3700 + i}" for i in range(8)]
    texts = [*seeds, f"see {long_word} 386 555 1234", f"not {long_word} 386 555 1234"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in find_personal_data(docs).collect()}
    assert found == {**dict.fromkeys(range(9), 1), 9: 0}
