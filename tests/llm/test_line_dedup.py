"""Passage removal against a plain search for repeated runs of lines."""

from __future__ import annotations

from tests.llm.corpus import documents, odd_texts, prose
from wattaudit.llm.line_dedup import remove_repeated_passages


def plain_removal(texts: list[str], min_words: int) -> list[str]:
    """Removes each line that lies in a minimal window of enough words seen before, windows in order of their first line."""
    windows, seen = [], {}
    for d, text in enumerate(texts):
        lines = [(i, line) for i, line in enumerate(text.split("\n")) if line.split()]
        spans = set()
        for a in range(len(lines)):
            for order in (range(a, len(lines)), range(a, -1, -1)):
                total = 0
                for b in order:
                    total += len(lines[b][1].split())
                    if total >= min_words:
                        spans.add((min(a, b), max(a, b)))
                        break
        for a, b in sorted(spans):
            key = tuple(line.strip() for _, line in lines[a : b + 1])
            windows.append((key, d, lines[a][0], lines[b][0]))
            seen.setdefault(key, (d, lines[a][0]))
    gone = {(d, i) for key, d, a, b in windows if seen[key] < (d, a) for i in range(a, b + 1)}
    return ["\n".join(line for i, line in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in enumerate(texts)]


def test_equals_plain_removal(spark):
    shared, short = prose(100, 150), prose(101, 30)
    texts = [prose(i, 200) + f"\n{shared}\n" + prose(50 + i, 100) + f"\n{short}" for i in range(6)]
    texts += [shared, shared.split("\n", 1)[1], texts[2], prose(7, 300) + "\n" + "\n".join([prose(8, 60)] * 3), *[t for t in odd_texts() if t is not None]]
    rows = remove_repeated_passages(documents(spark, texts)).select("doc.*", "text").toDF("doc_id", "original", *"abcdef", "text").collect()
    got = [r.text for r in sorted(rows, key=lambda r: r.doc_id)]
    assert got == plain_removal(texts, 50)
    assert shared in got[0] and shared.split("\n")[0] not in got[1] and short in got[1]
    assert got[6] == ""


def test_every_line_stays_somewhere(spark):
    texts = [prose(i % 3, 120) + "\n" + prose(i % 5, 90) for i in range(12)]
    got = remove_repeated_passages(documents(spark, texts)).collect()
    assert {line for r in got for line in r.text.split("\n")} - {""} == {line for t in texts for line in t.split("\n")}


def test_nulls_and_repeated_rows(spark):
    docs = documents(spark, [None, "", prose(1, 80)])
    got = remove_repeated_passages(docs.union(docs)).collect()
    assert sorted((r.doc.doc_id, r.text or "", r.text is None) for r in got) == sorted([(0, "", True), (1, "", False), (2, prose(1, 80), False)] * 2)
    assert remove_repeated_passages(docs.where("false")).count() == 0
