"""Small made-up documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, bits string, word string"


def prose(seed: int, words: int) -> str:
    """Invented words in lines of 5 to 30 words."""
    rng = random.Random(seed)
    left, lines = words, []
    while left > 0:
        n = min(left, rng.randint(5, 30))
        lines.append(" ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n)))
        left -= n
    return "\n".join(lines)


def odd_texts() -> list[str | None]:
    """Texts that are empty, blank, very long, without spaces, or hold unusual characters."""
    return [
        None, "", " \t\n ", "word", "a b c d e", "\n\nline\n\nline\n", "x" * 70_000, "no break spaces here", "É é ǅ İstanbul ΣΑΣ \U0001F600\U0001F600 漢字 ́x",
        "<|endoftext|> it's we'LL don't 1234  two\r\nlines\x0b\x0c end", "the same words " * 400, prose(1, 9000),
    ]


def rows(texts: list[str | None], start: int = 0) -> list[tuple]:
    """Rows of documents; some columns have the names that operators use inside."""
    return [(start + i, t, ("en", "de", None)[i % 3], (f"s{i % 4}", None)[i % 7 == 6], len(t or ""), "clash", "clash", "clash") for i, t in enumerate(texts)]


def documents(spark, texts: list[str | None], start: int = 0):
    return spark.createDataFrame(rows(texts, start), SCHEMA)
