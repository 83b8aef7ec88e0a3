"""Targets against plain water filling, and the mix against its budgets."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from tests.llm.corpus import documents, odd_texts, prose
from wattaudit.llm.source_mix import BINS, draw_bin, mix_sources, mixed_documents, source_targets


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    capped: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = sum(weight[s] for s in sizes if s not in capped)
        target = {s: 3.0 * sizes[s] if s in capped else rest * weight[s] / free for s in sizes}
        over = {s for s in sizes if s not in capped and target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("sizes", [[5, 5, 5], [1, 1000, 10, 3, 0], [7], [0, 0], [100, 1, 1, 1, 1, 1, 1, 1, 1], [30, 60, 90, 2000]])
def test_targets(spark, sizes):
    table = {None if i == 2 else f"s{i}": n for i, n in enumerate(sizes)}
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(list(table.items()), "source string, source_size long")).collect()}
    if any(sizes):
        assert got == pytest.approx(plain_targets(table))
    else:
        assert set(got.values()) == {0.0}


def test_mix_meets_budgets_and_reruns_agree(spark):
    texts = odd_texts() + [prose(i, 20 + i % 90) for i in range(1500)]
    docs = documents(spark, texts)
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    sizes, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or "")) and 0 <= r.copies <= 3
        s = r.doc.source
        sizes[s] += r.size
        taken[s] += r.size * r.copies
        largest[s] = max(largest[s], r.size)
        target[s] = r.target
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in sizes)
    again = {r.doc.doc_id: r.copies for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {r.doc.doc_id: r.copies for r in rows}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_good_documents_are_taken_first(spark):
    # One large source whose budget holds half of it, with symbols in every other text.
    texts = [prose(i, 50) if i % 2 else prose(i, 50).replace(" ", " *# ") for i in range(2000)]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "if(doc_id < 1600, 'a', 'b') AS source")
    rows = [r for r in mix_sources(docs, weights=(1, 1)).collect() if r.doc.source == "a"]
    clean, noisy = (sum(r.copies > 0 for r in rows if r.doc.doc_id % 2 == k) for k in (1, 0))
    assert clean > 2 * noisy > 0


@pytest.mark.parametrize("weight", [0.05, 0.1, 0.3, 1.0])
def test_no_bin_holds_many_draws(spark, weight):
    n = 1 << 20
    draw = -F.log((F.col("id") + 0.5) / n) / weight
    bins = spark.range(n).select(draw.alias("draw"), draw_bin(draw).alias("bin")).groupBy("bin").agg(F.count("*").alias("n"), F.min("draw").alias("low"), F.max("draw").alias("high"))
    rows = sorted(bins.collect())
    assert max(r.n for r in rows) <= 3.1 * n / BINS + 1
    assert all(a.high < b.low for a, b in zip(rows, rows[1:]))


def test_empty_table(spark):
    assert mix_sources(documents(spark, []).where("false")).count() == 0
