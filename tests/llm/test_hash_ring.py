"""Shards are even, stable under reruns, and move few rows when one is added."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, odd_texts, prose
from wattaudit.llm.hash_ring import assign_shards


def placed(docs, **settings) -> dict[int, tuple[int, int]]:
    rows = assign_shards(docs, F.col("text"), F.col("doc_id"), **settings).collect()
    found = {r.row.doc_id: (r.shard, r.slot) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("copies", [0, 700])
def test_shards_are_even_and_slots_have_no_gaps(spark, copies):
    texts = odd_texts() + [prose(i, 8) for i in range(1100)] + ["the same text"] * copies
    docs = documents(spark, texts)
    found = placed(docs)
    assert sorted(found) == list(range(len(texts)))
    slots = defaultdict(list)
    for shard, slot in found.values():
        slots[shard].append(slot)
    sizes = [len(slots[s]) for s in range(16)]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert placed(docs.repartition(5)) == found


def test_equal_texts_share_a_shard_with_room(spark):
    texts = [prose(i % 300, 8) for i in range(1200)]
    shards = defaultdict(set)
    for doc_id, (shard, _) in placed(documents(spark, texts)).items():
        shards[texts[doc_id]].add(shard)
    assert Counter(map(len, shards.values()))[1] > 280


def test_a_further_shard_moves_few_rows(spark):
    docs = documents(spark, [prose(i, 8) for i in range(3000)])
    before, after = (placed(docs, shards=n, slack=0.1) for n in (10, 11))
    moved = sum(before[d][0] != after[d][0] for d in before)
    sizes = Counter(shard for shard, _ in after.values())
    assert moved < 0.25 * len(before) and max(sizes.values()) <= 1.1 * 3000 / 11 + 1


def test_few_and_no_rows(spark):
    assert len(placed(documents(spark, ["a", "b", None]))) == 3
    assert placed(documents(spark, [])) == {}
