"""Fingerprints and groups against a plain computation over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from tests.llm.corpus import SCHEMA, documents, odd_texts, prose
from wattaudit.llm.components import connected_components
from wattaudit.llm.simhash import band_number, near_duplicate_groups, one_of_each_group, similar_fingerprints


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def near_copies() -> list[str]:
    rng = random.Random(5)
    texts = []
    for seed in range(12):
        words = prose(seed, 400).split(" ")
        for _ in range(6):
            changed = list(words)
            changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    return texts


def test_groups_equal_all_pairs(spark):
    texts = odd_texts() + near_copies() + ["", "word", "WORD"]
    got = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    expected = plain_groups(prints, 4)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(texts) - 20


@pytest.mark.parametrize("part_rows, bands", [(3, None), (4096, None), (4096, 8)])
def test_links_of_random_fingerprints_lose_no_connection(spark, part_rows, bands):
    rng = random.Random(3)
    prints = {}
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(8):
            prints[len(prints)] = base
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                base ^= 1 << bit
    prints = {i: p for p, i in {p: i for i, p in prints.items()}.items()}
    nodes = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()], "bits long, node long")
    links = similar_fingerprints(nodes, 4, part_rows, bands)
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 4 for r in links.collect())
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {i: roots.get(i, i) for i in prints} == plain_groups(prints, 4)


def test_more_fingerprints_get_more_bands():
    numbers = [band_number(10**power, 4) for power in range(14)]
    assert numbers == sorted(numbers) and numbers[5] == 6 and numbers[9] > 7 and numbers[-1] < 14


def test_components_of_a_long_chain_and_repeated_links(spark):
    links = [(i + 1, i) for i in range(300)] + [(5, 4), (4, 5), (7, 7), (1000, 999), (None, 3)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert roots == {**{i: 0 for i in range(301)}, 999: 999, 1000: 999}


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, ["one two three", "one two three", None, ""]).union(documents(spark, ["one two three"])).union(spark.createDataFrame([(None, "z", None, None, 1, "", "", "")], SCHEMA))
    kept = one_of_each_group(docs, near_duplicate_groups(docs))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept.collect()) == [(False, 0, "one two three"), (False, 2, None), (True, 0, "z")]


def test_empty_table(spark):
    empty = documents(spark, []).where("false")
    assert near_duplicate_groups(empty).count() == 0
