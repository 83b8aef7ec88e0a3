"""Host rules, URL parts and mined token rules. All hosts are made up."""

from __future__ import annotations

import random
import time
from itertools import combinations

from wattaudit.llm.url_rules import judge_urls

PAGES = "page_id long, url string, host string, tokens string"


def judged(spark, urls, labelled=()):
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], PAGES)
    rows = judge_urls(pages, spark.createDataFrame(list(labelled), "url string, unwanted boolean")).collect()
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(rows, key=lambda r: r.page_id)]


def test_host_rules_and_parts(spark):
    assert judged(spark, [
        "https://A.Example.NET/en/1?x=/fr/", "http://example.net/en", "http://notexample.net/de/", "https://www.example.com/de/5#a", "https://example.com/DE/5",
        "x://b.org/fr/", "http://fr.org?/fr/", "//no.net/scheme", None, "", "http://", "u://h://net/", "http://example.com.net/de/", "http://É.COM/",
    ]) == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/en", "net/", "block"), ("notexample.net", "/de/", "net/", "block"),
        ("www.example.com", "/de/5", "example.com/de/", "block"), ("example.com", "/DE/5", None, "allow"), ("b.org", "/fr/", "org/fr/", "allow"),
        ("fr.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("h:", "//net/", None, "allow"), ("example.com.net", "/de/", "net/", "block"), ("É.com", "/", None, "allow"),
    ]


def test_mined_rules_block_token_combinations(spark):
    labelled = [(f"http://s{i}.test/casino/win/{i}", True) for i in range(30)]
    labelled += [(f"http://s{i}.test/casino/news/{i}", False) for i in range(30)]
    labelled += [(f"http://s{i}.test/blog/win/{i}", False) for i in range(30)] + [(None, True), ("http://x.test/", None)]
    got = judged(spark, ["http://new.test/casino/win/7", "http://new.test/casino/7", "http://new.test/win/7", "http://new.test/casino/win/7"], labelled)
    assert [verdict for *_, verdict in got] == ["block", "allow", "allow", "block"]


def test_evidence_does_not_depend_on_the_number_of_labels(spark):
    labelled = [(f"http://bad.test/p/{i}", True) for i in range(20)] + [(f"http://few.test/p/{i}", True) for i in range(19)]
    labelled += [(f"http://mixed.test/{'shop' if i < 25 else 'blog'}/{i}", i < 25) for i in range(50)] + [(f"http://good.test/shop/{i}", False) for i in range(20_000)]
    got = judged(spark, ["http://bad.test/new", "http://few.test/new", "http://mixed.test/shop/7", "http://mixed.test/blog/7", "http://good.test/shop/7"], labelled)
    assert [verdict for *_, verdict in got] == ["block", "allow", "block", "allow", "allow"]


def test_empty_table(spark):
    assert judged(spark, ["http://a.test/"])[0][3] == "allow"
    pages = spark.createDataFrame([], PAGES)
    assert judge_urls(pages, spark.createDataFrame([], "url string, unwanted boolean")).count() == 0


def test_verdicts_equal_trying_every_token_set(spark):
    rng = random.Random(4)
    # Made-up URLs of few path words; "twin" and "pair" always come together in labelled ones.
    words = ["a", "b", "c", "d", "twin/pair"]

    def url(i: int) -> str:
        return f"http://h{i}.test/" + "/".join(rng.sample(words, rng.randint(1, 4)))

    labelled = [(u, ("/a" in u and "/b" in u) or "twin" in u or rng.random() < 0.1) for u in (url(i) for i in range(300))]
    pages = [url(1000 + i) for i in range(60)] + ["http://new.test/twin", "http://new.test/pair/x", "http://new.test/c"]

    def tokens(u: str) -> frozenset[str]:
        return frozenset([*u.split("/")[3:], "host:test"])

    def blocked(u: str) -> bool:
        for size in range(1, 5):
            for chosen in combinations(tokens(u), size):
                verdicts = [bad for known, bad in labelled if tokens(known).issuperset(chosen)]
                if sum(verdicts) >= 20 and sum(verdicts) >= 0.8 * len(verdicts):
                    return True
        return False

    got = [verdict == "block" for *_, verdict in judged(spark, pages, labelled)]
    assert got == [blocked(u) for u in pages] and 0 < sum(got) < len(got)


def test_long_shared_paths_are_mined_in_seconds(spark):
    path = "/".join(f"part{chr(97 + i)}" for i in range(25))
    labelled = [(f"http://s.test/{path}/{i}", True) for i in range(30)] + [(f"http://s.test/{path}/x", False)]
    started = time.monotonic()
    assert [v for *_, v in judged(spark, [f"http://new.org/{path}", "http://new.org/other"], labelled)] == ["block", "allow"]
    assert time.monotonic() - started < 60
