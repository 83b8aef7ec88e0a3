"""Quality counts against plain Python, and cutoffs against the exact binomial distribution."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import documents, odd_texts, prose
from wattaudit.llm.risk_rules import Risk, allowed_rejections, judge_documents


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_base_rules(spark):
    passage = "one two three four five six"
    texts = odd_texts() + [f"{passage} and then {passage}", f"{passage}\n\n{passage}\n \n{passage}", "a b c d e a b c d e", "a " * 12, "##$ x|y <b>"]
    empty = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc.doc_id: r for r in judge_documents(documents(spark, texts), empty).collect()}
    for i, text in enumerate(texts):
        counts = plain_counts(text)
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts, text and text[:40]
        failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        assert (row.base_failed, row.kept, row.rejected_by) == (failed, not failed, [])


@pytest.mark.parametrize("good, risk, error", [(10, 0.01, 0.05), (300, 0.01, 0.05), (1000, 0.02, 0.001), (5000, 0.01, 0.01), (0, 0.1, 0.1)])
def test_allowed_rejections_are_the_largest_that_prove_the_risk(good, risk, error):
    def at_most(k: int) -> float:
        return sum(math.comb(good, i) * risk**i * (1 - risk) ** (good - i) for i in range(k + 1))

    k = allowed_rejections(good, risk, error)
    assert k == -1 or at_most(k) <= error
    assert good == 0 or at_most(k + 1) > error


def test_proven_rules_reject_symbols_but_not_good_documents(spark):
    good = [prose(i, 60) for i in range(900)]
    bad = [" ".join(w + "***" for w in prose(i, 60).split()) for i in range(60)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(0, 960)] + [(None, 1), (3, None)], "doc_id long, quality int")
    rows = judge_documents(docs, labels, risk=Risk(0.05, 0.9)).collect()
    assert all(r.kept for r in rows if r.doc.doc_id < 900)
    assert all(r.rejected_by == ["symbols"] for r in rows if r.doc.doc_id >= 900)
    few = labels.where("doc_id % 100 = 0")
    assert all(r.kept for r in judge_documents(docs, few).collect())
