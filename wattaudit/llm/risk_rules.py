"""Quality rules whose cutoffs are proven on labelled documents to reject few good ones.

Base counts describe a text: words, symbols, repeated lines and repeated
passages. Each further rule rejects documents whose measure exceeds a cutoff.
Cutoffs are tried from the mildest to the strictest on labelled good documents
of one stratum, such as a language. A cutoff passes when the exact binomial
bound shows, at the given confidence, that it rejects at most a fraction
``risk`` of good documents; the first that fails ends the search. The allowed
error is divided by the number of rules and strata, so all bounds hold at once.
Where too few labels exist to prove anything, a rule rejects nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattaudit.llm.words import NOT_SPACE, SPACE, chars_in, let, matches

PASSAGE_WORDS = 5
MOST_REPEATED_PERCENT = 20
LEAST_WORDS = 10
#: Cutoffs of every rule, from the mildest to the strictest, as shares of words or characters.
CUTOFFS = (0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1)


@dataclass(frozen=True)
class Risk:
    """At most ``rejected`` of a stratum's good documents are lost to one rule, all rules holding with probability ``confidence``."""

    rejected: float = 0.01
    confidence: float = 0.95


def allowed_rejections(good: int, risk: float, error: float) -> int:
    """The most rejections among ``good`` good documents that still prove a rejection rate of at most ``risk``.

    It is the largest k for which a rate of ``risk`` gives k or fewer
    rejections with a probability of at most ``error``; -1 if there is none.
    """
    if good <= 0:
        return -1
    log_term, total, k = good * math.log1p(-risk), 0.0, 0
    while k < good:
        total += math.exp(log_term)
        if total > error:
            break
        log_term += math.log(good - k) - math.log(k + 1) + math.log(risk) - math.log1p(-risk)
        k += 1
    return k - 1


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of five words found twice or more in the array ``words``."""
    size = F.lit(PASSAGE_WORDS)

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - size)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(PASSAGE_WORDS)]))

    def covered(h: Column) -> Column:
        """Sorts windows by hash; those equal to a neighbour are repeated, and each covers what the last left open."""
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

        def repeated(s: Column) -> Column:
            nothing = F.array(F.lit(None).cast("struct<hash:bigint,at:int>"))
            n = F.size(s)
            beside = F.arrays_zip(s.alias("own"), F.concat(nothing, F.slice(s, F.lit(1), n - 1)).alias("before"), F.concat(F.slice(s, F.lit(2), n), nothing).alias("after"))
            found = F.filter(beside, lambda x: F.coalesce(x["own"]["hash"] == x["before"]["hash"], F.lit(False)) | F.coalesce(x["own"]["hash"] == x["after"]["hash"], F.lit(False)))
            return F.sort_array(F.transform(found, lambda x: x["own"]["at"]))

        start = F.struct(F.lit(0).alias("count"), F.lit(-PASSAGE_WORDS).alias("last"))
        return F.aggregate(
            let(placed, repeated),
            start,
            lambda a, at: F.struct((a["count"] + F.least(size, at - a["last"])).alias("count"), at.alias("last")),
            lambda a: a["count"],
        )

    # Most texts repeat no window, which a set finds faster than sorting.
    count = let(hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > size, count).otherwise(0)


def base_counts(text: Column) -> dict[str, Column]:
    """The counts of a text by name; all are 0 for a null text."""
    full = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(full, f"{SPACE}+"), "")
    lines = F.filter(F.split(full, "\n"), lambda line: line.rlike(NOT_SPACE))
    return {
        "n_words": matches(text, f"{NOT_SPACE}+"),
        "word_chars": chars_in(text, NOT_SPACE),
        "n_symbols": chars_in(text, r"[#*$%&|<>]"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(words, repeated_words).cast("long"),
    }


def rule_measures(text: Column) -> dict[str, Column]:
    """The measure of each rule by name: a share from 0 to 1, 0 for a text without words."""
    words = F.greatest(matches(text, f"{NOT_SPACE}+"), F.lit(1))
    characters = F.greatest(chars_in(text, NOT_SPACE), F.lit(1))
    return {
        "symbols": F.least(matches(text, r"[#*$%&|<>]+") / words, F.lit(1.0)),
        "shouting": chars_in(text, r"\p{Lu}") / characters,
        "exclamations": F.least(matches(text, r"!+") / words, F.lit(1.0)),
    }


def _stratum(strata: Column, known: tuple[str, ...]) -> Column:
    return F.when(strata.isin(*known), strata).otherwise("")


def proven_cutoffs(measured: DataFrame, rules: tuple[str, ...], known: tuple[str, ...], risk: Risk) -> dict[tuple[str, str], float]:
    """The strictest proven cutoff by (stratum, rule), from labelled good documents: (stratum, one column per rule).

    What reaches the driver is one count per stratum, rule and cutoff, whose
    numbers are fixed by the arguments.
    """
    cutoffs = F.array(*[F.lit(c) for c in CUTOFFS])
    counts = [F.sum((F.col(rule) > F.element_at(cutoffs, i + 1)).cast("long")).alias(f"{rule}_{i}") for rule in rules for i in range(len(CUTOFFS))]
    error = (1 - risk.confidence) / (len(rules) * (len(known) + 1))
    proven = {}
    for row in measured.groupBy("stratum").agg(F.count(F.lit(1)).alias("good"), *counts).collect():
        allowed = allowed_rejections(row["good"], risk.rejected, error)
        for rule in rules:
            for i, cutoff in enumerate(CUTOFFS):
                if row[f"{rule}_{i}"] > allowed:
                    break
                proven[row["stratum"], rule] = cutoff
    return proven


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    strata_col: str = "lang",
    strata: tuple[str, ...] = ("de", "en", "es", "fr"),
    risk: Risk = Risk(),
) -> DataFrame:
    """Base counts and verdict of each document: (doc, n_words, ..., base_failed, rejected_by, kept), one row per input row.

    ``doc`` is a struct of the input's columns, so extra columns of any name
    are safe. ``labels`` holds (``id_col``, quality), where 1 marks a good
    document; rows with a null in either prove nothing. A text that is null or
    has fewer than ten words fails the base rules. Values of ``strata_col``
    other than ``strata``, null included, form one stratum together. Empty
    tables are allowed: without labels, only the base rules reject.
    """
    text = F.col(text_col)
    measures = rule_measures(text)
    good = labels.where("quality = 1").select(F.col(id_col).alias("good_id")).distinct()
    measured = docs.select(F.col(id_col).alias("good_id"), _stratum(F.col(strata_col), strata).alias("stratum"), *[m.alias(n) for n, m in measures.items()])
    proven = proven_cutoffs(measured.join(good, "good_id"), tuple(measures), strata, risk)

    def rejecting(m: Column) -> Column:
        exceeded = [F.when((m["stratum"] == stratum) & (m[rule] > cutoff), F.lit(rule)) for (stratum, rule), cutoff in sorted(proven.items())]
        return F.array_compact(F.array(F.lit(None).cast("string"), *exceeded))

    measure = F.struct(_stratum(F.col(strata_col), strata).alias("stratum"), *[m.alias(n) for n, m in measures.items()])
    judged = docs.select(
        F.struct("*").alias("doc"), *[count.alias(name) for name, count in base_counts(text).items()], let(measure, rejecting).alias("rejected_by")
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
