"""Finding personal data: fixed patterns first, then identifiers that stand in the same contexts.

Base patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. They serve as seeds: the two words before an identifier form a
pattern, and patterns and identifiers make up a graph. A pattern is as certain
of a kind as the identifiers it introduces, on average; an unknown identifier
is as certain as the best pattern that introduces it. A few rounds settle the
scores, and patterns that are frequent and certain enough name further
identifiers, such as a phone number without a country code after "call me".
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattaudit.llm.storage import checkpointed
from wattaudit.llm.words import NOT_SPACE, SPACE, let

#: Kinds in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone")
# A search that starts inside a run of the pattern's first characters finds nothing that one from the
# run's start, or from the last match's end, would miss; so the runs are tried only there, in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE)))
# What may be an identifier: a match of a base pattern, a run of digit groups or a word, the last two with
# five digits or more in them and without the punctuation that follows.
LEAST_DIGITS = 5
GROUP = r"(?:\([0-9]++\)|[0-9]++(?![\p{L}_@]))"
CARD_RUN = r"(?<![\p{L}\p{N}])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
RUN = rf"(?<![\p{{L}}\p{{N}}])(?=(?:[\x20().-]*+[0-9]){{{LEAST_DIGITS}}}){GROUP}(?:(?:\x20?-\x20?|\x20{{1,2}}|\.)?{GROUP})*+"
TOKEN = rf"(?<!{NOT_SPACE})(?:[^\x20\x09-\x0D0-9]*+[0-9]){{{LEAST_DIGITS}}}(?:{NOT_SPACE}*[\p{{L}}\p{{N}}])?"
CANDIDATE = "|".join((PHONE, EMAIL, IP, CARD_RUN, RUN, TOKEN))
# A run can end before its fifth digit, where the next group belongs to a word.
LONG_ENOUGH = rf"^\+|@|^{IP}$|(?:[^0-9]*+[0-9]){{{LEAST_DIGITS}}}"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# The two words before an identifier, in a text read backwards.
LAST_WORDS = rf"^{SPACE}*+{NOT_SPACE}++{SPACE}++{NOT_SPACE}++"
BLOCK = 256


@dataclass(frozen=True)
class Learning:
    """When a context is trusted: how many distinct seeds it introduces at least, how certain it is, and how many rounds are scored."""

    min_seeds: int = 5
    min_confidence: float = 0.8
    rounds: int = 3


def running_totals(values: Column) -> Column:
    """Totals up to and including each element of an array of int, in blocks, so long arrays stay cheap."""
    none = F.array().cast("array<int>")

    def add(a: Column, x: Column) -> Column:
        return F.struct((a["total"] + x).alias("total"), F.concat(a["all"], F.array(a["total"] + x)).alias("all"))

    def add_block(a: Column, block: Column) -> Column:
        within = F.aggregate(block, F.struct(a["total"].alias("total"), none.alias("all")), add)
        return let(within, lambda b: F.struct(b["total"].alias("total"), F.concat(a["all"], F.array(b["all"])).alias("all")))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda at: F.slice(values, at, BLOCK))
    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<array<int>>").alias("all"))
    return F.flatten(F.aggregate(blocks, start, add_block, lambda a: a["all"]))


def find_all(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` in order: start, end (exclusive, in code points), value and the two words before."""

    def spans(both: Column) -> Column:
        found, between = both["found"], both["between"]
        steps = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda f, b: F.length(f) + F.length(b))
        return let(
            running_totals(steps),
            lambda ends: F.transform(
                F.arrays_zip(found.alias("found"), between.alias("between"), ends.alias("ends")),
                lambda x: F.struct(
                    (x["ends"] - F.length(x["found"])).alias("start"), x["ends"].alias("end"), x["found"].alias("value"), F.reverse(F.regexp_extract(F.reverse(x["between"]), LAST_WORDS, 0)).alias("before")
                ),
            ),
        )

    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    return F.filter(let(both, spans), lambda x: x["end"].isNotNull())


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a kind's pattern also has valid numbers."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & let(digits, passes_luhn)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Spans of all kinds (start, kind number, end), sorted; a match with invalid numbers is dropped."""
    hints = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9]"), "phone": text.rlike(r"\+[0-9]")}
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def of(number: int, kind: str) -> Column:
        sound = F.filter(find_all(text, PATTERNS[kind]), lambda x: is_valid(kind, x["value"]))
        placed = F.transform(sound, lambda x: F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end")))
        return F.when(hints[kind], placed).otherwise(none)

    return F.sort_array(F.concat(*[of(i, kind) for i, kind in enumerate(KINDS)]))


def candidates(text: Column) -> Column:
    """What may be an identifier, with its kind number (null if unknown) and the two words before it."""

    def described(x: Column) -> Column:
        value = x["value"]
        kinds = [F.when(value.rlike(f"^(?:{PATTERNS[k]})$") & is_valid(k, value), F.lit(i)) for i, k in enumerate(KINDS)]
        context = F.regexp_extract(F.lower(x["before"]), rf"({NOT_SPACE}+{SPACE}+{NOT_SPACE}+){SPACE}*$", 1)
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), F.xxhash64(value).alias("value"), F.coalesce(*kinds).alias("kind"), context.alias("context"))

    none = F.array().cast("array<struct<start:int,end:int,value:bigint,kind:int,context:string>>")
    found = F.filter(F.transform(F.filter(find_all(text, CANDIDATE), lambda x: x["value"].rlike(LONG_ENOUGH)), described), lambda x: x["context"] != "")
    return F.when(text.rlike("[0-9@]"), found).otherwise(none)


def trusted_contexts(found: DataFrame, learning: Learning = Learning()) -> DataFrame:
    """(context, kind) of the contexts that introduce one kind of identifier reliably.

    ``found`` holds (context, value, kind), where kind is null for an unknown
    identifier. Scores are one column for each kind.
    """
    names = [f"is_{kind}" for kind in KINDS]
    links = found.groupBy("context", "value").agg(F.max("kind").alias("kind"))
    seeded = links.where("kind is not null").groupBy("context").agg(F.count(F.lit(1)).alias("seeds")).where(F.col("seeds") >= learning.min_seeds)
    links = checkpointed(links.join(seeded.select("context"), "context"))
    known = [F.when(F.col("kind") == i, 1.0).otherwise(0.0) for i in range(len(KINDS))]
    scored = links.select("context", "value", "kind", *[k.alias(n) for k, n in zip(known, names)])
    contexts = scored.groupBy("context").agg(*[F.avg(n).alias(n) for n in names])
    for _ in range(learning.rounds - 1):
        values = links.where("kind is null").join(contexts, "context").groupBy("value").agg(*[F.max(n).alias(f"{n}_new") for n in names])
        scored = links.join(values, "value", "left").select(
            "context", *[F.when(F.col("kind").isNull(), F.coalesce(f"{n}_new", F.lit(0.0))).otherwise(k).alias(n) for k, n in zip(known, names)]
        )
        contexts = checkpointed(scored.groupBy("context").agg(*[F.avg(n).alias(n) for n in names]))
    best = F.greatest(*names)
    kind = reduce(lambda later, i: F.when(F.col(names[i]) == best, i).otherwise(later), reversed(range(len(names))), F.lit(None).cast("int"))
    return contexts.where(best >= learning.min_confidence).select("context", kind.alias("learned"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def find_personal_data(docs: DataFrame, learning: Learning = Learning(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) of every document, one row per input row.

    Both are sorted arrays of (start, kind, end), with offsets in code points,
    the end exclusive and kinds numbered as in :data:`KINDS`. ``base`` holds
    what the fixed patterns find, ``spans`` adds what trusted contexts reveal.
    A null or empty text has none; repeated rows are searched alike, and copies
    of an identifier count once as evidence.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpointed(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), base_spans(text).alias("base"), candidates(text).alias("found"))
    )
    found = rows.select("row", "base", F.explode("found").alias("x")).select("row", "base", "x.*")
    contexts = trusted_contexts(found.select("context", "value", "kind"), learning)
    fresh = found.where("kind is null").join(contexts, "context")
    fresh = fresh.where(~F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start"))))
    added = fresh.groupBy("row").agg(F.collect_list(F.struct("start", F.col("learned").alias("kind"), "end")).alias("added"))
    spans = F.when(F.col("added").isNotNull(), F.sort_array(F.concat("base", "added"))).otherwise(F.col("base"))
    return rows.join(added, "row", "left").select(F.col("id").alias(id_col), "base", spans.alias("spans"))
