"""Judging URLs by host rules and by association rules mined from labels.

A host rule such as ``example.net/en/`` settles the URLs it fits. For the rest,
frequent-pattern mining finds combinations of URL tokens (host labels, path
segments, query keys) that go together with unwanted pages. A rule is kept when
enough unwanted URLs speak for it, however many URLs have labels, and when it is
confident enough and adds to every shorter rule within it. Tokens that occur on
the same labelled URLs say the same, so they are mined as one item, which any of
them stands for; a long path that URLs share thus costs no more than one token.
Rules are indexed by their rarest token, so a URL is compared only with rules
that share a token with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattaudit.functions.sizing import bounded_broadcast
from wattaudit.llm.storage import checkpointed

# Tables of tokens up to this many rows go to every task, so that URLs stay where they are.
BROADCAST_TOKENS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class HostRule:
    """A verdict on a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


HOST_RULES = (HostRule("block", "net"), HostRule("allow", "example.net", "/en/"), HostRule("block", "example.com", "/de/"), HostRule("allow", "org", "/fr/"))


@dataclass(frozen=True)
class Mining:
    """Thresholds of the mined rules: a least number of unwanted URLs as evidence, and their share of the labelled URLs a rule fits."""

    min_urls: int = 20
    min_confidence: float = 0.8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL, each marked by its place; numbers count as one token."""
    query = F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&")
    parts = (
        ("host", F.split(url_host(url), r"\.")),
        ("path", F.split(F.regexp_replace(F.lower(url_path(url)), "[0-9]+", "0"), "/")),
        ("query", F.transform(query, lambda pair: F.split(pair, "=")[0])),
    )

    def marked(place: str, tokens: Column) -> Column:
        return F.transform(F.array_remove(tokens, ""), lambda t: F.concat(F.lit(f"{place}:"), t))

    return F.array_distinct(F.concat(*[marked(place, tokens) for place, tokens in parts]))


def mine_rules(labelled: DataFrame, mining: Mining = Mining()) -> tuple[DataFrame, DataFrame]:
    """Token combinations that mark unwanted URLs: (tokens, anchor, confidence), and what stands for each token: (token, item).

    ``labelled`` holds (url string, unwanted boolean). A rule's tokens are items:
    the first of the tokens that occur on the same URLs. ``anchor`` is the rule's
    rarest one. Sets are mined among unwanted URLs, then counted among the
    others. A token found on unwanted URLs only is a rule by itself and is left
    out of longer sets, which could not be more certain.
    """
    known = labelled.where("url is not null and unwanted is not null")
    urls = checkpointed(known.select(F.monotonically_increasing_id().alias("row"), "unwanted", url_tokens(F.col("url")).alias("items")))
    by_token = urls.select("row", "unwanted", F.explode("items").alias("token"))
    # Two sums of hashes tell which tokens occur on the same URLs.
    same = [F.sum(F.xxhash64("row", F.lit(seed)).cast("decimal(38,0)")).alias(f"rows{seed}") for seed in (0, 1)]
    counts = by_token.groupBy("token").agg(F.count(F.lit(1)).alias("freq"), F.count_if("unwanted").alias("bad"), *same)
    known_tokens = counts.where(F.col("bad") >= mining.min_urls)
    first = known_tokens.groupBy("freq", "bad", "rows0", "rows1").agg(F.min("token").alias("item"))
    items = checkpointed(known_tokens.join(first, ["freq", "bad", "rows0", "rows1"]).select("token", "item", "freq", "bad"))
    frequency = items.where("token = item").select("token", "freq", "bad")
    by_url = by_token.join(bounded_broadcast(frequency.select("token"), BROADCAST_TOKENS), "token", "left_semi")
    unsure = by_url.join(frequency.where("bad < freq").select("token"), "token")
    baskets = checkpointed(unsure.groupBy("row", "unwanted").agg(F.collect_list("token").alias("items")))
    unwanted = baskets.where("unwanted").select("items")
    # Half a URL less, as the share is turned into a number again and rounded up.
    support = min(1.0, (mining.min_urls - 0.5) / max(1, unwanted.count()))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(unwanted).freqItemsets.where(F.col("freq") >= mining.min_urls)
    sets = checkpointed(sets.select(F.array_sort("items").alias("tokens"), F.col("freq").alias("bad")))
    rarest = F.min_by("token", F.struct("freq", "token")).alias("anchor")
    anchored = sets.withColumn("token", F.explode("tokens")).join(frequency.select("token", "freq"), "token").groupBy("tokens", "bad").agg(rarest)
    wanted = baskets.where("not unwanted").select("items", F.explode("items").alias("anchor"))
    others = wanted.join(anchored, "anchor").where(F.size(F.array_except("tokens", "items")) == 0).groupBy("tokens").agg(F.count(F.lit(1)).alias("good"))
    confidence = F.col("bad") / (F.col("bad") + F.coalesce("good", F.lit(0)))
    rules = sets.join(others, "tokens", "left").select("tokens", confidence.alias("confidence"))
    certain = frequency.where("bad = freq").select(F.array("token").alias("tokens"), F.lit(1.0).alias("confidence"))
    rules = checkpointed(rules.where(F.col("confidence") >= mining.min_confidence).union(certain))
    # A longer rule stays only if it is more certain than all shorter rules within it, which share one of its tokens.
    by_token = rules.select("tokens", "confidence", F.explode("tokens").alias("token"))
    within = (
        by_token.alias("r").join(by_token.alias("s"), "token")
        .where("size(s.tokens) < size(r.tokens) and size(array_except(s.tokens, r.tokens)) = 0 and s.confidence >= r.confidence")
        .select(F.col("r.tokens").alias("tokens")).distinct()
    )
    anchors = by_token.join(within, "tokens", "left_anti").join(frequency, "token")
    return anchors.groupBy("tokens", "confidence").agg(rarest), items.select("token", "item")


def matched_urls(urls: DataFrame, rules: DataFrame, items: DataFrame) -> DataFrame:
    """(url, confidence, tokens) of the most certain rule for each distinct URL that one fits. See :func:`mine_rules`."""
    used = items.join(rules.select(F.explode("tokens").alias("item")).distinct(), "item", "left_semi")
    by_token = urls.where("url is not null").distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
    tokens = by_token.join(bounded_broadcast(used, BROADCAST_TOKENS), "token").groupBy("url").agg(F.collect_set("item").alias("all_tokens"))
    candidates = tokens.withColumn("anchor", F.explode("all_tokens")).join(rules, "anchor")
    fitting = candidates.where(F.size(F.array_except("tokens", "all_tokens")) == 0)
    best = F.max(F.struct("confidence", "tokens")).alias("best")
    return fitting.groupBy("url").agg(best).select("url", "best.confidence", "best.tokens")


def judge_urls(
    pages: DataFrame, labelled: DataFrame, host_rules: tuple[HostRule, ...] = HOST_RULES, mining: Mining = Mining(), id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """(id, host, path, rule, verdict, matched_tokens, confidence) of every page, one row per input row.

    The longest fitting host rule decides. Other pages are blocked if a mined
    rule fits, whose tokens and confidence are returned, and allowed otherwise.
    A URL that is null or has no ``://`` has an empty host and path, fits no
    host rule and is judged by what tokens it has. Without labels nothing is
    mined. ``labelled``: see :func:`mine_rules`.
    """
    url = F.col(url_col)
    longest_first = sorted(host_rules, key=lambda r: len(str(r)), reverse=True)

    def first_fit(value) -> Column:
        return F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in longest_first], F.lit(None).cast("string"))

    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn("rule", first_fit(str)).withColumn("ruled", first_fit(lambda r: r.verdict))
    found = matched_urls(rows.where("rule is null").select("url"), *mine_rules(labelled, mining))
    verdict = F.coalesce("ruled", F.when(F.col("confidence").isNotNull(), "block"), F.lit("allow"))
    # A URL that a host rule settles has no match to look up.
    return rows.join(found, "url", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), F.col("tokens").alias("matched_tokens"), "confidence"
    )
