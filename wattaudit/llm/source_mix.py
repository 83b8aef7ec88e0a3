"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words from its weight. As long as the budget holds
all of a source, every document is taken once more: these are complete epochs.
What is left of the budget is filled by Efraimidis-Spirakis sampling: a
document draws an exponential number divided by its quality weight, and
documents are taken in that order until the budget is reached. Draws are hashes
of the document, so reruns agree.

The order is never laid out in one task. Draws fall into fixed bins, bin totals
find the one bin in which a source's budget ends, and only that bin is sorted.
The outcome is one limit per source, so texts are filtered where they are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattaudit.functions.sizing import bounded_broadcast
from wattaudit.llm.storage import checkpointed
from wattaudit.llm.words import chars_in, word_count

BINS = 1 << 14
# Draws of a text spread evenly over the bins if its weight is near one of these; no weight fills a bin with over 3/BINS of its draws.
BIN_WEIGHTS = (1.0, 0.25, 0.05)
SYMBOL = r"[#*$%&|<>{}\[\]\\^~=]"
# Sources up to this number are sent to every task; more are joined by a shuffle.
SOURCES_SENT = 100_000


def text_quality(text: Column) -> Column:
    """A weight from 0.05 to 1 that falls with the share of symbols in the text."""
    share = chars_in(text, SYMBOL) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.05), 1 - 10 * F.coalesce(share, F.lit(0.0)))


def draw_bin(draw: Column) -> Column:
    """The bin of a draw; bins are in the order of draws and hold few of them, whatever the texts' weights."""
    below = sum((1 - F.exp(-draw * weight) for weight in BIN_WEIGHTS), F.lit(0.0)) / len(BIN_WEIGHTS)
    return F.least(F.floor(below * BINS), F.lit(BINS - 1)).cast("int")


@dataclass(frozen=True)
class MixColumns:
    """Which columns of the documents hold what the mix needs."""

    id: str = "doc_id"
    text: str = "text"
    source: str = "source"


def _drawn(docs: DataFrame, columns: MixColumns) -> DataFrame:
    """Each document with its size, its draw and the bin of the draw; the whole input row is in ``doc``."""
    text = F.col(columns.text)
    bits = F.shiftrightunsigned(F.xxhash64(F.col(columns.id).cast("string"), text), 11)
    uniform = (bits.cast("double") + 0.5) / float(1 << 53)
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(columns.source).alias("source"), word_count(text).alias("size"), (-F.log(uniform) / text_quality(text)).alias("draw")
    )
    return rows.withColumn("bin", draw_bin(F.col("draw")))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """(source, source_size, target): all words shared out by weight, no source above ``most_epochs`` times its size.

    ``sizes`` holds one row per source: (source, source_size). Sources in code
    point order, null last, take the weights in turn. What a source cannot take
    is shared out again by weight. Sources that reach their limit are those
    with the smallest limit per weight, so one running total over the sources
    finds them.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    limits = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int")))
    limits = limits.withColumn("limit", (F.col("source_size") * most_epochs).cast("double"))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    levels = limits.withColumn("place", F.row_number().over(by_ratio)).withColumn("level", (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    # The share per weight of the first source that stays under its limit holds for all after it.
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct((F.col("limit") / F.col("weight")).alias("ratio"), "place", "level"))).over(Window.partitionBy(F.lit(0)))
    return levels.withColumn("free", free).select(
        "source", "source_size", F.when(F.col("limit") / F.col("weight") >= F.col("free.ratio"), F.col("free.level") * F.col("weight")).otherwise(F.col("limit")).alias("target")
    )


def _limits(drawn: DataFrame, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """Per source: its target, its complete epochs and the draw up to which documents are taken once more."""
    bins = checkpointed(drawn.groupBy("source", "bin").agg(F.sum("size").alias("words")))
    sizes = bins.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, most_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = targets.withColumn("epochs", whole.cast("long")).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    started = bins.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    plan = checkpointed(plan)
    last_bin = started.alias("s").join(plan.alias("p"), F.expr("s.source <=> p.source AND s.before < p.rest AND s.before + s.words >= p.rest"))
    last_bin = checkpointed(last_bin.select("s.source", "s.bin", "s.before", "p.rest"))
    # Rows of one draw are copies of one document and share its fate.
    edge = drawn.alias("d").join(bounded_broadcast(last_bin, SOURCES_SENT).alias("l"), F.expr("d.source <=> l.source AND d.bin = l.bin"))
    edge = edge.groupBy("l.source", "l.before", "l.rest", "d.draw").agg(F.sum("d.size").alias("size"))
    within = Window.partitionBy("source").orderBy("draw")
    edge = edge.withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
    fits = edge.withColumn("taken", F.col("middle") <= F.col("rest"))
    cut = fits.groupBy("source").agg(F.max(F.when(F.col("taken"), F.col("draw"))).alias("last_draw"), F.min("draw").alias("first_draw"))
    # Without a fitting document in the bin, the limit lies just before its first.
    cut = cut.select("source", F.coalesce("last_draw", F.col("first_draw") * (1 - 1e-15)).alias("upto"))
    joined = plan.alias("p").join(cut.alias("c"), F.expr("p.source <=> c.source"), "left")
    return checkpointed(joined.select("p.source", "p.source_size", "p.target", "p.epochs", F.coalesce("c.upto", F.lit(-1.0)).alias("upto")))


def mix_sources(
    docs: DataFrame, columns: MixColumns = MixColumns(), weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3
) -> DataFrame:
    """How often the mix takes each document: (doc, size, source_size, target, copies), one row per input row.

    ``doc`` is a struct of the input's columns, so extra columns of any name
    are safe. A null or blank text has size 0. A null source is a source of its
    own. Documents are taken whole; a source's total is off its target by half
    a document at most, or by half of all copies of one document. Copies of a
    row are taken alike. An empty table gives an empty one.
    """
    drawn = _drawn(docs, columns)
    limits = _limits(drawn, weights, most_epochs)
    joined = drawn.alias("d").join(bounded_broadcast(limits, SOURCES_SENT).alias("l"), F.expr("d.source <=> l.source"), "left")
    return joined.select("d.doc", "d.size", "l.source_size", "l.target", (F.col("l.epochs") + (F.col("d.draw") <= F.col("l.upto")).cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_sources` takes it."""
    taken = mix_sources(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
