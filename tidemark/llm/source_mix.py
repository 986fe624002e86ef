"""Mix sources to target shares by Pareto order sampling.

Every source gets a target number of words. A document first gets the whole
copies that its source's target is certain to give it. For the part of a copy
that is left, the source's documents are ranked by random odds divided by
inclusion odds, and the lowest ranks are taken until the target is met. This
fixes the sample's size in words, which independent draws would not. Inclusion
odds grow with a document's words, so that long texts are preferred.

The rank at which a source stops is found from sums over rank bins and then
inside one bin, so no task ever holds a whole source.

The few rows that describe the sources are sent to the documents, which stay
where they are.

Defined results: a null text has no words; documents without words stay once,
are never repeated and never change a total. A null source is a source like any
other and comes last. Rows that repeat a document id share one decision. An
empty table gives an empty mix. Columns beside the ones named are not read, and
may have any name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.joins import broadcast_if_small
from tidemark.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
# The mix's size against that of all documents, and the most copies of one.
MIX_SHARE = 1.5
MAX_COPIES = 2
RANK_BINS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE, copies: int = MAX_COPIES
) -> DataFrame:
    """Words to take from each source: one row per source of ``sizes`` (source, size).

    Sources share ``share`` times all words by weight, but none gives more
    than ``copies`` times its own. With the sources in order of the level
    (words for each unit of weight) at which they are full, the common level
    of the others is the highest that any number of full sources leaves.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), (F.greatest(F.sum("size"), F.lit(1)) / F.greatest(F.count_if(F.col("size") > 0), F.lit(1))).alias("mean_size")
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, len(weights)) + 1)
    full = (F.col("source_size") * copies).cast("double")
    ranked = sources.withColumn("weight", weight).withColumn("full", full)
    by_level = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("full").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(Window.partitionBy()) * share
    level = F.max("level").over(Window.partitionBy())
    return ranked.withColumn("level", (wanted - before) / rest).select(
        "source", "source_size", "mean_size", F.least(F.col("full"), level * F.col("weight")).alias("target")
    )


def by_size(size: Column) -> Column:
    """A document's words against the mean of its source, which keeps the ranks spread over all bins."""
    return F.greatest(size, F.lit(1)) / F.col("mean_size")


def _rank(seed: int, part: Column, appeal: Column) -> Column:
    """Random odds over inclusion odds, as x / (1 + x), which keeps their order and ends at 1."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / float(1 << 53)
    above, below = draw * (1 - part), (1 - draw) * part * appeal
    return above / (above + below)


def copies_rule(sizes: DataFrame, targets: DataFrame, seed: int = 1, appeal: Column | None = None) -> DataFrame:
    """Per source, the whole copies of each document and the last rank that gets one more.

    ``sizes`` has doc_id, source, size and whatever ``appeal`` reads: a
    positive factor on a document's odds, ``by_size`` by default.
    """
    appeal = by_size(F.col("size")) if appeal is None else appeal
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate))
    plan = stored(plan.withColumn("missing", F.col("part") * F.col("source_size")), "mix-plan")
    ranked = (
        sizes.withColumnRenamed("source", "s")
        .join(broadcast_if_small(plan), F.col("s").eqNullSafe(F.col("source")))
        .where("part > 0 and size > 0")
        .select("source", "missing", "doc_id", "size", _rank(seed, F.col("part"), appeal).alias("rank"))
        .withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
    )
    bins = ranked.groupBy("source", "missing", "bin").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    last_bin = stored(
        bins.withColumn("upto", upto)
        .where("upto - words <= missing and missing < upto")
        .select(F.col("source").alias("s"), F.col("bin").alias("b"), (F.col("missing") - F.col("upto") + F.col("words")).alias("room")),
        "last-bins",
    )
    inside = ranked.join(broadcast_if_small(last_bin), F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id"))
    # A document that passes the target is taken if that leaves a smaller gap.
    taken = inside.withColumn("so_far", so_far).where("so_far - size / 2 <= room")
    last = taken.groupBy("source").agg(F.max(F.struct("rank", "doc_id")).alias("last"))
    stops = (
        last_bin.join(last, F.col("s").eqNullSafe(F.col("source")), "left")
        .select("s", F.coalesce("last", F.struct((F.col("b") / RANK_BINS).alias("rank"), F.lit(None).cast("long").alias("doc_id"))).alias("last"))
    )
    return stored(plan.join(stops, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "missing"), "mix-rule")


def with_copies(docs: DataFrame, rule: DataFrame, seed: int = 1, appeal: Column | None = None) -> DataFrame:
    """Add ``copies`` to ``docs`` (doc_id, source, size and what ``appeal`` reads), and the source's size and target."""
    appeal = by_size(F.col("size")) if appeal is None else appeal
    rule = broadcast_if_small(rule.withColumnRenamed("source", "rule_source"))
    rank = F.struct(_rank(seed, F.col("part"), appeal).alias("rank"), F.col("doc_id"))
    extra = F.when((F.col("part") > 0) & (rank <= F.col("last")), 1).otherwise(0)
    return docs.join(rule, F.col("source").eqNullSafe(F.col("rule_source"))).select(
        *[docs[c] for c in docs.columns], "source_size", "target", F.when(F.col("size") > 0, F.col("whole") + extra).otherwise(1).cast("int").alias("copies")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Id, source and word count of every document, written once for the steps that follow."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, in the columns of ``docs``."""
    sizes = document_sizes(docs)
    rule = copies_rule(sizes, source_targets(sizes), seed)
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return with_copies(rows, rule, seed).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    sizes = document_sizes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    rule = copies_rule(sizes, source_targets(sizes))
    return with_copies(sizes, rule).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
