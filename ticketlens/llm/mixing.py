"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words, and every document an expected number of copies, which grows with
the logarithm of its length: long texts hold more connected content than fragments. A document is taken as
many whole times as that number holds; what remains of it is the document's inclusion probability.
Documents are ranked by random odds divided by their inclusion odds (B. Rosén, "On sampling with probability
proportional to size", 1997) and taken from the top until the source's target is met. The random numbers
come from the document id, so reruns agree.

A source is never sorted in one task: ranks are counted in bins first, and only the bin in which the
target is met is ranked document by document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.session import cut_lineage

BINS = 65_536
MAX_REPEATS = 2


def source_targets(sources: DataFrame, share: float, weights: tuple[float, ...], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """A `target` for every row of `sources` (source, source_size).

    Sources in ascending order, null last, weigh `weights`, repeating. Their targets add up to `share`
    of all sizes; one that would exceed `max_repeats` times its source's size stops there, and the
    excess is shared out by weight again. In order of size per weight, the full sources come
    first, so running sums find the level at which the rest share evenly.
    """
    everything = Window.partitionBy()
    ranked = sources.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("n") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(max_repeats))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "n")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = ranked.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), "n", "level"))).over(everything)["level"]
    return levelled.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(shared * F.col("weight")).alias("target"))


def expected_copies(strata: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds `expected` copies of a document to every row of `strata` (source, scale, words, target).

    Within a source they are in proportion to `scale` and use up the target, but stop at `max_repeats`; what
    those documents leave goes to the shorter ones. The longest reach the limit first, so running sums find
    the proportion.
    """
    longest_first = Window.partitionBy("source").orderBy(F.desc("scale"))
    before = F.coalesce(F.sum(F.col("words") * max_repeats).over(longest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum(F.col("words") * F.col("scale")).over(longest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = strata.withColumn("level", F.try_divide(F.col("target") - before, after)) \
        .withColumn("full", F.coalesce(F.col("level") * F.col("scale") + 1e-9 >= max_repeats, F.lit(False)))
    shared = F.max(F.when(~F.col("full"), F.struct("scale", "level"))).over(Window.partitionBy("source"))["level"]
    expected = F.when(F.col("full"), float(max_repeats)).otherwise(F.coalesce(shared * F.col("scale"), F.lit(0.0)))
    return levelled.withColumn("expected", expected).drop("level", "full")


def mix_sources(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), seed: int = 17) -> DataFrame:
    """One row per document: doc_id, size in words, source_size, target (its source's) and copies.

    A null text has size 0 and is never taken. Equal rows draw equal numbers, so they are taken or left
    together unless the target is met between them. An empty table gives no rows.
    """
    n_words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")
    sized = cut_lineage(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), n_words.alias("size")), "sizes")
    sized = sized.withColumn("scale", F.length(F.bin("size")) * (F.col("size") > 0).cast("int"))  # binary digits
    strata = cut_lineage(sized.groupBy("source", "scale").agg(F.sum("size").alias("words")), "strata")
    targets = source_targets(strata.groupBy("source").agg(F.sum("words").alias("source_size")), share, weights).withColumnRenamed("source", "of")
    strata = expected_copies(strata.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    strata = strata.withColumn("whole", F.floor(F.col("expected") + 1e-9))
    rest = F.col("target") - F.sum(F.col("whole") * F.col("words")).over(Window.partitionBy("source"))
    strata = cut_lineage(strata.select(F.col("source").alias("of"), F.col("scale").alias("of_scale"), "source_size", "target", "whole", rest.alias("rest"),
                                       F.least(F.col("expected") - F.col("whole"), F.lit(1 - 1e-9)).alias("inclusion")), "copies")

    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    inclusion = F.when(F.col("inclusion") > 1e-9, F.col("inclusion"))
    odds = (chance / (1 - chance)) / (inclusion / (1 - inclusion))
    # q / (1 + q) keeps the order of the odds and spreads them over 0 to 1 for the bins.
    ranked = sized.join(strata, F.col("source").eqNullSafe(F.col("of")) & (F.col("scale") == F.col("of_scale"))).withColumn("rank", odds / (1 + odds)) \
        .withColumn("bin", F.floor(F.col("rank") * BINS))
    bins = ranked.where("bin is not null").groupBy("of", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    running = F.sum("words").over(Window.partitionBy("of").orderBy("bin"))
    border = bins.withColumn("up_to", running).where("up_to > rest").groupBy("of").agg(
        F.min(F.struct("bin", (F.col("up_to") - F.col("words")).alias("before"))).alias("cut")).select(F.col("of").alias("cut_of"), "cut.bin", "cut.before").withColumnRenamed("bin", "cut_bin")
    border = cut_lineage(border, "borders")
    met = ranked.join(border, F.col("of").eqNullSafe(F.col("cut_of")), "left")
    clear = met.where("bin is null or cut_bin is null or bin <> cut_bin").withColumn("more", F.coalesce(F.col("bin") < F.coalesce("cut_bin", F.lit(BINS + 1)), F.lit(False)))
    earlier = F.coalesce(F.sum("size").over(Window.partitionBy("of").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    close = met.where("bin = cut_bin").withColumn("more", F.col("before") + earlier + F.col("size") / 2 <= F.col("rest"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("more").cast("int")).otherwise(0)
    return clear.unionByName(close).select("doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), seed: int = 17) -> DataFrame:
    """The documents of the mix in the columns of `docs`, each as often as it is taken."""
    taken = mix_sources(docs, share, weights, seed).where("copies > 0").select(F.col("doc_id").alias("taken_id"), "copies").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # so that no column of theirs clashes
    met = rows.join(taken, F.col("row.doc_id") == F.col("taken_id"))
    return met.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
