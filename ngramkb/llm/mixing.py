"""Mix sources to target weights by Pareto order sampling.

Each source gets a target in words, shared out by weight and limited by how
often a text may repeat. A document is expected to appear ``m`` times in the
mix; its whole copies (the integer part of m) are certain, and the fraction is
its chance of one copy more. Those extra copies are drawn in Pareto order:
documents are ranked by random odds divided by inclusion odds, and the first
ones in that order that fill the rest of the target are taken. That gives a
sample of fixed size, in words, in which each document has close to its own
inclusion probability.

The order is never sorted as a whole: words are summed in bins of the rank,
and only the bin in which the target is reached is looked at document by
document. The random numbers are hashes of id and text, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ngramkb.functions.words import WORD
from ngramkb.runtime import bounded_broadcast, new_run_dir, stored

RANK_BINS = 1 << 16


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def _draw(seed: int) -> Column:
    """A number between 0 and 1 that depends on the row's id and text alone."""
    return (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def source_targets(sizes: DataFrame, cycle: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """``sizes`` (``source, source_size``) with ``target``: each source's words in the mix.

    Sources in code-point order, null last, weigh as ``cycle`` says, over and
    over. They share ``share`` times all words; a target stops at ``repeats``
    times its source's size, and what is left over goes to the others by weight.
    Sources are few, so they are ranked in one task.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*(F.lit(float(w)) for w in cycle))
    frame = sizes.withColumns({"_weight": F.get(weights, F.pmod(F.row_number().over(ordered) - 1, F.lit(len(cycle)))),
                               "_limit": F.col("source_size") * float(repeats)})
    # Sources reach their limit in order of limit by weight. The level (words per unit of weight) is
    # the first that leaves the next source below its limit.
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    frame = frame.withColumns({
        "_level": (F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))),
        "_place": F.row_number().over(by_limit)})
    frame = frame.withColumn("_level", F.min_by(
        F.when(F.col("_level") <= F.col("_limit") / F.col("_weight"), F.col("_level")),
        F.when(F.col("_level") <= F.col("_limit") / F.col("_weight"), F.col("_place"))).over(everything))
    return frame.select("source", "source_size", F.least(
        F.col("_limit"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))).alias("target"))


def _extra(filler: Column | None = None) -> Column:
    """1 for a document whose rank gives it one more copy."""
    taken = F.col("_rank") <= F.col("_last")
    if filler is not None:
        taken = taken | F.coalesce(F.col("_rank") == filler, F.lit(False))
    return F.coalesce(taken.cast("int"), F.lit(0))


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: float = 2.0,
                seed: int = 1, appeal: Column | None = None) -> DataFrame:
    """``(row, size, source_size, target, copies)``; see the module.

    ``row`` has all columns of a document, so that no name can clash; ``size``
    and ``source_size`` count words.

    ``appeal``, a positive number per document, makes documents of a source
    appear in that proportion (up to ``repeats`` times); by default all words of
    a source are equally likely. Every row stays, those not taken with 0
    copies. Rows equal in id and text share their draw and are taken together.
    A document without words has size 0; a source without words has target 0.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "mixing")
    marked = docs.select(F.struct("*").alias("row"), "source", word_count().alias("size"), _draw(seed).alias("_draw"),
                         (F.lit(1.0) if appeal is None else appeal.cast("double")).alias("_appeal"))
    small = stored(marked.select("source", "size", "_draw", "_appeal"), f"{folder}/sizes")
    plan = source_targets(small.groupBy("source").agg(F.sum("size").alias("source_size")), cycle, share, repeats)
    plan = stored(plan, f"{folder}/targets")

    def with_plan(frame: DataFrame, table: DataFrame) -> DataFrame:
        listed = table.select(F.col("source").alias("_source"), *[c for c in table.columns if c != "source"])
        near = bounded_broadcast(listed)
        joined = frame.join(listed if near is None else near, F.col("source").eqNullSafe(F.col("_source")))
        return joined.drop("_source")

    expected = F.least(F.lit(float(repeats)), F.col("_scale") * F.col("_appeal"))
    # Documents at the limit of repeats leave more for the others: raise the scale until it settles.
    scales, capped = None, -1
    while True:
        at_limit = F.lit(False) if scales is None else F.col("_scale") * F.col("_appeal") >= float(repeats)
        rows = small if scales is None else with_plan(small, scales)
        sums = rows.groupBy("source").agg(
            F.sum(F.when(at_limit, 0.0).otherwise(F.col("size") * F.col("_appeal"))).alias("_free"),
            F.sum(F.when(at_limit, F.col("size") * float(repeats)).otherwise(0.0)).alias("_fixed"),
            F.count(F.when(at_limit, 1)).alias("_capped"))
        scales = stored(with_plan(plan, sums).select(
            "source", "source_size", "target", "_capped",
            F.when(F.col("_free") > 0, (F.col("target") - F.col("_fixed")) / F.col("_free"))
            .otherwise(float(repeats) * 1e9).alias("_scale")), f"{folder}/scale-{capped}")
        now = scales.agg(F.coalesce(F.sum("_capped"), F.lit(0))).first()[0]
        if now == capped or appeal is None:
            break
        capped = now

    def ranked(frame: DataFrame) -> DataFrame:
        part = F.col("_expected") - F.floor("_expected")
        odds = F.col("_draw") / (1 - F.col("_draw")) * (1 - part) / part
        return frame.withColumn("_expected", expected).withColumn("_rank", F.when(part > 0, odds / (1 + odds)))

    rows = ranked(with_plan(small, scales))
    in_bin = F.least(F.floor(F.col("_rank") * RANK_BINS), F.lit(RANK_BINS - 1))
    bins = (rows.groupBy("source", in_bin.alias("_bin"))
            .agg(F.sum(F.when(F.col("_rank").isNotNull(), F.col("size"))).alias("words"),
                 F.sum(F.floor("_expected") * F.col("size")).alias("whole")))
    own = Window.partitionBy("source")
    running = own.orderBy(F.col("_bin").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    cuts = (bins.withColumn("_whole", F.sum("whole").over(own))
            .withColumn("_before", F.coalesce(F.sum("words").over(running), F.lit(0))).where("_bin is not null"))
    cuts = with_plan(cuts, scales.select("source", "target")).withColumn("_rest", F.col("target") - F.col("_whole"))
    cuts = stored(cuts.where("_before < _rest and _before + words >= _rest")
                  .groupBy("source").agg(F.min("_bin").alias("_cut"), F.min_by("_before", "_bin").alias("_before"),
                                         F.first("_rest").alias("_rest")), f"{folder}/cuts")
    # In the bin where a source reaches its target: the last rank that brings it nearer.
    close = with_plan(rows.withColumn("_bin", in_bin), cuts).where("_bin = _cut").groupBy("source", "_rank").agg(
        F.sum("size").alias("words"), F.first("_before").alias("_before"), F.first("_rest").alias("_rest"))
    order = own.orderBy("_rank")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    close = close.withColumn("_over", F.col("_before") + F.sum("words").over(upto) - F.col("words") / 2 > F.col("_rest"))
    close = close.withColumn("_over", F.max("_over").over(upto))
    last = close.groupBy("source").agg(F.coalesce(F.max(F.when(~F.col("_over"), F.col("_rank"))),
                                                  F.min("_rank") * (1 - 1e-12)).alias("_last"))
    # A source that never reaches the rest of its target takes every extra copy it may.
    final = scales.alias("s").join(last.withColumnRenamed("source", "_of").alias("l"),
                                   F.col("source").eqNullSafe(F.col("_of")), "left").select(
        "source", "source_size", "target", "_scale", F.coalesce("_last", F.lit(1.0)).alias("_last"))
    final = stored(final, f"{folder}/cut")
    # One more document per source closes the gap that the last ones, taken whole, leave.
    rows = ranked(with_plan(small, final)).withColumn("_copies", F.floor("_expected") + _extra())
    gaps = rows.groupBy("source").agg((F.first("target") - F.sum(F.col("_copies") * F.col("size"))).alias("_gap"))
    filler = (with_plan(rows, gaps).where("_rank > _last and size < 2 * _gap").groupBy("source")
              .agg(F.min_by("_rank", F.struct(F.abs(F.col("size") - F.col("_gap")), "_rank")).alias("_filler")))
    final = stored(final.alias("s").join(filler.withColumnRenamed("source", "_of"),
                                         F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of"), f"{folder}/plan")
    extra = _extra(F.col("_filler"))
    return (ranked(with_plan(marked, final)).withColumn("copies", (F.floor("_expected") + extra).cast("int"))
            .select("row", "size", "source_size", "target", "copies"))
