"""Views of the knowledge base by two-word context (w1, w2).

Contexts are very uneven: one running-header context can hold a large share of
all n-grams. Every operator here therefore aggregates with map-side partial
sums, limits top-k per context before the shuffle (``WindowGroupLimit``), or
joins a one-row-per-context table back with a shuffle join that adaptive
execution splits when a context is skewed. None gathers a whole context into
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ngramkb.operators.ordering import with_context_words

CONTEXT = ["w1", "w2"]


def _with_context(scored: DataFrame) -> DataFrame:
    return scored if "w1" in scored.columns else with_context_words(scored)


def conditional_probabilities(scored: DataFrame) -> DataFrame:
    """``(w1, w2, ngram, p, p_cond)``: p rescaled to sum to 1 in each context.

    ``p_cond`` is null when the whole context has ``p = 0``. The context sums
    are one aggregated row per context, joined back on the context.
    """
    rows = _with_context(scored).select("w1", "w2", "ngram", "p").alias("n")
    sums = (rows.groupBy(*CONTEXT)
            .agg(F.sum("p").alias("_mass"))
            .select(F.col("w1").alias("_w1"), F.col("w2").alias("_w2"), "_mass"))
    joined = rows.join(sums, F.col("w1").eqNullSafe(F.col("_w1")) & F.col("w2").eqNullSafe(F.col("_w2")))
    return joined.select("w1", "w2", "ngram", "p", F.try_divide(F.col("p"), F.col("_mass")).alias("p_cond"))


def top_continuations(scored: DataFrame, k: int = 5) -> DataFrame:
    """``(w1, w2, ngram, p, rank)``: the k likeliest n-grams of each context.

    Ranked by p descending, then ngram; a partial top-k runs before the
    shuffle, so at most k rows per context leave each map task.
    """
    rows = _with_context(scored).select("w1", "w2", "ngram", "p")
    order = Window.partitionBy(*CONTEXT).orderBy(F.col("p").desc(), F.col("ngram").asc())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def context_stats(scored: DataFrame) -> DataFrame:
    """``(w1, w2, n_ngrams, occurrences, mass, max_p, zero_p)`` per context."""
    return (_with_context(scored)
            .groupBy(*CONTEXT)
            .agg(F.count(F.lit(1)).alias("n_ngrams"),
                 F.sum("r").alias("occurrences"),
                 F.sum("p").alias("mass"),
                 F.max("p").alias("max_p"),
                 F.count(F.when(F.col("p") == 0, True)).alias("zero_p")))


def context_entropy(scored: DataFrame) -> DataFrame:
    """``(w1, w2, n_positive, entropy)`` for contexts with positive mass.

    With S the context's mass, the entropy of p / S in bits is
    ``log2 S - sum(p log2 p) / S``, so one aggregate per context suffices
    and nothing is joined back.
    """
    p = F.col("p")
    stats = (_with_context(scored)
             .where(p > 0)
             .groupBy(*CONTEXT)
             .agg(F.count(F.lit(1)).alias("n_positive"),
                  F.sum(p).alias("_mass"),
                  F.sum(p * F.log2(p)).alias("_plogp")))
    entropy = F.log2(F.col("_mass")) - F.col("_plogp") / F.col("_mass")
    return stats.select(*CONTEXT, "n_positive",
                        F.when(F.col("n_positive") == 1, F.lit(0.0))
                        .otherwise(F.least(F.greatest(entropy, F.lit(0.0)), F.log2("n_positive"))).alias("entropy"))


def largest_contexts(scored: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, w1, w2, n_ngrams, occurrences)``: the k contexts with the most n-grams.

    Ties by occurrences descending, then w1, w2 ascending with nulls first.
    The final top-k is taken per partition and merged (no global sort).
    """
    sizes = (_with_context(scored)
             .groupBy(*CONTEXT)
             .agg(F.count(F.lit(1)).alias("n_ngrams"), F.sum("r").alias("occurrences")))
    order = [F.col("n_ngrams").desc(), F.col("occurrences").desc(),
             F.col("w1").asc_nulls_first(), F.col("w2").asc_nulls_first()]
    top = sizes.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *CONTEXT, "n_ngrams", "occurrences")


def count_of_counts(counts: DataFrame) -> DataFrame:
    """``(c, n_total, n_half1, n_half2)``: n-grams whose total, r1 or r2 equals c > 0."""
    kinds = counts.selectExpr("stack(3, r1 + r2, 0, r1, 1, r2, 2) AS (c, kind)").where(F.col("c") > 0)
    return (kinds.groupBy("c")
            .agg(F.count(F.when(F.col("kind") == 0, True)).alias("n_total"),
                 F.count(F.when(F.col("kind") == 1, True)).alias("n_half1"),
                 F.count(F.when(F.col("kind") == 2, True)).alias("n_half2")))


def knowledge_base_summary(classes: DataFrame, lines: DataFrame) -> DataFrame:
    """One row of run health figures from the class table and the input lines.

    ``ngrams``, ``n_total``, ``zero_p`` and ``mass`` follow from the class
    table (every n-gram of a class shares its p), so no per-n-gram pass is
    needed beyond the counts.
    """
    cls = classes.where(F.col("r") > 0).agg(
        F.coalesce(F.sum("n_ngrams"), F.lit(0).cast("bigint")).alias("ngrams"),
        F.coalesce(F.sum(F.col("r") * F.col("n_ngrams")), F.lit(0).cast("bigint")).alias("n_total"),
        F.count(F.lit(1)).alias("classes"),
        F.max("r").alias("largest_r"),
        F.coalesce(F.sum(F.when(F.col("p") == 0, F.col("n_ngrams")).otherwise(0)),
                   F.lit(0).cast("bigint")).alias("zero_p"),
        F.coalesce(F.sum(F.col("n_ngrams") * F.col("p")), F.lit(0.0)).alias("mass"))
    n_lines = lines.select(F.count(F.lit(1))).scalar()
    return cls.select(n_lines.alias("lines"), "ngrams", "n_total", "classes", "largest_r", "zero_p", "mass")
