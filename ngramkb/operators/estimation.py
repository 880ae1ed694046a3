"""Held-out estimation: frequency classes, corpus size and class probabilities.

An n-gram's frequency class is its total count ``r = r1 + r2``. For class r,
``N_r`` counts the (n-gram, half) pairs with a nonzero count in that half and
``T_r`` sums the other half's count over those pairs. Every n-gram of class r
gets ``p = T_r / (N * N_r)``, where N is the total of all counts. This classes
n-grams by their total, not by the count in one half as textbook deleted
estimation does (see :func:`deleted_estimation`); singletons therefore get 0
and the total mass is at most one half.

The class table has one row per distinct total. k distinct totals need
``N >= k (k + 1) / 2``, so it has at most ``sqrt(2 N)`` rows; it is broadcast
only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ngramkb.runtime import bounded_broadcast

# Salt buckets for the shuffle join used when the class table is too big to broadcast.
CLASS_JOIN_SALTS = 64


def _nonzero(c: str) -> Column:
    return (F.col(c) != 0).cast("bigint")


def frequency_class_stats(counts: DataFrame) -> DataFrame:
    """``(r, n_ngrams, n_r, t_r)`` per frequency class with ``n_r > 0``.

    ``counts`` holds ``r1, r2`` per row; each row is one n-gram (or one stored
    line, when the rows are lines of a count stage).
    """
    r1, r2 = F.col("r1"), F.col("r2")
    return (counts
            .groupBy((r1 + r2).alias("r"))
            .agg(F.count(F.lit(1)).alias("n_ngrams"),
                 F.sum(_nonzero("r1") + _nonzero("r2")).alias("n_r"),
                 F.sum(F.when(r1 != 0, r2).otherwise(0) + F.when(r2 != 0, r1).otherwise(0)).alias("t_r"))
            .where(F.col("n_r") > 0))


def corpus_size(counts: DataFrame) -> DataFrame:
    """One row ``n_total``: total occurrences over both halves (0 when empty)."""
    return counts.agg(F.coalesce(F.sum(F.col("r1") + F.col("r2")), F.lit(0).cast("bigint")).alias("n_total"))


def total_from_classes(stats: DataFrame) -> Column:
    """N as a scalar column: the sum of ``r * n_ngrams`` over the class table."""
    return stats.select(F.coalesce(F.sum(F.col("r") * F.col("n_ngrams")), F.lit(0).cast("bigint"))).scalar()


def class_probability(t_r: Column, n_total: Column, n_r: Column) -> Column:
    """``T_r / (N * N_r)`` in doubles, 0 when ``N_r`` is 0."""
    return (F.when(n_r != 0, t_r.cast("double") / (n_total.cast("double") * n_r.cast("double")))
            .otherwise(F.lit(0.0)))


def class_probabilities(stats: DataFrame, n_total: Column | None = None) -> DataFrame:
    """Adds ``p`` to the class table. N defaults to the total the table implies."""
    total = total_from_classes(stats) if n_total is None else n_total
    return stats.withColumn("p", class_probability(F.col("t_r"), total, F.col("n_r")))


def attach_probabilities(counts: DataFrame, probs: DataFrame) -> DataFrame:
    """Inner join of n-grams to their class probability on ``r``.

    An n-gram whose class is absent is dropped; one with ``p = 0`` is kept.
    ``probs`` must have one row per ``r`` and should be materialized. It is
    broadcast when its size allows; otherwise both sides are shuffled on
    ``(r, salt)`` so that the huge singleton class spreads over many tasks.
    """
    if "r" not in counts.columns:
        counts = counts.withColumn("r", F.col("r1") + F.col("r2"))
    side = probs.select("r", "p")
    small = bounded_broadcast(side)
    if small is not None:
        return counts.join(small, "r", "inner")
    salt = F.pmod(F.xxhash64("ngram"), F.lit(CLASS_JOIN_SALTS))
    salted = side.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(CLASS_JOIN_SALTS - 1))))
    return (counts.withColumn("_salt", salt.cast("int"))
            .join(salted, ["r", "_salt"], "inner")
            .drop("_salt"))


def deleted_estimation(counts: DataFrame) -> DataFrame:
    """Textbook deleted estimation: ``(r, t_r, n_r, p)`` classed by the count in one half.

    Each n-gram gives a pair (own = r1, other = r2) when r1 is nonzero and
    (own = r2, other = r1) when r2 is nonzero; class r gathers the pairs with
    ``own = r``. N is still the total of all counts.
    """
    r1, r2 = F.col("r1"), F.col("r2")
    own_tables = (counts
                  .selectExpr("stack(2, r1, r2, r2, r1) AS (own, other)")
                  .where(F.col("own") != 0)
                  .groupBy(F.col("own").alias("r"))
                  .agg(F.sum("other").alias("t_r"), F.count(F.lit(1)).alias("n_r")))
    total = counts.select(F.coalesce(F.sum(r1 + r2), F.lit(0).cast("bigint"))).scalar()
    return own_tables.select("r", "t_r", "n_r", class_probability(F.col("t_r"), total, F.col("n_r")).alias("p"))


def held_out_log_likelihood(counts: DataFrame, classes: DataFrame) -> DataFrame:
    """``(estimator, r, ngrams, held_out, p, log_likelihood)``: how well classes explain the second half.

    Estimator 'total' classes an n-gram by ``r1 + r2`` and takes ``p`` from
    ``classes``; 'half' classes it by ``r1`` and takes :func:`deleted_estimation`.
    ``held_out`` sums ``r2`` over the class. The likelihood is null where the
    estimator gives no probability or 0. ``counts`` should be stored.
    """
    held = (counts.where("r2 > 0").selectExpr("r2", "stack(2, 'total', r1 + r2, 'half', r1) AS (estimator, r)")
            .groupBy("estimator", "r").agg(F.count(F.lit(1)).alias("ngrams"), F.sum("r2").alias("held_out")))
    estimates = (classes.select(F.lit("total").alias("estimator"), "r", "p")
                 .unionByName(deleted_estimation(counts).select(F.lit("half").alias("estimator"), "r", "p")))
    return held.join(estimates, ["estimator", "r"], "left").select(
        "estimator", "r", "ngrams", "held_out", "p",
        F.when(F.col("p") > 0, F.col("held_out") * F.ln("p")).alias("log_likelihood"))


def good_turing_classes(stats: DataFrame) -> DataFrame:
    """Good-Turing view of the frequency classes, beside the held-out estimate.

    From the class table ``(r, n_ngrams, n_r, t_r)``: ``r_star = (r + 1) *
    N(r + 1) / N(r)`` with N(c) the number of n-grams whose total is c (0 when
    no n-gram has total r + 1), ``p_good_turing = r_star / N`` and the class's
    held-out ``p``. Both tables are one row per class, so the shifted join is
    small.
    """
    total = total_from_classes(stats)
    cls = class_probabilities(stats).select("r", "n_ngrams", F.col("p").alias("p_held_out"))
    nxt = stats.select((F.col("r") - 1).alias("r"), F.col("n_ngrams").alias("_next"))
    r_star = (F.col("r") + 1).cast("double") * F.coalesce(F.col("_next"), F.lit(0)).cast("double") / F.col("n_ngrams")
    return (cls.join(nxt, "r", "left")
            .select("r", "n_ngrams", r_star.alias("r_star"),
                    (r_star / total.cast("double")).alias("p_good_turing"), "p_held_out"))
