"""Comparing estimates: a stored class table against recomputed classes, and two
editions of the knowledge base."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative tolerance under which two class probabilities count as equal.
CLASS_P_TOLERANCE = 1e-9


def class_table_check(stored: DataFrame, computed: DataFrame, lines: DataFrame,
                      tolerance: float = CLASS_P_TOLERANCE) -> DataFrame:
    """``(r, stored_p, computed_p, n_lines, status)`` for every class in either table.

    ``lines`` holds the count rows ``(r1, r2)`` behind ``computed``; status is
    'missing' (computed only), 'extra' (stored only), 'equal' (within the
    relative tolerance, two zeros equal) or 'differs'.
    """
    per_class = lines.groupBy((F.col("r1") + F.col("r2")).alias("r")).agg(F.count(F.lit(1)).alias("n_lines"))
    a = stored.select("r", F.col("p").alias("stored_p"))
    b = computed.select("r", F.col("p").alias("computed_p"))
    both = a.join(b, "r", "full_outer").join(per_class, "r", "left")
    s, c = F.col("stored_p"), F.col("computed_p")
    close = F.abs(s - c) <= F.lit(tolerance) * F.greatest(F.abs(s), F.abs(c))
    status = (F.when(s.isNull(), "missing")
              .when(c.isNull(), "extra")
              .when(close, "equal")
              .otherwise("differs"))
    return both.select("r", "stored_p", "computed_p",
                       F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines"), status.alias("status"))


def knowledge_base_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(ngram, old_p, new_p, change)`` for n-grams added, removed or re-scored.

    Both inputs are scored n-grams ``(ngram, p)`` with one row per n-gram;
    they are joined on ``ngram`` by a shuffle join with unique keys on both
    sides.
    """
    o = old.select("ngram", F.col("p").alias("old_p"))
    n = new.select("ngram", F.col("p").alias("new_p"))
    joined = o.join(n, "ngram", "full_outer")
    change = (F.when(F.col("old_p").isNull(), "added")
              .when(F.col("new_p").isNull(), "removed")
              .otherwise("changed"))
    return (joined.where(~F.col("old_p").eqNullSafe(F.col("new_p")))
            .select("ngram", "old_p", "new_p", change.alias("change")))


def trigram_coverage(page_grams: DataFrame, scored: DataFrame) -> DataFrame:
    """``(volume_id, trigrams, known, positive, coverage)`` per volume.

    ``page_grams`` holds ``(volume_id, ngram, occurrences)`` and ``scored``
    the knowledge base ``(ngram, p)``.
    """
    kb = scored.select("ngram", F.col("p"))
    joined = page_grams.join(kb, "ngram", "left")
    occ = F.col("occurrences")
    per = joined.groupBy("volume_id").agg(
        F.sum(occ).alias("trigrams"),
        F.coalesce(F.sum(F.when(F.col("p").isNotNull(), occ)), F.lit(0).cast("bigint")).alias("known"),
        F.coalesce(F.sum(F.when(F.col("p") > 0, occ)), F.lit(0).cast("bigint")).alias("positive"))
    return per.withColumn("coverage", F.col("positive") / F.col("trigrams"))
