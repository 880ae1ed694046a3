"""Training and held-out halves.

A record's whole count goes to one half, chosen by the parity of its stored
key: ``row_id % 2 == 1`` (truncated remainder) is the held-out half ``r2``;
every other key, including negative odd keys whose remainder is -1, is the
training half ``r1``. The split is data, not partitioning: it does not depend
on how the input is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_parity(records: DataFrame, key: str = "row_id", count: str = "occurrences") -> DataFrame:
    """``(row_id, ngram, r1, r2)``: each record's count in its half, 0 in the other."""
    odd = (F.col(key) % 2) == 1
    c = F.col(count).cast("bigint")
    return records.select(
        F.col(key).alias("row_id"),
        "ngram",
        F.when(odd, F.lit(0).cast("bigint")).otherwise(c).alias("r1"),
        F.when(odd, c).otherwise(F.lit(0).cast("bigint")).alias("r2"),
    )


def count_by_half(split: DataFrame) -> DataFrame:
    """``(ngram, r1, r2)``: one row per distinct n-gram, counts summed per half.

    Partial sums are taken before the shuffle on ``ngram``, so a hot n-gram
    sends one row per map task, not one per record.
    """
    return split.groupBy("ngram").agg(F.sum("r1").alias("r1"), F.sum("r2").alias("r2"))


def half_counts(records: DataFrame, key: str = "row_id", count: str = "occurrences") -> DataFrame:
    """Records straight to ``(ngram, r1, r2)``."""
    return count_by_half(split_by_parity(records, key, count))


def with_total_frequency(counts: DataFrame) -> DataFrame:
    """Adds the frequency class ``r = r1 + r2``."""
    return counts.withColumn("r", F.col("r1") + F.col("r2"))


def held_out_pairs(counts: DataFrame) -> DataFrame:
    """``(ngram, half, r, own, other)`` for each half an n-gram occurs in.

    Half 0 pairs the training count with the held-out one, half 1 the
    reverse; an n-gram gives 0, 1 or 2 rows.
    """
    return (counts
            .selectExpr("ngram", "r1 + r2 AS r",
                        "stack(2, 0, r1, r2, 1, r2, r1) AS (half, own, other)")
            .where(F.col("own") != 0)
            .select("ngram", F.col("half").cast("int").alias("half"), "r", "own", "other"))


def merge_half_counts(*counts: DataFrame) -> DataFrame:
    """Sum several ``(ngram, r1, r2)`` tables into one row per n-gram."""
    union = counts[0].select("ngram", "r1", "r2")
    for more in counts[1:]:
        union = union.unionByName(more.select("ngram", "r1", "r2"))
    return count_by_half(union)
