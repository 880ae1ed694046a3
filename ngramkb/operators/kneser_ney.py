"""Interpolated Kneser-Ney model of three-word n-grams.

Each count is lowered by a fixed discount, and what that frees in a context is
shared out by the model of the next shorter context. Shorter contexts count in
how many different places a word occurs, not how often, so a word that is
frequent after one other word only is not expected elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.functions.words import trimmed_pieces
from ngramkb.runtime import stored

DISCOUNT = 0.75


def kneser_ney(records: DataFrame, run_dir: str, discount: float = DISCOUNT) -> DataFrame:
    """``(w1, w2, w3, p3, p2, p1, backoff3, backoff2)`` per three-word n-gram that occurs.

    ``p3``, ``p2`` and ``p1`` are the probabilities of ``w3`` after both words,
    after ``w2`` and anywhere; ``backoff3`` and ``backoff2`` are the shares
    that a context leaves to the next shorter one. N-grams of another length
    are left out.
    """
    words = records.select(trimmed_pieces("ngram").alias("w"), "occurrences").where("size(w) = 3")
    trigrams = stored(words.groupBy(*(F.col("w")[i].alias(f"w{i + 1}") for i in range(3)))
                      .agg(F.sum("occurrences").alias("n")).where("n <> 0"), f"{run_dir}/trigrams")
    pairs = stored(trigrams.groupBy("w2", "w3").agg(F.count(F.lit(1)).alias("before")), f"{run_dir}/pairs")

    # Words by the number of different words before them, and contexts by what they leave over.
    anywhere = pairs.groupBy("w3").agg((F.count(F.lit(1)) / F.lit(float(max(pairs.count(), 1)))).alias("p1"))
    after_one = pairs.groupBy("w2").agg(F.sum("before").alias("places"),
                                        (discount * F.count(F.lit(1)) / F.sum("before")).alias("backoff2"))
    after_two = trigrams.groupBy("w1", "w2").agg(F.sum("n").alias("total"),
                                                 (discount * F.count(F.lit(1)) / F.sum("n")).alias("backoff3"))
    shorter = (pairs.join(after_one, "w2").join(anywhere, "w3")
               .select("w2", "w3", "p1", "backoff2",
                       ((F.col("before") - discount) / F.col("places") + F.col("backoff2") * F.col("p1")).alias("p2")))
    p3 = (F.col("n") - discount) / F.col("total") + F.col("backoff3") * F.col("p2")
    return (trigrams.join(after_two, ["w1", "w2"]).join(shorter, ["w2", "w3"])
            .select("w1", "w2", "w3", p3.alias("p3"), "p2", "p1", "backoff3", "backoff2"))
