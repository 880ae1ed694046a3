"""How uncertain class probabilities are, by a Poisson bootstrap over n-grams.

In a resample every n-gram counts as often as a Poisson draw with mean 1 says.
N-grams with the same two half counts add the same to their class, and the sum
of m such draws is one draw with mean m. So n-grams are counted by their half
counts first, and all resamples are drawn from that small table in one pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 4000


def _interval(total: int, seed: int, tail: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("r1")
        r1, r2, ngrams = (table[c].to_numpy() for c in ("r1", "r2", "ngrams"))
        r = int(r1[0] + r2[0])
        pairs = (r1 != 0).astype(np.int64) + (r2 != 0)
        # What the other half holds, over the halves that have the n-gram.
        other = np.where(r1 != 0, r2, 0) + np.where(r2 != 0, r1, 0)
        random = np.random.default_rng([seed, r])
        seen, held = np.zeros(RESAMPLES), np.zeros(RESAMPLES)
        for m, n, t in zip(ngrams, pairs, other):
            times = random.poisson(m, RESAMPLES)
            seen += times * n
            held += times * t
        p = held[seen > 0] / (float(total) * seen[seen > 0])
        low, high = np.quantile(p, [tail, 1 - tail], method="inverted_cdf") if len(p) else (np.nan, np.nan)
        given = float(ngrams @ other) / (float(total) * float(ngrams @ pairs))
        return pa.table({"r": [r], "p": [given], "low": [float(low)], "high": [float(high)]})
    return run


def class_intervals(counts: DataFrame, seed: int = 1, tail: float = 0.025) -> DataFrame:
    """``(r, p, low, high)``: each class's probability and the range that holds it in 95% of resamples.

    ``counts`` has an n-gram's half counts ``r1, r2`` per row. Classes without
    an occurrence have no probability and give no row. The draws depend on the
    class and ``seed`` alone, so a rerun gives the same rows.
    """
    cells = counts.where("r1 <> 0 or r2 <> 0").groupBy("r1", "r2").agg(F.count(F.lit(1)).alias("ngrams"))
    total = counts.agg(F.coalesce(F.sum(F.col("r1") + F.col("r2")), F.lit(0))).first()[0]
    # A class has at most r + 1 different pairs of half counts.
    return (cells.withColumn("r", F.col("r1") + F.col("r2")).groupBy("r")
            .applyInArrow(_interval(total, seed, tail), "r bigint, p double, low double, high double"))
