"""Approximate answers in one pass with bounded memory.

- distinct counts: HyperLogLog++ (``approx_count_distinct``)
- quantiles: Greenwald-Khanna sketches (``percentile_approx``)
- heavy hitters: per-partition local thresholds (below)

Heavy hitters. Each partition i sums its own rows per n-gram (n_i is its total)
and reports only the n-grams whose local sum exceeds ``slack * n_i``. Summing
the reports gives L(g) <= T(g), and an n-gram is missed only in partitions
where it stays below the threshold, so ``T(g) - L(g) <= slack * N``. With
``slack = 0.0001`` every n-gram above 0.1% of N has L > 0.09% of N and every
n-gram below 0.05% has L < 0.05%, so the cut at 0.07% separates them, and each
reported estimate is within 0.01% of N. About ``1 / slack`` rows per partition
are shuffled, whatever the corpus size.

A partition with very many n-grams keeps a fixed number of sums (a Misra-Gries
summary), which fall short by at most ``n_i`` over that number; the partition's
threshold is lower by as much, so the bound above holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.functions.words import context_w1, context_w2
from ngramkb.runtime import new_run_dir, stored

# Relative standard deviation for HyperLogLog++: 0.5%, so a 2% error is four deviations.
DISTINCT_RSD = 0.005
# Rank accuracy of percentile_approx: rank error at most M / 10,000.
QUANTILE_ACCURACY = 10_000

_LOCAL_SCHEMA = "ngram string, local bigint, total bigint"


def distinct_ngrams_per_year(records: DataFrame) -> DataFrame:
    """``(year, distinct_ngrams)`` estimated per year with a non-null year."""
    return (records.where(F.col("year").isNotNull())
            .groupBy("year")
            .agg(F.approx_count_distinct("ngram", DISTINCT_RSD).cast("double").alias("distinct_ngrams")))


def distinct_contexts(ngrams: DataFrame) -> DataFrame:
    """One row ``(ngrams, contexts)``: estimated distinct n-grams and (w1, w2) contexts."""
    ctx = F.struct(context_w1("ngram").alias("w1"), context_w2("ngram").alias("w2"))
    return ngrams.agg(F.approx_count_distinct("ngram", DISTINCT_RSD).cast("double").alias("ngrams"),
                      F.approx_count_distinct(ctx, DISTINCT_RSD).cast("double").alias("contexts"))


def count_quantiles(counts: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """``(q, value)``: approximate quantiles of ``r = r1 + r2`` over n-grams with r > 0."""
    r = (F.col("r1") + F.col("r2"))
    est = counts.where(r > 0).agg(F.percentile_approx(r, list(qs), QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return est.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def _local_heavy(slack: float, entries: int = 1_000_000):
    def regroup(parts: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(parts).group_by("ngram").aggregate([("occurrences", "sum")])
        return grouped.rename_columns(["ngram", "occurrences"])

    def compact(parts: list[pa.Table]) -> pa.Table:
        """Sums of at most ``entries`` n-grams: the largest sum beyond them is taken off all, and who has none left goes."""
        sums = regroup(parts)
        if sums.num_rows <= entries:
            return sums
        counts = sums["occurrences"].to_numpy()
        left = counts - np.partition(counts, -entries - 1)[-entries - 1]
        return pa.table({"ngram": sums["ngram"], "occurrences": left}).filter(pa.array(left > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Partial sums per Arrow batch, merged when as many rows again have come.
        parts: list[pa.Table] = []
        held = 0
        total = 0
        for batch in batches:
            t = pa.Table.from_batches([batch])
            total += pc.sum(t["occurrences"]).as_py() or 0
            part = regroup([t])
            parts.append(part)
            held += part.num_rows
            if held > 2 * entries:
                parts = [compact(parts)]
                held = parts[0].num_rows
        if parts and total > 0:
            sums = regroup(parts)
            keep = sums.filter(pc.greater(sums["occurrences"], (slack - 1 / entries) * total))
            yield pa.RecordBatch.from_pydict({
                "ngram": keep["ngram"].combine_chunks(),
                "local": keep["occurrences"].cast(pa.int64()).combine_chunks(),
                "total": pa.array([0] * keep.num_rows, pa.int64()),
            })
        yield pa.RecordBatch.from_pydict({"ngram": pa.array([None], pa.string()),
                                          "local": pa.array([0], pa.int64()),
                                          "total": pa.array([total], pa.int64())})
    return run


def heavy_hitters(records: DataFrame, share: float = 0.001, floor: float = 0.0005,
                  slack: float = 0.0001) -> DataFrame:
    """``(ngram, est_occurrences)``: n-grams above ``share`` of all occurrences.

    Everything above ``share * N`` is listed, nothing below ``floor * N``, and
    estimates are within ``slack * N`` of the true totals (see module notes).
    All such n-grams are listed, in no order.
    """
    # Stored, as both the total and the estimates come from it: the records are read once.
    local = stored(records.select("ngram", F.col("occurrences").cast("bigint").alias("occurrences"))
                   .mapInArrow(_local_heavy(slack), _LOCAL_SCHEMA), new_run_dir(records.sparkSession, "heavy-hitters"))
    summed = local.groupBy("ngram").agg(F.sum("local").alias("est"), F.sum("total").alias("total"))
    n_total = summed.where(F.col("ngram").isNull()).select(F.sum("total")).scalar()
    cut = (share - slack + floor) / 2
    return (summed.where(F.col("ngram").isNotNull() & (F.col("est") > F.lit(cut) * n_total))
            .select("ngram", F.col("est").cast("double").alias("est_occurrences")))
