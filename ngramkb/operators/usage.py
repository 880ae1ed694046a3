"""How n-grams are used over the years: shares of each year's text and word pairs that belong together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ngramkb.functions.words import trimmed_pieces
from ngramkb.runtime import bounded_broadcast, stored

# Years on either side that enter a smoothed share.
SMOOTHING_YEARS = 3


def _small(table: DataFrame) -> DataFrame:
    side = bounded_broadcast(table)
    return table if side is None else side


def _yearly_use(typed: DataFrame, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Occurrences of each n-gram in each year, and all occurrences of each year."""
    used = stored(typed.where("year is not null").groupBy("ngram", "year")
                  .agg(F.sum("occurrences").alias("occurrences")).where("occurrences > 0"), f"{run_dir}/used")
    return used, stored(used.groupBy("year").agg(F.sum("occurrences").alias("total")), f"{run_dir}/totals")


def frequency_series(typed: DataFrame, run_dir: str, reach: int = SMOOTHING_YEARS) -> DataFrame:
    """``(ngram, year, occurrences, share, smoothed)`` for each year in which an n-gram occurs.

    ``share`` is the n-gram's part of all occurrences of that year and
    ``smoothed`` the mean share over the years at most ``reach`` away. A year
    without the n-gram counts as 0 in the mean; a year without any text does
    not count. Records without a year are left out.
    """
    used, totals = _yearly_use(typed, run_dir)
    # Each year with text is counted by every year that it is near to.
    near = F.explode(F.sequence(F.col("year").cast("bigint") - reach, F.col("year").cast("bigint") + reach))
    years = totals.select(near.alias("year")).groupBy("year").agg(F.count(F.lit(1)).alias("years_near"))
    years = stored(totals.join(years, "year"), f"{run_dir}/years")
    shares = used.join(_small(years), "year").withColumn("share", F.col("occurrences") / F.col("total"))
    around = Window.partitionBy("ngram").orderBy(F.col("year").cast("bigint")).rangeBetween(-reach, reach)
    return shares.select("ngram", "year", "occurrences", "share",
                         (F.sum("share").over(around) / F.col("years_near")).alias("smoothed"))


def _log_likelihood_ratio(o: Column, a: Column, b: Column, n: Column) -> Column:
    """Dunning's ratio for a pair seen ``o`` times among ``n``, its words ``a`` and ``b`` times in their places."""
    o, a, b, n = (c.cast("double") for c in (o, a, b, n))
    # All four cells differ from their expected value by the same amount.
    apart = o - a * b / n
    cells = ((o, a * b / n, apart), (a - o, a * (n - b) / n, -apart),
             (b - o, (n - a) * b / n, -apart), (n - a - b + o, (n - a) * (n - b) / n, apart))
    return 2 * sum((F.when(seen > 0, seen * F.log1p(more / expected)).otherwise(0.0)
                    for seen, expected, more in cells), F.lit(0.0))


def collocations_by_decade(typed: DataFrame, run_dir: str) -> DataFrame:
    """``(decade, w1, w2, occurrences, expected, llr)``: how far each word pair is from chance.

    Pairs are the first two words of three-word n-grams. ``expected`` is the
    count if both words were placed independently and ``llr`` the
    log-likelihood ratio against that. Records without a year are left out.
    """
    words = trimmed_pieces("ngram")
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    pairs = stored(typed.where("year is not null").select(decade.alias("decade"), words.alias("w"), "occurrences")
                   .where("size(w) = 3").groupBy("decade", F.col("w")[0].alias("w1"), F.col("w")[1].alias("w2"))
                   .agg(F.sum("occurrences").alias("o")).where("o > 0"), f"{run_dir}/pairs")
    first = pairs.groupBy("decade", "w1").agg(F.sum("o").alias("a"))
    second = pairs.groupBy("decade", "w2").agg(F.sum("o").alias("b"))
    decades = stored(pairs.groupBy("decade").agg(F.sum("o").alias("n")), f"{run_dir}/decades")
    o, a, b, n = map(F.col, "oabn")
    return (pairs.join(first, ["decade", "w1"]).join(second, ["decade", "w2"]).join(_small(decades), "decade")
            .select("decade", "w1", "w2", o.alias("occurrences"),
                    (a.cast("double") * b.cast("double") / n).alias("expected"),
                    _log_likelihood_ratio(o, a, b, n).alias("llr")))


def best_cuts(occurrences: np.ndarray, totals: np.ndarray, penalty: float = 3.0) -> np.ndarray:
    """First rows of the runs into which series of one length are best divided, as a true/false table.

    Each row of the two tables is a series. A run costs the squared distance of
    its shares from their common level, weighted by ``totals``, and ``penalty *
    ln(n)`` times the mean such distance of the undivided series. All divisions
    are compared by dynamic programming from the end; equal ones go to fewer
    runs, then to earlier cuts.
    """
    m, n = occurrences.shape
    # Around the common level, so that no small difference of large sums is taken.
    level = occurrences.sum(1, keepdims=True) / totals.sum(1, keepdims=True)
    apart = occurrences - level * totals
    sums = [np.c_[np.zeros(m), np.cumsum(x, 1)] for x in (apart ** 2 / totals, apart, totals)]

    def misfit(i: int, j: np.ndarray) -> np.ndarray:
        square, line, weight = (s[:, j] - s[:, [i]] for s in sums)
        return square - line ** 2 / weight

    whole = misfit(0, np.array([n]))
    price, near = whole / n * penalty * np.log(n), 1e-10 * whole
    cost, runs, follows = np.zeros((m, n + 1)), np.zeros((m, n + 1), int), np.zeros((m, n), int)
    for i in range(n - 1, -1, -1):
        j = np.arange(i + 1, n + 1)
        each = misfit(i, j) + price + cost[:, j]
        least = each.min(1)
        number = np.where(each <= least[:, None] + near, runs[:, j], n)
        best = number.argmin(1)
        cost[:, i], runs[:, i], follows[:, i] = least, number.min(1) + 1, best + i + 1
    starts, at, rows = np.zeros((m, n + 1), bool), np.zeros(m, int), np.arange(m)
    for _ in range(int(runs[:, 0].max())):
        starts[rows, at] = True
        at = np.where(at < n, follows[rows, np.minimum(at, n - 1)], n)
    return starts[:, :n]


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(low, 2000) for whole in batches for low in range(0, whole.num_rows, 2000)):
        ngrams, series = batch["ngram"], batch["series"]
        lengths = np.diff(series.offsets.to_numpy())
        years, used, totals = (series.flatten().field(c).to_numpy() for c in ("year", "occurrences", "total"))
        first = series.offsets.to_numpy()[:-1] - series.offsets[0].as_py()
        for n in np.unique(lengths):
            own = np.flatnonzero(lengths == n)
            at = first[own][:, None] + np.arange(n)
            o, t = used[at].astype(float), totals[at].astype(float)
            moved = (o / t).max(1) > (o / t).min(1)
            own, at, o, t = own[moved], at[moved], o[moved], t[moved]
            if not len(own):
                continue
            row, start = np.nonzero(best_cuts(o, t))
            flat = row * n + start
            level = np.add.reduceat(o.reshape(-1), flat) / np.add.reduceat(t.reshape(-1), flat)
            later = np.flatnonzero(start > 0)
            yield pa.RecordBatch.from_arrays(
                [ngrams.take(pa.array(own[row[later]])), pa.array(years[at[row[later], start[later]]], pa.int32()),
                 pa.array(level[later - 1]), pa.array(level[later])], ["ngram", "year", "old_level", "new_level"])


def usage_shifts(typed: DataFrame, run_dir: str, least_years: int = 5) -> DataFrame:
    """``(ngram, year, old_level, new_level)``: years from which an n-gram has another share of the text than before.

    Years without the n-gram are left out of its series; n-grams of fewer than
    ``least_years`` years give no rows. A series has one entry per year, so it
    is small however frequent its n-gram.
    """
    used, years = _yearly_use(typed, run_dir)
    point = F.struct("year", "occurrences", "total")
    series = (used.join(_small(years), "year").groupBy("ngram").agg(F.array_sort(F.collect_list(point)).alias("series"))
              .where(F.size("series") >= least_years))
    return series.mapInArrow(_shifts, "ngram string, year int, old_level double, new_level double")
