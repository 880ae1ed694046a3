"""Linear interpolation of trigram, bigram and unigram estimates.

For an n-gram cut into exactly three pieces ``a b c``::

    P3 = C(a b c) / C(a b *)     P2 = C(* b c) / C(* b *)     P1 = C(* * c) / C(* * *)

with counts over three-piece n-grams (a ratio with a zero denominator is 0),
and ``P(c | a b) = l3 P3 + l2 P2 + l1 P1`` with weights on the simplex.

The weights maximize the held-out log-likelihood
``L = sum_h h ln(l1 P1 + l2 P2 + l3 P3)``. L is concave, so the fit takes
projected Newton steps with an active set for weights at zero and step
halving: every step is one distributed aggregate that returns L, its gradient
and its Hessian (ten sums per group), and only a 3 x 3 system is solved on the
driver. Held-out rows are first collapsed to distinct (P1, P2, P3) with summed
weight and stored, so each pass scans a compact table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ngramkb.functions.words import pieces
from ngramkb.runtime import bounded_broadcast, stored

PROBS = ("p1", "p2", "p3")
MAX_PASSES = 80
FRACTION_TO_BOUNDARY = 0.99


# ------------------------------------------------------------------ counts

def three_piece_rows(records: DataFrame) -> DataFrame:
    """``(row_id, a, b, c, occurrences)`` for n-grams of exactly three pieces."""
    p = pieces("ngram")
    return (records.select("row_id", "occurrences", p.alias("_p"))
            .where(F.size("_p") == 3)
            .select("row_id", F.col("_p")[0].alias("a"), F.col("_p")[1].alias("b"),
                    F.col("_p")[2].alias("c"), "occurrences"))


@dataclass
class TrigramCounts:
    """Count tables of a trigram model: C(abc), C(ab*), C(*bc), C(*b*), C(**c) and C(***)."""

    abc: DataFrame
    ab: DataFrame
    bc: DataFrame
    b: DataFrame
    c: DataFrame
    total: object  # a scalar Column

    @classmethod
    def from_rows(cls, rows: DataFrame, run_dir: str) -> "TrigramCounts":
        abc = stored(rows.groupBy("a", "b", "c").agg(F.sum("occurrences").alias("n_abc")), f"{run_dir}/abc")
        ab = abc.groupBy("a", "b").agg(F.sum("n_abc").alias("n_ab"))
        bc = abc.groupBy("b", "c").agg(F.sum("n_abc").alias("n_bc"))
        b = abc.groupBy("b").agg(F.sum("n_abc").alias("n_b"))
        c = stored(abc.groupBy("c").agg(F.sum("n_abc").alias("n_c")), f"{run_dir}/c")
        total = c.select(F.sum("n_c")).scalar()
        return cls(abc, ab, bc, b, c, total)

    def features(self, grams: DataFrame) -> DataFrame:
        """Adds ``p1, p2, p3`` to rows keyed by ``a, b, c``; rows whose c is unknown get ``p1 = 0``."""
        def ratio(num: str, den: str):
            return F.when(F.col(den) > 0, F.coalesce(F.col(num), F.lit(0)) / F.col(den)).otherwise(F.lit(0.0))
        joined = (grams.join(self.c, "c", "left")
                  .join(self.abc, ["a", "b", "c"], "left")
                  .join(self.ab, ["a", "b"], "left")
                  .join(self.bc, ["b", "c"], "left")
                  .join(self.b, "b", "left"))
        return (joined
                .withColumn("p1", F.coalesce(F.col("n_c") / self.total, F.lit(0.0)))
                .withColumn("p2", ratio("n_bc", "n_b"))
                .withColumn("p3", ratio("n_abc", "n_ab"))
                .drop("n_c", "n_abc", "n_ab", "n_bc", "n_b"))


def held_out_features(records: DataFrame, run_dir: str, bucket: bool = False) -> DataFrame:
    """Stored ``(group, p1, p2, p3, h)``: held-out weight per distinct feature triple.

    Training counts come from rows with ``row_id % 2 <> 1``; held-out rows
    (the others) count only when their c occurs as a third piece in training
    with a positive count.
    With ``bucket`` the group is the frequency bucket of the training context
    count C(a b *) (0 when unseen, else ``1 + floor(log2 C)``); otherwise one
    group, 0.
    """
    rows = three_piece_rows(records)
    odd = (F.col("row_id") % 2) == 1
    counts = TrigramCounts.from_rows(rows.where(~odd), f"{run_dir}/training")
    held = rows.where(odd).groupBy("a", "b", "c").agg(F.sum("occurrences").alias("h"))
    seen = counts.c.where(F.col("n_c") > 0).select("c")
    feats = counts.features(held.join(seen, "c", "left_semi"))
    if bucket:
        ctx = counts.ab.select("a", "b", "n_ab")
        feats = feats.join(ctx, ["a", "b"], "left")
        group = F.when(F.col("n_ab").isNull() | (F.col("n_ab") <= 0), F.lit(0)).otherwise(
            (F.floor(F.log2(F.col("n_ab"))) + 1).cast("int"))
        feats = feats.withColumn("group", group)
        collapsed = feats.groupBy("group", *PROBS).agg(
            F.sum("h").alias("h"), F.min("n_ab").alias("lo"), F.max("n_ab").alias("hi"))
    else:
        collapsed = (feats.withColumn("group", F.lit(0))
                     .groupBy("group", *PROBS).agg(F.sum("h").alias("h"))
                     .withColumn("lo", F.lit(None).cast("bigint")).withColumn("hi", F.lit(None).cast("bigint")))
    return stored(collapsed, f"{run_dir}/held_out_features")


# ------------------------------------------------------------------ fitting

@dataclass
class _Fit:
    lam: np.ndarray
    f: float = -math.inf
    base: np.ndarray | None = None      # last accepted point
    base_f: float = -math.inf
    direction: np.ndarray | None = None
    step: float = 1.0
    done: bool = False
    passes: int = 0


def _evaluate(features: DataFrame, lams: dict[int, np.ndarray]) -> dict[int, tuple]:
    """One pass: L, gradient and Hessian per group at the given weights."""
    spark = features.sparkSession
    table = spark.createDataFrame([(int(g), *map(float, v)) for g, v in lams.items()],
                                  "group int, l1 double, l2 double, l3 double")
    side = bounded_broadcast(table, rows=len(lams))
    x = features.join(side if side is not None else table, "group")
    m = F.col("l1") * F.col("p1") + F.col("l2") * F.col("p2") + F.col("l3") * F.col("p3")
    h = F.col("h").cast("double")
    ok = m > 0
    aggs = [F.sum(F.when(ok, h * F.log(m))).alias("f"),
            F.sum(F.when(~ok & (h > 0), h)).alias("bad")]
    for i, pi in enumerate(PROBS):
        aggs.append(F.sum(F.when(ok, h * F.col(pi) / m)).alias(f"g{i}"))
        for j in range(i, 3):
            pj = PROBS[j]
            aggs.append(F.sum(F.when(ok, h * F.col(pi) * F.col(pj) / (m * m))).alias(f"h{i}{j}"))
    out = {}
    for r in x.groupBy("group").agg(*aggs).collect():
        f = -math.inf if (r["bad"] or 0) > 0 else (r["f"] or 0.0)
        g = np.array([r[f"g{i}"] or 0.0 for i in range(3)])
        hess = np.zeros((3, 3))
        for i in range(3):
            for j in range(i, 3):
                hess[i, j] = hess[j, i] = -(r[f"h{i}{j}"] or 0.0)
        out[r["group"]] = (f, g, hess)
    return out


def _newton_direction(lam: np.ndarray, g: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Ascent direction on the simplex: Newton step on the free weights (active set at zero).

    The objective is rescaled first (the Newton step does not change), and the
    step is solved in the null space of ``sum(d) = 0`` over the free weights.
    """
    scale = max(float(np.max(np.abs(hess))), float(np.max(np.abs(g))), 1e-300)
    g, hess = g / scale, hess / scale
    reg = hess - 1e-12 * np.eye(3)
    free = [j for j in range(3) if lam[j] > 1e-15]
    while True:
        d = np.zeros(3)
        k = len(free)
        if k >= 2:
            basis = np.zeros((3, k - 1))
            for col in range(k - 1):
                basis[free[col], col] = 1.0
                basis[free[-1], col] = -1.0
            reduced = basis.T @ reg @ basis
            y = np.linalg.solve(reduced, -(basis.T @ g))
            d = basis @ y
        grad_at = g + reg @ d
        mu = float(np.mean(grad_at[free])) if free else 0.0
        blocked = [j for j in range(3) if j not in free and grad_at[j] > mu + 1e-12]
        if not blocked:
            return d
        free.append(max(blocked, key=lambda j: grad_at[j]))
        free.sort()


def _max_step(lam: np.ndarray, d: np.ndarray) -> float:
    limits = [lam[j] / -d[j] for j in range(3) if d[j] < -1e-18]
    return min([1.0] + limits)


def fit_weights(features: DataFrame, tol: float = 1e-12) -> dict[int, tuple[np.ndarray, float, int]]:
    """Weights maximizing the held-out likelihood per group: ``{group: (weights, L, passes)}``."""
    groups = [r["group"] for r in features.select("group").distinct().collect()]
    fits = {g: _Fit(lam=np.full(3, 1.0 / 3.0)) for g in groups}
    for _ in range(MAX_PASSES):
        todo = {g: s for g, s in fits.items() if not s.done}
        if not todo:
            break
        results = _evaluate(features, {g: s.lam for g, s in todo.items()})
        for g, s in todo.items():
            f, grad, hess = results.get(g, (0.0, np.zeros(3), np.zeros((3, 3))))
            s.passes += 1
            if s.base is not None and not (f >= s.base_f - 1e-14 * abs(s.base_f)):
                # Rejected: halve the step from the last accepted point.
                s.step /= 2.0
                if s.step < 1e-10:
                    s.lam, s.f, s.done = s.base, s.base_f, True
                    continue
                s.lam = _project(s.base + s.step * s.direction)
                continue
            s.base, s.base_f, s.f = s.lam.copy(), f, f
            d = _newton_direction(s.lam, grad, hess)
            # Converged when the Newton step promises no more than tol relative gain.
            gain = float(grad @ d)
            if gain <= tol * max(1.0, abs(f)):
                s.done = True
                continue
            s.direction = d
            limit = _max_step(s.lam, d)
            # Stop short of the boundary: the likelihood can fall to -inf there.
            s.step = 1.0 if limit >= 1.0 else FRACTION_TO_BOUNDARY * limit
            s.lam = _project(s.lam + s.step * d)
    unsettled = [g for g, s in fits.items() if not s.done]
    if unsettled:
        raise RuntimeError(f"weights of groups {unsettled[:10]} did not settle in {MAX_PASSES} passes")
    return {g: (s.base if s.base is not None else s.lam, s.base_f, s.passes) for g, s in fits.items()}


def _project(lam: np.ndarray) -> np.ndarray:
    lam = np.where(lam < 1e-15, 0.0, lam)
    return lam / lam.sum()


def weights_table(spark: SparkSession, fits: dict[int, tuple[np.ndarray, float, int]], features: DataFrame) -> DataFrame:
    """``(group, lo, hi, held_out, l1, l2, l3, log_likelihood, passes)`` from fitted weights."""
    rows = [(int(g), float(w[0]), float(w[1]), float(w[2]), float(f), int(n)) for g, (w, f, n) in fits.items()]
    fitted = spark.createDataFrame(rows, "group int, l1 double, l2 double, l3 double, log_likelihood double, passes int")
    sizes = features.groupBy("group").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                                          F.sum("h").alias("held_out"))
    return sizes.join(fitted, "group")


# ------------------------------------------------------------------ serving

def best_words(counts: TrigramCounts, contexts: DataFrame, weights: tuple[float, float, float],
               k: int = 3) -> DataFrame:
    """``(a, b, rank, word, score)``: the k best next words per context under the interpolated model.

    Exact without scoring every word for every context: a word that does not
    follow ``a b`` scores ``l2 P2 + l1 P1``, which depends on b alone. So the
    candidates of a context are its trigram continuations plus the k best
    backoff words of b (its bigram continuations and the k most frequent third
    pieces); nothing outside them can enter the top k.
    """
    l1, l2, l3 = weights
    ctx = contexts.select("a", "b").distinct()
    top_unigrams = (counts.c.orderBy(F.col("n_c").desc(), F.col("c").asc()).limit(k)
                    .select("c").collect())
    uni_words = F.array(*[F.lit(r["c"]) for r in top_unigrams]) if top_unigrams else F.array().cast("array<string>")
    mids = ctx.select("b").distinct()
    cont = counts.bc.join(mids, "b", "left_semi").select("b", "c")
    backoff = cont.unionByName(mids.select("b", F.explode(uni_words).alias("c"))).distinct()
    scored_backoff = (counts.features(backoff.withColumn("a", F.lit(None).cast("string")))
                      .withColumn("s", F.lit(l2) * F.col("p2") + F.lit(l1) * F.col("p1")))
    order_b = Window.partitionBy("b").orderBy(F.col("s").desc(), F.col("c").asc())
    best_b = scored_backoff.withColumn("_r", F.row_number().over(order_b)).where(F.col("_r") <= k).select("b", "c")
    from_trigrams = counts.abc.join(ctx, ["a", "b"], "left_semi").select("a", "b", "c")
    from_backoff = ctx.join(best_b, "b").select("a", "b", "c")
    cands = from_trigrams.unionByName(from_backoff).distinct()
    full = (counts.features(cands)
            .withColumn("score", F.lit(l3) * F.col("p3") + F.lit(l2) * F.col("p2") + F.lit(l1) * F.col("p1")))
    order = Window.partitionBy("a", "b").orderBy(F.col("score").desc(), F.col("c").asc())
    return (full.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("a", "b", F.col("rank").cast("int").alias("rank"), F.col("c").alias("word"), "score"))
