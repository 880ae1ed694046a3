"""Sketch error bounds, the interpolation fit against brute force, and exact top words."""

from __future__ import annotations

import bisect
import math

import numpy as np
import pyarrow as pa
import pytest

from conftest import data_root, duck_over
from ngramkb.jobs import sketch_jobs
from ngramkb.operators import interpolation as ip
from ngramkb.operators import sketches
from ngramkb.runtime import new_run_dir

RECORD_SCHEMA = "row_id bigint, ngram string, occurrences bigint"


@pytest.fixture(scope="module")
def mid_dir() -> str:
    return f"{data_root()}/sf0.01"


def test_sketch_error_bounds(spark, mid_dir):
    con = duck_over(mid_dir)
    exact = dict(con.execute(sketch_jobs.EXACT_DISTINCT_NGRAMS_PER_YEAR_SQL).fetchall())
    got = {r.year: r.distinct_ngrams for r in sketch_jobs.approx_distinct_ngrams_per_year(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)

    totals = con.execute(sketch_jobs.EXACT_NGRAM_TOTALS_SQL).fetchall()
    n_total = totals[0][2]
    true = {g: t for g, t, _ in totals}
    heavy = sketch_jobs.approx_top_ngrams(spark, mid_dir).collect()
    assert all(true[r.ngram] >= 0.0005 * n_total for r in heavy)
    assert all(abs(r.est_occurrences - true[r.ngram]) <= 0.0001 * n_total for r in heavy)
    listed = {r.ngram for r in heavy}
    must = {g for g, t in true.items() if t > 0.001 * n_total}
    assert must and must <= listed

    rs = sorted(v for (v,) in con.execute(sketch_jobs.EXACT_CLASS_TOTALS_SQL).fetchall())
    m = len(rs)
    for r in sketch_jobs.approx_class_quantiles(spark, mid_dir).collect():
        lo, hi = bisect.bisect_left(rs, r.value), bisect.bisect_right(rs, r.value)
        assert lo - 0.001 * m <= r.q * m <= hi + 0.001 * m

    got = sketch_jobs.approx_context_count(spark, mid_dir).first()
    ngrams, ctx = con.execute(sketch_jobs.EXACT_CONTEXT_COUNT_SQL).fetchall()[0]
    assert abs(got.ngrams - ngrams) <= 0.02 * ngrams and abs(got.contexts - ctx) <= 0.02 * ctx


def test_partition_sums_stay_bounded_and_close():
    rng = np.random.default_rng(4)
    batches = [pa.RecordBatch.from_pydict({
        "ngram": [f"rare {i} {k}" for k in range(300)] + ["often", "seldom"],
        "occurrences": [*rng.integers(1, 4, 300).tolist(), 60, 12]}) for i in range(40)]
    total = sum(sum(b["occurrences"].to_pylist()) for b in batches)
    entries, slack = 400, 0.01
    found = pa.Table.from_batches(list(sketches._local_heavy(slack, entries)(iter(batches)))).to_pylist()
    sums = {r["ngram"]: r["local"] for r in found if r["ngram"] is not None}
    assert [r["total"] for r in found if r["ngram"] is None] == [total]
    assert set(sums) == {"often", "seldom"} and len(sums) < entries
    for ngram, true in (("often", 2400), ("seldom", 480)):
        assert true - total / entries <= sums[ngram] <= true


def _toy_records(spark):
    # A small made-up corpus: even keys train, odd keys are held out.
    rng = np.random.default_rng(7)
    words = ["a", "b", "c", "d", "e", "f"]
    rows = []
    for i in range(600):
        a, b = rng.choice(words[:3]), rng.choice(words[:4])
        c = words[(words.index(a) + words.index(b) + int(rng.integers(0, 3))) % 6]
        rows.append((i, f"{a} {b} {c}", int(rng.integers(1, 4))))
    rows.append((601, "a b", 5))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_interpolation_fit_beats_a_fine_grid(spark):
    feats = ip.held_out_features(_toy_records(spark), new_run_dir(spark, "fit"))
    (w, f, _), = ip.fit_weights(feats).values()
    data = np.array([[r.p1, r.p2, r.p3, r.h] for r in feats.collect()])

    def like(lam):
        m = data[:, :3] @ lam
        return -math.inf if np.any((m <= 0) & (data[:, 3] > 0)) else float(np.sum(data[:, 3] * np.log(m)))

    grid = np.linspace(0, 1, 201)
    best, arg = -math.inf, None
    for x in grid:
        for y in grid:
            if x + y <= 1:
                v = like(np.array([x, y, 1 - x - y]))
                if v > best:
                    best, arg = v, (x, y, 1 - x - y)
    assert abs(sum(w) - 1) < 1e-9 and min(w) >= 0
    assert f >= best - 1e-9 * abs(best)
    assert math.isclose(f, like(np.array(w)), rel_tol=1e-9)
    assert max(abs(w[i] - arg[i]) for i in range(3)) <= 0.01


def test_best_words_match_scoring_every_word(spark):
    records = _toy_records(spark)
    counts = ip.TrigramCounts.from_rows(ip.three_piece_rows(records), new_run_dir(spark, "serve"))
    contexts = spark.createDataFrame([("a", "b"), ("c", "d"), ("zz", "b"), ("a", "zz")], "a string, b string")
    weights = (0.2, 0.3, 0.5)
    got = {(r.a, r.b, r.rank): r.word for r in ip.best_words(counts, contexts, weights).collect()}
    vocab = [r.c for r in counts.c.collect()]
    pairs = [(a, b) for a, b in [("a", "b"), ("c", "d"), ("zz", "b"), ("a", "zz")]]
    grams = spark.createDataFrame([(a, b, c) for a, b in pairs for c in vocab], "a string, b string, c string")
    full = counts.features(grams).collect()
    for a, b in pairs:
        cand = [(-(0.5 * r.p3 + 0.3 * r.p2 + 0.2 * r.p1), r.c) for r in full if r.a == a and r.b == b]
        want = [c for _, c in sorted(cand)[:3]]
        assert [got[(a, b, k)] for k in (1, 2, 3)] == want


def _em(data: np.ndarray) -> tuple[np.ndarray, float]:
    p, h = data[:, :3], data[:, 3]
    lam = np.full(3, 1.0 / 3.0)
    for _ in range(100_000):
        new = lam * (p.T @ (h / (p @ lam))) / h.sum()
        if np.max(np.abs(new - lam)) < 1e-14:
            break
        lam = new
    return lam, float(np.sum(h * np.log(p @ lam)))


def test_bucketed_weights_match_em_in_every_bucket(spark):
    feats = ip.held_out_features(_toy_records(spark), new_run_dir(spark, "buckets"), bucket=True)
    fits = ip.fit_weights(feats)
    assert len(fits) > 1
    for group, (w, f, _) in fits.items():
        data = np.array([[r.p1, r.p2, r.p3, r.h] for r in feats.where(f"group = {group}").collect()])
        lam, like = _em(data)
        assert math.isclose(f, like, rel_tol=1e-9, abs_tol=1e-9)
        assert max(abs(w[i] - lam[i]) for i in range(3)) <= 0.01
