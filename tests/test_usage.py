"""Jobs over time, smoothing and lookups: agreement with SQL, and small cases worked by hand."""

from __future__ import annotations

import math

import pytest

from conftest import duck_over, normalize
from ngramkb.jobs import corpus_jobs, usage_jobs
from ngramkb.operators.kneser_ney import kneser_ney
from ngramkb.operators.usage import collocations_by_decade, frequency_series
from ngramkb.plans.serving import publish_by_first_word, starting_with
from ngramkb.runtime import new_run_dir

CASES = [
    ("kneser_ney_model", usage_jobs.KNESER_NEY_MODEL_SQL),
    ("held_out_log_likelihood", usage_jobs.HELD_OUT_LOG_LIKELIHOOD_SQL),
    ("ngram_frequency_series", usage_jobs.NGRAM_FREQUENCY_SERIES_SQL),
    ("collocations_by_decade", usage_jobs.COLLOCATIONS_BY_DECADE_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_agrees_with_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    df = getattr(usage_jobs, job)(spark, path)
    want = duck_over(path).execute(sql)
    assert df.columns == [d[0] for d in want.description]
    keys = [i for i, (_, kind) in enumerate(df.dtypes) if kind != "double"]

    def by_key(rows):
        return sorted((tuple(r) for r in rows), key=lambda r: repr([r[i] for i in keys]))

    got, expected = by_key(df.collect()), by_key(want.fetchall())
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        for x, y in zip(a, b):
            assert x == y or math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-3 if job == "collocations_by_decade" else 1e-15)


def test_kneser_ney_by_hand(spark):
    """Two words follow 'a b', one of them also follows 'x b'."""
    records = spark.createDataFrame([("a b c", 3), (" a b d ", 1), ("x b c", 1), ("x y", 9), ("e f g", 0)],
                                    "ngram string, occurrences bigint")
    rows = {(r.w1, r.w3): r for r in kneser_ney(records, new_run_dir(spark, "test")).collect()}
    assert set(rows) == {("a", "c"), ("a", "d"), ("x", "c")}
    row = rows["a", "c"]
    p2 = (2 - 0.75) / 3 + 0.75 * 2 / 3 * 0.5
    assert (row.p1, row.p2) == pytest.approx((0.5, p2))
    assert row.p3 == pytest.approx((3 - 0.75) / 4 + 0.75 * 2 / 4 * p2)
    assert row.p3 + rows["a", "d"].p3 == pytest.approx(1)


def test_series_and_pairs_by_hand(spark):
    typed = spark.createDataFrame([("a b c", 2000, 3), ("a b c", 2002, 1), ("d e f", 2002, 1), ("d e f", 2010, 4),
                                   ("a b c", None, 7)], "ngram string, year int, occurrences bigint")
    series = {(r.ngram, r.year): (r.share, r.smoothed) for r in frequency_series(typed, new_run_dir(spark, "test")).collect()}
    assert series == {("a b c", 2000): (1.0, 0.75), ("a b c", 2002): (0.5, 0.75), ("d e f", 2002): (0.5, 0.25),
                      ("d e f", 2010): (1.0, 1.0)}
    pairs = {(r.decade, r.w1): r for r in collocations_by_decade(typed, new_run_dir(spark, "test")).collect()}
    assert pairs[2000, "a"].llr == pytest.approx(2 * (4 * math.log(5 / 4) + math.log(5)))
    assert (pairs[2010, "d"].expected, pairs[2010, "d"].llr) == (4.0, 0.0)


def test_folders_by_first_word(spark, small_dir):
    whole = usage_jobs.knowledge_base_by_first_word(spark, small_dir)
    plain = corpus_jobs.build_knowledge_base(spark, small_dir)
    assert normalize(whole.select(*plain.columns).collect()) == normalize(plain.collect())
    assert whole.groupBy("w1").agg({"folder": "approx_count_distinct"}).where("`approx_count_distinct(folder)` > 1").count() == 0


def test_lookup_reads_one_folder(spark):
    """First words that are empty, long or full of characters with a meaning in paths come back whole."""
    firsts = ["", "a/b", "x=%2F", "'\"", "A", "a", "\u05d0" * 3000, "\u00e9", "e\u0301"]
    scored = spark.createDataFrame([(f"{w} b {i}", 0.1 * i) for w in firsts for i in range(4)], "ngram string, p double")
    path = f"{new_run_dir(spark, 'test')}/published"
    publish_by_first_word(scored, path, folders=3)
    for word in firsts:
        found = starting_with(spark, path, word, folders=3)
        assert len(found.inputFiles()) >= 1
        rows = found.collect()
        assert [r.ngram for r in sorted(rows, key=lambda r: r.position)] == [f"{word} b {i}" for i in (3, 2, 1, 0)]
        assert len({r.folder for r in rows}) == 1
    with pytest.raises(Exception, match="(?i)exist"):
        publish_by_first_word(scored, path, folders=3)
