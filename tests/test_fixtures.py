"""Hand-built cases: the estimator, its edge cases, line parsing, ordering and text round trips."""

from __future__ import annotations

import math
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ngramkb.operators import contexts, estimation, halves, ordering
from ngramkb.plans import knowledge_base as kb
from ngramkb.runtime import new_run_dir
from ngramkb.sources import corpus, stages

RECORD_SCHEMA = "row_id bigint, ngram string, occurrences bigint"

# Twelve corpus records made up for the test: keys 0..11, whole counts per record.
GOLDEN = [(0, "a b c", 2), (1, "a b c", 2), (2, "a b d", 3), (3, "a b d", 1), (4, "a b e", 4), (5, "a b f", 1),
      (6, "x y z", 1), (7, "x y z", 2), (8, "x y z", 2), (9, "x y w", 1), (10, "x y w", 1), (11, "q q q", 0)]


def _records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_golden_half_counts_and_classes(spark):
    counts = halves.half_counts(_records(spark, GOLDEN))
    got = {r.ngram: (r.r1, r.r2) for r in counts.collect()}
    assert got == {"a b c": (2, 2), "a b d": (3, 1), "a b e": (4, 0), "a b f": (0, 1),
                   "x y z": (3, 2), "x y w": (1, 1), "q q q": (0, 0)}
    stats = estimation.frequency_class_stats(counts)
    classes = {r.r: (r.t_r, r.n_r, r.p) for r in estimation.class_probabilities(stats).collect()}
    assert classes == {1: (0, 1, 0.0), 2: (2, 2, 0.05), 4: (8, 5, 0.08), 5: (5, 2, 0.125)}
    assert estimation.corpus_size(counts).first().n_total == 20
    assert halves.held_out_pairs(counts).count() == 10


def test_golden_published_order_and_text(spark):
    out = kb.build_knowledge_base(_records(spark, GOLDEN), new_run_dir(spark, "golden"))
    rows = [(r.ngram, r.p_text) for r in out.orderBy("position").collect()]
    assert rows == [("a b c", "0.08000000000000000000"), ("a b d", "0.08000000000000000000"),
                    ("a b e", "0.08000000000000000000"), ("a b f", "0.00000000000000000000"),
                    ("x y z", "0.12500000000000000000"), ("x y w", "0.05000000000000000000")]


def test_golden_conditional_and_ranks(spark):
    est = kb.estimate_from_records(_records(spark, GOLDEN), new_run_dir(spark, "golden_cond"))
    cond = {r.ngram: r.p_cond for r in contexts.conditional_probabilities(est.scored).collect()}
    for g, v in {"a b c": 1 / 3, "a b d": 1 / 3, "a b e": 1 / 3, "a b f": 0.0, "x y z": 5 / 7, "x y w": 2 / 7}.items():
        assert math.isclose(cond[g], v, abs_tol=1e-12)
    ranks = {r.ngram: r.rank for r in contexts.top_continuations(est.scored, 5).collect()}
    assert ranks == {"a b c": 1, "a b d": 2, "a b e": 3, "a b f": 4, "x y z": 1, "x y w": 2}


def test_golden_textbook_classes(spark):
    counts = halves.half_counts(_records(spark, GOLDEN))
    got = {r.r: (r.t_r, r.n_r, r.p) for r in estimation.deleted_estimation(counts).collect()}
    want = {1: (5, 4, 1 / 16), 2: (7, 3, 7 / 60), 3: (3, 2, 3 / 40), 4: (0, 1, 0.0)}
    assert got.keys() == want.keys()
    for r, (t, n, p) in want.items():
        assert got[r][:2] == (t, n) and math.isclose(got[r][2], p, rel_tol=1e-15)


def _scored(spark, rows, name):
    return kb.estimate_from_records(_records(spark, rows), new_run_dir(spark, name)).scored


def test_no_records(spark):
    est = kb.estimate_from_records(spark.createDataFrame([], RECORD_SCHEMA), new_run_dir(spark, "empty"))
    assert est.scored.count() == 0
    assert estimation.corpus_size(est.counts).first().n_total == 0


def test_all_keys_even_keep_zero_rows(spark):
    rows = [(0, "a b c", 2), (2, "a b d", 5), (4, "a b c", 1)]
    ps = [r.p for r in _scored(spark, rows, "even").collect()]
    assert ps == [0.0, 0.0]


def test_upper_bound_negative_key_case_and_width(spark):
    assert _scored(spark, [(0, "a b c", 3), (1, "a b c", 1)], "bound").first().p == 0.5
    assert halves.half_counts(_records(spark, [(-3, "a b c", 7)])).first().r1 == 7
    assert _scored(spark, [(0, "A b c", 1), (1, "a b c", 1)], "case").count() == 2
    big = [(0, "a b c", 3_000_000_000), (1, "a b c", 3_000_000_000)]
    assert _scored(spark, big, "wide").first().p == 0.5


def test_unmatched_class_rows_change_nothing(spark):
    counts = halves.half_counts(_records(spark, GOLDEN))
    probs = estimation.class_probabilities(estimation.frequency_class_stats(counts)).select("r", "p")
    extra = probs.unionByName(spark.createDataFrame([(3, 0.1)], "r bigint, p double"))
    a = {r.ngram: r.p for r in estimation.attach_probabilities(counts, probs).collect()}
    b = {r.ngram: r.p for r in estimation.attach_probabilities(counts, extra).collect()}
    assert a == b and "q q q" not in a


def _lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "row_id bigint, line string")


def test_lenient_fields_strict_count(spark):
    good = ["a b c\t1999\t5\t4\t3", "a b c\t1999\t5", "a b c\tunknown\t+5\t4\t3\textra", "a b\t1999\t5\t4\t3",
            "a b c\t1999\t0012"]
    rows = corpus.parse_ngram_records(_lines(spark, good)).orderBy("row_id").collect()
    assert [r.occurrences for r in rows] == [5, 5, 5, 5, 12]
    assert rows[1].pages is None and rows[1].books is None
    assert rows[2].year is None and rows[3].ngram == "a b"
    for bad in ["a b c\t1999", "a b c\t1999\t\t4\t3", "a b c\t1999\t5.0\t4\t3", "a b c\t1999\t 5\t4\t3",
                "a b c\t1999\t99999999999999999999"]:
        with pytest.raises(PySparkException):
            corpus.parse_ngram_records(_lines(spark, [bad])).collect()


def test_context_order(spark):
    rows = [("m n lo", 0.0001), ("é a b", 0.5), ("a z q", 0.25), ("ab c x", 0.25), ("a bc z", 0.125),
            ("m n hi", 0.9999), ("a bc y", 0.5), ("solo", 0.3), (" lead x", 0.1)]
    scored = spark.createDataFrame(rows, "ngram string, p double").repartition(4)
    with ordering.numbered(ordering.with_context_words(scored), ordering.context_order()) as out:
        got = [r.ngram for r in out.orderBy("position").collect()]
    assert got == [" lead x", "a bc y", "a bc z", "a z q", "ab c x", "m n hi", "m n lo", "solo", "é a b"]


def test_hebrew_rows_keep_publication_order(spark):
    # Seven Hebrew rows in publication order: context ascending, p descending.
    rows = [("קפה נמס עלית", 0.6), ("קפה נמס מגורען", 0.4), ("קפה שחור חזק", 0.6), ("קפה שחור טעים", 0.3),
            ("קפה שחור חם", 0.1), ("שולחן עבודה ירוק", 0.7), ("שולחן עבודה מעץ", 0.3)]
    scored = spark.createDataFrame(list(reversed(rows)), "ngram string, p double")
    got = [r.ngram for r in ordering.order_by_context(scored).collect()]
    assert got == [g for g, _ in rows]


def test_stage_text_round_trip(spark):
    # Awkward n-grams made up for the test: quotes, backslashes, spaces, empty, Hebrew.
    grams = ['" a b', 'a"b c d', "a\\b c d", " lead", "", "א ב ג", "tail ", "a b c", "cr\rhere"]
    counts = spark.createDataFrame([(g, i, i + 1) for i, g in enumerate(grams)], "ngram string, r1 bigint, r2 bigint")
    path = f"{new_run_dir(spark, 'text_counts')}/counts"
    stages.write_stage_table(counts, path, "counts")
    back = stages.read_stage_table(spark, path, "counts")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in counts.collect())
    with pytest.raises(PySparkException):
        stages.write_stage_table(counts, path, "counts")
    probs = spark.createDataFrame([(7, 0.0000125)], "r bigint, p double")
    cpath = f"{new_run_dir(spark, 'text_classes')}/classes"
    stages.write_stage_table(probs, cpath, "classes")
    assert [r.value for r in spark.read.text(cpath).collect()] == ["7\t1.25E-5"]
    assert stages.read_stage_table(spark, cpath, "classes").first().p == 0.0000125
    assert ordering.format_probability(probs).first().p_text == "0.00001250000000000000"


def test_sequencefile_keeps_stored_keys(spark):
    path = f"{new_run_dir(spark, 'seq')}/corpus"
    # Keys are offset by 2^32 so they are stored as 64-bit keys; parity is unchanged.
    pairs = [(k + 2**32, line) for k, line in [(0, "a b c\t2000\t1\t1\t1"), (1, "a b c\t2000\t2\t1\t1")]]
    spark.sparkContext.parallelize(pairs, 1).saveAsSequenceFile(path)
    lines = corpus.read_sequencefile_lines(spark, path)
    counts = halves.half_counts(corpus.ngram_counts(lines)).first()
    assert (counts.r1, counts.r2) == (1, 2)


def test_written_knowledge_base_is_in_position_order(spark):
    rows = [(i, f"w{i % 7} v{i % 3} u{i}", (i * 37) % 11) for i in range(400)]
    out_dir = new_run_dir(spark, f"order-{uuid.uuid4().hex[:6]}")
    table = kb.build_knowledge_base(_records(spark, rows), out_dir)
    want = [f"{r.ngram}\t{r.p_text}" for r in table.orderBy("position").collect()]
    files = sorted(r[0] for r in spark.read.text(f"{out_dir}/knowledge_base")
                   .select(F.input_file_name()).distinct().collect())
    got = []
    for f in files:
        with open(f.replace("file://", ""), encoding="utf-8") as fh:
            got.extend(line.rstrip("\n") for line in fh)
    assert got == want


def test_malformed_stage_lines_fail_the_job(spark):
    # Stage lines made up for the test, each broken in one way.
    for bad in ["a b c\t1", "a b c\t1\t2\t3", "a b c\t1\tx", "a b c\t 1\t2"]:
        lines = spark.createDataFrame([(bad,)], "line string")
        with pytest.raises(PySparkException):
            stages.parse_count_lines(lines).collect()
    for bad in ["3", "3\t0.1\t9", "x\t0.1", "3\tabc", "3\t1e"]:
        lines = spark.createDataFrame([(bad,)], "line string")
        with pytest.raises(PySparkException):
            stages.parse_class_lines(lines).collect()
    good = spark.createDataFrame([("3\t1.2360266157547809E-8",), ("4\t0.0",), ("5\t0.0123",)], "line string")
    assert [r.p for r in stages.parse_class_lines(good).orderBy("r").collect()] == [1.2360266157547809e-8, 0.0, 0.0123]
