"""Laws of the estimate, plan shape, resumable stages and the counts snapshot."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ngramkb.jobs import corpus_jobs
from ngramkb.operators import estimation, halves
from ngramkb.plans import knowledge_base as kb
from ngramkb.plans.staged import run_staged
from ngramkb.runtime import new_run_dir
from ngramkb.sources import corpus, storage, tables
from ngramkb.sources.batches import read_counts, write_counts


def _records(spark, folder):
    return corpus.ngram_counts(tables.corpus_lines(spark, folder))


def test_laws_of_the_estimate(spark, small_dir):
    records = _records(spark, small_dir)
    est = kb.estimate_from_records(records, new_run_dir(spark, "laws"))
    n_total = records.agg(F.sum("occurrences")).first()[0]
    assert est.counts.agg(F.sum(F.col("r1") + F.col("r2"))).first()[0] == n_total
    rows = est.scored.collect()
    assert all(r.p <= r.r / (2 * n_total) * (1 + 1e-12) for r in rows)
    assert sum(r.p for r in rows) <= 0.5
    assert len({r.ngram for r in rows}) == len(rows)
    assert all(r.p == 0 for r in rows if r.r == 1)
    classes = est.classes.collect()
    assert sum(c.r * c.n_ngrams for c in classes) == n_total


def test_swapping_halves_keeps_probabilities(spark, small_dir):
    records = _records(spark, small_dir)
    swapped = records.withColumn("row_id", F.col("row_id") + 1)
    a = {r.ngram: r.p for r in kb.estimate_from_records(records, new_run_dir(spark, "swap_a")).scored.collect()}
    b = {r.ngram: r.p for r in kb.estimate_from_records(swapped, new_run_dir(spark, "swap_b")).scored.collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[g], b[g], rel_tol=1e-12, abs_tol=0) for g in a)


def test_repartitioning_changes_nothing(spark, small_dir):
    records = _records(spark, small_dir)
    a = {r.ngram: r.p for r in kb.estimate_from_records(records, new_run_dir(spark, "part_a")).scored.collect()}
    b = {r.ngram: r.p for r in kb.estimate_from_records(records.repartition(7), new_run_dir(spark, "part_b"))
         .scored.collect()}
    assert a == b


def test_flagship_plan_shape(spark, small_dir):
    est = kb.estimate_from_records(_records(spark, small_dir), new_run_dir(spark, "plan"))
    plan = est.scored._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = halves.half_counts(_records(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<row_id:bigint,line:string>" in scan
    assert "HashAggregate" in scan and "partial_sum" in scan


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    from ngramkb.operators import contexts
    est = kb.estimate_from_records(_records(spark, small_dir), new_run_dir(spark, "topk"))
    plan = contexts.top_continuations(est.scored, 5)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_salted_join_when_class_table_is_large(spark, small_dir, monkeypatch):
    counts = halves.half_counts(_records(spark, small_dir))
    probs = estimation.class_probabilities(estimation.frequency_class_stats(counts)).select("r", "p")
    a = {r.ngram: r.p for r in estimation.attach_probabilities(counts, probs).collect()}
    monkeypatch.setattr("ngramkb.runtime.BROADCAST_ROW_LIMIT", 0)
    b = {r.ngram: r.p for r in estimation.attach_probabilities(counts, probs).collect()}
    assert a == b


def test_staged_flow_resumes_and_ignores_partial_stage(spark, small_dir):
    records = _records(spark, small_dir)
    out_dir = new_run_dir(spark, "staged")
    run_staged(records, out_dir, stop_after="counts")
    # A class stage that stopped half way: a folder without a commit marker.
    spark.createDataFrame([(1, 0.5)], "r bigint, p double").write.parquet(f"{out_dir}/classes")
    storage_marker = f"{out_dir}/classes/_SUCCESS"
    spark.sparkContext._jvm.org.apache.hadoop.fs.Path(storage_marker).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).delete(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(storage_marker), False)
    out = run_staged(records, out_dir)
    assert storage.exists(spark, f"{out_dir}/classes")
    fresh = corpus_jobs.build_knowledge_base(spark, small_dir)
    got = sorted((r.position, r.ngram, r.p_text) for r in out["ordered"].collect())
    want = sorted((r.position, r.ngram, r.p_text) for r in fresh.collect())
    assert got == want
    again = run_staged(records, out_dir)
    assert again["ordered"].count() == len(want)


def test_snapshot_merge_is_idempotent_and_piecewise(spark):
    # Counts made up for the test.
    base = spark.createDataFrame([("a b c", 1, 0), ("x y z", 2, 2)], "ngram string, r1 bigint, r2 bigint")
    batch1 = spark.createDataFrame([("a b c", 1, 1), ("n e w", 0, 3)], "ngram string, r1 bigint, r2 bigint")
    batch2 = spark.createDataFrame([("n e w", 5, 0)], "ngram string, r1 bigint, r2 bigint")
    both = batch1.unionByName(batch2)

    pieces, at_once = (f"{new_run_dir(spark, 'snap')}/s" for _ in range(2))
    write_counts(base, pieces)
    for batch, name in ((batch1, "b1"), (batch2, "b2"), (batch1, "b1")):
        write_counts(batch, pieces, name)
    write_counts(base, at_once)
    write_counts(both, at_once, "all")
    whole = sorted(tuple(r) for r in read_counts(spark, at_once).collect())
    assert sorted(tuple(r) for r in read_counts(spark, pieces).collect()) == whole
    assert ("n e w", 5, 3, False, True) in whole


def test_staged_flow_stops_at_first_failure(spark):
    import pytest
    from pyspark.errors import PySparkException

    from ngramkb.plans.staged import stage_paths
    lines = spark.createDataFrame([(0, "a b c\t1999\t5"), (1, "a b c\t1999\tx")], "row_id bigint, line string")
    out_dir = new_run_dir(spark, "failing")
    with pytest.raises(PySparkException):
        run_staged(corpus.ngram_counts(lines), out_dir)
    assert all(path is None for path in stage_paths(spark, out_dir).values())
    assert not storage.exists(spark, f"{out_dir}/classes")
