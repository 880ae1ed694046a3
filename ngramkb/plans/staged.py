"""The four-stage flow with stored intermediates, resumable after a stop.

Stages, in order, each stored under the run's output folder:

1. ``counts``          half counts per n-gram ``(ngram, r1, r2)``, r = 0 included
2. ``classes``         class probabilities ``(r, p)``
3. ``scored``          scored n-grams ``(ngram, p)``
4. ``ordered_list``    ``knowledge_base/`` text lines ``ngram TAB p_text`` in
                       position order, and ``ordered/``, the positioned rows

A stage counts as complete only when Spark committed its write (``_SUCCESS``).
A run restarted on the same folder reuses the complete stages and recomputes
the rest. A stage left half written by a stop is never read, overwritten or
removed: the stage is written again beside it under a new name. A failing stage
raises, so later stages never run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ngramkb.operators.estimation import attach_probabilities, class_probabilities, frequency_class_stats
from ngramkb.operators.halves import half_counts
from ngramkb.plans.knowledge_base import publish
from ngramkb.sources import storage

STAGES = ("counts", "classes", "scored", "ordered_list")


def _complete(spark: SparkSession, stage_dir: str, stage: str) -> bool:
    if stage == "ordered_list":
        return (storage.is_committed(spark, f"{stage_dir}/knowledge_base")
                and storage.is_committed(spark, f"{stage_dir}/ordered"))
    return storage.is_committed(spark, stage_dir)


def find_complete_stage(spark: SparkSession, out_dir: str, stage: str) -> str | None:
    """Folder of a complete copy of ``stage`` under ``out_dir``, if any."""
    names = [n for n in storage.list_children(spark, out_dir)
             if n == stage or n.startswith(f"{stage}.retry-")]
    for name in sorted(names):
        path = f"{out_dir}/{name}"
        if _complete(spark, path, stage):
            return path
    return None


def _fresh_stage_dir(spark: SparkSession, out_dir: str, stage: str) -> str:
    path = f"{out_dir}/{stage}"
    if storage.exists(spark, path):
        path = f"{out_dir}/{stage}.retry-{uuid.uuid4().hex[:8]}"
    return path


def _table_stage(spark: SparkSession, out_dir: str, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
    done = find_complete_stage(spark, out_dir, stage)
    if done is None:
        done = _fresh_stage_dir(spark, out_dir, stage)
        build().write.mode("errorifexists").parquet(done)
    return spark.read.parquet(done)


def run_staged(records: DataFrame, out_dir: str, stop_after: str | None = None) -> dict[str, DataFrame]:
    """Run (or resume) the staged flow on ``(row_id, ngram, occurrences)`` records.

    Returns the stored stages as DataFrames; ``ordered`` holds
    ``(position, ngram, p, p_text)``. With ``stop_after`` the flow stops after
    that stage, as an operator would before a planned restart.
    """
    spark = records.sparkSession
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}; expected one of {STAGES}")
    out: dict[str, DataFrame] = {}

    out["counts"] = _table_stage(spark, out_dir, "counts", lambda: half_counts(records))
    if stop_after == "counts":
        return out
    out["classes"] = _table_stage(
        spark, out_dir, "classes",
        lambda: class_probabilities(frequency_class_stats(out["counts"])).select("r", "p"))
    if stop_after == "classes":
        return out
    out["scored"] = _table_stage(
        spark, out_dir, "scored",
        lambda: attach_probabilities(out["counts"], out["classes"]).select("ngram", "p"))
    if stop_after == "scored":
        return out

    done = find_complete_stage(spark, out_dir, "ordered_list")
    if done is None:
        done = _fresh_stage_dir(spark, out_dir, "ordered_list")
        publish(out["scored"], done)
    out["knowledge_base"] = spark.read.option("lineSep", "\n").text(f"{done}/knowledge_base")
    out["ordered"] = spark.read.parquet(f"{done}/ordered").select("position", "ngram", "p", "p_text")
    return out


def stage_paths(spark: SparkSession, out_dir: str) -> dict[str, str | None]:
    """Where each complete stage of a run is stored (None when missing)."""
    return {s: find_complete_stage(spark, out_dir, s) for s in STAGES}

