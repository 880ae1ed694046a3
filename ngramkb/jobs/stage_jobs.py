"""Jobs over stored stage files: half counts (``count_lines``) and a class table
(``class_lines``), and the staged, resumable flow over the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ngramkb.operators import estimation, halves
from ngramkb.operators.ordering import with_context_words
from ngramkb.plans import knowledge_base as kb
from ngramkb.plans.staged import run_staged
from ngramkb.runtime import new_run_dir, stored
from ngramkb.sources import corpus, stages, tables

_COUNT_LINES_SQL = r"""
count_rows AS (
  SELECT run_id, f[1] AS ngram, f[2]::BIGINT AS r1, f[3]::BIGINT AS r2
  FROM (SELECT run_id, string_split(line, chr(9)) AS f FROM count_lines)
), class_rows AS (
  SELECT f[1]::BIGINT AS r, f[2]::DOUBLE AS p
  FROM (SELECT string_split(line, chr(9)) AS f FROM class_lines)
)"""

# Expected rows of read_count_stage, as DuckDB SQL over the count_lines view.
READ_COUNT_STAGE_SQL = "WITH " + _COUNT_LINES_SQL + "\nSELECT run_id, ngram, r1, r2 FROM count_rows"

# Expected rows of read_class_stage.
READ_CLASS_STAGE_SQL = "WITH " + _COUNT_LINES_SQL + "\nSELECT r, p FROM class_rows"

# Expected rows of stage_round_trip: the parsed input itself.
STAGE_ROUND_TRIP_SQL = READ_COUNT_STAGE_SQL

# Expected rows of calc_class_probabilities: every count line is one record.
CALC_CLASS_PROBABILITIES_SQL = "WITH " + _COUNT_LINES_SQL + r""", stats AS (
  SELECT r1 + r2 AS r,
         sum((r1 <> 0)::BIGINT + (r2 <> 0)::BIGINT)::BIGINT AS n_r,
         sum(CASE WHEN r1 <> 0 THEN r2 ELSE 0 END + CASE WHEN r2 <> 0 THEN r1 ELSE 0 END)::BIGINT AS t_r
  FROM count_rows GROUP BY 1 HAVING n_r > 0
), total AS (SELECT coalesce(sum(r1 + r2), 0)::BIGINT AS n_total FROM count_rows)
SELECT r, t_r, n_r, t_r::DOUBLE / (n_total::DOUBLE * n_r::DOUBLE) AS p FROM stats, total"""

# Expected rows of join_results.
JOIN_RESULTS_SQL = "WITH " + _COUNT_LINES_SQL + r"""
SELECT c.run_id, c.ngram, c.r1 + c.r2 AS r, k.p
FROM count_rows c JOIN class_rows k ON c.r1 + c.r2 = k.r"""

# Expected rows of sort_knowledge_base.
SORT_KNOWLEDGE_BASE_SQL = "WITH " + _COUNT_LINES_SQL + r""", scored AS (
  SELECT c.run_id, c.ngram, k.p,
         regexp_split_to_array(c.ngram, '[ \t\n\x0B\f\r]+')[1] AS w1,
         regexp_split_to_array(c.ngram, '[ \t\n\x0B\f\r]+')[2] AS w2
  FROM count_rows c JOIN class_rows k ON c.r1 + c.r2 = k.r
)
SELECT row_number() OVER (ORDER BY w1 NULLS FIRST, w2 NULLS FIRST, p DESC, ngram, run_id) AS position,
       run_id, ngram, w1, w2, p, p::VARCHAR::DECIMAL(38,20)::VARCHAR AS p_text
FROM scored"""

# Expected rows of context_words.
CONTEXT_WORDS_SQL = "WITH " + _COUNT_LINES_SQL + r"""
SELECT run_id, ngram,
       regexp_split_to_array(ngram, '[ \t\n\x0B\f\r]+')[1] AS w1,
       regexp_split_to_array(ngram, '[ \t\n\x0B\f\r]+')[2] AS w2
FROM count_rows"""

# Expected rows of knowledge_base_from_counts: counts merged per n-gram first.
KNOWLEDGE_BASE_FROM_COUNTS_SQL = "WITH " + _COUNT_LINES_SQL + r""", counts AS (
  SELECT ngram, sum(r1)::BIGINT AS r1, sum(r2)::BIGINT AS r2 FROM count_rows GROUP BY ngram
), stats AS (
  SELECT r1 + r2 AS r,
         sum((r1 <> 0)::BIGINT + (r2 <> 0)::BIGINT)::BIGINT AS n_r,
         sum(CASE WHEN r1 <> 0 THEN r2 ELSE 0 END + CASE WHEN r2 <> 0 THEN r1 ELSE 0 END)::BIGINT AS t_r
  FROM counts GROUP BY 1 HAVING n_r > 0
), total AS (SELECT coalesce(sum(r1 + r2), 0)::BIGINT AS n_total FROM counts),
probs AS (SELECT r, t_r::DOUBLE / (n_total::DOUBLE * n_r::DOUBLE) AS p FROM stats, total),
scored AS (
  SELECT c.ngram, p.p,
         regexp_split_to_array(c.ngram, '[ \t\n\x0B\f\r]+')[1] AS w1,
         regexp_split_to_array(c.ngram, '[ \t\n\x0B\f\r]+')[2] AS w2
  FROM counts c JOIN probs p ON c.r1 + c.r2 = p.r
)
SELECT row_number() OVER (ORDER BY w1 NULLS FIRST, w2 NULLS FIRST, p DESC, ngram) AS position,
       ngram, p, p::VARCHAR::DECIMAL(38,20)::VARCHAR AS p_text
FROM scored"""


def _count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.parse_count_lines(tables.count_lines(spark, tables_dir), keep=("run_id",))


def _class_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.parse_class_lines(tables.class_lines(spark, tables_dir))


def read_count_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored half-count lines as ``(run_id, ngram, r1, r2)``; a malformed line fails."""
    return _count_rows(spark, tables_dir)


def read_class_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored class table as ``(r, p)``; a malformed line fails."""
    return _class_rows(spark, tables_dir)


def stage_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write half counts as text, one folder per run, and read them back unchanged."""
    rows = _count_rows(spark, tables_dir)
    path = f"{new_run_dir(spark, 'stage_round_trip')}/counts"
    stages.write_stage_table(rows, path, "counts", partition_by=("run_id",))
    back = (spark.read.schema("value STRING, run_id BIGINT").option("lineSep", "\n").format("text").load(path))
    return stages.parse_count_lines(back, line_col="value", keep=("run_id",))


def context_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored n-gram with its first two pieces: ``(run_id, ngram, w1, w2)``."""
    return with_context_words(_count_rows(spark, tables_dir).select("run_id", "ngram"))


def calc_class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage two: ``(r, t_r, n_r, p)`` from stored half-count lines (each line one record).

    Also writes the class table as ``r TAB p`` text.
    """
    run = new_run_dir(spark, "calc_class_probabilities")
    stats = stored(estimation.frequency_class_stats(_count_rows(spark, tables_dir)), f"{run}/stats")
    classes = stored(estimation.class_probabilities(stats).select("r", "t_r", "n_r", "p"), f"{run}/classes")
    stages.write_stage_table(classes, f"{run}/classes_text", "classes")
    return classes


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _count_rows(spark, tables_dir)
    return estimation.attach_probabilities(counts, _class_rows(spark, tables_dir)).select("run_id", "ngram", "r", "p")


def join_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage three: each stored count line with its class's stored probability.

    ``(run_id, ngram, r, p)``; also written as ``ngram TAB p`` text.
    """
    run = new_run_dir(spark, "join_results")
    scored = stored(_joined(spark, tables_dir), f"{run}/scored")
    stages.write_stage_table(scored, f"{run}/scored_text", "scored")
    return scored


def sort_knowledge_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage four: scored rows in context order with 20-decimal probabilities.

    ``(position, run_id, ngram, w1, w2, p, p_text)``; the text lines are
    written in position order.
    """
    run = new_run_dir(spark, "sort_knowledge_base")
    out = kb.publish(_joined(spark, tables_dir), run, tie_breakers=("run_id",), keep=("run_id",))
    return out.select("position", "run_id", "ngram", "w1", "w2", "p", "p_text")


def knowledge_base_from_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart after stage one: the ordered knowledge base from stored half counts."""
    run = new_run_dir(spark, "knowledge_base_from_counts")
    counts = halves.count_by_half(_count_rows(spark, tables_dir))
    est = kb.estimate_from_counts(counts, run)
    return kb.publish(est.scored, run).select("position", "ngram", "p", "p_text")


def run_staged_knowledge_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four stages with stored intermediates, run in two legs.

    The first leg stops after the class table; the second resumes from the
    stored stages and finishes. Returns ``(position, ngram, p, p_text)``.
    """
    records = corpus.ngram_counts(tables.corpus_lines(spark, tables_dir))
    out_dir = new_run_dir(spark, "staged")
    run_staged(records, out_dir, stop_after="classes")
    return run_staged(records, out_dir)["ordered"]

