"""Jobs over the corpus lines (``ngram_lines``): the knowledge base and its stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.operators import estimation, halves
from ngramkb.plans import knowledge_base as kb
from ngramkb.runtime import new_run_dir, stored
from ngramkb.sources import corpus, stages, tables

# Shared reading of a corpus line for the SQL checks below: n-gram, stored key
# and strictly parsed count.
_CORPUS_RECORDS_SQL = r"""
records AS (
  SELECT row_id, f[1] AS ngram,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS occurrences
  FROM (SELECT row_id, string_split(line, chr(9)) AS f FROM ngram_lines)
), counts AS (
  SELECT ngram,
         sum(CASE WHEN row_id % 2 = 1 THEN 0 ELSE occurrences END)::BIGINT AS r1,
         sum(CASE WHEN row_id % 2 = 1 THEN occurrences ELSE 0 END)::BIGINT AS r2
  FROM records GROUP BY ngram
)"""

_SCORED_SQL = _CORPUS_RECORDS_SQL + r""", stats AS (
  SELECT r1 + r2 AS r, count(*) AS n_ngrams,
         sum((r1 <> 0)::BIGINT + (r2 <> 0)::BIGINT)::BIGINT AS n_r,
         sum(CASE WHEN r1 <> 0 THEN r2 ELSE 0 END + CASE WHEN r2 <> 0 THEN r1 ELSE 0 END)::BIGINT AS t_r
  FROM counts GROUP BY 1 HAVING n_r > 0
), total AS (
  SELECT coalesce(sum(r1 + r2), 0)::BIGINT AS n_total FROM counts
), probs AS (
  SELECT r, n_ngrams, n_r, t_r, t_r::DOUBLE / (n_total::DOUBLE * n_r::DOUBLE) AS p FROM stats, total
), scored AS (
  SELECT c.ngram, c.r1, c.r2, c.r1 + c.r2 AS r, p.p,
         regexp_split_to_array(c.ngram, '[ \t\n\x0B\f\r]+')[1] AS w1,
         regexp_split_to_array(c.ngram, '[ \t\n\x0B\f\r]+')[2] AS w2
  FROM counts c JOIN probs p ON c.r1 + c.r2 = p.r
)"""

# Expected rows of build_knowledge_base, as DuckDB SQL over the ngram_lines view.
BUILD_KNOWLEDGE_BASE_SQL = "WITH " + _SCORED_SQL + r"""
SELECT row_number() OVER (ORDER BY w1 NULLS FIRST, w2 NULLS FIRST, p DESC, ngram) AS position,
       ngram, p, p::VARCHAR::DECIMAL(38,20)::VARCHAR AS p_text
FROM scored"""

# Expected rows of divide_corpus.
DIVIDE_CORPUS_SQL = "WITH " + _CORPUS_RECORDS_SQL + "\nSELECT ngram, r1, r2 FROM counts"

# Expected rows of split_by_parity.
SPLIT_BY_PARITY_SQL = "WITH " + _CORPUS_RECORDS_SQL + r"""
SELECT row_id, ngram,
       CASE WHEN row_id % 2 = 1 THEN 0 ELSE occurrences END::BIGINT AS r1,
       CASE WHEN row_id % 2 = 1 THEN occurrences ELSE 0 END::BIGINT AS r2
FROM records"""

# Expected rows of held_out_pairs.
HELD_OUT_PAIRS_SQL = "WITH " + _CORPUS_RECORDS_SQL + r"""
SELECT ngram, 0 AS half, r1 + r2 AS r, r1 AS own, r2 AS other FROM counts WHERE r1 <> 0
UNION ALL
SELECT ngram, 1, r1 + r2, r2, r1 FROM counts WHERE r2 <> 0"""

# Expected row of corpus_size.
CORPUS_SIZE_SQL = "WITH " + _CORPUS_RECORDS_SQL + r"""
SELECT (SELECT coalesce(sum(occurrences), 0)::BIGINT FROM records) AS n_total,
       (SELECT count(*) FROM records) AS n_lines,
       (SELECT count(*) FROM counts WHERE r1 + r2 > 0) AS n_ngrams"""

# Expected rows of frequency_class_stats.
FREQUENCY_CLASS_STATS_SQL = "WITH " + _SCORED_SQL + r"""
SELECT r, n_ngrams, n_r, t_r, p FROM probs"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.ngram_counts(tables.corpus_lines(spark, tables_dir))


def build_knowledge_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out probability of every corpus n-gram, published in context order.

    Writes ``ngram TAB p_text`` text files and a positioned table to a new run
    folder; returns ``(position, ngram, p, p_text)``.
    """
    return kb.build_knowledge_base(_records(spark, tables_dir), new_run_dir(spark, "knowledge_base"))


def scan_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus exactly as stored: ``(row_id, line)`` with the declared schema."""
    return tables.corpus_lines(spark, tables_dir)


def parse_ngram_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records ``(row_id, ngram, year, occurrences, pages, books)``; a bad count fails."""
    return corpus.parse_ngram_records(tables.corpus_lines(spark, tables_dir))


def split_by_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's count in its half: ``(row_id, ngram, r1, r2)``."""
    return halves.split_by_parity(_records(spark, tables_dir))


def divide_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one: half counts per n-gram, also written as ``ngram TAB r1 TAB r2`` text."""
    counts = halves.half_counts(_records(spark, tables_dir))
    run = new_run_dir(spark, "divide_corpus")
    kept = stored(counts, f"{run}/counts")
    stages.write_stage_table(kept, f"{run}/counts_text", "counts")
    return kept


def held_out_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(ngram, half, r, own, other)`` for each half an n-gram occurs in."""
    return halves.held_out_pairs(halves.half_counts(_records(spark, tables_dir)))


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``n_total`` (all counts), ``n_lines`` and ``n_ngrams`` with a positive total."""
    records = _records(spark, tables_dir)
    per_ngram = (records.groupBy("ngram")
                 .agg(F.sum("occurrences").alias("total"), F.count(F.lit(1)).alias("lines")))
    return per_ngram.agg(
        F.coalesce(F.sum("total"), F.lit(0).cast("bigint")).alias("n_total"),
        F.coalesce(F.sum("lines"), F.lit(0).cast("bigint")).alias("n_lines"),
        F.count(F.when(F.col("total") > 0, True)).alias("n_ngrams"))


def frequency_class_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class r > 0: ``(r, n_ngrams, n_r, t_r, p)``."""
    counts = halves.half_counts(_records(spark, tables_dir))
    stats = stored(estimation.frequency_class_stats(counts), f"{new_run_dir(spark, 'classes')}/stats")
    return estimation.class_probabilities(stats).select("r", "n_ngrams", "n_r", "t_r", "p")
