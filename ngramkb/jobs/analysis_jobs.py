"""Analyses of the corpus and of its knowledge base: contexts, classes, years and defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.jobs.corpus_jobs import _CORPUS_RECORDS_SQL, _SCORED_SQL
from ngramkb.operators import contexts, estimation, halves, profiling
from ngramkb.plans import knowledge_base as kb
from ngramkb.runtime import new_run_dir, stored
from ngramkb.sources import corpus, tables

# DuckDB reading of every corpus line into typed records, lenient except the count.
_TYPED_RECORDS_SQL = r"""
typed AS (
  SELECT row_id, f[1] AS ngram,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS occurrences,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS pages,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS books
  FROM (SELECT row_id, string_split(line, chr(9)) AS f FROM ngram_lines)
)"""

# Expected rows of conditional_probabilities, as DuckDB SQL over the ngram_lines view.
CONDITIONAL_PROBABILITIES_SQL = "WITH " + _SCORED_SQL + r"""
SELECT w1, w2, ngram, p,
       CASE WHEN sum(p) OVER (PARTITION BY w1, w2) = 0 THEN NULL
            ELSE p / sum(p) OVER (PARTITION BY w1, w2) END AS p_cond
FROM scored"""

# Expected rows of top_continuations.
TOP_CONTINUATIONS_SQL = "WITH " + _SCORED_SQL + r"""
SELECT w1, w2, ngram, p, rank::INTEGER AS rank FROM (
  SELECT w1, w2, ngram, p, row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC, ngram) AS rank
  FROM scored) WHERE rank <= 5"""

# Expected rows of context_stats.
CONTEXT_STATS_SQL = "WITH " + _SCORED_SQL + r"""
SELECT w1, w2, count(*) AS n_ngrams, sum(r)::BIGINT AS occurrences, sum(p) AS mass, max(p) AS max_p,
       count(*) FILTER (WHERE p = 0) AS zero_p
FROM scored GROUP BY w1, w2"""

# Expected rows of context_entropy.
CONTEXT_ENTROPY_SQL = "WITH " + _SCORED_SQL + r""", cond AS (
  SELECT w1, w2, p / sum(p) OVER (PARTITION BY w1, w2) AS q, sum(p) OVER (PARTITION BY w1, w2) AS s FROM scored
)
SELECT w1, w2, count(*) FILTER (WHERE q > 0) AS n_positive,
       coalesce(-sum(q * log2(q)) FILTER (WHERE q > 0), 0) + 0.0 AS entropy
FROM cond WHERE s > 0 GROUP BY w1, w2"""

# Expected rows of largest_contexts.
LARGEST_CONTEXTS_SQL = "WITH " + _SCORED_SQL + r"""
SELECT rank::INTEGER AS rank, w1, w2, n_ngrams, occurrences FROM (
  SELECT w1, w2, count(*) AS n_ngrams, sum(r)::BIGINT AS occurrences,
         row_number() OVER (ORDER BY count(*) DESC, sum(r) DESC, w1 NULLS FIRST, w2 NULLS FIRST) AS rank
  FROM scored GROUP BY w1, w2) WHERE rank <= 20"""

# Expected row of knowledge_base_summary.
KNOWLEDGE_BASE_SUMMARY_SQL = "WITH " + _SCORED_SQL + r"""
SELECT (SELECT count(*) FROM ngram_lines) AS lines, count(*) AS ngrams, sum(r)::BIGINT AS n_total,
       count(DISTINCT r) AS classes, max(r) AS largest_r, count(*) FILTER (WHERE p = 0) AS zero_p,
       coalesce(sum(p), 0.0) AS mass
FROM scored"""

# Expected rows of count_of_counts.
COUNT_OF_COUNTS_SQL = "WITH " + _CORPUS_RECORDS_SQL + r""", k AS (
  SELECT r1 + r2 AS c, 0 AS kind FROM counts UNION ALL SELECT r1, 1 FROM counts UNION ALL SELECT r2, 2 FROM counts
)
SELECT c, count(*) FILTER (WHERE kind = 0) AS n_total, count(*) FILTER (WHERE kind = 1) AS n_half1,
       count(*) FILTER (WHERE kind = 2) AS n_half2
FROM k WHERE c > 0 GROUP BY c"""

# Expected rows of deleted_estimation_classes.
DELETED_ESTIMATION_CLASSES_SQL = "WITH " + _CORPUS_RECORDS_SQL + r""", pairs AS (
  SELECT r1 AS own, r2 AS other FROM counts WHERE r1 <> 0
  UNION ALL SELECT r2, r1 FROM counts WHERE r2 <> 0
), total AS (SELECT coalesce(sum(r1 + r2), 0)::BIGINT AS n_total FROM counts)
SELECT own AS r, sum(other)::BIGINT AS t_r, count(*) AS n_r,
       sum(other)::BIGINT::DOUBLE / (any_value(n_total)::DOUBLE * count(*)::DOUBLE) AS p
FROM pairs, total GROUP BY own"""

# Expected rows of corpus_line_profile.
CORPUS_LINE_PROFILE_SQL = r"""
WITH t AS (SELECT row_id, line, string_split(line, chr(9)) AS f FROM ngram_lines),
d AS (SELECT row_id, line, any_value(f) AS f, count(*) AS copies FROM t GROUP BY row_id, line),
k AS (
  SELECT 'fields_3' AS kind, sum(copies) FILTER (WHERE len(f) = 3) AS n FROM d
  UNION ALL SELECT 'fields_4', sum(copies) FILTER (WHERE len(f) = 4) FROM d
  UNION ALL SELECT 'fields_5', sum(copies) FILTER (WHERE len(f) = 5) FROM d
  UNION ALL SELECT 'fields_6_plus', sum(copies) FILTER (WHERE len(f) >= 6) FROM d
  UNION ALL SELECT 'bad_year', sum(copies) FILTER (WHERE NOT coalesce(regexp_full_match(f[2], '[+-]?[0-9]+'), false)) FROM d
  UNION ALL SELECT 'padded_count', sum(copies) FILTER (WHERE coalesce(regexp_matches(f[3], '^[+-]') OR regexp_matches(f[3], '^0[0-9]'), false)) FROM d
  UNION ALL SELECT 'not_three_words', sum(copies) FILTER (WHERE NOT coalesce(regexp_full_match(f[1], '[^ ]+ [^ ]+ [^ ]+'), false)) FROM d
  UNION ALL SELECT 'empty_ngram', sum(copies) FILTER (WHERE f[1] = '') FROM d
  UNION ALL SELECT 'repeated_row', sum(copies - 1) FROM d
)
SELECT kind, coalesce(n, 0)::BIGINT AS lines FROM k"""

# Expected rows of repeated_corpus_lines.
REPEATED_CORPUS_LINES_SQL = r"""
SELECT row_id, line, count(*) AS copies FROM ngram_lines GROUP BY row_id, line HAVING count(*) > 1"""

# Expected rows of yearly_totals.
YEARLY_TOTALS_SQL = "WITH " + _TYPED_RECORDS_SQL + r"""
SELECT year, count(*) AS lines, sum(occurrences)::BIGINT AS occurrences, sum(pages)::BIGINT AS pages,
       sum(books)::BIGINT AS books, count(DISTINCT ngram) AS ngrams
FROM typed GROUP BY year"""

# Expected rows of ngram_year_span.
NGRAM_YEAR_SPAN_SQL = "WITH " + _TYPED_RECORDS_SQL + r"""
SELECT ngram, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS years,
       sum(occurrences)::BIGINT AS occurrences
FROM typed GROUP BY ngram"""

# Expected rows of top_ngrams_per_year.
TOP_NGRAMS_PER_YEAR_SQL = "WITH " + _TYPED_RECORDS_SQL + r""", per AS (
  SELECT year, ngram, sum(occurrences)::BIGINT AS occurrences FROM typed WHERE year IS NOT NULL GROUP BY 1, 2
)
SELECT year, rank::INTEGER AS rank, ngram, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY occurrences DESC, ngram) AS rank FROM per
) WHERE rank <= 10"""

# Expected rows of knowledge_base_by_year_range (years 1900 to 2000).
KNOWLEDGE_BASE_BY_YEAR_RANGE_SQL = "WITH " + _TYPED_RECORDS_SQL + r""", counts AS (
  SELECT ngram,
         sum(CASE WHEN row_id % 2 = 1 THEN 0 ELSE occurrences END)::BIGINT AS r1,
         sum(CASE WHEN row_id % 2 = 1 THEN occurrences ELSE 0 END)::BIGINT AS r2
  FROM typed WHERE year BETWEEN 1900 AND 2000 GROUP BY ngram
), stats AS (
  SELECT r1 + r2 AS r, sum((r1 <> 0)::BIGINT + (r2 <> 0)::BIGINT)::BIGINT AS n_r,
         sum(CASE WHEN r1 <> 0 THEN r2 ELSE 0 END + CASE WHEN r2 <> 0 THEN r1 ELSE 0 END)::BIGINT AS t_r
  FROM counts GROUP BY 1 HAVING n_r > 0
), total AS (SELECT coalesce(sum(r1 + r2), 0)::BIGINT AS n_total FROM counts),
probs AS (SELECT r, t_r::DOUBLE / (n_total::DOUBLE * n_r::DOUBLE) AS p FROM stats, total),
scored AS (
  SELECT c.ngram, p.p, regexp_split_to_array(c.ngram, '[ \t\n\x0B\f\r]+')[1] AS w1,
         regexp_split_to_array(c.ngram, '[ \t\n\x0B\f\r]+')[2] AS w2
  FROM counts c JOIN probs p ON c.r1 + c.r2 = p.r
)
SELECT row_number() OVER (ORDER BY w1 NULLS FIRST, w2 NULLS FIRST, p DESC, ngram) AS position, ngram, p
FROM scored"""

# Expected rows of good_turing_classes.
GOOD_TURING_CLASSES_SQL = "WITH " + _SCORED_SQL + r"""
SELECT a.r, a.n_ngrams, (a.r + 1)::DOUBLE * coalesce(b.n_ngrams, 0)::DOUBLE / a.n_ngrams AS r_star,
       ((a.r + 1)::DOUBLE * coalesce(b.n_ngrams, 0)::DOUBLE / a.n_ngrams) / (SELECT n_total FROM total)::DOUBLE
         AS p_good_turing,
       a.p AS p_held_out
FROM probs a LEFT JOIN probs b ON b.r = a.r + 1"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.ngram_counts(tables.corpus_lines(spark, tables_dir))


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.parse_ngram_records(tables.corpus_lines(spark, tables_dir))


def corpus_estimate(spark: SparkSession, tables_dir: str, job: str) -> kb.Estimate:
    """Stored counts and class table of the corpus, and its scored n-grams (lazy)."""
    return kb.estimate_from_records(_records(spark, tables_dir), new_run_dir(spark, job))


def conditional_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each n-gram's p as a share of its context's mass: ``(w1, w2, ngram, p, p_cond)``."""
    return contexts.conditional_probabilities(corpus_estimate(spark, tables_dir, "conditional").scored)


def top_continuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five likeliest n-grams of every context, ranked."""
    return contexts.top_continuations(corpus_estimate(spark, tables_dir, "top_continuations").scored, 5)


def context_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per context: n-grams, occurrences, mass, largest p and zero-p n-grams."""
    return contexts.context_stats(corpus_estimate(spark, tables_dir, "context_stats").scored)


def context_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy in bits of each context's conditional distribution."""
    return contexts.context_entropy(corpus_estimate(spark, tables_dir, "context_entropy").scored)


def largest_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty contexts with the most distinct continuations."""
    return contexts.largest_contexts(corpus_estimate(spark, tables_dir, "largest_contexts").scored, 20)


def knowledge_base_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of sizes, classes, zero-probability share and total mass."""
    est = corpus_estimate(spark, tables_dir, "summary")
    return contexts.knowledge_base_summary(est.classes, tables.corpus_lines(spark, tables_dir))


def count_of_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many n-grams occur exactly c times, in total and in each half."""
    return contexts.count_of_counts(halves.half_counts(_records(spark, tables_dir)))


def deleted_estimation_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The textbook class table, classed by the count in one half."""
    return estimation.deleted_estimation(halves.half_counts(_records(spark, tables_dir)))


def corpus_line_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per defect kind of the corpus lines."""
    return profiling.line_profile(tables.corpus_lines(spark, tables_dir))


def repeated_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stored more than once, with their number of copies."""
    return profiling.repeated_records(tables.corpus_lines(spark, tables_dir))


def yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, occurrences, pages, books and distinct n-grams per year."""
    return profiling.yearly_totals(_typed(spark, tables_dir))


def ngram_year_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year, distinct years and occurrences per n-gram."""
    return profiling.ngram_year_span(_typed(spark, tables_dir))


def top_ngrams_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent n-grams of each year."""
    return profiling.top_ngrams_per_year(_typed(spark, tables_dir), 10)


def knowledge_base_by_year_range(spark: SparkSession, tables_dir: str,
                                 first_year: int = 1900, last_year: int = 2000) -> DataFrame:
    """Knowledge base of the lines dated within a span of years (default 1900 to 2000)."""
    typed = _typed(spark, tables_dir)
    in_span = typed.where(F.col("year").between(first_year, last_year))
    run = new_run_dir(spark, "knowledge_base_by_year_range")
    est = kb.estimate_from_records(in_span.select("row_id", "ngram", "occurrences"), run)
    return kb.publish(est.scored, run).select("position", "ngram", "p")


def good_turing_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per frequency class: Good-Turing adjusted count and probability beside the held-out p."""
    counts = halves.half_counts(_records(spark, tables_dir))
    stats = stored(estimation.frequency_class_stats(counts), f"{new_run_dir(spark, 'good_turing')}/stats")
    return estimation.good_turing_classes(stats)
