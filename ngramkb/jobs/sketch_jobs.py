"""Approximate planning figures over the corpus: distinct n-grams per year, heavy
hitters, count quantiles and the number of contexts.

The SQL constants below state the exact values the estimates approximate;
they check the error bounds, not equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ngramkb.jobs.analysis_jobs import _TYPED_RECORDS_SQL
from ngramkb.jobs.corpus_jobs import _CORPUS_RECORDS_SQL
from ngramkb.operators import halves, sketches
from ngramkb.sources import corpus, tables

# Exact distinct n-grams per year (the value approx_distinct_ngrams_per_year estimates).
EXACT_DISTINCT_NGRAMS_PER_YEAR_SQL = "WITH " + _TYPED_RECORDS_SQL + r"""
SELECT year, count(DISTINCT ngram)::DOUBLE AS distinct_ngrams FROM typed WHERE year IS NOT NULL GROUP BY year"""

# Exact totals of every n-gram and the corpus total N (for approx_top_ngrams).
EXACT_NGRAM_TOTALS_SQL = "WITH " + _CORPUS_RECORDS_SQL + r"""
SELECT ngram, sum(occurrences)::BIGINT AS total, (SELECT sum(occurrences) FROM records)::BIGINT AS n_total
FROM records GROUP BY ngram"""

# Exact totals r of n-grams with r > 0 (for approx_class_quantiles).
EXACT_CLASS_TOTALS_SQL = "WITH " + _CORPUS_RECORDS_SQL + r"""
SELECT r1 + r2 AS r FROM counts WHERE r1 + r2 > 0"""

# Exact distinct n-grams and contexts (for approx_context_count).
EXACT_CONTEXT_COUNT_SQL = "WITH " + _CORPUS_RECORDS_SQL + r"""
SELECT count(DISTINCT ngram)::DOUBLE AS ngrams,
       count(DISTINCT (regexp_split_to_array(ngram, '[ \t\n\x0B\f\r]+')[1],
                       regexp_split_to_array(ngram, '[ \t\n\x0B\f\r]+')[2]))::DOUBLE AS contexts
FROM records"""


def approx_distinct_ngrams_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct n-grams per year (HyperLogLog++, 0.5% standard error)."""
    return sketches.distinct_ngrams_per_year(corpus.parse_ngram_records(tables.corpus_lines(spark, tables_dir)))


def approx_top_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every n-gram above 0.1% of all occurrences, with its estimated count."""
    return sketches.heavy_hitters(corpus.ngram_counts(tables.corpus_lines(spark, tables_dir)))


def approx_class_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and 0.999 of n-gram totals."""
    counts = halves.half_counts(corpus.ngram_counts(tables.corpus_lines(spark, tables_dir)))
    return sketches.count_quantiles(counts)


def approx_context_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated numbers of distinct n-grams and two-word contexts."""
    return sketches.distinct_contexts(corpus.ngram_counts(tables.corpus_lines(spark, tables_dir)))
