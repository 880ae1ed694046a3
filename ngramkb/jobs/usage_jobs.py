"""Jobs that compare estimators, smooth them, follow n-grams over time and publish for lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ngramkb.jobs.analysis_jobs import _TYPED_RECORDS_SQL, corpus_estimate
from ngramkb.jobs.corpus_jobs import _CORPUS_RECORDS_SQL, _SCORED_SQL
from ngramkb.operators import estimation, kneser_ney, usage
from ngramkb.plans import serving
from ngramkb.runtime import new_run_dir
from ngramkb.sources import corpus, tables

# Words of an n-gram, ignoring whitespace at its ends.
_WORDS_SQL = r"""regexp_split_to_array(trim(ngram, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                          '[ \t\n\x0B\f\r]+')"""

# Expected rows of kneser_ney_model, as DuckDB SQL over the ngram_lines view.
KNESER_NEY_MODEL_SQL = "WITH " + _CORPUS_RECORDS_SQL + r""", t AS (
  SELECT w[1] AS a, w[2] AS b, w[3] AS c, sum(occurrences)::DOUBLE AS n
  FROM (SELECT """ + _WORDS_SQL + r""" AS w, occurrences FROM records) WHERE len(w) = 3 GROUP BY ALL HAVING n <> 0
), ab AS (SELECT a, b, sum(n) AS c_ab, count(*) AS f_ab FROM t GROUP BY a, b),
bc AS (SELECT b, c, count(*) AS m_bc FROM t GROUP BY b, c),
b AS (SELECT b, sum(m_bc) AS m_b, count(*) AS f_b FROM bc GROUP BY b),
c AS (SELECT c, count(*) / (SELECT count(*) FROM bc) AS p1 FROM bc GROUP BY c),
low AS (
  SELECT b, c, p1, 0.75::DOUBLE * f_b / m_b AS backoff2, (m_bc - 0.75::DOUBLE) / m_b + 0.75::DOUBLE * f_b / m_b * p1 AS p2
  FROM bc JOIN b USING (b) JOIN c USING (c)
)
SELECT a AS w1, b AS w2, c AS w3, (n - 0.75::DOUBLE) / c_ab + 0.75::DOUBLE * f_ab / c_ab * p2 AS p3, p2, p1,
       0.75::DOUBLE * f_ab / c_ab AS backoff3, backoff2
FROM t JOIN ab USING (a, b) JOIN low USING (b, c)"""

# Expected rows of held_out_log_likelihood.
HELD_OUT_LOG_LIKELIHOOD_SQL = "WITH " + _SCORED_SQL + r""", own AS (
  SELECT r1 AS r, r2 AS other FROM counts WHERE r1 <> 0 UNION ALL SELECT r2, r1 FROM counts WHERE r2 <> 0
), classes AS (
  SELECT 'total' AS estimator, r, p FROM probs
  UNION ALL SELECT 'half', r, sum(other)::DOUBLE / ((SELECT n_total FROM total)::DOUBLE * count(*)) FROM own GROUP BY r
), held AS (
  SELECT 'total' AS estimator, r1 + r2 AS r, r2 FROM counts WHERE r2 > 0
  UNION ALL SELECT 'half', r1, r2 FROM counts WHERE r2 > 0
), sums AS (SELECT estimator, r, count(*) AS ngrams, sum(r2)::BIGINT AS held_out FROM held GROUP BY ALL)
SELECT estimator, r, ngrams, held_out, p, CASE WHEN p > 0 THEN held_out * ln(p) END AS log_likelihood
FROM sums LEFT JOIN classes USING (estimator, r)"""

# Expected rows of collocations_by_decade.
COLLOCATIONS_BY_DECADE_SQL = "WITH " + _TYPED_RECORDS_SQL + r""", pairs AS (
  SELECT (floor(year / 10) * 10)::INTEGER AS decade, w[1] AS w1, w[2] AS w2, sum(occurrences)::DOUBLE AS o
  FROM (SELECT year, occurrences, """ + _WORDS_SQL + r""" AS w FROM typed WHERE year IS NOT NULL)
  WHERE len(w) = 3 GROUP BY ALL HAVING o > 0
), m AS (
  SELECT *, sum(o) OVER (PARTITION BY decade, w1) AS a, sum(o) OVER (PARTITION BY decade, w2) AS b,
         sum(o) OVER (PARTITION BY decade) AS n FROM pairs
), cells AS (
  SELECT *, [o, a - o, b - o, n - a - b + o] AS k, [a * b / n, a * (n - b) / n, (n - a) * b / n, (n - a) * (n - b) / n] AS e
  FROM m
)
SELECT decade, w1, w2, o::BIGINT AS occurrences, a * b / n AS expected,
       2 * list_sum([CASE WHEN k[i] > 0 THEN k[i] * ln(k[i] / e[i]) ELSE 0 END FOR i IN [1, 2, 3, 4]]) AS llr
FROM cells"""

# Expected rows of ngram_frequency_series.
NGRAM_FREQUENCY_SERIES_SQL = "WITH " + _TYPED_RECORDS_SQL + r""", used AS (
  SELECT ngram, year, sum(occurrences)::BIGINT AS occurrences FROM typed WHERE year IS NOT NULL GROUP BY ALL
  HAVING sum(occurrences) > 0
), years AS (SELECT year, sum(occurrences) AS total FROM used GROUP BY year),
shares AS (SELECT ngram, year, occurrences, occurrences / total AS share FROM used JOIN years USING (year)),
near AS (SELECT a.year, count(*) AS n FROM years a JOIN years b ON abs(a.year - b.year) <= 3 GROUP BY a.year)
SELECT ngram, year, occurrences, share,
       sum(share) OVER (PARTITION BY ngram ORDER BY year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) / n AS smoothed
FROM shares JOIN near USING (year)"""


def kneser_ney_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed next-word probabilities that leave room for words never seen in a context."""
    records = corpus.ngram_counts(tables.corpus_lines(spark, tables_dir))
    return kneser_ney.kneser_ney(records, new_run_dir(spark, "kneser_ney"))


def held_out_log_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, how well the published and the textbook estimate explain the held-out half."""
    estimate = corpus_estimate(spark, tables_dir, "log_likelihood")
    return estimation.held_out_log_likelihood(estimate.counts, estimate.classes)


def collocations_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs of each decade with their log-likelihood ratio against chance."""
    typed = corpus.parse_ngram_records(tables.corpus_lines(spark, tables_dir))
    return usage.collocations_by_decade(typed, new_run_dir(spark, "collocations"))


def ngram_frequency_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each n-gram's share of every year's occurrences, raw and smoothed over seven years."""
    typed = corpus.parse_ngram_records(tables.corpus_lines(spark, tables_dir))
    return usage.frequency_series(typed, new_run_dir(spark, "frequency_series"))


def knowledge_base_by_first_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The knowledge base published in folders by first word, as read back from them."""
    estimate = corpus_estimate(spark, tables_dir, "by_first_word")
    return serving.publish_by_first_word(estimate.scored, f"{new_run_dir(spark, 'by_first_word')}/published")
