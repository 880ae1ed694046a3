"""Jobs over prediction requests and the live feed: suggestions, their quality,
demand for contexts, feed validation and feed lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.jobs.corpus_jobs import _SCORED_SQL
from ngramkb.operators import feed, prediction
from ngramkb.plans import knowledge_base as kb
from ngramkb.runtime import new_run_dir
from ngramkb.sources import corpus, tables

_TRIM = r"regexp_replace({x}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"
_PIECES = r"regexp_split_to_array(" + _TRIM + r", '[ \t\n\x0B\f\r]+')"

_SUGGEST_SQL = _SCORED_SQL + r""", tri AS (
  SELECT ngram, p, """ + _PIECES.format(x="ngram") + r""" AS pc FROM scored
), best AS (
  SELECT pc[1] AS w1, pc[2] AS w2, pc[3] AS word, ngram, p,
         row_number() OVER (PARTITION BY pc[1], pc[2] ORDER BY p DESC, ngram) AS rank
  FROM tri WHERE len(pc) = 3 AND p > 0
), req AS (
  SELECT request_id, request_time, typed_word, context, """ + _PIECES.format(x="context") + r""" AS pc
  FROM prediction_requests
), sugg AS (
  SELECT r.request_id, b.rank::INTEGER AS rank, b.word, b.ngram, b.p
  FROM req r JOIN best b ON len(r.pc) = 2 AND r.context IS NOT NULL AND r.pc[1] = b.w1 AND r.pc[2] = b.w2
  WHERE b.rank <= 3
)"""

# Expected rows of predict_next_words, as DuckDB SQL over the table views.
PREDICT_NEXT_WORDS_SQL = "WITH " + _SUGGEST_SQL + "\nSELECT request_id, rank, word, ngram, p FROM sugg"

# Expected rows of prediction_hit_rate.
PREDICTION_HIT_RATE_SQL = "WITH " + _SUGGEST_SQL + r""", outcome AS (
  SELECT r.request_id, (r.request_time AT TIME ZONE 'UTC')::DATE AS day,
         count(s.word) > 0 AS answered,
         coalesce(bool_or(s.word = """ + _TRIM.format(x="r.typed_word") + r"""), false) AS hit
  FROM req r LEFT JOIN sugg s ON s.request_id = r.request_id
  WHERE r.typed_word IS NOT NULL GROUP BY r.request_id, day
)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE answered) AS answered,
       count(*) FILTER (WHERE hit) AS hits, (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS hit_rate
FROM outcome GROUP BY day"""

# Expected rows of unseen_context_requests.
UNSEEN_CONTEXT_REQUESTS_SQL = "WITH " + _SUGGEST_SQL + r""", known AS (
  SELECT DISTINCT pc[1] AS w1, pc[2] AS w2 FROM tri WHERE len(pc) = 3
)
SELECT array_to_string(pc, ' ') AS context, count(*) AS requests, min(request_time) AS first_seen
FROM req WHERE context IS NOT NULL AND len(pc) = 2
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.w1 = req.pc[1] AND k.w2 = req.pc[2])
GROUP BY 1"""

# Expected rows of popular_request_contexts.
POPULAR_REQUEST_CONTEXTS_SQL = r"""
WITH n AS (
  SELECT date_trunc('week', request_time AT TIME ZONE 'UTC')::DATE AS week_start,
         array_to_string(""" + _PIECES.format(x="context") + r""", ' ') AS context
  FROM prediction_requests WHERE context IS NOT NULL
), per AS (
  SELECT week_start, context, count(*) AS requests FROM n WHERE context <> '' GROUP BY 1, 2
)
SELECT week_start, rank::INTEGER AS rank, context, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY requests DESC, context) AS rank FROM per
) WHERE rank <= 20"""

# Expected rows of ingest_feed_lines.
INGEST_FEED_LINES_SQL = r"""
WITH t AS (
  SELECT ingest_time, source, row_id, line, string_split(line, chr(9)) AS f FROM line_feed
), v AS (
  SELECT *, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS cnt,
         CASE WHEN line IS NULL THEN 'null_line' WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'bad_count'
         END AS reason
  FROM t
)
SELECT ingest_time, source, row_id,
       CASE WHEN reason IS NULL THEN f[1] END AS ngram,
       CASE WHEN reason IS NULL AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
       CASE WHEN reason IS NULL THEN cnt END AS occurrences,
       CASE WHEN reason IS NULL AND regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS pages,
       CASE WHEN reason IS NULL AND regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS books,
       reason
FROM v"""

# Expected rows of feed_lateness_by_source.
FEED_LATENESS_BY_SOURCE_SQL = r"""
WITH first AS (
  SELECT source, row_id, ingest_time AS ingest, event_time FROM (
    SELECT *, row_number() OVER (PARTITION BY source, row_id
                                 ORDER BY ingest_time, line NULLS FIRST, event_time NULLS FIRST) AS rn
    FROM line_feed) WHERE rn = 1
), lags AS (
  SELECT source, (ingest AT TIME ZONE 'UTC')::DATE AS day,
         (epoch_us(ingest) - epoch_us(event_time)) / 1000000.0 AS lag
  FROM first WHERE event_time IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, day ORDER BY lag) AS rn,
         count(*) OVER (PARTITION BY source, day) AS n FROM lags
)
SELECT source, day, count(*) AS records, count(*) FILTER (WHERE lag > 3600) AS late_1h,
       max(lag) AS max_lag_s, min(lag) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99_lag_s
FROM ranked GROUP BY source, day"""


def corpus_scored(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The corpus knowledge base ``(ngram, r1, r2, r, p)`` with stored counts and classes."""
    records = corpus.ngram_counts(tables.corpus_lines(spark, tables_dir))
    return kb.estimate_from_records(records, new_run_dir(spark, job)).scored


def predict_next_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three likeliest next words for each two-word request context."""
    return prediction.predict_next_words(tables.prediction_requests(spark, tables_dir),
                                         corpus_scored(spark, tables_dir, "predict_next_words"))


def prediction_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of requests whose typed word was among the suggestions."""
    return prediction.daily_hit_rate(tables.prediction_requests(spark, tables_dir),
                                     corpus_scored(spark, tables_dir, "prediction_hit_rate"))


def unseen_context_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested two-word contexts that no knowledge-base trigram continues."""
    return prediction.unseen_contexts(tables.prediction_requests(spark, tables_dir),
                                      corpus_scored(spark, tables_dir, "unseen_context_requests"))


def popular_request_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most requested contexts of each week."""
    return prediction.popular_contexts(tables.prediction_requests(spark, tables_dir), 20)


def ingest_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records for valid feed lines, a quarantine with reasons for the rest.

    Both tables are written to a new run folder; returns their union, one row
    per feed row.
    """
    run = new_run_dir(spark, "ingest_feed_lines")
    checked = feed.validate_feed_lines(tables.line_feed(spark, tables_dir))
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(f"{run}/records")
    (checked.where(F.col("reason").isNotNull()).select("ingest_time", "source", "row_id", "reason")
     .write.mode("errorifexists").parquet(f"{run}/quarantine"))
    records = spark.read.parquet(f"{run}/records").withColumn("reason", F.lit(None).cast("string"))
    quarantine = spark.read.parquet(f"{run}/quarantine")
    nulls = {c: F.lit(None).cast(t) for c, t in
             [("ngram", "string"), ("year", "int"), ("occurrences", "bigint"), ("pages", "bigint"), ("books", "bigint")]}
    quarantine = quarantine.select("ingest_time", "source", "row_id", *[v.alias(k) for k, v in nulls.items()], "reason")
    return records.select(*feed.FEED_OUTPUT).unionByName(quarantine.select(*feed.FEED_OUTPUT))


def feed_lateness_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and UTC day: records, late records, largest and 99th-percentile lag."""
    return feed.lateness_by_source(tables.line_feed(spark, tables_dir))
