"""Streaming jobs run to the end of what has arrived, returning their final tables.

The feed (``line_feed``) and the requests (``prediction_requests``) are read
with ``readStream`` from the tables folder. A table may be one file or a folder
of part files, which are in no order of arrival, so all that has arrived makes
one micro-batch. Each job writes to a new run folder with its own checkpoint and
returns what its exactly-once sinks hold once the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.jobs.request_jobs import (INGEST_FEED_LINES_SQL, PREDICT_NEXT_WORDS_SQL, _SUGGEST_SQL,
                                       corpus_scored)
from ngramkb.jobs.stage_jobs import _COUNT_LINES_SQL
from ngramkb.operators.feed import FEED_OUTPUT
from ngramkb.runtime import new_run_dir, stored
from ngramkb.sources import stages, tables
from ngramkb.sources.batches import write_counts
from ngramkb.streaming import feed_streams as fs

_FIRST_SQL = r"""
first AS (
  SELECT source, row_id, line, event_time, ingest_time AS first_ingest, deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY source, row_id
                                 ORDER BY ingest_time, line NULLS FIRST, event_time NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY source, row_id) AS deliveries
    FROM line_feed) WHERE rn = 1
), valid AS (
  SELECT source, row_id, event_time, first_ingest, f[1] AS ngram, TRY_CAST(f[3] AS BIGINT) AS occurrences
  FROM (SELECT *, string_split(line, chr(9)) AS f FROM first)
  WHERE line IS NOT NULL AND len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
), halves AS (
  SELECT ngram, sum(CASE WHEN row_id % 2 = 1 THEN 0 ELSE occurrences END)::BIGINT AS r1,
         sum(CASE WHEN row_id % 2 = 1 THEN occurrences ELSE 0 END)::BIGINT AS r2
  FROM valid GROUP BY ngram
)"""

# Expected rows of stream_quarantine_feed: the same rows as the batch validation.
STREAM_QUARANTINE_FEED_SQL = INGEST_FEED_LINES_SQL

# Expected rows of stream_dedup_feed.
STREAM_DEDUP_FEED_SQL = "WITH " + _FIRST_SQL + r"""
SELECT source, row_id, line, event_time, first_ingest, deliveries FROM first"""

# Expected rows of stream_half_counts.
STREAM_HALF_COUNTS_SQL = "WITH " + _FIRST_SQL + "\nSELECT ngram, r1, r2 FROM halves"

# Expected rows of stream_class_probabilities.
STREAM_CLASS_PROBABILITIES_SQL = "WITH " + _FIRST_SQL + r""", stats AS (
  SELECT r1 + r2 AS r, sum((r1 <> 0)::BIGINT + (r2 <> 0)::BIGINT)::BIGINT AS n_r,
         sum(CASE WHEN r1 <> 0 THEN r2 ELSE 0 END + CASE WHEN r2 <> 0 THEN r1 ELSE 0 END)::BIGINT AS t_r
  FROM halves GROUP BY 1 HAVING n_r > 0
), total AS (SELECT coalesce(sum(r1 + r2), 0)::BIGINT AS n_total FROM halves)
SELECT r, t_r, n_r, t_r::DOUBLE / (n_total::DOUBLE * n_r::DOUBLE) AS p FROM stats, total"""

# Expected rows of stream_upsert_counts.
STREAM_UPSERT_COUNTS_SQL = "WITH " + _FIRST_SQL + ", " + _COUNT_LINES_SQL + r"""
SELECT ngram, sum(r1)::BIGINT AS r1, sum(r2)::BIGINT AS r2
FROM (SELECT ngram, r1, r2 FROM count_rows UNION ALL SELECT ngram, r1, r2 FROM halves) GROUP BY ngram"""

# Expected rows of stream_windowed_counts: records in arrival order, each judged
# against the largest event time of strictly earlier arrivals.
STREAM_WINDOWED_COUNTS_SQL = "WITH " + _FIRST_SQL + r""", ev AS (
  SELECT first_ingest, epoch_us(event_time) AS us, event_time, ngram, occurrences FROM valid
  WHERE event_time IS NOT NULL
), per AS (SELECT first_ingest, max(us) AS mx FROM ev GROUP BY 1),
marks AS (SELECT first_ingest, max(mx) OVER (ORDER BY first_ingest ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM per)
SELECT make_timestamp((us // 3600000000) * 3600000000) AS window_start, ngram,
       sum(occurrences)::BIGINT AS occurrences, count(*) AS records
FROM ev JOIN marks USING (first_ingest)
WHERE mark IS NULL OR us >= mark - 7200000000
GROUP BY 1, 2"""

# Expected rows of stream_suggestions: the batch suggestions.
STREAM_SUGGESTIONS_SQL = PREDICT_NEXT_WORDS_SQL

# Expected rows of stream_hourly_hit_rate.
STREAM_HOURLY_HIT_RATE_SQL = "WITH " + _SUGGEST_SQL + r""", outcome AS (
  SELECT r.request_id, make_timestamp((epoch_us(r.request_time) // 3600000000) * 3600000000) AS window_start,
         count(s.word) > 0 AS answered,
         coalesce(bool_or(s.word = regexp_replace(r.typed_word, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), false) AS hit
  FROM req r LEFT JOIN sugg s ON s.request_id = r.request_id
  WHERE r.typed_word IS NOT NULL GROUP BY r.request_id, window_start
)
SELECT window_start, count(*) AS requests, count(*) FILTER (WHERE answered) AS answered,
       count(*) FILTER (WHERE hit) AS hits, (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS hit_rate
FROM outcome GROUP BY window_start"""


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.table_stream(spark, tables.table_path(tables_dir, "line_feed"), fs.FEED_SCHEMA)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.table_stream(spark, tables.table_path(tables_dir, "prediction_requests"), fs.REQUEST_SCHEMA)


def stream_quarantine_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed lines appended as typed records, bad lines to a quarantine, from the stream."""
    records, quarantine = fs.quarantine_feed(_feed(spark, tables_dir), new_run_dir(spark, "stream_quarantine"))
    good = fs.appended(spark, records, fs.RECORD_SCHEMA).withColumn("reason", F.lit(None).cast("string"))
    bad = fs.appended(spark, quarantine, fs.QUARANTINE_SCHEMA)
    nulls = [F.lit(None).cast(t).alias(c) for c, t in
             [("ngram", "string"), ("year", "int"), ("occurrences", "bigint"), ("pages", "bigint"), ("books", "bigint")]]
    bad = bad.select("ingest_time", "source", "row_id", *nulls, "reason")
    return good.select(*FEED_OUTPUT).unionByName(bad.select(*FEED_OUTPUT))


def stream_dedup_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed record with its first delivery and number of deliveries."""
    return fs.dedup_feed(_feed(spark, tables_dir), new_run_dir(spark, "stream_dedup")).select(
        "source", "row_id", "line", "event_time", "first_ingest", "deliveries")


def stream_half_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running half counts per n-gram from first deliveries of valid feed lines."""
    return fs.half_counts_stream(_feed(spark, tables_dir), new_run_dir(spark, "stream_half_counts"))


def stream_class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class table restated after every feed batch; returns the latest."""
    return fs.class_probability_stream(_feed(spark, tables_dir), new_run_dir(spark, "stream_classes"))


def stream_upsert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored counts snapshot with every feed batch merged in once."""
    run = new_run_dir(spark, "stream_upsert_counts")
    write_counts(stages.parse_count_lines(tables.count_lines(spark, tables_dir)), f"{run}/snapshot")
    return fs.upsert_counts_stream(_feed(spark, tables_dir), f"{run}/snapshot", run)


def stream_windowed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly occurrence totals per n-gram by event time, late records left out."""
    closed, still_open = fs.windowed_counts_stream(_feed(spark, tables_dir), new_run_dir(spark, "stream_windows"))
    return closed.unionByName(still_open)


def _serving_table(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    best = fs.best_for_serving(corpus_scored(spark, tables_dir, "serving"))
    return stored(best, f"{run}/best_continuations")


def stream_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions for requests as they arrive, from the published knowledge base."""
    run = new_run_dir(spark, "stream_suggestions")
    path = fs.suggestions_stream(_requests(spark, tables_dir), _serving_table(spark, tables_dir, run), run)
    return fs.appended(spark, path, fs.SUGGESTION_SCHEMA)


def stream_hourly_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, answered requests, hits and hit rate per UTC hour of the request stream."""
    run = new_run_dir(spark, "stream_hourly_hit_rate")
    hourly = fs.hourly_hit_rate_stream(_requests(spark, tables_dir), _serving_table(spark, tables_dir, run), run)
    return hourly.select("window_start", "requests", "answered", "hits",
                         (F.col("hits") / F.col("requests")).alias("hit_rate"))
