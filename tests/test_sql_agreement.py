"""Every job with a SQL statement of its result agrees with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import duck_over, normalize
from ngramkb.jobs import (analysis_jobs, corpus_jobs, request_jobs, snapshot_jobs, stage_jobs, stream_jobs,
                          text_jobs)

CASES = [
    (corpus_jobs, "build_knowledge_base", "BUILD_KNOWLEDGE_BASE_SQL"),
    (corpus_jobs, "split_by_parity", "SPLIT_BY_PARITY_SQL"),
    (corpus_jobs, "divide_corpus", "DIVIDE_CORPUS_SQL"),
    (corpus_jobs, "held_out_pairs", "HELD_OUT_PAIRS_SQL"),
    (corpus_jobs, "corpus_size", "CORPUS_SIZE_SQL"),
    (corpus_jobs, "frequency_class_stats", "FREQUENCY_CLASS_STATS_SQL"),
    (stage_jobs, "read_count_stage", "READ_COUNT_STAGE_SQL"),
    (stage_jobs, "read_class_stage", "READ_CLASS_STAGE_SQL"),
    (stage_jobs, "stage_round_trip", "STAGE_ROUND_TRIP_SQL"),
    (stage_jobs, "context_words", "CONTEXT_WORDS_SQL"),
    (stage_jobs, "calc_class_probabilities", "CALC_CLASS_PROBABILITIES_SQL"),
    (stage_jobs, "join_results", "JOIN_RESULTS_SQL"),
    (stage_jobs, "sort_knowledge_base", "SORT_KNOWLEDGE_BASE_SQL"),
    (stage_jobs, "knowledge_base_from_counts", "KNOWLEDGE_BASE_FROM_COUNTS_SQL"),
    (text_jobs, "knowledge_base_from_documents", "KNOWLEDGE_BASE_FROM_DOCUMENTS_SQL"),
    (text_jobs, "knowledge_base_from_pages", "KNOWLEDGE_BASE_FROM_PAGES_SQL"),
    (text_jobs, "bigram_knowledge_base_from_pages", "BIGRAM_KNOWLEDGE_BASE_FROM_PAGES_SQL"),
    (text_jobs, "ngram_records_from_pages", "NGRAM_RECORDS_FROM_PAGES_SQL"),
    (text_jobs, "word_frequencies_from_pages", "WORD_FREQUENCIES_FROM_PAGES_SQL"),
    (analysis_jobs, "conditional_probabilities", "CONDITIONAL_PROBABILITIES_SQL"),
    (analysis_jobs, "top_continuations", "TOP_CONTINUATIONS_SQL"),
    (analysis_jobs, "context_stats", "CONTEXT_STATS_SQL"),
    (analysis_jobs, "context_entropy", "CONTEXT_ENTROPY_SQL"),
    (analysis_jobs, "largest_contexts", "LARGEST_CONTEXTS_SQL"),
    (analysis_jobs, "knowledge_base_summary", "KNOWLEDGE_BASE_SUMMARY_SQL"),
    (analysis_jobs, "count_of_counts", "COUNT_OF_COUNTS_SQL"),
    (analysis_jobs, "deleted_estimation_classes", "DELETED_ESTIMATION_CLASSES_SQL"),
    (analysis_jobs, "corpus_line_profile", "CORPUS_LINE_PROFILE_SQL"),
    (analysis_jobs, "repeated_corpus_lines", "REPEATED_CORPUS_LINES_SQL"),
    (analysis_jobs, "yearly_totals", "YEARLY_TOTALS_SQL"),
    (analysis_jobs, "ngram_year_span", "NGRAM_YEAR_SPAN_SQL"),
    (analysis_jobs, "top_ngrams_per_year", "TOP_NGRAMS_PER_YEAR_SQL"),
    (analysis_jobs, "knowledge_base_by_year_range", "KNOWLEDGE_BASE_BY_YEAR_RANGE_SQL"),
    (analysis_jobs, "good_turing_classes", "GOOD_TURING_CLASSES_SQL"),
    (snapshot_jobs, "merge_counts_into_snapshot", "MERGE_COUNTS_INTO_SNAPSHOT_SQL"),
    (snapshot_jobs, "incremental_knowledge_base", "INCREMENTAL_KNOWLEDGE_BASE_SQL"),
    (snapshot_jobs, "knowledge_base_changes", "KNOWLEDGE_BASE_CHANGES_SQL"),
    (snapshot_jobs, "class_table_check", "CLASS_TABLE_CHECK_SQL"),
    (snapshot_jobs, "page_trigram_coverage", "PAGE_TRIGRAM_COVERAGE_SQL"),
    (request_jobs, "predict_next_words", "PREDICT_NEXT_WORDS_SQL"),
    (request_jobs, "prediction_hit_rate", "PREDICTION_HIT_RATE_SQL"),
    (request_jobs, "unseen_context_requests", "UNSEEN_CONTEXT_REQUESTS_SQL"),
    (request_jobs, "popular_request_contexts", "POPULAR_REQUEST_CONTEXTS_SQL"),
    (request_jobs, "ingest_feed_lines", "INGEST_FEED_LINES_SQL"),
    (request_jobs, "feed_lateness_by_source", "FEED_LATENESS_BY_SOURCE_SQL"),
    (stream_jobs, "stream_quarantine_feed", "STREAM_QUARANTINE_FEED_SQL"),
    (stream_jobs, "stream_dedup_feed", "STREAM_DEDUP_FEED_SQL"),
    (stream_jobs, "stream_half_counts", "STREAM_HALF_COUNTS_SQL"),
    (stream_jobs, "stream_class_probabilities", "STREAM_CLASS_PROBABILITIES_SQL"),
    (stream_jobs, "stream_upsert_counts", "STREAM_UPSERT_COUNTS_SQL"),
    (stream_jobs, "stream_windowed_counts", "STREAM_WINDOWED_COUNTS_SQL"),
    (stream_jobs, "stream_suggestions", "STREAM_SUGGESTIONS_SQL"),
    (stream_jobs, "stream_hourly_hit_rate", "STREAM_HOURLY_HIT_RATE_SQL"),
]


def _compare(spark, folder, module, fn, sql_name):
    df = getattr(module, fn)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cur = duck_over(folder).execute(getattr(module, sql_name))
    want = [tuple(r) for r in cur.fetchall()]
    assert df.columns == [d[0] for d in cur.description]
    assert normalize(got) == normalize(want)


@pytest.mark.parametrize("module,fn,sql_name", CASES, ids=[c[1] for c in CASES])
def test_small_tables(spark, small_dir, module, fn, sql_name):
    _compare(spark, small_dir, module, fn, sql_name)


ODD_CASES = [c for c in CASES if c[1] in {
    "build_knowledge_base", "divide_corpus", "read_count_stage", "stage_round_trip", "sort_knowledge_base",
    "knowledge_base_from_pages", "corpus_line_profile", "yearly_totals", "merge_counts_into_snapshot",
    "predict_next_words", "ingest_feed_lines", "feed_lateness_by_source", "stream_dedup_feed",
    "stream_windowed_counts", "context_words", "class_table_check"}]


@pytest.mark.parametrize("module,fn,sql_name", ODD_CASES, ids=[c[1] for c in ODD_CASES])
def test_odd_tables(spark, odd_dir, module, fn, sql_name):
    """Nulls, repeated rows and repeated keys give the same answers as DuckDB."""
    _compare(spark, odd_dir, module, fn, sql_name)
