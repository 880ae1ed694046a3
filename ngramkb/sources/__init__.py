"""Readers and writers: corpus lines, stage files, snapshots and named tables."""

from ngramkb.sources.corpus import (NGRAM_RECORD_SCHEMA, RAW_LINE_SCHEMA, ngram_counts,
                                    parse_ngram_records, read_corpus_lines, read_sequencefile_lines,
                                    read_text_lines)
from ngramkb.sources.stages import (parse_class_lines, parse_count_lines, parse_scored_lines,
                                    read_stage_table, write_lines, write_stage_table)

__all__ = [
    "NGRAM_RECORD_SCHEMA", "RAW_LINE_SCHEMA", "ngram_counts", "parse_ngram_records",
    "read_corpus_lines", "read_sequencefile_lines", "read_text_lines",
    "parse_class_lines", "parse_count_lines", "parse_scored_lines", "read_stage_table",
    "write_lines", "write_stage_table",
]
