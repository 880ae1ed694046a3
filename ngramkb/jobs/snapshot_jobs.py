"""Jobs that combine the stored counts snapshot (``count_lines``) with the corpus
lines and page text: merging, republishing and comparing editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.jobs.corpus_jobs import _CORPUS_RECORDS_SQL
from ngramkb.jobs.stage_jobs import _COUNT_LINES_SQL
from ngramkb.operators import comparison, estimation, halves, text_ngrams
from ngramkb.plans import knowledge_base as kb
from ngramkb.runtime import new_run_dir, stored
from ngramkb.sources import corpus, stages, tables
from ngramkb.sources.batches import read_counts, write_counts

# DuckDB: held-out probabilities of a counts relation {c}(ngram, r1, r2).
_PROBS_OF = r"""
{c}_stats AS (
  SELECT r1 + r2 AS r, sum((r1 <> 0)::BIGINT + (r2 <> 0)::BIGINT)::BIGINT AS n_r,
         sum(CASE WHEN r1 <> 0 THEN r2 ELSE 0 END + CASE WHEN r2 <> 0 THEN r1 ELSE 0 END)::BIGINT AS t_r
  FROM {c} GROUP BY 1 HAVING n_r > 0
), {c}_total AS (SELECT coalesce(sum(r1 + r2), 0)::BIGINT AS n_total FROM {c}),
{c}_probs AS (SELECT r, t_r::DOUBLE / (n_total::DOUBLE * n_r::DOUBLE) AS p FROM {c}_stats, {c}_total),
{c}_scored AS (SELECT x.ngram, q.p FROM {c} x JOIN {c}_probs q ON x.r1 + x.r2 = q.r)"""

_MERGED_SQL = _CORPUS_RECORDS_SQL + ", " + _COUNT_LINES_SQL + r""", snap AS (
  SELECT ngram, sum(r1)::BIGINT AS r1, sum(r2)::BIGINT AS r2 FROM count_rows GROUP BY ngram
), merged AS (
  SELECT ngram, sum(r1)::BIGINT AS r1, sum(r2)::BIGINT AS r2, bool_or(s) AS in_snapshot, bool_or(c) AS in_corpus
  FROM (SELECT ngram, r1, r2, true AS s, false AS c FROM snap
        UNION ALL SELECT ngram, r1, r2, false, true FROM counts) GROUP BY ngram
)"""

# Expected rows of merge_counts_into_snapshot, as DuckDB SQL over the table views.
MERGE_COUNTS_INTO_SNAPSHOT_SQL = "WITH " + _MERGED_SQL + "\nSELECT ngram, r1, r2, in_snapshot, in_corpus FROM merged"

# Expected rows of incremental_knowledge_base.
INCREMENTAL_KNOWLEDGE_BASE_SQL = "WITH " + _MERGED_SQL + ", " + _PROBS_OF.format(c="merged") + r"""
SELECT row_number() OVER (ORDER BY regexp_split_to_array(ngram, '[ \t\n\x0B\f\r]+')[1] NULLS FIRST,
                                   regexp_split_to_array(ngram, '[ \t\n\x0B\f\r]+')[2] NULLS FIRST,
                                   p DESC, ngram) AS position,
       ngram, p, p::VARCHAR::DECIMAL(38,20)::VARCHAR AS p_text
FROM merged_scored"""

# Expected rows of knowledge_base_changes.
KNOWLEDGE_BASE_CHANGES_SQL = ("WITH " + _CORPUS_RECORDS_SQL + ", " + _COUNT_LINES_SQL + r""", snap AS (
  SELECT ngram, sum(r1)::BIGINT AS r1, sum(r2)::BIGINT AS r2 FROM count_rows GROUP BY ngram
), """ + _PROBS_OF.format(c="snap") + ", " + _PROBS_OF.format(c="counts") + r"""
SELECT coalesce(o.ngram, n.ngram) AS ngram, o.p AS old_p, n.p AS new_p,
       CASE WHEN o.p IS NULL THEN 'added' WHEN n.p IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM snap_scored o FULL OUTER JOIN counts_scored n ON o.ngram = n.ngram
WHERE o.p IS DISTINCT FROM n.p""")

# Expected rows of class_table_check.
CLASS_TABLE_CHECK_SQL = "WITH " + _COUNT_LINES_SQL + ", " + _PROBS_OF.format(c="count_rows") + r""",
per AS (SELECT r1 + r2 AS r, count(*) AS n_lines FROM count_rows GROUP BY 1)
SELECT coalesce(s.r, c.r) AS r, s.p AS stored_p, c.p AS computed_p, coalesce(per.n_lines, 0) AS n_lines,
       CASE WHEN s.p IS NULL THEN 'missing' WHEN c.p IS NULL THEN 'extra'
            WHEN abs(s.p - c.p) <= 1e-9 * greatest(abs(s.p), abs(c.p)) THEN 'equal' ELSE 'differs' END AS status
FROM class_rows s FULL OUTER JOIN count_rows_probs c ON s.r = c.r LEFT JOIN per ON per.r = coalesce(s.r, c.r)"""

# Expected rows of page_trigram_coverage.
PAGE_TRIGRAM_COVERAGE_SQL = ("WITH " + _CORPUS_RECORDS_SQL + ", " + _PROBS_OF.format(c="counts") + r""",
pg AS (SELECT page_id, volume_id, regexp_extract_all(text, '[^ \t\n\x0B\f\r]+') AS w FROM book_pages),
occ AS (
  SELECT volume_id, unnest(list_transform(range(1, len(w) - 1),
           lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) AS ngram
  FROM pg WHERE len(w) >= 3
)
SELECT volume_id, count(*) AS trigrams, count(s.p) AS known, count(*) FILTER (WHERE s.p > 0) AS positive,
       (count(*) FILTER (WHERE s.p > 0))::DOUBLE / count(*) AS coverage
FROM occ LEFT JOIN counts_scored s USING (ngram) GROUP BY volume_id""")


def _count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.parse_count_lines(tables.count_lines(spark, tables_dir), keep=("run_id",))


def _corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return halves.half_counts(corpus.ngram_counts(tables.corpus_lines(spark, tables_dir)))


def _merged_snapshot(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    write_counts(_count_rows(spark, tables_dir), f"{run}/snapshot")
    write_counts(_corpus_counts(spark, tables_dir), f"{run}/snapshot", "ngram_lines")
    return read_counts(spark, f"{run}/snapshot")


def merge_counts_into_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the corpus's half counts into the stored counts snapshot.

    ``(ngram, r1, r2, in_snapshot, in_corpus)``: one row per n-gram of either.
    """
    return _merged_snapshot(spark, tables_dir, new_run_dir(spark, "merge_counts"))


def incremental_knowledge_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the corpus into the snapshot, then republish the knowledge base from it."""
    run = new_run_dir(spark, "incremental_knowledge_base")
    merged = _merged_snapshot(spark, tables_dir, run)
    est = kb.estimate_from_counts(merged.select("ngram", "r1", "r2"), run)
    return kb.publish(est.scored, run).select("position", "ngram", "p", "p_text")


def knowledge_base_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-grams whose probability differs between the stored snapshot and the corpus."""
    run = new_run_dir(spark, "knowledge_base_changes")
    old = kb.estimate_from_counts(halves.count_by_half(_count_rows(spark, tables_dir)), f"{run}/old")
    new = kb.estimate_from_counts(_corpus_counts(spark, tables_dir), f"{run}/new")
    return comparison.knowledge_base_changes(old.scored, new.scored)


def class_table_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored class table against the classes recomputed from the stored counts."""
    rows = _count_rows(spark, tables_dir)
    run = new_run_dir(spark, "class_table_check")
    stats = stored(estimation.frequency_class_stats(rows), f"{run}/stats")
    computed = estimation.class_probabilities(stats)
    stored_classes = stages.parse_class_lines(tables.class_lines(spark, tables_dir))
    return comparison.class_table_check(stored_classes, computed, rows)


def page_trigram_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each volume's trigram occurrences that the corpus knowledge base scores above 0."""
    pages = tables.book_pages(spark, tables_dir)
    # Trigrams never span two pages, so each page row can be keyed by its volume. Counting them by
    # volume before the join would shuffle them once more, and few repeat in a volume.
    grams = (text_ngrams.ngram_occurrences(pages, "volume_id", "text", 3)
             .select(F.col("row_id").alias("volume_id"), "ngram", F.lit(1).cast("bigint").alias("occurrences")))
    est = kb.estimate_from_counts(_corpus_counts(spark, tables_dir), new_run_dir(spark, "page_coverage"))
    return comparison.trigram_coverage(grams, est.scored)
