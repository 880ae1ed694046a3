"""Jobs that cut n-grams from raw text: OCR pages (``book_pages``) and prose
(``documents``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ngramkb.operators import text_ngrams
from ngramkb.plans import knowledge_base as kb
from ngramkb.runtime import bounded_broadcast, new_run_dir
from ngramkb.sources import tables

# Trigram occurrences of a text table {src}(id, text) in DuckDB, with words
# taken as runs of characters other than ASCII whitespace.
_GRAMS_SQL = r"""
toks AS (
  SELECT {id} AS row_id, regexp_extract_all({text}, '[^ \t\n\x0B\f\r]+') AS w FROM {src}
), grams AS (
  SELECT row_id, unnest(list_transform(range(1, len(w) - {n} + 2),
           lambda i: array_to_string(w[i:i + {n} - 1], ' '))) AS ngram
  FROM toks WHERE len(w) >= {n}
), records AS (
  SELECT row_id, ngram, count(*) AS occurrences FROM grams GROUP BY 1, 2
), counts AS (
  SELECT ngram,
         sum(CASE WHEN row_id % 2 = 1 THEN 0 ELSE occurrences END)::BIGINT AS r1,
         sum(CASE WHEN row_id % 2 = 1 THEN occurrences ELSE 0 END)::BIGINT AS r2
  FROM records GROUP BY ngram
), stats AS (
  SELECT r1 + r2 AS r,
         sum((r1 <> 0)::BIGINT + (r2 <> 0)::BIGINT)::BIGINT AS n_r,
         sum(CASE WHEN r1 <> 0 THEN r2 ELSE 0 END + CASE WHEN r2 <> 0 THEN r1 ELSE 0 END)::BIGINT AS t_r
  FROM counts GROUP BY 1 HAVING n_r > 0
), total AS (SELECT coalesce(sum(r1 + r2), 0)::BIGINT AS n_total FROM counts),
probs AS (SELECT r, t_r::DOUBLE / (n_total::DOUBLE * n_r::DOUBLE) AS p FROM stats, total),
scored AS (
  SELECT c.ngram, p.p,
         regexp_split_to_array(c.ngram, ' ')[1] AS w1,
         regexp_split_to_array(c.ngram, ' ')[2] AS w2
  FROM counts c JOIN probs p ON c.r1 + c.r2 = p.r
)"""


def _grams_sql(src: str, id_col: str, text_col: str, n: int) -> str:
    return _GRAMS_SQL.format(src=src, id=id_col, text=text_col, n=n)


# Expected rows of knowledge_base_from_documents, as DuckDB SQL over the documents view.
KNOWLEDGE_BASE_FROM_DOCUMENTS_SQL = "WITH " + _grams_sql("documents", "doc_id", "text", 3) + r"""
SELECT row_number() OVER (ORDER BY w1, w2, p DESC, ngram) AS position,
       ngram, p, p::VARCHAR::DECIMAL(38,20)::VARCHAR AS p_text
FROM scored"""

# Expected rows of knowledge_base_from_pages.
KNOWLEDGE_BASE_FROM_PAGES_SQL = "WITH " + _grams_sql("book_pages", "page_id", "text", 3) + r"""
SELECT row_number() OVER (ORDER BY w1, w2, p DESC, ngram) AS position,
       ngram, p, p::VARCHAR::DECIMAL(38,20)::VARCHAR AS p_text
FROM scored"""

# Expected rows of bigram_knowledge_base_from_pages.
BIGRAM_KNOWLEDGE_BASE_FROM_PAGES_SQL = "WITH " + _grams_sql("book_pages", "page_id", "text", 2) + r"""
SELECT row_number() OVER (ORDER BY w1, p DESC, ngram) AS position, ngram, w1, p
FROM scored"""

# Expected rows of ngram_records_from_pages.
NGRAM_RECORDS_FROM_PAGES_SQL = "WITH " + _grams_sql("book_pages", "page_id", "text", 3) + r"""
SELECT row_id, ngram, NULL::INTEGER AS year, occurrences, NULL::BIGINT AS pages, NULL::BIGINT AS books
FROM records"""

# Expected rows of word_frequencies_from_pages.
WORD_FREQUENCIES_FROM_PAGES_SQL = r"""
WITH w AS (
  SELECT page_id, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS word FROM book_pages
)
SELECT word, count(*) AS occurrences, count(DISTINCT page_id) AS pages FROM w GROUP BY word"""


def _text_knowledge_base(docs: DataFrame, id_col: str, run_dir: str, n: int) -> DataFrame:
    # Kept rather than stored, as a table read back would lose the order of its partitions.
    counts = text_ngrams.text_half_counts(docs, id_col, "text", n).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        est = kb.estimate_from_counts(counts, run_dir, store_counts=False)
        placed = bounded_broadcast(est.classes) is not None  # else scoring shuffles the n-grams
        return kb.publish(est.scored, run_dir, context_size=n - 1, placed=placed, compression="gzip")
    finally:
        counts.unpersist()


def knowledge_base_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigram knowledge base of the prose table, keyed and split by ``doc_id``."""
    out = _text_knowledge_base(tables.documents(spark, tables_dir), "doc_id",
                               new_run_dir(spark, "knowledge_base_from_documents"), 3)
    return out.select("position", "ngram", "p", "p_text")


def knowledge_base_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigram knowledge base of OCR page text, keyed and split by ``page_id``."""
    out = _text_knowledge_base(tables.book_pages(spark, tables_dir), "page_id",
                               new_run_dir(spark, "knowledge_base_from_pages"), 3)
    return out.select("position", "ngram", "p", "p_text")


def bigram_knowledge_base_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out bigram probabilities of page text, listed by one-word context:
    first word ascending, p descending, ngram."""
    out = _text_knowledge_base(tables.book_pages(spark, tables_dir), "page_id",
                               new_run_dir(spark, "bigram_knowledge_base_from_pages"), 2)
    return out.select("position", "ngram", "w1", "p")


def ngram_records_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus records from page text: one per page and distinct trigram."""
    return text_ngrams.ngram_records_from_text(tables.book_pages(spark, tables_dir), "page_id", "text", 3)


def word_frequencies_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, occurrences, pages)`` over all page text."""
    return text_ngrams.word_frequencies(tables.book_pages(spark, tables_dir), "page_id", "text")

