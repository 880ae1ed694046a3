"""Jobs over the smoothed next-word model and the vocabulary: export, pruning, completion and related words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ngramkb.jobs.analysis_jobs import corpus_estimate
from ngramkb.jobs.corpus_jobs import _CORPUS_RECORDS_SQL
from ngramkb.jobs.usage_jobs import _WORDS_SQL, KNESER_NEY_MODEL_SQL
from ngramkb.operators import backoff_model, bootstrap, kneser_ney, text_ngrams, usage, vocabulary
from ngramkb.runtime import new_run_dir, stored
from ngramkb.sources import arpa, corpus, tables

_MODEL_SQL = "WITH m AS (" + KNESER_NEY_MODEL_SQL + r"""), one AS (
  SELECT word, coalesce(max(p1), 0) AS p1, max(backoff2) AS backoff2
  FROM (SELECT w1 AS word, NULL AS p1, NULL AS backoff2 FROM m UNION ALL SELECT w2, NULL, backoff2 FROM m
        UNION ALL SELECT w3, p1, NULL FROM m) GROUP BY word
)"""

# Expected rows of arpa_language_model, as DuckDB SQL over the ngram_lines view.
ARPA_LANGUAGE_MODEL_SQL = _MODEL_SQL + r""", two AS (
  SELECT a, b, max(p2) AS p2, max(backoff3) AS backoff3
  FROM (SELECT w2 AS a, w3 AS b, p2, NULL AS backoff3 FROM m UNION ALL SELECT w1, w2, NULL, backoff3 FROM m) GROUP BY ALL
)
SELECT 1 AS ngram_order, word AS ngram, p1 AS p, backoff2 AS backoff FROM one
UNION ALL SELECT 2, a || ' ' || b, coalesce(p2, coalesce(x.backoff2, 1) * y.p1), backoff3
FROM two JOIN one x ON x.word = a JOIN one y ON y.word = b
UNION ALL SELECT 3, w1 || ' ' || w2 || ' ' || w3, p3, NULL FROM m"""

# Expected rows of pruned_language_model.
PRUNED_LANGUAGE_MODEL_SQL = "WITH m AS (" + KNESER_NEY_MODEL_SQL + r"""), c AS (
  SELECT *, sum(p2) OVER w AS q, backoff3 * (1 - sum(p2) OVER w) AS u, 0.75 * count(*) OVER w / backoff3 AS uses
  FROM m WINDOW w AS (PARTITION BY w1, w2)
), x AS (SELECT *, (u + p3) / (1 - q + p2) AS x FROM c),
l AS (SELECT *, uses * (p3 * ln(p3 / (x * p2)) + u * ln(backoff3 / x)) AS loss FROM x),
b AS (
  SELECT *, (u + coalesce(sum(p3) FILTER (loss < 1) OVER w, 0)) / (1 - coalesce(sum(p2) FILTER (loss >= 1) OVER w, 0)) AS backoff
  FROM l WINDOW w AS (PARTITION BY w1, w2)
)
SELECT w1, w2, w3, p3, loss, backoff FROM b WHERE loss >= 1"""

# Expected rows of complete_typed_words: every word of the model is tried for every start of a typed word.
COMPLETE_TYPED_WORDS_SQL = _MODEL_SQL + r""", asked AS (
  SELECT request_id, w[1] AS a, w[2] AS b, typed FROM (
    SELECT request_id, """ + _WORDS_SQL.replace("ngram", "context") + r""" AS w,
           trim(typed_word, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS typed
    FROM prediction_requests WHERE context IS NOT NULL) WHERE len(w) = 2 AND w[1] <> '' AND typed <> ''
), letters AS (
  SELECT a, b, typed, unnest(range(1, length(typed) + 1)) AS letters FROM (SELECT DISTINCT a, b, typed FROM asked)
), scored AS (
  SELECT l.*, c.w3 AS word, coalesce(m.p3, coalesce(ab.k, 1) * coalesce(bc.p2, coalesce(o.backoff2, 1) * c.p1)) AS p
  FROM letters l JOIN (SELECT DISTINCT w3, p1 FROM m) c ON starts_with(c.w3, left(l.typed, l.letters))
  LEFT JOIN m ON m.w1 = l.a AND m.w2 = l.b AND m.w3 = c.w3
  LEFT JOIN (SELECT w1, w2, max(backoff3) AS k FROM m GROUP BY ALL) ab ON ab.w1 = l.a AND ab.w2 = l.b
  LEFT JOIN (SELECT DISTINCT w2, w3, p2 FROM m) bc ON bc.w2 = l.b AND bc.w3 = c.w3
  LEFT JOIN one o ON o.word = l.b
), best AS (
  SELECT *, row_number() OVER (PARTITION BY a, b, typed, letters ORDER BY p DESC, word) AS rank FROM scored
), shown AS (
  SELECT *, min(CASE WHEN word = typed THEN letters END) OVER (PARTITION BY a, b, typed) AS done FROM best WHERE rank <= 3
)
SELECT request_id, letters::INTEGER AS letters, rank::INTEGER AS rank, word, p
FROM asked JOIN shown USING (a, b, typed) WHERE done IS NULL OR letters <= done"""

# Expected rows of words_used_alike: all pairs of words in each context.
WORDS_USED_ALIKE_SQL = "WITH " + _CORPUS_RECORDS_SQL + r""", t AS (
  SELECT w[1] || ' ' || w[2] AS context, w[3] AS word, ln(1 + sum(occurrences)) AS x
  FROM (SELECT """ + _WORDS_SQL + r""" AS w, occurrences FROM records) WHERE len(w) = 3 GROUP BY ALL HAVING sum(occurrences) <> 0
), n AS (SELECT word, sqrt(sum(x * x)) AS norm FROM t GROUP BY word)
SELECT a.word AS word1, b.word AS word2, count(*) AS shared, sum(a.x * b.x) / (any_value(m.norm) * any_value(n.norm)) AS similarity
FROM t a JOIN t b ON a.context = b.context AND a.word < b.word JOIN n m ON m.word = a.word JOIN n ON n.word = b.word
GROUP BY a.word, b.word HAVING count(*) >= 2 AND round(similarity, 9) >= 0.3"""

# Expected rows of read_sequencefile_lines.
READ_SEQUENCEFILE_LINES_SQL = "SELECT row_id, line FROM ngram_lines"


def _model(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    records = corpus.ngram_counts(tables.corpus_lines(spark, tables_dir))
    return stored(kneser_ney.kneser_ney(records, run_dir), f"{run_dir}/model")


def read_sequencefile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus lines written as a SequenceFile corpus and read back from it, with their keys."""
    folder = f"{new_run_dir(spark, 'sequencefile')}/corpus"
    corpus.write_sequencefile_lines(tables.corpus_lines(spark, tables_dir), folder)
    return corpus.read_sequencefile_lines(spark, folder)


def complete_typed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three likeliest next words after each letter that a user types."""
    run_dir = new_run_dir(spark, "complete_typed_words")
    requests = tables.prediction_requests(spark, tables_dir)
    return backoff_model.complete_typed_words(requests, _model(spark, tables_dir, run_dir), run_dir)


def arpa_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smoothed model exported as an ARPA file, as read back from it."""
    run_dir = new_run_dir(spark, "arpa")
    entries = stored(backoff_model.model_entries(_model(spark, tables_dir, run_dir)), f"{run_dir}/entries")
    arpa.write_arpa(entries, f"{run_dir}/model.arpa")
    return arpa.read_arpa(spark, f"{run_dir}/model.arpa")


def pruned_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-word n-grams that the model would miss, with new backoff weights."""
    return backoff_model.pruned(_model(spark, tables_dir, new_run_dir(spark, "pruned")))


def ocr_word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare words of the pages one edit away from words at least ten times as frequent."""
    pages = tables.book_pages(spark, tables_dir)
    return vocabulary.one_edit_apart(text_ngrams.word_frequencies(pages, "page_id", "text"), new_run_dir(spark, "ocr_variants"))


def words_used_alike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of words that follow the same two-word contexts."""
    records = corpus.ngram_counts(tables.corpus_lines(spark, tables_dir))
    return vocabulary.words_used_alike(records, new_run_dir(spark, "used_alike"))


def usage_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years from which an n-gram's share of the text has a new level."""
    typed = corpus.parse_ngram_records(tables.corpus_lines(spark, tables_dir))
    return usage.usage_shifts(typed, new_run_dir(spark, "usage_shifts"))


def class_probability_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each frequency class's probability with its 95% interval."""
    return bootstrap.class_intervals(corpus_estimate(spark, tables_dir, "class_intervals").counts)
