"""Words and n-grams cut from raw text, and next-word suggestions, on hand-made rows."""

from __future__ import annotations

import glob
import time

from ngramkb.jobs import snapshot_jobs
from ngramkb.operators import prediction, text_ngrams
from ngramkb.runtime import new_run_dir, stored


def test_words_split_only_at_ascii_whitespace(spark):
    # Texts made up for the test: CR LF, vertical tab, tab, no-break space, a right-to-left mark.
    texts = [(1, "a b\r\nc\x0bd"), (2, "x\u00a0y z w"), (3, "\u05e9\u200f\u05dc \u05d5\u05dd\t\u05e2 \u05dc"),
             (4, None), (5, "one two"), (6, "  lead  and  trail  ")]
    docs = spark.createDataFrame(texts, "id bigint, text string")
    got = sorted((r.row_id, r.ngram, r.occurrences)
                 for r in text_ngrams.ngram_records_from_text(docs, "id", "text", 3).collect())
    assert got == sorted([(1, "a b c", 1), (1, "b c d", 1), (2, "x\u00a0y z w", 1),
                          (3, "\u05e9\u200f\u05dc \u05d5\u05dd \u05e2", 1), (3, "\u05d5\u05dd \u05e2 \u05dc", 1),
                          (6, "lead and trail", 1)])
    counts = {r.ngram: (r.r1, r.r2) for r in text_ngrams.text_half_counts(docs, "id", "text", 3).collect()}
    assert counts["a b c"] == (0, 1) and counts["lead and trail"] == (1, 0)
    freq = {r.word: (r.occurrences, r.pages) for r in text_ngrams.word_frequencies(docs, "id", "text").collect()}
    assert freq["x\u00a0y"] == (1, 1) and "" not in freq


def test_repeated_ngrams_in_one_text_are_counted(spark):
    docs = spark.createDataFrame([(8, "a a a a a")], "id bigint, text string")
    got = [(r.ngram, r.occurrences) for r in text_ngrams.ngram_records_from_text(docs, "id", "text", 3).collect()]
    assert got == [("a a a", 3)]


def test_counted_ngrams_lie_in_the_order_of_their_contexts(spark):
    # Words made up for the test; one has a control character, which sorts before a space.
    texts = [(k, " ".join(f"{'cab'[(k + i) % 3]}{(i * k) % 17}" for i in range(60)) + " a a\x01 a a b") for k in range(-20, 20)]
    docs = spark.createDataFrame([*texts, (None, "a b c d")], "id bigint, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = text_ngrams.text_half_counts(docs, "id", "text", 3).rdd.glom().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    contexts = [{tuple(ngram.split(" ")[:2]) for ngram, *_ in part} for part in rows if part]
    assert len(contexts) > 1 and all(max(low) < min(high) for low, high in zip(contexts, contexts[1:]))
    expected = {}
    for k, text in [*texts, (None, "a b c d")]:
        w = text.split(" ")
        for i in range(len(w) - 2):
            expected.setdefault(" ".join(w[i:i + 3]), [0, 0])[k is not None and k > 0 and k % 2] += 1
    assert {ngram: [r1, r2] for part in rows for ngram, r1, r2 in part} == expected


def test_ranges_of_contexts_are_found_without_cutting_all_ngrams(spark, monkeypatch):
    # Texts made up for the test: many words, one very common context, bytes that are no UTF-8, texts without n-grams.
    monkeypatch.setattr(text_ngrams, "NGRAMS_PER_TASK", 500)
    texts = [" ".join(f"w{(k * i) % 211} the end" for i in range(40)) for k in range(50)] + [None, "", "two words"]
    docs = (spark.createDataFrame([*enumerate(texts)], "id bigint, text string")
            .unionByName(spark.sql("SELECT 99L AS id, CAST(X'FF2061206220FE' AS STRING) AS text")))
    for n in (1, 2, 3):
        counts = text_ngrams.text_half_counts(docs, "id", "text", n)
        assert "rangepartitioning" not in counts._jdf.queryExecution().executedPlan().toString()
        parts = [sum(r.r1 + r.r2 for r in part) for part in counts.select("r1", "r2").rdd.glom().collect()]
        assert sum(parts) == 50 * (121 - n) + (3 - n if n < 3 else 0) + 5 - n and len(parts) > 4
    none = text_ngrams.text_half_counts(docs.where("id IN (50, 51)"), "id", "text", 3)
    assert none.count() == 0


def test_page_trigrams_are_not_shuffled_before_they_are_looked_up(spark, tmp_path):
    # Pages and corpus lines made up for the test: a repeated page, one of no volume, a very common trigram, odd texts.
    pages = [(1, 7, "a b c a b c"), (1, 7, "a b c a b c"), (2, 7, "a b c " * 50), (3, None, "x y z a b c"), (4, 8, None),
             (5, 8, "a b"), (6, 9, "x y z"), (7, 10, "only new words")]
    lines = [(1, "a b c\t1990\t3\t1\t1"), (2, "a b c\t1990\t2\t1\t1"), (3, "x y z\t1990\t1\t1\t1")]
    spark.createDataFrame(pages, "page_id bigint, volume_id bigint, text string").write.parquet(f"{tmp_path}/book_pages.parquet")
    spark.createDataFrame(lines, "row_id bigint, line string").write.parquet(f"{tmp_path}/ngram_lines.parquet")
    found = snapshot_jobs.page_trigram_coverage(spark, str(tmp_path))
    # So small a knowledge base is broadcast; what is left to shuffle is the sums of the volumes.
    assert found._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(") == 1
    assert {(r.volume_id, r.trigrams, r.known, r.positive) for r in found.collect()} == {
        (7, 156, 54, 54), (None, 4, 2, 1), (9, 1, 1, 0), (10, 1, 0, 0)}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files() -> set[str]:
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before = files()
    table = stored(spark.range(1000).repartition(3, "id"), new_run_dir(spark, "test-stored"))
    end = time.time() + 20  # they are removed in the background
    while (left := files() - before) and time.time() < end:
        time.sleep(0.1)
    assert not left and table.count() == 1000


def test_suggestions_use_trimmed_two_word_contexts(spark):
    # Scored n-grams and requests made up for the test.
    scored = spark.createDataFrame(
        [("a b x", 0.3), ("a b y", 0.3), ("a b z", 0.1), ("a b w", 0.05), ("a b q", 0.0), ("a  b v", 0.2),
         ("a b c d", 0.9), ("A b u", 0.8)],
        "ngram string, p double")
    requests = spark.createDataFrame(
        [(1, " a  b ", "x"), (2, "a b c", "d"), (3, None, None), (4, "a", "b"), (5, "a b", "q")],
        "request_id bigint, context string, typed_word string")
    got = sorted((r.request_id, r.rank, r.word) for r in prediction.predict_next_words(requests, scored).collect())
    assert got == [(1, 1, "x"), (1, 2, "y"), (1, 3, "v"), (5, 1, "x"), (5, 2, "y"), (5, 3, "v")]


def test_texts_are_counted_in_tasks_of_bounded_volume(spark, monkeypatch):
    monkeypatch.setattr(text_ngrams, "CHARS_PER_TASK", 100)
    # Made-up pages; one comes in two rows.
    pages = spark.createDataFrame([(i, f"a b c a b c{i}") for i in range(200)] + [(7, "a b c"), (8, None)], "id bigint, text string")
    found = text_ngrams.ngram_records_from_text(pages, "id", "text")
    assert found.rdd.getNumPartitions() >= 24
    counts = {(r.row_id, r.ngram): r.occurrences for r in found.collect()}
    assert len(counts) == 800 and counts[7, "a b c"] == 2 and counts[8, "a b c"] == 1
    words = {r.word: (r.occurrences, r.pages) for r in text_ngrams.word_frequencies(pages, "id", "text").collect()}
    assert words["a"] == (401, 200) and words["c7"] == (1, 1)
