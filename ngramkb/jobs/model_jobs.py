"""Smoothed models built on the corpus: interpolation weights learned on the
held-out half, a next-word predictor that uses them, and perplexity of page text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.functions.words import trimmed
from ngramkb.operators import interpolation as ip
from ngramkb.operators.prediction import request_contexts
from ngramkb.operators.text_ngrams import ngram_occurrences
from ngramkb.runtime import new_run_dir
from ngramkb.sources import corpus, tables



def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.ngram_counts(tables.corpus_lines(spark, tables_dir))


def fitted_weights(spark: SparkSession, tables_dir: str, run: str) -> tuple[float, float, float, float]:
    """``(l1, l2, l3, L)`` maximizing the held-out likelihood of the corpus."""
    feats = ip.held_out_features(_records(spark, tables_dir), run)
    (weights, f, _), = ip.fit_weights(feats).values()
    return float(weights[0]), float(weights[1]), float(weights[2]), float(f)


def interpolation_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``(l1, l2, l3, log_likelihood)``: the trigram/bigram/unigram mix best on held-out data."""
    l1, l2, l3, f = fitted_weights(spark, tables_dir, new_run_dir(spark, "interpolation_weights"))
    return spark.createDataFrame([(l1, l2, l3, f)], "l1 double, l2 double, l3 double, log_likelihood double")


def bucketed_interpolation_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate weights per bucket of training context frequency C(a b *).

    Bucket 0 holds held-out trigrams whose context never occurs in training;
    bucket k >= 1 those with ``2^(k-1) <= C(a b *) < 2^k``. Returns
    ``(bucket, min_context_count, max_context_count, held_out_tokens, l1, l2,
    l3, log_likelihood, passes)``.
    """
    run = new_run_dir(spark, "bucketed_interpolation_weights")
    feats = ip.held_out_features(_records(spark, tables_dir), run, bucket=True)
    table = ip.weights_table(spark, ip.fit_weights(feats), feats)
    return table.select(F.col("group").alias("bucket"), F.col("lo").alias("min_context_count"),
                        F.col("hi").alias("max_context_count"), F.col("held_out").alias("held_out_tokens"),
                        "l1", "l2", "l3", "log_likelihood", "passes").orderBy("bucket")


def interpolated_word_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three next words per request from the interpolated model, with whether each was typed.

    Weights are learned on the held-out half; the counts that serve are those
    of the whole corpus. Returns ``(request_id, rank, word, score, typed_word,
    hit)``; ``hit`` is null when the user typed nothing.
    """
    run = new_run_dir(spark, "interpolated_word_predictor")
    l1, l2, l3, _ = fitted_weights(spark, tables_dir, f"{run}/fit")
    counts = ip.TrigramCounts.from_rows(ip.three_piece_rows(_records(spark, tables_dir)), f"{run}/serving")
    reqs = request_contexts(tables.prediction_requests(spark, tables_dir))
    best = ip.best_words(counts, reqs.select(F.col("c1").alias("a"), F.col("c2").alias("b")), (l1, l2, l3))
    typed = trimmed("typed_word")
    out = reqs.join(best, (reqs.c1 == best.a) & (reqs.c2 == best.b))
    return out.select("request_id", "rank", "word", "score", typed.alias("typed_word"),
                      F.when(F.col("typed_word").isNotNull(), F.col("word") == typed).alias("hit"))


def page_text_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of each volume's page text under the corpus model.

    Trigrams whose last word never ends a corpus trigram are out of
    vocabulary and not scored. Returns ``(volume_id, trigrams, scored, oov,
    log_prob, perplexity)`` with natural-log probabilities.
    """
    run = new_run_dir(spark, "page_text_perplexity")
    l1, l2, l3, _ = fitted_weights(spark, tables_dir, f"{run}/fit")
    counts = ip.TrigramCounts.from_rows(ip.three_piece_rows(_records(spark, tables_dir)), f"{run}/model")
    pages = tables.book_pages(spark, tables_dir)
    # Trigrams never span two pages, so each page row can be keyed by its volume.
    occ = (ngram_occurrences(pages, "volume_id", "text", 3)
           .groupBy(F.col("row_id").alias("volume_id"), "ngram").agg(F.count(F.lit(1)).alias("n")))
    w = F.split("ngram", " ", -1)
    grams = occ.select("volume_id", "n", w[0].alias("a"), w[1].alias("b"), w[2].alias("c"))
    feats = counts.features(grams)
    prob = F.lit(l3) * F.col("p3") + F.lit(l2) * F.col("p2") + F.lit(l1) * F.col("p1")
    known = (F.col("p1") > 0) & (prob > 0)
    per = feats.groupBy("volume_id").agg(
        F.sum("n").alias("trigrams"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0).cast("bigint")).alias("scored"),
        F.sum(F.when(known, F.col("n") * F.log(prob))).alias("log_prob"))
    return per.select("volume_id", "trigrams", "scored", (F.col("trigrams") - F.col("scored")).alias("oov"),
                      "log_prob", F.exp(-F.col("log_prob") / F.col("scored")).alias("perplexity"))
