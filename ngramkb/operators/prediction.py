"""Next-word suggestions from the knowledge base, and how well they serve requests.

A typed context is cut at runs of ASCII whitespace, ignoring leading and
trailing runs; only two-word contexts are looked up. Candidates are the
knowledge-base n-grams of exactly three pieces (cut the same way) whose first
two pieces equal the context byte for byte and whose p is positive.

The three best candidates of each context are computed once on the knowledge
base side (a partial top-3 runs before the shuffle) and joined to the requests
on the context. The hottest context carries a large share of requests; the
other side holds at most three rows for it, and adaptive execution splits the
skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ngramkb.functions.times import utc_day, utc_week_start
from ngramkb.functions.words import normalized_text, trimmed, trimmed_pieces

SUGGESTIONS = 3


def request_contexts(requests: DataFrame) -> DataFrame:
    """Requests whose context has exactly two pieces, with them as ``c1, c2``."""
    pieces = trimmed_pieces("context")
    return (requests.withColumn("_pieces", pieces)
            .where(F.size("_pieces") == 2)
            .withColumn("c1", F.col("_pieces")[0])
            .withColumn("c2", F.col("_pieces")[1])
            .drop("_pieces"))


def three_word_ngrams(scored: DataFrame) -> DataFrame:
    """Knowledge-base n-grams of exactly three pieces: ``(w1, w2, w3, ngram, p)``."""
    pieces = trimmed_pieces("ngram")
    return (scored.select("ngram", "p", pieces.alias("_pieces"))
            .where(F.size("_pieces") == 3)
            .select(F.col("_pieces")[0].alias("w1"), F.col("_pieces")[1].alias("w2"),
                    F.col("_pieces")[2].alias("w3"), "ngram", "p"))


def best_continuations(scored: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """``(w1, w2, rank, word, ngram, p)``: the k best positive continuations per context."""
    order = Window.partitionBy("w1", "w2").orderBy(F.col("p").desc(), F.col("ngram").asc())
    return (three_word_ngrams(scored).where(F.col("p") > 0)
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("w1", "w2", F.col("rank").cast("int").alias("rank"), F.col("w3").alias("word"), "ngram", "p"))


def predict_next_words(requests: DataFrame, scored: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """``(request_id, rank, word, ngram, p)``: up to k suggestions per request."""
    reqs = request_contexts(requests).select("request_id", "c1", "c2")
    best = best_continuations(scored, k)
    return (reqs.join(best, (reqs.c1 == best.w1) & (reqs.c2 == best.w2))
            .select("request_id", "rank", "word", "ngram", "p"))


def request_outcomes(requests: DataFrame, scored: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """Per request with a typed word: ``(request_id, request_time, answered, hit)``.

    ``hit`` compares the typed word, trimmed of ASCII whitespace at both ends,
    with the suggested words byte for byte.
    """
    typed = requests.where(F.col("typed_word").isNotNull())
    reqs = (typed.select("request_id", "request_time", "context",
                         trimmed("typed_word").alias("_typed"))
            .withColumn("_pieces", trimmed_pieces("context"))
            .withColumn("c1", F.when(F.size("_pieces") == 2, F.col("_pieces")[0]))
            .withColumn("c2", F.when(F.size("_pieces") == 2, F.col("_pieces")[1])))
    best = best_continuations(scored, k)
    joined = reqs.join(best, (reqs.c1 == best.w1) & (reqs.c2 == best.w2), "left")
    return (joined.groupBy("request_id", "request_time")
            .agg((F.count("word") > 0).alias("answered"),
                 F.coalesce(F.bool_or(F.col("word") == F.col("_typed")), F.lit(False)).alias("hit")))


def hit_rate(outcomes: DataFrame, bucket) -> DataFrame:
    """``(requests, answered, hits, hit_rate)`` per time bucket of ``request_time``."""
    return (outcomes.groupBy(bucket)
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("answered"), True)).alias("answered"),
                 F.count(F.when(F.col("hit"), True)).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("requests")))


def daily_hit_rate(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """``(day, requests, answered, hits, hit_rate)`` per UTC day."""
    return hit_rate(request_outcomes(requests, scored), utc_day("request_time").alias("day"))


def unseen_contexts(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """``(context, requests, first_seen)`` for two-word contexts the knowledge base cannot continue."""
    reqs = request_contexts(requests).withColumn("context", normalized_text("context"))
    known = three_word_ngrams(scored).select("w1", "w2").distinct()
    missing = reqs.join(known, (reqs.c1 == known.w1) & (reqs.c2 == known.w2), "left_anti")
    return missing.groupBy("context").agg(F.count(F.lit(1)).alias("requests"),
                                          F.min("request_time").alias("first_seen"))


def popular_contexts(requests: DataFrame, k: int = 20) -> DataFrame:
    """``(week_start, rank, context, requests)``: the k most requested contexts of each UTC week."""
    norm = (requests.where(F.col("context").isNotNull())
            .select(utc_week_start("request_time").alias("week_start"),
                    normalized_text("context").alias("context"))
            .where(F.col("context") != ""))
    per = norm.groupBy("week_start", "context").agg(F.count(F.lit(1)).alias("requests"))
    order = Window.partitionBy("week_start").orderBy(F.col("requests").desc(), F.col("context").asc())
    return (per.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("week_start", F.col("rank").cast("int").alias("rank"), "context", "requests"))
