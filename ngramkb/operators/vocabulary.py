"""Words that belong together: likely misreadings of each other, and words used in the same places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ngramkb.functions.words import trimmed_pieces
from ngramkb.runtime import stored


def _without_one(word: str) -> Column:
    """``(at, rest)`` for each code point of a word that may be left out."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(word), F.lit(1)))
    return F.transform(places, lambda at: F.struct(at.alias("at"), F.xxhash64(
        F.concat(F.col(word).substr(F.lit(1), at - 1), F.col(word).substr(at + 1, F.char_length(word)))).alias("rest")))


def one_edit_apart(frequencies: DataFrame, run_dir: str, ratio: int = 10) -> DataFrame:
    """``(variant, word, variant_occurrences, word_occurrences)`` of words one inserted, deleted or replaced code point apart.

    ``word`` must be at least ``ratio`` times as frequent. Two words are one
    edit apart if one is the other without one of its characters, or if both
    are equal without the character at the same place; so they are joined on
    hashes of what is left of them. The strings themselves decide at the end.
    """
    words = stored(frequencies.where("word <> ''").select("word", F.col("occurrences").alias("n"), F.xxhash64("word").alias("id")),
                   f"{run_dir}/words")
    whole, cut = F.array(F.struct(F.lit(0).alias("at"), F.col("id").alias("rest"))), _without_one("word")
    swapped = F.transform(cut, lambda c: F.struct((-c["at"]).alias("at"), c["rest"].alias("rest")))
    anywhere = F.transform(cut, lambda c: F.struct(F.lit(0).alias("at"), c["rest"].alias("rest")))
    longer = F.transform(whole, lambda c: F.struct(F.lit(1).alias("at"), c["rest"].alias("rest")))
    also = F.transform(cut, lambda c: F.struct(F.lit(1).alias("at"), c["rest"].alias("rest")))

    def keyed(name: str, *keys: Column) -> DataFrame:
        return words.select(F.col("id").alias(f"{name}_id"), F.col("n").alias(f"{name}_n"),
                            F.explode(F.array_distinct(F.concat(*keys))).alias("key"))

    # at 0: the variant has a character less; 1: it has one more; below 0: another one at this place.
    pairs = (keyed("variant", whole, also, swapped).join(keyed("word", anywhere, longer, swapped), "key")
             .where((F.col("word_n") >= ratio * F.col("variant_n")) & (F.col("variant_id") != F.col("word_id")))
             .select("variant_id", "word_id").distinct())
    named = [words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(f"{name}_text"), F.col("n").alias(f"{name}_occurrences"))
             for name in ("variant", "word")]
    return (pairs.join(named[0], "variant_id").join(named[1], "word_id")
            .where(F.levenshtein("variant_text", "word_text", 1) == 1)
            .select(F.col("variant_text").alias("variant"), F.col("word_text").alias("word"), "variant_occurrences", "word_occurrences"))


def words_used_alike(records: DataFrame, run_dir: str, least: float = 0.3, least_shared: int = 2) -> DataFrame:
    """``(word1, word2, shared, similarity)``: pairs of words that follow the same two-word contexts.

    A word is a vector over the contexts before it, weighted ``ln(1 +
    occurrences)`` and of length 1; the similarity is the product of two
    vectors. All pairs are found that reach ``least`` and share
    ``least_shared`` contexts.

    Contexts are put in order, those with few words first. The last ones of a
    vector can be left out as long as their own length is below ``least``: what
    two words share there alone cannot suffice. Pairs that share one of the
    other contexts are candidates, so frequent contexts hardly ever make any;
    each is then compared in full, along the shorter of both vectors.
    """
    pieces = trimmed_pieces("ngram")
    used = stored(records.select(pieces.alias("w"), "occurrences").where("size(w) = 3")
                  .groupBy(F.concat_ws(" ", F.col("w")[0], F.col("w")[1]).alias("context"), F.col("w")[2].alias("word"))
                  .agg(F.sum("occurrences").alias("n")).where("n > 0").select("context", "word", F.log1p("n").alias("weight")),
                  f"{run_dir}/used")
    norms = (used.groupBy("word").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), F.count(F.lit(1)).alias("contexts"))
             .where(F.col("contexts") >= least_shared))
    spread = used.groupBy("context").agg(F.count(F.lit(1)).alias("words")).where("words > 1")
    vectors = stored(used.join(norms, "word").join(spread, "context")
                     .select("context", "word", (F.col("weight") / F.col("norm")).alias("x"), "contexts", "words"), f"{run_dir}/vectors")
    rest = Window.partitionBy("word").orderBy(F.desc("words"), F.desc("context"))
    # A little below the threshold, as similarities are rounded before they are compared.
    telling = vectors.withColumn("rest", F.sqrt(F.sum(F.col("x") ** 2).over(rest))).where(F.col("rest") >= least - 1e-6)
    one, two = (telling.select("context", F.col("word").alias(f"word{i}"), F.col("contexts").alias(f"n{i}")) for i in (1, 2))
    candidates = one.join(two, "context").where("word1 < word2").select("word1", "word2", "n1", "n2").distinct()
    shorter = F.col("n1") <= F.col("n2")
    candidates = candidates.select(F.when(shorter, F.col("word1")).otherwise(F.col("word2")).alias("short"),
                                   F.when(shorter, F.col("word2")).otherwise(F.col("word1")).alias("long"))
    sides = [vectors.select("context", F.col("word").alias(name), F.col("x").alias(f"{name}_x")) for name in ("short", "long")]
    return (candidates.join(sides[0], "short").join(sides[1], ["long", "context"]).groupBy("short", "long")
            .agg(F.count(F.lit(1)).alias("shared"), F.sum(F.col("short_x") * F.col("long_x")).alias("similarity"))
            .where((F.col("shared") >= least_shared) & (F.round("similarity", 9) >= least))
            .select(F.least("short", "long").alias("word1"), F.greatest("short", "long").alias("word2"), "shared", "similarity"))
