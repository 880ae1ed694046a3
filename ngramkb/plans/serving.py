"""The knowledge base laid out for lookups by first word.

Rows lie in a fixed number of folders, dealt by a hash of the n-gram's first
word, so a lookup reads one folder however many words there are. Inside a
folder the files, read in name order, are in publication order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.operators.ordering import context_order, format_probability, numbered, with_context_words

FOLDERS = 64


def folder_of(word: Column, folders: int = FOLDERS) -> Column:
    """Name of the folder that holds the n-grams starting with ``word``."""
    return F.concat(F.lit("w"), F.lpad(F.pmod(F.xxhash64(word), F.lit(folders)).cast("string"), 5, "0"))


def publish_by_first_word(scored: DataFrame, path: str, folders: int = FOLDERS) -> DataFrame:
    """Write scored n-grams ``(ngram, p)`` to ``path``, which must not exist, and read them back.

    Returns ``(folder, w1, position, ngram, p, p_text)``. A folder with a very
    frequent first word is written by several tasks, each a range of positions.
    """
    with numbered(with_context_words(scored.select("ngram", "p")), context_order()) as ordered:
        rows = format_probability(ordered).withColumn("folder", folder_of(F.col("w1"), folders))
        (rows.select("folder", "w1", "position", "ngram", "p", "p_text")
         .repartitionByRange("folder", "position").sortWithinPartitions("folder", "position")
         .write.mode("errorifexists").partitionBy("folder").parquet(path))
    return scored.sparkSession.read.parquet(path).select("folder", "w1", "position", "ngram", "p", "p_text")


def starting_with(spark: SparkSession, path: str, word: str, folders: int = FOLDERS) -> DataFrame:
    """The published n-grams whose first word is ``word``; only its folder is read."""
    return spark.read.parquet(path).where((F.col("folder") == folder_of(F.lit(word), folders)) & (F.col("w1") == word))
