"""Corpus profiling: line defects, repeated records and per-year figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ngramkb.functions.fields import INTEGER_TEXT, field, tab_fields

# Kinds of line defect, in report order.
DEFECT_KINDS = ("fields_3", "fields_4", "fields_5", "fields_6_plus", "bad_year", "padded_count",
                "not_three_words", "empty_ngram", "repeated_row")

# Three non-empty pieces joined by single spaces (U+0020).
_THREE_WORDS = r"^[^ ]+ [^ ]+ [^ ]+$"


def line_profile(lines: DataFrame) -> DataFrame:
    """``(kind, lines)``: rows per defect kind, kinds with 0 included.

    Rows are first grouped by ``(row_id, line)`` (map-side partial counts), so
    the defect tests run once per distinct record and repeats are the copies
    beyond the first.
    """
    distinct = lines.groupBy("row_id", "line").agg(F.count(F.lit(1)).alias("copies"))
    f = tab_fields("line")
    n = F.size(f)
    year, count, ngram = field(f, 2), field(f, 3), field(f, 1)
    tests = {
        "fields_3": n == 3,
        "fields_4": n == 4,
        "fields_5": n == 5,
        "fields_6_plus": n >= 6,
        "bad_year": ~F.coalesce(year.rlike(INTEGER_TEXT), F.lit(False)),
        "padded_count": F.coalesce(count.rlike(r"^[+-]") | count.rlike(r"^0[0-9]"), F.lit(False)),
        "not_three_words": ~F.coalesce(ngram.rlike(_THREE_WORDS), F.lit(False)),
        "empty_ngram": F.coalesce(ngram == "", F.lit(False)),
    }
    copies = F.col("copies")
    sums = [F.coalesce(F.sum(F.when(t, copies).otherwise(0)), F.lit(0)).cast("bigint").alias(k)
            for k, t in tests.items()]
    sums.append(F.coalesce(F.sum(copies - 1), F.lit(0)).cast("bigint").alias("repeated_row"))
    wide = distinct.agg(*sums)
    stack = ", ".join(f"'{k}', `{k}`" for k in DEFECT_KINDS)
    return wide.selectExpr(f"stack({len(DEFECT_KINDS)}, {stack}) AS (kind, lines)")


def repeated_records(lines: DataFrame) -> DataFrame:
    """``(row_id, line, copies)`` for records stored on more than one row."""
    return (lines.groupBy("row_id", "line")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def yearly_totals(records: DataFrame) -> DataFrame:
    """``(year, lines, occurrences, pages, books, ngrams)`` per year, null year included."""
    return (records.groupBy("year")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("occurrences").alias("occurrences"),
                 F.sum("pages").alias("pages"),
                 F.sum("books").alias("books"),
                 F.countDistinct("ngram").alias("ngrams")))


def ngram_year_span(records: DataFrame) -> DataFrame:
    """``(ngram, first_year, last_year, years, occurrences)`` per n-gram."""
    return (records.groupBy("ngram")
            .agg(F.min("year").alias("first_year"),
                 F.max("year").alias("last_year"),
                 F.countDistinct("year").alias("years"),
                 F.sum("occurrences").alias("occurrences")))


def top_ngrams_per_year(records: DataFrame, k: int = 10) -> DataFrame:
    """``(year, rank, ngram, occurrences)``: the k most frequent n-grams of each year.

    Ties by ngram ascending. A partial top-k per year runs before the shuffle
    on year, so a crowded year never reaches one task whole.
    """
    per = (records.where(F.col("year").isNotNull())
           .groupBy("year", "ngram").agg(F.sum("occurrences").alias("occurrences")))
    order = Window.partitionBy("year").orderBy(F.col("occurrences").desc(), F.col("ngram").asc())
    return (per.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int").alias("rank"), "ngram", "occurrences"))
