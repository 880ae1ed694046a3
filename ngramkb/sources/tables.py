"""Named input tables stored as Parquet in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ngramkb.sources.corpus import read_corpus_lines


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``ngram_lines``: the corpus as ``(row_id, line)``."""
    return read_corpus_lines(spark, table_path(folder, "ngram_lines"))


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``count_lines``: stored half-count stage lines as ``(run_id, line)``."""
    return read_table(spark, folder, "count_lines").select("run_id", "line")


def class_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``class_lines``: a stored class table as ``(line)``."""
    return read_table(spark, folder, "class_lines").select("line")


def book_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_pages")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def line_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_feed")


def prediction_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_requests")
