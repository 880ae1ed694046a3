"""Prepare a training corpus from raw documents.

Documents of poor quality, near-duplicates and texts that hold benchmark
passages go, secrets are masked, and what is left is mixed by source.

``run(spark, tables_dir)`` applies :data:`STAGES` in order. Each stage gets the
documents that the one before it kept, writes what it keeps as Parquet under
the session's shared folder, and the next stage reads that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.llm import decontamination, jaccard_join, mixing, quality, secret_scan
from ngramkb.runtime import new_run_dir, stored
from ngramkb.sources.tables import documents, read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return quality.good_documents(docs, read_table(spark, tables_dir, "labels"), read_table(spark, tables_dir, "pages"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return jaccard_join.one_of_each_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold ten or more consecutive words of a benchmark item go."""
    return decontamination.without_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in the texts are masked; all documents stay."""
    return secret_scan.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the mix, with the number of ``copies`` that each has in it (``copies_`` if they have such a column)."""
    name = "copies"
    while name in docs.columns:
        name += "_"
    return mixing.mix_sources(docs).where("copies > 0").select("row.*", F.col("copies").alias(name))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = documents(spark, tables_dir)
    for n, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), f"{folder}/{n}")
    return docs
