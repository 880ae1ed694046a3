"""Parquet tables that grow by batches, with one partition (``batch``) for each.

Spark's dynamic partition overwrite replaces a batch that is written again, so
a replayed batch changes nothing, and writing one costs the same however many
came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.sources import storage

BASE = "base"  # the batch of counts that the corpus is merged into


def write_batch(rows: DataFrame, path: str, batch: int | str) -> None:
    """Store ``rows`` as this batch, in place of an earlier copy of it."""
    (rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str, batch: str = "bigint") -> DataFrame:
    """All rows with their ``batch`` (of the type given); none if nothing was written."""
    schema = f"{schema}, batch {batch}"
    return spark.read.schema(schema).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)


def write_counts(counts: DataFrame, path: str, batch: str = BASE) -> None:
    """Store a batch of ``(ngram, r1, r2)`` half counts, summed per n-gram."""
    write_batch(counts.groupBy("ngram").agg(F.sum("r1").alias("r1"), F.sum("r2").alias("r2")), path, batch)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(ngram, r1, r2, in_snapshot, in_corpus)``, summed over all batches.

    ``in_snapshot`` marks n-grams of the base and ``in_corpus`` those of any other batch.
    """
    return (read_batches(spark, path, "ngram string, r1 bigint, r2 bigint", "string").groupBy("ngram")
            .agg(F.sum("r1").alias("r1"), F.sum("r2").alias("r2"),
                 F.bool_or(F.col("batch") == BASE).alias("in_snapshot"), F.bool_or(F.col("batch") != BASE).alias("in_corpus")))
