"""Take documents out of a table without shuffling the texts that stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ngramkb.runtime import bounded_broadcast, new_run_dir, stored


def text_key() -> Column:
    """Hash of the ``text`` column. With ``doc_id`` it tells rows apart whose ids repeat."""
    return F.xxhash64("text")


def join_rows(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``left_anti`` or ``left_semi`` join of ``docs`` with ``rows`` (``doc_id, text_key``), null ids included.

    The listed rows are written once and broadcast if they are few; beyond
    that limit it is a shuffle join.
    """
    listed = stored(rows.select(F.col("doc_id").alias("_row_id"), F.col("text_key").alias("_row_key")).distinct(),
                    new_run_dir(docs.sparkSession, "rows"))
    small = bounded_broadcast(listed)
    return (docs.withColumn("_text_key", text_key())
            .join(listed if small is None else small,
                  F.col("doc_id").eqNullSafe(F.col("_row_id")) & (F.col("_text_key") == F.col("_row_key")), how)
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
