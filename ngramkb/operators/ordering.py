"""Publication order: two-word context ascending, probability descending.

The context is the n-gram's first two pieces cut at runs of ASCII whitespace;
strings compare in code-point order and a missing second word sorts first.
Ties are broken by the n-gram itself, so the order is total.

Global positions are numbered without a single-partition window: rows are
range-partitioned and sorted, each row gets its partition index and its index
inside the partition, and a table of per-partition offsets (one row per
partition) is broadcast back.
"""

from __future__ import annotations

from contextlib import contextmanager
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ngramkb.functions.numbers import plain_20
from ngramkb.functions.words import context_w1, context_w2

# monotonically_increasing_id keeps the partition index above bit 33.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def with_context_words(df: DataFrame, ngram: str = "ngram") -> DataFrame:
    """Adds ``w1`` and ``w2``, the first two whitespace-separated pieces."""
    return df.withColumn("w1", context_w1(ngram)).withColumn("w2", context_w2(ngram))


def context_order(*tie_breakers: str, context_size: int = 2) -> list[Column]:
    """Sort keys: w1, w2 ascending (nulls first), p descending, ngram, then extras.

    With ``context_size=1`` (bigrams listed by their first word) w2 is left out.
    """
    context = [F.col("w1").asc_nulls_first(), F.col("w2").asc_nulls_first()][:context_size]
    return context + [F.col("p").desc_nulls_last(), F.col("ngram").asc()] + [F.col(c).asc() for c in tie_breakers]


def order_by_context(scored: DataFrame, *tie_breakers: str) -> DataFrame:
    """Scored n-grams in publication order (a range-partitioned global sort)."""
    if "w1" not in scored.columns:
        scored = with_context_words(scored)
    return scored.orderBy(*context_order(*tie_breakers))


def format_probability(scored: DataFrame) -> DataFrame:
    """Adds ``p_text``: ``p`` with exactly 20 decimals and no exponent."""
    return scored.withColumn("p_text", plain_20("p"))


@contextmanager
def numbered(df: DataFrame, order: list[Column], name: str = "position", placed: bool = False) -> Iterator[DataFrame]:
    """``df`` sorted by ``order`` with a 1-based global position column.

    ``placed`` says that the partitions of ``df`` follow each other in this
    order already, so rows are sorted within them only.

    The sorted rows are kept (memory, then local disk) while the caller uses
    the result, so writing it several times sorts once. Each partition of the
    result is a contiguous, ordered run of positions and partitions follow
    each other in order, so files written from it, read in name order, are in
    position order.
    """
    seq = ((df.sortWithinPartitions(*order) if placed else df.orderBy(*order))
           .withColumn("_seq", F.monotonically_increasing_id())
           .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        part = F.shiftright(F.col("_seq"), _ROW_BITS)
        sizes = seq.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
        position = F.col("_offset") + F.col("_seq").bitwiseAND(F.lit(_ROW_MASK)) + 1
        cols = [c for c in df.columns]
        yield (seq.withColumn("_part", part)
               .join(F.broadcast(offsets), "_part")
               .select(position.alias(name), *cols))
    finally:
        seq.unpersist()


@contextmanager
def exclusive_running_max(df: DataFrame, order: str, value: str, start: Column, name: str) -> Iterator[DataFrame]:
    """Adds ``name``: the largest ``value`` over rows with a smaller ``order`` (and ``start``).

    ``order`` must be unique per row. Rows are range-partitioned and sorted
    once; the maximum of each earlier partition comes from a table with one
    row per partition (broadcast), and the running maximum inside a partition
    from a window over that partition alone, so no task holds more than one
    range of rows.
    """
    # The sorted rows are kept while the result is used, so both uses see the
    # same range partitions.
    seq = (df.orderBy(order)
           .withColumn("_part", F.shiftright(F.monotonically_increasing_id(), _ROW_BITS))
           .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        per_part = seq.groupBy("_part").agg(F.max(value).alias("_pmax"))
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        carried = per_part.select("_part", F.max("_pmax").over(before).alias("_carry"))
        inside = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        yield (seq.join(F.broadcast(carried), "_part")
               .withColumn(name, F.greatest(start, F.col("_carry"), F.max(value).over(inside)))
               .drop("_part", "_carry"))
    finally:
        seq.unpersist()
