"""The knowledge-base pipeline as one Spark job graph.

records -> half counts (stored) -> class table (stored, size-checked broadcast)
-> scored n-grams -> context order with positions -> text lines and a table.

Two corpus-sized shuffles remain: the count (on ``ngram``, with map-side
partial sums) and the global sort (range partitioning). The class table is a
few hundred to a few thousand rows and joins by broadcast, so n-grams are never
shuffled by class, whose singleton class holds most of them. Counts of n-grams
cut from text already lie in the order of their contexts and need only the first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.operators.estimation import attach_probabilities, class_probabilities, frequency_class_stats
from ngramkb.operators.halves import half_counts
from ngramkb.operators.ordering import context_order, format_probability, numbered, with_context_words
from ngramkb.runtime import stored
from ngramkb.sources import storage
from ngramkb.sources.stages import write_lines


@dataclass
class Estimate:
    """Stored half counts, the stored class table and the (lazy) scored n-grams."""

    counts: DataFrame
    classes: DataFrame
    scored: DataFrame


def estimate_from_counts(counts: DataFrame, run_dir: str, store_counts: bool = True) -> Estimate:
    """Class table and scored n-grams ``(ngram, r1, r2, r, p)`` from half counts.

    The counts are stored under ``run_dir`` first (unless they already come
    from storage), so the class table and the join read them once each
    without recomputing the corpus scan and shuffle.
    """
    if store_counts:
        counts = stored(counts, f"{run_dir}/counts")
    classes = stored(class_probabilities(frequency_class_stats(counts)), f"{run_dir}/classes")
    scored = attach_probabilities(counts.withColumn("r", F.col("r1") + F.col("r2")), classes)
    return Estimate(counts, classes, scored)


def estimate_from_records(records: DataFrame, run_dir: str) -> Estimate:
    """As :func:`estimate_from_counts`, from ``(row_id, ngram, occurrences)`` records."""
    return estimate_from_counts(half_counts(records), run_dir)


def publish(scored: DataFrame, out_dir: str, *, tie_breakers: tuple[str, ...] = (),
            keep: tuple[str, ...] = (), context_size: int = 2,
            text_name: str = "knowledge_base", table_name: str = "ordered", placed: bool = False,
            compression: str = "none") -> DataFrame:
    """Order scored n-grams by context and publish them.

    Writes ``ngram TAB p_text`` lines to ``out_dir/text_name`` (part files in
    name order are in position order) and the positioned rows
    ``(position, *keep, ngram, w1, w2, p, p_text)`` as Parquet to
    ``out_dir/table_name``; returns the latter. Fails if either exists.
    ``context_size`` is the number of leading words that form the context.
    ``placed`` says that partitions follow each other in the order of contexts;
    ``compression`` is that of the text lines, such as ``gzip``.
    """
    text_path, table_path = f"{out_dir}/{text_name}", f"{out_dir}/{table_name}"
    for path in (text_path, table_path):
        if storage.exists(scored.sparkSession, path):
            raise FileExistsError(f"output folder already exists: {path}")
    rows = with_context_words(scored.select(*keep, "ngram", "p"))
    with numbered(rows, context_order(*tie_breakers, context_size=context_size), placed=placed) as ordered:
        # The text of p is made after the sort, so the shuffle carries only the double.
        ordered = format_probability(ordered)
        write_lines(ordered.select(F.concat_ws("\t", "ngram", "p_text").alias("value")), text_path, compression=compression)
        ordered.write.mode("errorifexists").option("compression", "zstd").parquet(table_path)
    return scored.sparkSession.read.parquet(table_path)


def write_knowledge_base(scored: DataFrame, out_dir: str) -> DataFrame:
    """Write scored n-grams ``(ngram, p)`` as the ordered knowledge base under ``out_dir``.

    ``out_dir/knowledge_base`` holds the ``ngram TAB p_text`` text lines and
    ``out_dir/ordered`` the positioned rows, which are returned.
    """
    return publish(scored, out_dir)


def build_knowledge_base(records: DataFrame, out_dir: str) -> DataFrame:
    """Flagship pipeline: corpus records to the ordered knowledge base.

    Returns ``(position, ngram, p, p_text)``. A record without an integer
    count fails the first job, before anything is published.
    """
    if storage.exists(records.sparkSession, f"{out_dir}/knowledge_base"):
        raise FileExistsError(f"output folder already exists: {out_dir}/knowledge_base")
    est = estimate_from_records(records, out_dir)
    return publish(est.scored, out_dir).select("position", "ngram", "p", "p_text")
