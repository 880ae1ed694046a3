"""Ready-to-run corpus jobs ``(spark, tables_dir) -> DataFrame`` over ``documents`` and its companion tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.llm import (byte_pairs, decontamination, jaccard_join, katz, license_scan, mixing, quality,
                         repeated_passages, secret_scan, spot_signatures, toxicity)
from ngramkb.sources.tables import documents, read_table


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of near-duplicates (five-word Jaccard of 0.8 or more) of every document."""
    return jaccard_join.similarity_classes(documents(spark, tables_dir)).select("doc_id", "class_id", "n_links")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten or more words of a benchmark item, and which items."""
    hits = decontamination.benchmark_hits(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document in a mix in which sources weigh 5, 2, 1 and no text occurs more than twice."""
    mixed = mixing.mix_sources(documents(spark, tables_dir))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def text_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and the positions of all."""
    found = secret_scan.find_secrets(documents(spark, tables_dir).select("doc_id", "text"))

    def kind(name: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["name"] == name)).cast("bigint").alias(f"n_{name}")

    base = secret_scan.written(F.filter("secrets", lambda s: s["name"] != secret_scan.MARKOV))
    return found.select("doc_id", kind("assign"), kind("access"), kind("hex"),
                        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        secret_scan.written(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality of every document, from its text and its page's metadata."""
    scores = quality.quality_scores(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"),
                                    read_table(spark, tables_dir, "pages"))
    return scores.select("doc_id", "quality", "good")


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, of its text with the last quarter replaced, and how alike they are."""
    found = spot_signatures.edit_robustness(documents(spark, tables_dir))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        spot_signatures.fingerprint(F.col("signatures")).alias("fingerprint"),
                        spot_signatures.fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
                        "near_edited", "near_next")


def declared_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents declare, a row for each document and licence."""
    return license_scan.find_licenses(documents(spark, tables_dir))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``spam`` (text of poor quality) is judged first, ``toxic`` with its help."""
    labels = read_table(spark, tables_dir, "labels").withColumn("spam", 1 - F.col("quality"))
    scores = toxicity.toxicity_scores(documents(spark, tables_dir), labels, ("spam", "toxic"))
    return scores.select("doc_id", F.col("spam").alias("spam_score"), F.col("toxic").alias("toxic_score"),
                         (F.col("toxic") >= 0.5).alias("toxic"))


def passages_in_common(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur, exactly or nearly, in more than one document."""
    return repeated_passages.repeated_passages(documents(spark, tables_dir))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a backoff model learnt from six sevenths of them."""
    seventh = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return katz.score_texts(documents(spark, tables_dir), seventh == 2)


def text_codes(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number and digest of the BPE codes of every document, and digest of the text decoded from them.

    ``ranks_path`` defaults to the 50,000-token vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = byte_pairs.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = byte_pairs.decode(byte_pairs.encode(documents(spark, tables_dir), ranks), ranks)
    return decoded.select("doc_id", (F.length("codes") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("codes", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
