"""N-grams cut from raw text (documents, OCR pages).

Words are maximal runs of characters other than ASCII whitespace; case,
punctuation, marks and all other Unicode are kept. A text with at least n
words has ``words - n + 1`` n-gram occurrences: each n consecutive words
joined by single spaces. Null or short texts give nothing.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.functions.words import words
from ngramkb.runtime import spread

# Characters of text whose n-grams one task counts, so its memory does not grow with the table.
CHARS_PER_TASK = 4_000_000

# Bytes of text whose n-grams are counted together before they are shuffled.
BYTES_TOGETHER = 8 << 20

# N-grams (repeats included) that one task sums up, and contexts sampled from each piece of text to share them out so.
NGRAMS_PER_TASK = 2_000_000
CONTEXTS_SAMPLED = 32


def gathered_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id_col, text_col)`` with all rows of an id in one task and a bounded volume of text in each.

    What is then counted per id needs no further shuffle, and text is several
    times smaller than its n-grams.
    """
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(chars / CHARS_PER_TASK))
    return docs.select(id_col, text_col).repartition(tasks, id_col)


def explode_ngrams(df: DataFrame, words_col: str, n: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, ngram)``: one row per n consecutive words of the array column ``words_col``.

    The array is zipped with copies of itself shifted by 1 .. n-1 and exploded,
    which stays in generated code (a lambda over the positions would be
    interpreted per element). Zipping pads the shorter copies with nulls, so
    the last n-1 rows of each text, and texts shorter than n, drop out.
    """
    w = F.col(words_col)
    size = F.size(w)
    shifted = [w.alias("w0")] + [F.slice(w, k + 1, F.greatest(size - k, F.lit(0))).alias(f"w{k}")
                                 for k in range(1, n)]
    rows = df.select(*keep, F.explode(F.arrays_zip(*shifted)).alias("_t"))
    parts = [F.col("_t").getField(f"w{k}") for k in range(n)]
    return rows.where(parts[-1].isNotNull()).select(*keep, F.concat_ws(" ", *parts).alias("ngram"))


def ngram_occurrences(docs: DataFrame, id_col: str, text_col: str, n: int = 3) -> DataFrame:
    """``(row_id, ngram)``: one row per n-gram occurrence, keyed by the text's id."""
    return _ngrams_of_rows(spread(docs.select(id_col, text_col)), id_col, text_col, n)


def _ngrams_of_rows(docs: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    tokens = docs.select(F.col(id_col).alias("row_id"), words(text_col).alias("_words"))
    return explode_ngrams(tokens, "_words", n, keep=("row_id",))


def ngram_records_from_text(docs: DataFrame, id_col: str, text_col: str, n: int = 3) -> DataFrame:
    """Corpus records from text: one per text and distinct n-gram.

    ``(row_id, ngram, year, occurrences, pages, books)`` with ``row_id`` the
    text's id and ``year``, ``pages``, ``books`` null.
    """
    return (_ngrams_of_rows(gathered_by_id(docs, id_col, text_col), id_col, text_col, n)
            .groupBy("row_id", "ngram")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select("row_id", "ngram",
                    F.lit(None).cast("int").alias("year"),
                    "occurrences",
                    F.lit(None).cast("bigint").alias("pages"),
                    F.lit(None).cast("bigint").alias("books")))


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(whole["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < whole.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + BYTES_TOGETHER, "right")))
            yield whole.slice(start, end - start)
            start = end


def _tokens(texts: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    """All words, and the row that each is from."""
    pieces = pc.ascii_split_whitespace(texts["text"])
    tokens, of = pc.list_flatten(pieces), pc.list_parent_indices(pieces)
    word = pc.greater(pc.binary_length(tokens), 0)  # whitespace at an end gives an empty piece
    return tokens.filter(word), of.filter(word)


def _sampled_contexts(size: int):
    """A few contexts of ``size`` words from all over some texts, each with the number of n-grams it stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _together(batches):
            tokens, _ = _tokens(texts)
            found = max(len(tokens) - size + 1, 0)
            at = np.linspace(0, found, min(found, CONTEXTS_SAMPLED), endpoint=False).astype(np.int64)
            words_at = [tokens.take(pa.array(at + k)).cast(pa.binary()).to_pylist() for k in range(size)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*zip(*words_at)], pa.list_(pa.binary())), pa.array(np.full(len(at), found / max(len(at), 1)))],
                ["context", "ngrams"])
    return run


def _range_starts(texts: DataFrame, size: int) -> list[tuple[bytes, ...]]:
    """First contexts of ranges with about as many n-grams each, without the first range's."""
    rows = texts.mapInArrow(_sampled_contexts(size), "context array<binary>, ngrams double").collect()
    sample = sorted((tuple(bytes(word) for word in r.context), r.ngrams) for r in rows)
    if not sample:
        return []
    upto = np.cumsum([ngrams for _, ngrams in sample])
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, math.ceil(upto[-1] / NGRAMS_PER_TASK))
    ends = np.searchsorted(upto, upto[-1] * np.arange(1, tasks) / tasks)
    return sorted({sample[i][0] for i in ends})


def _range_of(tokens: pa.Array, starts: list[tuple[bytes, ...]], size: int) -> np.ndarray:
    """The range of the context that begins at each word.

    Each distinct word is compared with the words of ``starts`` once. It gets
    an odd number if it is one of them and an even one if it lies between two,
    so contexts compare as these numbers do.
    """
    known = sorted({word for start in starts for word in start})
    base = 2 * len(known) + 1

    def place(word: bytes) -> int:
        return bisect_left(known, word) + bisect_right(known, word)

    coded = tokens.dictionary_encode()
    places = np.array([place(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.int64)[coded.indices.to_numpy()]
    first = [place(s[0]) * base ** (size - 1) + (place(s[1]) if size > 1 else 0) for s in starts]
    here = places if size == 1 else places[:-1] * base + places[1:]
    return np.searchsorted(first, here, "right").astype(np.int32)


def _counted_together(n: int, starts: list[tuple[bytes, ...]], size: int):
    """N-grams of some texts at a time, each once with its range and counts, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _together(batches):
            yield from _counts(texts, n, starts, size).to_batches()
    return run


def _counts(texts: pa.RecordBatch, n: int, starts: list[tuple[bytes, ...]], context_size: int) -> pa.Table:
    tokens, of = _tokens(texts)
    size = max(len(tokens) - n + 1, 0)
    inside = pc.equal(of.slice(0, size), of.slice(n - 1, size))
    ngram = pc.binary_join_element_wise(*(tokens.slice(k, size).filter(inside) for k in range(n)), " ")
    odd = texts["odd"].take(of.slice(0, size).filter(inside))
    part = pa.array(_range_of(tokens, starts, context_size)[:size]).filter(inside)
    found = pa.table({"part": part, "ngram": ngram, "r1": pc.invert(odd).cast(pa.int64()), "r2": odd.cast(pa.int64())})
    found = found.group_by("ngram").aggregate([("part", "min"), ("r1", "sum"), ("r2", "sum")]).sort_by("ngram")
    return found.select(["part_min", "ngram", "r1_sum", "r2_sum"]).rename_columns(["part", "ngram", "r1", "r2"])


def text_half_counts(docs: DataFrame, id_col: str, text_col: str, n: int = 3) -> DataFrame:
    """``(ngram, r1, r2)`` straight from text, split by the parity of the text id.

    Equal to counting :func:`ngram_records_from_text` by half, without the
    per-text grouping. Partitions follow each other in the order of the
    n-grams' contexts (the first two words, or one of a bigram), so listing
    n-grams by context needs no second shuffle. The ranges come from a sample of
    contexts, as ``repartitionByRange`` would cut, count and send all n-grams
    through Python once more to find them. Neighbouring texts are counted
    together first: a hot n-gram sends few rows, and rows that are shuffled in
    order compress to a fraction.
    """
    odd = F.coalesce(F.col(id_col) % 2 == 1, F.lit(False))
    texts = docs.select(odd.alias("odd"), F.col(text_col).alias("text"))
    size = min(max(n - 1, 1), 2)  # words of a context
    starts = _range_starts(texts, size)
    local = spread(texts).mapInArrow(_counted_together(n, starts, size), "part int, ngram string, r1 bigint, r2 bigint")
    return (local.repartitionById(len(starts) + 1, "part").groupBy("part", "ngram")
            .agg(F.sum("r1").alias("r1"), F.sum("r2").alias("r2")).select("ngram", "r1", "r2"))


def word_frequencies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(word, occurrences, pages)``: occurrences over all texts and texts containing it."""
    per_text = (gathered_by_id(docs, id_col, text_col)
                .select(F.col(id_col).alias("_id"), F.explode(words(text_col)).alias("word"))
                .groupBy("word", "_id").agg(F.count(F.lit(1)).alias("n")))
    return per_text.groupBy("word").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("pages"))
