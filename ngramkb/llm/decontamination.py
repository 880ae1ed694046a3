"""Find words of documents that repeat passages of benchmark items.

A prefix-filtered set join. An item is cut into windows of consecutive words.
A document contains a window only if it contains the window's rarest word, so
words are ordered by how often the corpus uses them and each window is looked
up by that one word: the prefix that containment of the whole window requires.
The word's place in the window gives the only start at which the window could
lie; windows that would cross the text's borders are dropped, and the rest are
compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.llm.rows import join_rows, text_key
from ngramkb.llm.wordhash import ALPHANUMERIC_WORDS, text_words
from ngramkb.runtime import new_run_dir, stored

# Windows sent to the executors at a time; larger benchmarks take several passes.
WINDOWS_PER_PASS = 500_000
_CANDIDATES_AT_ONCE = 1 << 18


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = text_words(batch["text"], ALPHANUMERIC_WORDS)
            ids, windows = [], []
            for i, name in enumerate(batch["item_id"].to_pylist()):
                own = words[offsets[i]:offsets[i + 1]]
                for k in range(max(min(len(own), 1), len(own) - width + 1)):
                    ids.append(name)
                    windows.append(own[k:k + width].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(windows, pa.binary())],
                                             ["item_id", "window"])
    return run


def _count(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        total = np.zeros(len(known), np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                words, _ = text_words(whole.slice(start, 1000)["text"], ALPHANUMERIC_WORDS)
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                total += np.bincount(at[known[at] == words], minlength=len(known))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "n"])
    return run


class WindowIndex:
    """Windows of a benchmark, found by their rarest word."""

    def __init__(self, items: list[str], windows: list[bytes], rarity, width: int):
        self.items = items
        lengths = np.array([len(w) // 8 for w in windows], np.int64)
        words = np.zeros((len(windows), width), np.uint64)
        for i, w in enumerate(windows):
            words[i, :lengths[i]] = np.frombuffer(w, np.uint64)
        uses = np.where(np.arange(width) < lengths[:, None], rarity(words), np.iinfo(np.int64).max)
        place = uses.argmin(1)
        prefix = words[np.arange(len(words)), place]
        order = np.argsort(prefix, kind="stable")
        self.words, self.lengths, self.place = words[order], lengths[order], place[order]
        self.item = order
        self.prefixes, self.first, self.count = np.unique(prefix[order], return_index=True, return_counts=True)

    def find(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(text, start, end, window)`` of every occurrence; start and end count words of the batch."""
        at = np.minimum(np.searchsorted(self.prefixes, words), len(self.prefixes) - 1)
        seen = np.flatnonzero(self.prefixes[at] == words)
        counts = self.count[at[seen]]
        found = []
        low = 0
        ends = np.cumsum(counts)
        while low < len(seen):
            base = ends[low] - counts[low]
            high = max(low + 1, int(np.searchsorted(ends, base + _CANDIDATES_AT_ONCE, "right")))
            n = counts[low:high]
            window = np.repeat(self.first[at[seen[low:high]]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            position = np.repeat(seen[low:high], n)
            start = position - self.place[window]
            text = np.searchsorted(offsets, position, "right") - 1
            fits = (start >= offsets[text]) & (start + self.lengths[window] <= offsets[text + 1])
            text, start, window = text[fits], start[fits], window[fits]
            for k in range(self.words.shape[1]):
                inside = k < self.lengths[window]
                same = ~inside | (words[np.where(inside, start + k, 0)] == self.words[window, k])
                text, start, window = text[same], start[same], window[same]
            found.append((text, start, start + self.lengths[window], self.item[window]))
            low = high
        if not found:
            return (np.empty(0, np.int64),) * 4
        return tuple(np.concatenate(x) for x in zip(*found))


def _mark(index, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: WindowIndex = index.value
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                words, offsets = text_words(batch["text"], ALPHANUMERIC_WORDS)
                text, start, end, window = windows.find(words, offsets)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, end, -1)
                items = [set(x or ()) for x in batch["items"].to_pylist()]
                for t, w in set(zip(text.tolist(), window.tolist())):
                    items[t].add(windows.items[w])
                for t, spans in enumerate(batch["spans"].to_pylist()):
                    for k in range(0, len(spans or ()), 2):
                        change[offsets[t] + spans[k]] += 1
                        change[offsets[t] + spans[k + 1]] -= 1
                hit = np.cumsum(change[:-1]) > 0
                hits = np.diff(np.r_[0, np.cumsum(hit)][offsets])
                merged = []
                for t in range(len(batch)):
                    own = hit[offsets[t]:offsets[t + 1]] if hits[t] else hit[:0]
                    merged.append(np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text"] if keep_text else pa.nulls(len(batch), pa.string()),
                     pa.array(np.diff(offsets)), pa.array(hits), pa.array(merged, pa.list_(pa.int64())),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                    ["doc_id", "text", "n_words", "n_hit", "spans", "items"])
    return run


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs``, all columns, without the documents that contain a window of ``benchmark``.

    Contaminated documents are told apart by id and text, so rows that repeat
    an id with a clean text stay.
    """
    keyed = docs.select(F.struct("doc_id", text_key().alias("text_key")).alias("doc_id"), "text")
    return join_rows(docs, benchmark_hits(keyed, benchmark, width).where("n_hit > 0").select("doc_id.*"), "left_anti")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10,
                   windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """``(doc_id, n_words, n_hit, spans, items)``: one row per document.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. A window is ``width`` consecutive words of an item; a shorter item
    with words is one window. ``spans`` lists start and end (exclusive) of the
    runs of hit words, flattened; ``items`` names the items with a window in
    the document (an item without an id is named by the empty string).

    Null and empty texts have no words and no hits. The windows are sent to the
    executors at most ``windows_per_pass`` at a time; a larger benchmark takes
    one pass over the documents for each such block.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "benchmark-hits")
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, text string, n_words bigint, n_hit bigint, spans array<bigint>, items array<string>"
    windows = stored(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
                     .mapInArrow(_cut(width), "item_id string, window binary").distinct(), f"{folder}/windows")
    passes = max(1, math.ceil(windows.count() / windows_per_pass * 1.05))
    result = docs.select("doc_id", "text", F.array().cast("array<bigint>").alias("spans"),
                         F.array().cast("array<string>").alias("items"))
    for k in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k).toArrow()
        cut = part["window"].to_pylist()
        vocabulary = np.unique(np.frombuffer(b"".join(cut), np.uint64)) if cut else np.zeros(1, np.uint64)
        counts = np.zeros(len(vocabulary), np.int64)
        if cut:
            uses = (docs.select("text").mapInArrow(_count(spark.sparkContext.broadcast(vocabulary)), "word bigint, n bigint")
                    .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
            counts[uses["word"].to_numpy()] = uses["n"].to_numpy()
        index = WindowIndex(part["item_id"].to_pylist(), cut,
                            lambda w: counts[np.minimum(np.searchsorted(vocabulary, w), len(vocabulary) - 1)], width)
        if not cut:
            index.prefixes, index.first, index.count = np.zeros(1, np.uint64), np.zeros(1, int), np.zeros(1, int)
        last = k == passes - 1
        result = result.mapInArrow(_mark(spark.sparkContext.broadcast(index), not last), schema)
        if not last:
            result = stored(result, f"{folder}/pass-{k}")
    return result.select("doc_id", "n_words", "n_hit", "spans", "items")
