"""Score texts with a Katz backoff language model learnt from the same corpus.

The model has word pairs over single words. A pair seen in training has its
Good-Turing discounted share of its first word's uses; any other word is
scored by the single-word model, times the backoff weight of the first word,
which makes the probabilities of all words after it add up to one. Both
models count every word of the corpus.

Up to :data:`FREQUENT` words have a number and their figures are held by every
task, as are those of up to :data:`HELD_PAIRS` pairs; rarer words go by their hash. Pair counts lie in a table of packed parts,
to which texts send the pairs that they need, packed in the same way. A first
word's pairs are in one part, or in several if it is used very often; pairs
that end in a rarer word are all in that word's part, which so knows how often
it is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ngramkb.llm.wordhash import mix, text_words
from ngramkb.runtime import new_run_dir, stored

FREQUENT = 1_000_000
DISCOUNTED = 5  # counts above this are trusted as they are
PAIRS_PER_PART = 1_000_000
HELD_PAIRS = 1_000_000
PAIRS_TOGETHER = 200_000  # of one first word
SLICE_BYTES = 2 << 20
_GROUP_BITS = 8  # texts are added up in groups by their hash's first bits
_END_HASH, _START_HASH = np.uint64(0x5BD1E995), np.uint64(0x1B873593)
_BITS = np.uint64(21)  # of a word's number
_SECOND = np.uint64((1 << 21) - 1)
_BY_HASH = np.uint64(1 << 63)  # marks keys of pairs with a rarer word
_BUCKETS = 20


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end token after each text, and offsets."""
    words, offsets = text_words(texts)
    return np.insert(words, offsets[1:], _END_HASH), offsets + np.arange(len(offsets))


def packed(values: np.ndarray, borders: np.ndarray | None = None) -> pa.Array:
    """The numbers between each two borders as one piece: all first bytes, then all second ones and so on.

    High bytes are mostly 0, so a piece compresses well. Without borders there is one piece.
    """
    borders = np.array([0, len(values)]) if borders is None else borders
    size, lengths = values.itemsize, np.diff(borders)
    at, step = np.arange(len(values)) + np.repeat(borders[:-1] * (size - 1), lengths), np.repeat(lengths, lengths)
    data, single = np.empty(len(values) * size, np.uint8), np.ascontiguousarray(values).view(np.uint8).reshape(-1, size)
    for byte in range(size):
        data[at + byte * step] = single[:, byte]
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((borders * size).astype(np.int32)), pa.py_buffer(data)])


def unpacked(data: list[bytes | None], kind: type) -> np.ndarray:
    """The numbers of several packed pieces, one after the other."""
    size = np.dtype(kind).itemsize
    return np.concatenate([np.zeros(0, kind), *(np.ascontiguousarray(np.frombuffer(d, np.uint8).reshape(size, -1).T).view(kind)[:, 0]
                                                for d in data if d)])


class Vocabulary:
    """Numbers and counts of the frequent words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, types: int, ends: int):
        order = np.argsort(words)
        self.end, self.start, self.rare = range(len(words), len(words) + 3)
        self.words, self.total, self.types = np.r_[words[order], np.iinfo(np.uint64).max], total, types
        self.counts = np.r_[counts[order], ends, ends, 0]
        self.single = self.single_of(self.counts)
        self.buckets = np.searchsorted(self.words, np.arange(1 << _BUCKETS, dtype=np.uint64) << np.uint64(64 - _BUCKETS))

    def single_of(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probability under single words of words with these counts."""
        return np.log10((counts + 1) / (self.total + self.types + 1))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = self.buckets[hashes >> np.uint64(64 - _BUCKETS)]
        behind = np.flatnonzero(self.words[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.words[at[behind]] < hashes[behind]]
        at[self.words[at] != hashes] = self.rare
        at[hashes == _END_HASH] = self.end
        at[hashes == _START_HASH] = self.start
        return at


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows whose texts have :data:`SLICE_BYTES` together, or a single longer one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"].cast(pa.large_binary())), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        end = min(max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right"))), start + 60_000)  # numbered in 16 bits
        yield batch.slice(start, end - start)
        start = end


class Pairs:
    """The pairs of consecutive words of some texts: one key for each, and the part of the table that has it."""

    def __init__(self, words: Vocabulary, texts: pa.Array, parts: int):
        self.second, self.offsets = tokens(texts)
        self.number = words.numbers(self.second)
        starts = self.offsets[:-1]
        self.first, self.before = np.r_[_START_HASH, self.second[:-1]], np.r_[words.start, self.number[:-1]]
        self.first[starts], self.before[starts] = _START_HASH, words.start
        ends_rare, starts_rare = self.number == words.rare, self.before == words.rare
        self.rare = ends_rare | starts_rare
        self.key = np.where(self.rare, hash_key(self.first, self.second), number_key(self.before, self.number))
        share = mix(self.number.astype(np.uint64)) % (words.counts[self.before] // PAIRS_TOGETHER + 1).astype(np.uint64)
        by = np.where(ends_rare, self.second, np.where(starts_rare, self.first, self.before.astype(np.uint64) * np.uint64(4099) + share))
        self.part = (mix(by + np.uint64(1)) >> np.uint64(20)) % np.uint64(parts)


def hash_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) + second) | _BY_HASH


def number_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) << _BITS | second.astype(np.uint64)


def _count_words(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(tokens(b["text"])[0], return_counts=True) for b in _slices(batch)]
            if found:
                words, counts = _words_added_up(*map(np.concatenate, zip(*found)))
                part = (words % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                present, borders = _borders(part[order])
                yield _rows(present, {"words": (words[order], borders), "uses": (counts[order], borders)})
    return run


def _added_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key, sorted, and the sum of its values."""
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, values, len(keys))


def _words_added_up(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, counts = _added_up(words, counts)
    return words, counts.astype(np.int64)


def _merge_words(table: pa.Table) -> pa.Table:
    """A row for each word of a part."""
    words, counts = _words_added_up(*(unpacked(table[c].to_pylist(), kind) for c, kind in (("words", np.uint64), ("uses", np.int64))))
    return pa.table({"word": words.view(np.int64), "n": counts})


# Pairs of two frequent words have a key, those with a rarer word the hashes of both.
_PACKED = {"keys": np.uint64, "counts": np.int64, "first": np.uint64, "second": np.uint64, "rare_counts": np.int64}
_PAIRS = "part bigint, keys binary, counts binary, first binary, second binary, rare_counts binary"


def _borders(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of a sorted array and where each begins, then its end."""
    present, starts = np.unique(part, return_index=True)
    return present, np.r_[starts, len(part)]


def _rows(part: np.ndarray, columns: dict[str, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """A row for each part, from the values of each column and the borders between parts."""
    return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), *(packed(*c) for c in columns.values())], ["part", *columns])


def _once(part: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different key, by part and key, and how often the key is there."""
    order = np.lexsort((keys, part))
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[:len(keys)]
    return order[starts], np.diff(np.r_[starts, len(keys)])


def _count_pairs(vocabulary, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in _slices(whole)):
            pairs = Pairs(vocabulary.value, batch["text"], parts)
            present, columns = np.unique(pairs.part), {}
            for rare, values in ((False, {"keys": pairs.key}), (True, {"first": pairs.first, "second": pairs.second})):
                own = np.flatnonzero(pairs.rare == rare)
                at, counts = _once(pairs.part[own], pairs.key[own])
                at = own[at]
                borders = np.r_[np.searchsorted(pairs.part[at], present), len(at)]
                columns |= {name: (x[at], borders) for name, x in values.items()}
                columns["rare_counts" if rare else "counts"] = counts, borders
            yield _rows(present, {name: columns[name] for name in _PACKED})
    return run


def _merge_pairs(table: pa.Table) -> pa.Table:
    """One row for a part, with each different pair once."""
    keys, counts, first, second, rare_counts = (unpacked(table[c].to_pylist(), kind) for c, kind in _PACKED.items())
    keys, counts = _words_added_up(keys, counts)
    different, at, same = np.unique(hash_key(first, second), return_index=True, return_inverse=True)
    merged = (keys, counts, first[at], second[at], np.bincount(same, rare_counts, len(different)).astype(np.int64))
    return pa.Table.from_arrays([table["part"][:1], *(pa.chunked_array([packed(x)]) for x in merged)], ["part", *_PACKED])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one after the other. A row has a whole part, so no two are held as Python objects at once."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


class Part:
    """A part of the pair table: keys, counts, numbers of both words and the single-word score of the second."""

    def __init__(self, words: Vocabulary, row: dict[str, bytes]):
        keys, counts, self.first_hash, second, rare_counts = (unpacked([row[c]], kind) for c, kind in _PACKED.items())
        common = len(keys)
        self.keys, self.counts = np.r_[keys, hash_key(self.first_hash, second)], np.r_[counts, rare_counts]
        self.first = np.r_[(self.keys[:common] >> _BITS).astype(np.int64), words.numbers(self.first_hash)]
        number = np.r_[(self.keys[:common] & _SECOND).astype(np.int64), words.numbers(second)]
        self.single = words.single[number]
        rare = np.flatnonzero(number == words.rare)
        _, at = np.unique(second[rare - common], return_inverse=True)
        self.single[rare] = words.single_of(np.bincount(at, self.counts[rare]))[at]
        # Contexts go by number or, if rarer, by hash.
        self.context = self.first.astype(np.uint64)
        by_hash = np.flatnonzero(self.first == words.rare)
        self.context[by_hash] = self.first_hash[by_hash - common]


def _kept(counts: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return counts * np.r_[1.0, discount, 1.0][np.minimum(counts, DISCOUNTED + 1)]


def _count_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pairs have each count up to DISCOUNTED + 1, and how many reach each power of two."""
    for row in _each(batches):
        counts = unpacked(list(row.values()), np.int64)
        exact = [(r, int((counts == r).sum())) for r in range(1, DISCOUNTED + 2)]
        levels = [(-(1 << k), int((counts >= 1 << k).sum())) for k in range(2, 48)]
        r, n = zip(*exact, *levels)
        yield pa.RecordBatch.from_arrays([pa.array(r), pa.array(n)], ["r", "n"])


def _often(least: int):
    """The pairs of frequent words with at least this count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            keys, counts = (unpacked([row[c]], _PACKED[c]) for c in ("keys", "counts"))
            chosen = counts >= least
            yield pa.RecordBatch.from_arrays([pa.array(keys[chosen].view(np.int64)), pa.array(counts[chosen])], ["key", "n"])
    return run


class HeldPairs:
    """What the most frequent pairs add to the backed-off score."""

    def __init__(self, keys: np.ndarray, gains: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.gains = np.r_[keys[order], np.iinfo(np.uint64).max], np.r_[gains[order], 0.0]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(held, gain)`` of each pair."""
        at = np.searchsorted(self.keys, keys)
        held = self.keys[at] == keys
        return held, np.where(held, self.gains[at], 0.0)


def _context_sums(vocabulary, discount: np.ndarray):
    """Per part and first word: its uses, what the discounts leave of them, and the single-word mass of the words seen after it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Vocabulary = vocabulary.value
        for row in _each(batches):
            part = Part(words, row)
            for frequent in (True, False):
                own = np.flatnonzero((part.first != words.rare) == frequent)
                context, at = np.unique(part.context[own], return_inverse=True)
                sums = [np.bincount(at, x[own], len(context)).astype(float) for x in (part.counts, _kept(part.counts, discount), 10 ** part.single)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(context), row["part"])), pa.array(context.view(np.int64)),
                     pa.array(np.full(len(context), frequent)), *map(pa.array, sums)],
                    ["part", "word", "frequent", "uses", "seen", "mass"])
    return run


def discounts(of_count: np.ndarray) -> np.ndarray:
    """Good-Turing discount of the counts 1 to DISCOUNTED, from the numbers of pairs with counts 1 to DISCOUNTED + 1.

    The discounted share is that of unseen pairs. Where the numbers are too few
    for the formula (a ratio not between 0 and 1) half a use is taken off.
    """
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        rest = (DISCOUNTED + 1) * of_count[DISCOUNTED] / of_count[0]
        ratio = ((r + 1) * of_count[1:] / (r * of_count[:-1]) - rest) / (1 - rest)
    return np.where((ratio > 0) & (ratio < 1), ratio, (r - 0.5) / r)


def _own_part(vocabulary, model):
    """What a text's frequent words and pairs say by themselves, and its rarer words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (backoff, _, often) = vocabulary.value, model.value
        for batch in (b for whole in batches for b in _slices(whole)):
            pairs = Pairs(words, batch["text"], 1)
            hashes, offsets, own = pairs.second, pairs.offsets, pairs.number
            text, rare = np.repeat(np.arange(len(batch)), np.diff(offsets)), own == words.rare

            def per_text(values: np.ndarray) -> np.ndarray:
                return np.bincount(text, values, len(batch))

            rare_words = pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(np.bincount(text[rare], minlength=len(batch)))].astype(np.int32)),
                pa.array(hashes[rare].view(np.int64)))
            # Every word but the end is the one before another; the start is before the first.
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], batch["held_out"], pa.array(np.diff(offsets)),
                 pa.array(per_text((~rare) & (words.counts[own] > 0)).astype(np.int64)),
                 pa.array(per_text(np.where(rare, 0, words.single[own]))),
                 pa.array(per_text(backoff[own] + often.find(pairs.key)[1]) + backoff[words.start]), rare_words],
                ["doc_id", "row", "held_out", "n_tokens", "n_known", "single", "backoff", "rare"])
    return run


def _requests(vocabulary, model, parts: int):
    """Per part: the different pairs that some texts need and no task holds, how often, and by which texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in _slices(whole)):
            pairs, rows = Pairs(vocabulary.value, batch["text"], parts), batch["row"].to_numpy()
            text = np.repeat(np.arange(len(batch)), np.diff(pairs.offsets))
            left = np.flatnonzero(~model.value[2].find(pairs.key)[0])
            left = left[np.lexsort((pairs.key[left], pairs.part[left]))]
            key, (present, borders) = pairs.key[left], _borders(pairs.part[left])
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])[:len(key)]
            different = np.searchsorted(starts, borders)
            part = np.repeat(np.arange(len(present)), np.diff(borders))
            used, at = np.unique(part * len(batch) + text[left], return_inverse=True)
            of_part = np.searchsorted(used, np.arange(len(present) + 1) * len(batch))
            yield _rows(present, {"asked": (key[starts], different), "repeats": (np.diff(np.r_[starts, len(key)]).astype(np.uint32), different),
                                  "texts": ((at - of_part[part]).astype(np.uint16), borders), "rows": (rows[used % len(batch)], of_part)})
    return run


def _pack_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part, word, change = (batch[c].to_numpy() for c in ("part", "word", "change"))
        order = np.argsort(part, kind="stable")
        present, borders = _borders(part[order])
        yield _rows(present, {"words": (word[order], borders), "changes": (change[order], borders)})


def _answers(vocabulary, model, discount: np.ndarray):
    """Per group of texts: what their seen pairs of one part add to the backed-off score, a sum for each text.

    A part has pairs of most texts, so a row for each text would make rows for texts times parts.
    """
    def run(_: tuple, asked: pa.Table, known: pa.Table) -> pa.Table:
        words, frequent_change = vocabulary.value, model.value[1]
        rows, sums = [np.zeros(0, np.uint64)], [np.zeros(0)]
        if known.num_rows and asked.num_rows:
            part = Part(words, known.to_pylist()[0])
            change = frequent_change[part.first]
            context, of_context = (unpacked(asked[c].to_pylist(), kind) for c, kind in (("words", np.uint64), ("changes", np.float64)))
            order, rare = np.argsort(context), part.first == words.rare
            change[rare] = of_context[order[np.searchsorted(context, part.context[rare], sorter=order)]]
            gain = np.log10(_kept(part.counts, discount)) + change - part.single
            for columns in zip(*(asked[c].to_pylist() for c in ("asked", "repeats", "texts", "rows"))):
                keys, repeats, text, own = (unpacked([x], kind) for x, kind in zip(columns, (np.uint64, np.uint32, np.uint16, np.uint64)))
                at = np.minimum(np.searchsorted(part.keys, keys), len(part.keys) - 1)
                gains = np.repeat(np.where(part.keys[at] == keys, gain[at], 0.0), repeats)
                rows.append(own)
                sums.append(np.bincount(text, gains, len(own)))
        texts, gains = _added_up(np.concatenate(rows), np.concatenate(sums))
        present, borders = _borders(texts >> np.uint64(64 - _GROUP_BITS))
        return pa.Table.from_batches([_rows(present, {"rows": (texts, borders), "gains": (gains, borders)})])
    return run


def _gains_per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of a group's texts over all parts."""
    rows, gains = np.zeros(0, np.uint64), np.zeros(0)
    for batch in batches:
        rows, gains = _added_up(np.r_[rows, unpacked(batch["rows"].to_pylist(), np.uint64)],
                                np.r_[gains, unpacked(batch["gains"].to_pylist(), np.float64)])
    yield pa.RecordBatch.from_arrays([pa.array(rows.view(np.int64)), pa.array(gains)], ["row", "gain"])


def _frequent_words(uses: DataFrame, most: int) -> pa.Table:
    """All words above some number of uses, chosen so that there are at most ``most``."""
    level = F.floor(F.log2("n") * 16)
    sizes = sorted(uses.groupBy(level.alias("level")).count().collect(), reverse=True)
    together = np.cumsum([n for _, n in sizes])
    least = [row[0] for row, n in zip(sizes, together) if n <= most]
    return uses.where(level >= (least[-1] if least else 1 << 20)).toArrow()


def score_texts(docs: DataFrame, held_out: Column, frequent: int = FREQUENT, held: int = HELD_PAIRS) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``, one row per document.

    The model learns from the documents for which ``held_out`` is false and
    scores all. Tokens are lower-case (A-Z) words between ASCII whitespace and
    an end token per text; a null text is empty. ``base_score`` is the log10
    probability under single words, each counted once more than seen;
    ``score`` that under the backoff model. Without training documents the two
    are equal. At most ``frequent`` words and ``held`` pairs are held by every
    task; the scores do not depend on it.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "katz")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.xxhash64("doc_id", "text").alias("row"))
    training = texts.where("not held_out").select("text")

    # Different words are at most as many as words; a part has some hundred thousand of them.
    word_parts = max(8, training.sparkSession.sparkContext.defaultParallelism, texts.rdd.getNumPartitions())
    uses = stored(training.mapInArrow(_count_words(word_parts), "part bigint, words binary, uses binary").groupBy("part")
                  .applyInArrow(_merge_words, "word bigint, n bigint"), f"{folder}/words")
    end = int(_END_HASH)
    total, types, ends = uses.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
                                  F.coalesce(F.max(F.when(F.col("word") == end, F.col("n"))), F.lit(0))).first()
    top = _frequent_words(uses.where(F.col("word") != end), frequent)
    words = Vocabulary(top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), total, types, ends)
    shared = spark.sparkContext.broadcast(words)

    parts = max(8, math.ceil(total / PAIRS_PER_PART))
    counted = training.mapInArrow(_count_pairs(shared, parts), _PAIRS).groupBy("part").applyInArrow(_merge_pairs, _PAIRS)
    counted.write.option("maxRecordsPerFile", 1).parquet(f"{folder}/pairs")  # a reader holds a whole file
    pairs = spark.read.parquet(f"{folder}/pairs")
    of_count = np.zeros(DISCOUNTED + 1)
    least = 1 << 48
    for r, n in pairs.select("counts", "rare_counts").mapInArrow(_count_counts, "r bigint, n bigint").groupBy("r").agg(F.sum("n")).collect():
        if r > 0:
            of_count[r - 1] = n
        elif n <= held:
            least = min(least, -r)
    discount = discounts(of_count)

    # Where all uses of a first word lie in trusted pairs, these give up half a use, so the rest gets something.
    left = F.greatest(1 - F.col("seen") / F.col("uses"), 0.5 / F.col("uses"))
    sums = stored(pairs.mapInArrow(_context_sums(shared, discount), "part bigint, word bigint, frequent boolean, uses double, "
                                   "seen double, mass double"), f"{folder}/sums")
    contexts = stored(
        sums.groupBy("word", "frequent").agg(*(F.sum(c).alias(c) for c in ("uses", "seen", "mass"))).withColumn("left", left)
        .select("word", "frequent", F.col("uses").cast("bigint").alias("n"), F.log10(F.col("left") / F.greatest(1 - F.col("mass"), F.lit(1e-12))).alias("backoff"),
                F.log10((1 - F.col("left")) / F.col("seen")).alias("share")),  # of one discounted use
        f"{folder}/contexts")
    known = contexts.where("frequent").select("word", "backoff", "share").toArrow()
    backoff, change = np.zeros(words.rare + 1), np.zeros(words.rare + 1)
    number = known["word"].to_numpy()
    backoff[number] = known["backoff"].to_numpy()
    change[number] = known["share"].to_numpy() - backoff[number]
    often = pairs.select("keys", "counts").mapInArrow(_often(least), "key bigint, n bigint").toArrow()
    keys, n = often["key"].to_numpy().view(np.uint64), often["n"].to_numpy()
    gains = np.log10(_kept(n, discount)) + change[(keys >> _BITS).astype(int)] - words.single[(keys & _SECOND).astype(int)]
    model = spark.sparkContext.broadcast((backoff, change, HeldPairs(keys, gains)))

    own = stored(texts.mapInArrow(_own_part(shared, model), f"doc_id {id_type}, row bigint, held_out boolean, n_tokens bigint, "
                                  "n_known bigint, single double, backoff double, rare array<bigint>"), f"{folder}/own")
    rarer = contexts.where("not frequent")
    asked_words = own.select("row", F.explode("rare").alias("word"))
    # Every word comes before another or the end, so its uses as a first word are all its uses.
    rare = (asked_words.join(rarer.select("word", "n", "backoff"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum("backoff").alias("rare_backoff"),
                                F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total + types + 1)))).alias("rare_single")))
    changes = (sums.where("not frequent").select("part", "word")
               .join(rarer.select("word", (F.col("share") - F.col("backoff")).alias("change")), "word").select("part", "word", "change")
               .mapInArrow(_pack_contexts, "part bigint, words binary, changes binary"))
    asked = texts.mapInArrow(_requests(shared, model, parts), "part bigint, asked binary, repeats binary, texts binary, rows binary")
    gains = (asked.unionByName(changes, allowMissingColumns=True).groupBy("part")
             .cogroup(pairs.groupBy("part")).applyInArrow(_answers(shared, model, discount), "part bigint, rows binary, gains binary")
             .groupBy("part").applyInArrow(_gains_per_text, "row bigint, gain double"))
    # Rows equal in id and text have one sum for all of them.
    copies = own.groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    added = copies.join(rare, "row", "left").join(gains, "row", "left").select(
        "row", *((F.coalesce(c, F.lit(0)) / F.col("copies")).alias(c) for c in ("rare_known", "rare_single", "rare_backoff", "gain")))
    base = F.col("single") + F.col("rare_single")
    return own.join(added, "row").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("rare_known")).cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("backoff") + F.col("rare_backoff") + F.col("gain")).alias("score"))
