"""Similarity join of documents on the Jaccard similarity of their word n-gram sets.

Signatures of MinHash values, cut into bands, find candidates; full n-gram
sets verify them. Steps, each written to shared storage:

1. One pass over the texts gives each document the key of its n-gram set and
   its band hashes. Documents with equal sets form one *set class*, however
   many copies there are, and only classes go on.
2. Classes that agree on a band are candidates. They are gathered into *cells*
   (components of band agreement), so each candidate's n-grams are shipped
   once and not once for each band or pair.
3. Within a cell all pairs are compared on full n-gram sets, by sparse-to-dense
   products in numpy. A large cell is cut into blocks and each pair of blocks
   is a task of its own; a task returns one row per member and no pairs.

Texts are compared as lower-case (A-Z) words between ASCII whitespace. A text
with fewer words than ``width`` has one n-gram, all its words; texts without
words (null and empty ones included) count as equal to each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.llm.components import connected_components
from ngramkb.llm.rows import join_rows, text_key
from ngramkb.llm.wordhash import mix, shingles, text_words
from ngramkb.runtime import bounded_broadcast, new_run_dir, stored

MAX_HASHES = 100
BLOCK_MEMBERS = 256
DENSE_COLUMNS = 4096


def band_plan(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """``(bands, rows)``: the most selective bands that find pairs at ``threshold`` with this recall.

    A pair of similarity s agrees on a band of r rows with probability s**r.
    """
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)) if threshold < 1 else 1
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    grams, offsets = shingles(*text_words(texts), width)
    return [np.unique(grams[i:j]) for i, j in zip(offsets[:-1], offsets[1:])]


def _signatures(width: int, bands: int, rows: int):
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sets = _sets(batch["text"], width)
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                key1, key2 = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
                keys = np.zeros((len(sets), bands), np.uint64)
                if len(full):
                    grams = np.concatenate([sets[i] for i in full])
                    starts = np.cumsum(sizes[full]) - sizes[full]
                    key1[full] = np.add.reduceat(grams, starts)
                    key2[full] = np.bitwise_xor.reduceat(mix(grams + np.uint64(1)), starts)
                    short = (grams >> np.uint64(32)).astype(np.uint32)
                    for k in range(bands * rows):
                        least = np.minimum.reduceat(short * factors[k] + shifts[k], starts)
                        keys[full, k // rows] = mix(keys[full, k // rows] + least + np.uint64(k))
                flat = pa.array(keys.reshape(-1).view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands), flat)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text_key"], pa.array(key1.view(np.int64)), pa.array(key2.view(np.int64)),
                     pa.array(sizes), lists], ["doc_id", "text_key", "key1", "key2", "n_grams", "bands"])
    return run


def _text_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["copies"], batch["cell"], batch["blocks"],
                     pa.array([s.tobytes() for s in _sets(batch["text"], width)], pa.binary())],
                    ["id", "copies", "cell", "blocks", "grams"])
    return run


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every left set with every right set."""
    grams = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    on_left = np.add.reduceat(owner < len(left), first)
    size = np.diff(np.r_[first, len(grams)])
    useful = (on_left > 0) & (on_left < size)  # only n-grams that occur on both sides
    column = np.repeat(np.where(useful, np.cumsum(useful) - 1, -1), size)
    out = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(useful.sum()), DENSE_COLUMNS):
        part = (column >= low) & (column < low + DENSE_COLUMNS)
        dense = np.zeros((len(left) + len(right), DENSE_COLUMNS), np.float32)
        dense[owner[part], column[part] - low] = 1
        out += dense[:len(left)] @ dense[len(left):].T
    return out


def _verify(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        sets = [np.frombuffer(b, np.uint64) for b in table["grams"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        low = np.flatnonzero(table["side"].to_numpy() == 0)
        high = np.flatnonzero(table["side"].to_numpy() == 1)
        same_block = not len(high)
        right = low if same_block else high
        if not len(low):
            low = right
        shared = shared_counts([sets[i] for i in low], [sets[i] for i in right])
        linked = shared >= threshold * (sizes[low][:, None] + sizes[right][None, :] - shared) - 1e-6
        links = np.zeros(len(ids), np.int64)
        if same_block:
            np.fill_diagonal(linked, False)
            links[low] = linked @ copies[low]
        else:
            links[low], links[right] = linked @ copies[right], copies[low] @ linked
        # Components among the members of this task, each named by its smallest id.
        root = ids.copy()
        while True:
            top = np.iinfo(np.int64).max
            to_low = np.minimum(root[low], np.where(linked, root[right][None, :], top).min(1, initial=top))
            new = root.copy()
            new[low] = to_low
            new[right] = np.minimum(new[right], np.where(linked, to_low[:, None], top).min(0, initial=top))
            if (new == root).all():
                break
            root = new
        return pa.table({"id": ids, "links": links, "root": root})
    return run


def similarity_classes(docs: DataFrame, width: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``(doc_id, text_key, class_id, n_links, class_key)``: one row per document.

    ``n_links`` is the number of other documents whose n-gram set has at least
    this Jaccard similarity to the document's, copies included. ``class_id`` is
    the smallest doc_id among the documents reachable over such links (null if
    none has an id). ``class_key`` is a number of the class, which also tells
    classes apart that have the same ``class_id`` because an id repeats with
    unrelated texts. ``text_key`` hashes the text. Only ``doc_id`` and ``text``
    are read, so other columns cannot clash. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard-join")
    bands, rows = band_plan(threshold, recall)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                        text_key().alias("text_key"))
    signed = stored(texts.mapInArrow(_signatures(width, bands, rows),
                                     "doc_id bigint, text_key bigint, key1 bigint, key2 bigint, n_grams bigint, "
                                     "bands array<bigint>"), f"{folder}/signatures")
    classes = stored(signed.groupBy("key1", "key2")
                     .agg(F.min("doc_id").alias("least_id"), F.min("text_key").alias("text_key"),
                          F.count(F.lit(1)).alias("copies"), F.any_value("n_grams").alias("n_grams"),
                          F.any_value("bands").alias("bands"))
                     .withColumn("id", F.monotonically_increasing_id()), f"{folder}/classes")

    member = classes.where("n_grams > 0").select("id", F.explode("bands").alias("band"))
    hubs = member.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    cells = connected_components(member.join(hubs, "band").where("id <> hub")
                                 .select(F.col("id").alias("a"), F.col("hub").alias("b")))
    sizes = cells.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).alias("blocks"))
    candidates = stored(cells.join(sizes, "component").join(classes.select("id", "text_key", "copies"), "id")
                        .select("id", "text_key", "copies", F.col("component").alias("cell"), "blocks"),
                        f"{folder}/candidates")

    # One text per candidate class; its set is cut once more rather than kept for all documents.
    small = bounded_broadcast(candidates)
    chosen = (texts.select("text_key", "text").join(candidates if small is None else small, "text_key")
              .groupBy("id").agg(*(F.any_value(c).alias(c) for c in ("copies", "cell", "blocks", "text"))))
    sets = chosen.mapInArrow(_text_sets(width), "id bigint, copies bigint, cell bigint, blocks bigint, grams binary")
    own = F.pmod(F.xxhash64("id"), "blocks")
    tasks = (sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                                                F.col("blocks") - 1)))
             .select("id", "copies", "grams", "cell", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side")))
    found = stored(tasks.groupBy("cell", "low", "high").applyInArrow(_verify(threshold),
                                                                     "id bigint, links bigint, root bigint"),
                   f"{folder}/links")

    groups = connected_components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = (classes.select("id", "key1", "key2", "copies", "least_id").join(groups, "id", "left")
               .join(links, "id", "left")
               .select("id", "key1", "key2", "least_id", F.coalesce("component", "id").alias("component"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    named = grouped.groupBy("component").agg(F.min("least_id").alias("class_id"))
    of_set = grouped.join(named, "component").select("key1", "key2", "class_id", "n_links", F.col("component").alias("class_key"))
    return signed.select("doc_id", "text_key", "key1", "key2").join(of_set, ["key1", "key2"]).select(
        "doc_id", "text_key", "class_id", "n_links", "class_key")


def one_of_each_class(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` without near-duplicates: of each class the document with the smallest id stays.

    Documents without an id come after all others; of texts that share an id
    the one with the smallest hash stays. Rows that repeat an id and its text
    are kept once.
    """
    found = stored(similarity_classes(docs, **settings), f"{new_run_dir(docs.sparkSession, 'one-of-each')}/classes")
    rows = found.groupBy("class_key", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("n"))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = rows.groupBy("class_key").agg(F.min(rank).alias("first"))
    rows = rows.join(first, "class_key").withColumn("stays", F.col("first") == rank)
    left = join_rows(docs, rows.where("not stays"), "left_anti")
    repeated = rows.where("stays and n > 1")
    once = join_rows(left, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return join_rows(left, repeated, "left_anti").union(once)
