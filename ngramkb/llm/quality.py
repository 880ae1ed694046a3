"""Quality classifier trained by co-training on two views of a document.

One view is the text's content: how its characters and words are made up. The
other is page metadata: source, language, site and address of the page the
document came from. A linear classifier per view is fitted on labelled
documents; over several rounds each labels the unlabelled documents it is most
sure of for the other one. At the end both views are calibrated on labelled
documents by out-of-fold scores and combined, and the combination scores all
documents.

Only samples of bounded size are used for fitting. Scoring is one pass over
the texts; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ngramkb.llm.linear import Logistic, out_of_fold, sigmoid
from ngramkb.llm.rows import join_rows, text_key
from ngramkb.llm.wordhash import text_words
from ngramkb.runtime import new_run_dir, stored

LABELLED = 20_000
UNLABELLED = 10_000
ROUNDS = 5
SURE_LIFT = 3.0
METADATA_BINS = 256
_BYTE_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (32, *range(9, 14)),
    "stop": (33, 44, 46, 63), "other": (*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)),
    "bang": (33,), "bar": (124,),
}


def content_features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of character classes, word lengths and repeated words. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[borders[0]:borders[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    borders = borders - borders[0]
    size = np.diff(borders)
    columns = [np.log1p(size)]
    filled = np.flatnonzero(size)
    for members in _BYTE_CLASSES.values():
        table = np.zeros(256, np.uint8)
        table[list(members)] = 1
        found = np.zeros(n, np.int64)
        if len(filled):
            found[filled] = np.add.reduceat(table[data], borders[filled], dtype=np.int64)
        share = found / np.maximum(size, 1)
        columns += [share, np.sqrt(share)]
    words, offsets = text_words(texts)
    n_words = np.diff(offsets)
    again = np.r_[False, words[1:] == words[:-1]]
    again[offsets[:-1][n_words > 0]] = False
    repeated = np.diff(np.r_[0, np.cumsum(again)][offsets]) / np.maximum(n_words, 1)
    distinct = np.array([len(np.unique(words[i:j])) for i, j in zip(offsets[:-1], offsets[1:])]) / np.maximum(n_words, 1)
    columns += [np.log1p(n_words), size / np.maximum(n_words, 1), repeated, np.sqrt(repeated), distinct]
    return np.column_stack(columns)


def _metadata_row(bins: list[int] | None) -> np.ndarray:
    row = np.zeros(METADATA_BINS, np.uint8)
    row[list(bins or ())] = 1
    return row


def metadata_bins(*columns: Column) -> Column:
    """Hash each ``name=value`` of the metadata columns to a bin; null is a value of its own."""
    return F.array(*(F.pmod(F.xxhash64(F.lit(n), F.coalesce(c.cast("string"), F.lit("\u0000"))), F.lit(METADATA_BINS))
                     .cast("int") for n, c in enumerate(columns)))


def page_metadata(pages: DataFrame) -> DataFrame:
    """``(doc_id, site, secure, tracked)`` from page addresses whose last path part is the document's id.

    Of several pages of a document the one with the smallest address counts.
    """
    path = F.regexp_extract("url", r"^https?://[^/?#]*/[^?#]*?(\d{1,18})(?:\.html)?/?(?:[?#].*)?$", 1)
    one = (pages.where("url is not null").withColumn("doc_id", path.try_cast("bigint")).where("doc_id is not null")
           .groupBy("doc_id").agg(F.min("url").alias("url")))
    return one.select("doc_id", F.regexp_extract("url", r"^https?://(?:www\.|m\.|blog\.)?([^/?#:]*)", 1).alias("site"),
                      F.col("url").startswith("https:").alias("secure"), F.col("url").contains("utm_").alias("tracked"))


class QualityModel:
    """Two calibrated views and their combination."""

    def __init__(self, content: np.ndarray, metadata: np.ndarray, good: np.ndarray, spare_content: np.ndarray,
                 spare_metadata: np.ndarray, rounds: int = ROUNDS):
        views, spare = [content, metadata], [spare_content, spare_metadata]
        given = [(np.zeros(0, int), np.zeros(0)), (np.zeros(0, int), np.zeros(0))]
        batch = max(1, len(spare_content) // (4 * max(rounds, 1)))

        def fit(view: int, rows=slice(None)) -> Logistic:
            index, label = given[view]
            x = np.concatenate([views[view][rows], spare[view][index]])
            y = np.concatenate([good[rows], label])
            weight = np.r_[np.ones(len(good[rows])), np.full(len(label), 0.3)]
            return Logistic().fit(x, y, weight, penalty=3.0)

        prior = np.log((good.sum() + 0.5) / (len(good) - good.sum() + 0.5))
        for _ in range(rounds if len(spare_content) and 0 < good.sum() < len(good) else 0):
            taught = []
            for view in (0, 1):
                # Sure means well beyond what the share of good documents says about any document.
                lift = fit(view).logit(spare[view]) - prior
                sure = np.argsort(-np.abs(lift), kind="stable")
                sure = sure[np.abs(lift[sure]) > SURE_LIFT][:batch + len(given[1 - view][0])]
                taught.append((sure, (lift[sure] > 0).astype(float)))
            given = [taught[1], taught[0]]  # each view learns what the other was sure of
        self.views = [fit(0), fit(1)]
        held_out = np.column_stack([out_of_fold(v, good) for v in views]) if len(good) else np.zeros((0, 2))
        self.combined = Logistic().fit(held_out, good)

    def probability(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return self.combined.probability(np.column_stack([self.views[0].logit(content), self.views[1].logit(metadata)]))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(start, 500) for whole in batches for start in range(0, whole.num_rows, 500)):
        rows = content_features(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["good"], batch["bins"], pa.array(rows.tolist(), pa.list_(pa.float64()))],
                                         ["good", "bins", "content"])


def _content_logits(model: Logistic):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text_key"], batch["bins"], pa.array(model.logit(content_features(batch["text"])))],
                    ["doc_id", "text_key", "bins", "content_logit"])
    return run


def quality_scores(docs: DataFrame, labels: DataFrame, pages: DataFrame, labelled: int = LABELLED,
                   unlabelled: int = UNLABELLED, rounds: int = ROUNDS) -> DataFrame:
    """``(doc_id, text_key, quality, good)``: probability of good quality and the decision at 0.5, per document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with null in
    either are left out, and of several labels of a document the lower counts.
    Fitting takes at most ``labelled`` labelled and ``unlabelled`` other
    documents, chosen by a hash of the id. Without labels every document has
    probability 0.5 and is good. Null and empty texts are scored like others.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "quality")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("good"))
    own = docs.select("doc_id", "text", "source", "lang", text_key().alias("text_key"))
    order = F.xxhash64(F.lit(5), "doc_id")
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    chosen = known.join(ids, "doc_id", "left_semi").orderBy(order, "doc_id").limit(labelled)
    others = ids.join(known, "doc_id", "left_anti").orderBy(order, "doc_id").limit(unlabelled)
    sample = stored(chosen.unionByName(others, allowMissingColumns=True), f"{folder}/sample")

    own_bins = metadata_bins(F.col("source"), F.col("lang"))
    about = stored(page_metadata(pages).select("doc_id", metadata_bins(
        F.lit("page"), F.lit(""), F.col("site"), F.col("secure"), F.col("tracked")).alias("page_bins")), f"{folder}/pages")
    no_page = F.array().cast("array<int>")
    seen = (own.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]).join(about, "doc_id", "left")
            .select("good", F.concat(own_bins, F.coalesce("page_bins", no_page)).alias("bins"), "text", "doc_id"))
    rows = (seen.repartition(spark.sparkContext.defaultParallelism).select("good", "bins", "text")
            .mapInArrow(_features, "good double, bins array<int>, content array<double>").toArrow())
    n_content = content_features(pa.array([""])).shape[1]
    content = np.array(rows["content"].to_pylist(), float).reshape(-1, n_content)
    metadata = np.array([_metadata_row(b) for b in rows["bins"].to_pylist()], np.uint8).reshape(-1, METADATA_BINS)
    good = np.array([np.nan if g is None else g for g in rows["good"].to_pylist()], float)
    shuffled = np.random.default_rng(3).permutation(len(good))
    has, none = shuffled[~np.isnan(good[shuffled])], shuffled[np.isnan(good[shuffled])]
    model = QualityModel(content[has], metadata[has], good[has], content[none], metadata[none], rounds)

    # Text view in one pass over the texts; the page's metadata joins the small rows after it.
    first = own.select("doc_id", "text_key", own_bins.alias("bins"), "text").mapInArrow(
        _content_logits(model.views[0]),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key bigint, bins array<int>, content_logit double")
    other, both = model.views[1], model.combined
    # What a metadata bin adds to the logit when it is set, and the sum when none is.
    step = other.coef[:-1] / other.scale
    floor = float(other.coef[-1] - (other.mean * step).sum())
    steps = F.split(F.lit(",".join(repr(float(s)) for s in step)), ",").cast("array<double>")
    bins = F.array_distinct(F.concat("bins", F.coalesce("page_bins", no_page)))
    metadata_logit = F.aggregate(bins, F.lit(floor), lambda total, b: total + F.get(steps, b))
    scale, mean = both.scale, both.mean
    logit = (F.lit(float(both.coef[2])) + F.greatest(F.lit(-20.0), F.least(F.lit(20.0), (F.col("content_logit") - float(mean[0])) / float(scale[0]))) * float(both.coef[0])
             + F.greatest(F.lit(-20.0), F.least(F.lit(20.0), (metadata_logit - float(mean[1])) / float(scale[1]))) * float(both.coef[1]))
    return (first.join(about, "doc_id", "left").withColumn("quality", 1 / (1 + F.exp(-logit)))
            .select("doc_id", "text_key", "quality", (F.col("quality") >= 0.5).alias("good")))


def good_documents(docs: DataFrame, labels: DataFrame, pages: DataFrame, **settings) -> DataFrame:
    """``docs``, all columns, without those that :func:`quality_scores` rejects."""
    return join_rows(docs, quality_scores(docs, labels, pages, **settings).where("not good"), "left_anti")
