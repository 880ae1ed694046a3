"""Toxicity scores by a classifier chain over categories.

One linear model per category, in a fixed order. Each model sees which words a
text uses and how likely the earlier categories are. For training, those
earlier probabilities come from models that did not see the document
(out-of-fold), so later models learn from the same kind of score that they get
on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.llm.linear import Logistic, out_of_fold, sigmoid
from ngramkb.llm.rows import text_key
from ngramkb.llm.wordhash import ALPHANUMERIC_WORDS, text_words
from ngramkb.runtime import new_run_dir, stored

LABELLED = 20_000
WORDS_PER_CATEGORY = 200
LEAST_SCORE = 2.5  # words below differ no more than chance would have it


class WordSets:
    """Distinct words of a list of texts."""

    def __init__(self, texts: pa.Array):
        words, offsets = text_words(texts, ALPHANUMERIC_WORDS)
        sets = [np.unique(words[i:j]) for i, j in zip(offsets[:-1], offsets[1:])]
        self.text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        self.word = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        self.n = len(sets)

    def presence(self, words: np.ndarray) -> np.ndarray:
        """A 0/1 column per word of the sorted ``words``."""
        out = np.zeros((self.n, len(words)))
        if len(words):
            at = np.minimum(np.searchsorted(words, self.word), len(words) - 1)
            hit = words[at] == self.word
            out[self.text[hit], at[hit]] = 1
        return out


def telling_words(sets: WordSets, label: np.ndarray, most: int) -> np.ndarray:
    """The words whose use differs most between the two classes, by the z-score of their log odds ratio."""
    if not len(sets.word) or not 0 < label.sum() < len(label):
        return np.zeros(0, np.uint64)
    words, code = np.unique(sets.word, return_inverse=True)
    yes = np.bincount(code, weights=label[sets.text], minlength=len(words))
    no = np.bincount(code, minlength=len(words)) - yes
    n_yes, n_no = label.sum(), len(label) - label.sum()
    odds = np.log((yes + 0.5) / (n_yes - yes + 0.5)) - np.log((no + 0.5) / (n_no - no + 0.5))
    score = np.abs(odds) / np.sqrt(1 / (yes + 0.5) + 1 / (no + 0.5))
    best = np.argsort(-score, kind="stable")[:most]
    return np.sort(words[best[score[best] >= LEAST_SCORE]])


class ToxicityChain:
    """One model per category, each fed with the logits of the ones before it."""

    def __init__(self, texts: pa.Array, labels: dict[str, np.ndarray], most_words: int = WORDS_PER_CATEGORY):
        sets = WordSets(texts)
        self.categories, self.words, self.models = list(labels), [], []
        earlier = np.zeros((sets.n, 0))
        for name in self.categories:
            words = telling_words(sets, labels[name], most_words)
            x = np.column_stack([sets.presence(words), earlier])
            self.words.append(words)
            self.models.append(Logistic().fit(x, labels[name]))
            earlier = np.column_stack([earlier, out_of_fold(x, labels[name])]) if sets.n else np.zeros((0, len(self.words)))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A column per category."""
        sets = WordSets(texts)
        logits = np.zeros((sets.n, 0))
        for words, model in zip(self.words, self.models):
            logits = np.column_stack([logits, model.logit(np.column_stack([sets.presence(words), logits]))])
        return sigmoid(logits)


def _score(chain):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ToxicityChain = chain.value
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                scores = model.probabilities(batch["text"])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(s) for s in scores.T)],
                                                 ["doc_id", *model.categories])
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...],
                    labelled: int = LABELLED) -> DataFrame:
    """``(doc_id, *categories)``: the probability of each category, for every document.

    ``labels`` has ``doc_id`` and a 0/1 column per category, in chain order;
    rows with a null are left out, and of several labels of a document the
    higher count. Fitting takes at most ``labelled`` documents, chosen by a hash
    of the id; scoring covers every whole text. A category without examples of
    both classes gets its smoothed share. Null and empty texts have no words.
    """
    spark = docs.sparkSession
    known = labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id").agg(
        *(F.max(c).cast("double").alias(c) for c in categories))
    order = F.xxhash64(F.lit(9), "doc_id")
    ids = docs.select("doc_id").distinct()
    chosen = stored(known.join(ids, "doc_id", "left_semi").orderBy(order, "doc_id").limit(labelled),
                    f"{new_run_dir(spark, 'toxicity')}/sample")
    sample = (docs.select("doc_id", "text", text_key().alias("_key")).join(F.broadcast(chosen), "doc_id")
              .dropDuplicates(["doc_id"]).select("text", *categories).toArrow())
    mixed = np.random.default_rng(9).permutation(sample.num_rows)
    sample = sample.take(pa.array(mixed))
    chain = ToxicityChain(sample["text"].combine_chunks(), {c: sample[c].to_numpy().astype(float) for c in categories})
    return docs.select("doc_id", "text").mapInArrow(
        _score(spark.sparkContext.broadcast(chain)),
        ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *(f"`{c}` double" for c in categories)]))
