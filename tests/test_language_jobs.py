"""Language model exports, word relations and usage shifts against SQL or a search over all cases."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck_over, normalize
from ngramkb.jobs import language_jobs
from ngramkb.operators import bootstrap, estimation, usage, vocabulary
from ngramkb.sources import corpus, tables

WITH_SQL = ["read_sequencefile_lines", "complete_typed_words", "arpa_language_model", "pruned_language_model", "words_used_alike"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job", WITH_SQL)
def test_jobs_agree_with_sql(spark, request, job, folder):
    path = request.getfixturevalue(folder)
    found = getattr(language_jobs, job)(spark, path)
    wanted = duck_over(path).execute(getattr(language_jobs, f"{job.upper()}_SQL"))
    assert found.columns == [d[0] for d in wanted.description]
    assert normalize(map(tuple, found.collect())) == normalize(wanted.fetchall())


def test_sequencefiles_keep_keys_and_lines_and_are_not_overwritten(spark, tmp_path):
    rows = [(k, line) for k in (0, 1, -3, 127, 255, 2 ** 31, 2 ** 40, -2 ** 63) for line in ("", "a\tb \"\\", " é é א ")]
    lines = spark.createDataFrame(rows * 2, corpus.RAW_LINE_SCHEMA).repartition(3)
    path = f"{tmp_path}/corpus"
    corpus.write_sequencefile_lines(lines, path)
    assert sorted(map(tuple, corpus.read_sequencefile_lines(spark, path).collect())) == sorted(rows * 2)
    with pytest.raises(Exception, match="exists"):
        corpus.write_sequencefile_lines(lines, path)
    corpus.write_sequencefile_lines(lines.limit(0), f"{tmp_path}/none")
    assert corpus.read_sequencefile_lines(spark, f"{tmp_path}/none").count() == 0


def test_exported_model_is_a_distribution(spark, small_dir):
    """After any two words, the probabilities of all words add up to one, by backing off as readers do."""
    entries = {r.ngram: r for r in language_jobs.arpa_language_model(spark, small_dir).collect()}
    words = [n for n, r in entries.items() if r.ngram_order == 1]
    pairs = [n for n, r in entries.items() if r.ngram_order == 2]

    def chance(context: str, word: str) -> float:
        if f"{context} {word}".strip() in entries:
            return entries[f"{context} {word}".strip()].p
        return (getattr(entries.get(context), "backoff", None) or 1.0) * chance(context.partition(" ")[2], word)

    for context in [*pairs[:40], f"{words[0]} {words[-1]}"]:
        assert math.isclose(sum(chance(context, w) for w in words), 1, rel_tol=1e-9)


def test_misreadings_match_all_pairs(spark, small_dir):
    counts = Counter(w for r in tables.book_pages(spark, small_dir).select("text").collect() if r.text
                     for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in r.text).split(" ") if w)

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])

    wanted = {(v, w, counts[v], counts[w]) for w in counts if counts[w] >= 10 for v in counts
              if counts[w] >= 10 * counts[v] and abs(len(v) - len(w)) <= 1 and near(v, w)}
    assert {tuple(r) for r in language_jobs.ocr_word_variants(spark, small_dir).collect()} == wanted and wanted


def test_short_words_and_accents_are_told_apart(spark, tmp_path):
    rows = [("a", 1), ("b", 10), ("ab", 100), ("ba", 1), ("\u00e9", 1), ("e\u0301", 20), ("aab", 5), ("", 9)]
    words = spark.createDataFrame(rows, "word string, occurrences bigint")
    found = {(r.variant, r.word) for r in vocabulary.one_edit_apart(words, str(tmp_path)).collect()}
    assert found == {("a", "b"), ("a", "ab"), ("b", "ab"), ("ba", "b"), ("aab", "ab"), ("\u00e9", "b")}


def best_division(o: list[int], t: list[int]) -> tuple[int, ...]:
    n = len(o)

    def misfit(cuts: tuple[int, ...]) -> float:
        total = 0.0
        for i, j in zip((0, *cuts), (*cuts, n)):
            level = sum(o[i:j]) / sum(t[i:j])
            total += sum(b * (a / b - level) ** 2 for a, b in zip(o[i:j], t[i:j]))
        return total

    value = misfit(()) / n
    choices = [c for k in range(n) for c in combinations(range(1, n), k)]
    costs = [misfit(c) + (len(c) + 1) * 3 * math.log(n) * value for c in choices]
    return min((c for c, cost in zip(choices, costs) if cost <= min(costs) * (1 + 1e-9)), key=lambda c: (len(c), c))


def test_shifts_are_the_best_of_all_divisions(spark, tmp_path):
    rng, rows = np.random.default_rng(3), []
    for k in range(120):
        n, level = int(rng.integers(3, 11)), rng.integers(1, 400)
        for year in np.sort(rng.choice(np.arange(1900, 1912), n, replace=False)).tolist():
            level = rng.integers(1, 400) if rng.random() < 0.25 else level
            rows.append((f"w{k}", year, int(level)))
    rows += [(w, None, 5) for w in ("w1", "none")] + [("same", y, 0) for y in range(1900, 1912)]
    typed = spark.createDataFrame(rows, "ngram string, year int, occurrences bigint")
    total, series = Counter(), defaultdict(list)
    for ngram, year, n in sorted(r for r in rows if r[1] and r[2]):
        total[year] += n
        series[ngram].append((year, n))
    wanted = set()
    for ngram, own in series.items():
        if len(own) >= 5:
            cuts = best_division([n for _, n in own], [total[y] for y, _ in own])
            wanted |= {(ngram, own[c][0]) for c in cuts}
    found = usage.usage_shifts(typed.repartition(3), str(tmp_path)).collect()
    assert {(r.ngram, r.year) for r in found} == wanted and len(found) == len(wanted) > 20


def test_equal_divisions_go_to_the_earlier_cut():
    starts = usage.best_cuts(np.array([[1., 1, 1, 9, 9, 9, 1, 1, 1] * 3]), np.full((1, 27), 1000.0), 0.2)
    assert np.flatnonzero(starts[0]).tolist() == [0, 3, 6, 12, 15, 21, 24]
    assert usage.best_cuts(np.array([[5., 9, 5, 9, 5]]), np.full((1, 5), 100.0))[0].tolist() == [True] + [False] * 4


def test_class_intervals_hold_resampled_probabilities(spark, small_dir):
    counts = language_jobs.corpus_estimate(spark, small_dir, "intervals").counts.select("r1", "r2")
    found = {r.r: r for r in bootstrap.class_intervals(counts).collect()}
    assert found == {r.r: r for r in bootstrap.class_intervals(counts.repartition(5)).collect()}
    given = {r.r: r.p for r in estimation.class_probabilities(estimation.frequency_class_stats(counts)).collect()}
    assert {k: v for k, v in given.items() if k} == {k: r.p for k, r in found.items()}
    rows = [tuple(r) for r in counts.where(F.col("r1") + F.col("r2") > 0).collect()]
    total, rng = sum(map(sum, rows)), np.random.default_rng(8)
    for r in list(found)[:40]:  # n-gram by n-gram
        own = np.array([x for x in rows if sum(x) == r])
        pairs, both = (own > 0).sum(1), (own > 0).all(1) * r
        times = rng.poisson(1, (3000, len(own)))
        p = (times @ both)[times @ pairs > 0] / (total * (times @ pairs)[times @ pairs > 0])
        assert found[r].low <= found[r].high
        assert (p <= found[r].low).mean() >= 0.01 and (p < found[r].low).mean() <= 0.05
        assert (p >= found[r].high).mean() >= 0.01 and (p > found[r].high).mean() <= 0.05
