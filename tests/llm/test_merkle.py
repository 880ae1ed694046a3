"""Manifest and proofs against a tree built node by node."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("ngramkb.llm")

from ngramkb.llm import merkle


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def tree(row: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and per leaf its siblings from below."""
    above = None
    if len(row) > 1:
        root, above = tree([digest(*row[i:i + 8]) for i in range(0, len(row), 8)])
        return root, [[*(x for j, x in enumerate(row) if j // 8 == i // 8 and j != i), *above[i // 8]] for i in range(len(row))]
    return row[0], [[]]


@pytest.mark.parametrize("levels", range(1, 6))
def test_addresses_are_a_permutation_with_small_subtrees_together(levels):
    places = [merkle.address(levels, depth, np.arange(8 ** depth)) for depth in range(levels)]
    assert sorted(np.concatenate(places).tolist()) == list(range(merkle.subtree_size(levels)))
    lowest = levels - levels // 2
    if levels > 1:  # each lower subtree is one stretch of the array
        roots = places[levels // 2]
        assert (np.diff(np.sort(roots)) == merkle.subtree_size(lowest)).all()


@pytest.mark.parametrize("blocks", [5, 2])
def test_proofs_match_a_plain_tree(spark, monkeypatch, blocks):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", blocks)
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", 8 ** (blocks - 1))
    rows = [(i, f"text {i}" if i % 7 else None, ("en", "de", "א", "Z")[i % 3 if i < 90 else 0]) for i in range(600)]
    rows += [(1000, "alone", None), (5, "text 5", "א"), (None, "", "de"), (2000, "single", "zz")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id bigint, text string, lang string, path string, row string")
    docs = docs.repartition(3)
    built = merkle.manifest(docs, merkle.leaf_digest("doc_id", "text"), F.col("lang"), F.col("doc_id"))

    def leaf(r: tuple) -> str:
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:2]))

    parts = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    subroots, own = [], {}
    for part in parts:
        mine = sorted((r for r in rows if r[2] == part), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        root, paths = tree([leaf(r) for r in mine])
        subroots.append(root)
        own[part] = [(str(r), leaf(r), root, path) for r, path in zip(mine, paths)]
    root, above = tree(subroots)
    wanted = sorted((r, x, sub, "".join(path + above[i])) for i, part in enumerate(parts) for r, x, sub, path in own[part])
    found = built.proofs.select("row.doc_id", "row.text", "row.lang", "leaf", "subroot", merkle.siblings(F.col("path")).alias("proof"),
                                merkle.folded(F.col("leaf"), F.col("path")).alias("root")).collect()
    assert built.root == root and {r.root for r in found} == {root}
    assert sorted((str(tuple(r)[:3]), *tuple(r)[3:6]) for r in found) == wanted


def test_a_changed_row_is_found_out(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id bigint, text string")
    built = merkle.manifest(docs, merkle.leaf_digest("doc_id", "text"), F.lit("all"), F.col("doc_id"))
    forged = merkle.leaf_digest(F.col("row.doc_id"), F.concat("row.text", F.lit("!")))
    assert built.proofs.where(merkle.folded(forged, F.col("path")) == built.root).count() == 0


def test_an_empty_table_has_no_root(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    built = merkle.manifest(docs, merkle.leaf_digest("text"), F.lit(1), F.col("doc_id"))
    assert built.root is None and built.proofs.count() == 0
