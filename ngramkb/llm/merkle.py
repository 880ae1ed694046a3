"""Merkle manifest of a dataset: one digest vouches for every row, and a few digests prove a single one.

The rows of a part (a language, say), in order of their id, are the leaves of a
tree in which up to eight neighbours are hashed to their parent. The roots of
the parts are the leaves of one more tree, whose root stands for everything.

Trees are cut into *blocks* of at most 4,096 neighbouring leaves and the nodes
above them. A block is built in one task and stored as an array of digests in
van Emde Boas order: its levels are halved, the upper half is stored first and
then each subtree below it, all in the same way. A path through a block so
touches few stretches of the array, whatever the size of a cache line or page.
The blocks' roots are the leaves of the next table of blocks, so no task ever
sees more than one block.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ngramkb.operators.ordering import numbered
from ngramkb.runtime import bounded_broadcast, new_run_dir, stored

ARITY = 8
BLOCK_LEVELS = 5
DIGEST = 64  # characters of a digest in hexadecimal
BLOCK_LEAVES = ARITY ** (BLOCK_LEVELS - 1)
_BLOCK = "tree bigint, block bigint, n bigint, levels int, root string, nodes binary"
_PATH = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def leaf_digest(*columns: Column | str) -> Column:
    """Digest of a row's columns, each written as its length in bytes, ``:`` and its value, or ``-`` for null.

    With the lengths, no two rows with different values are written alike.
    """
    written = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        written.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*written).cast("binary"), 256)


def subtree_size(levels: int) -> int:
    """Nodes of a full tree of so many levels."""
    return (ARITY ** levels - 1) // (ARITY - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of the level ``depth`` (0: the root) of a full tree are in van Emde Boas order."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    below = ARITY ** (depth - upper)
    return (subtree_size(upper) + index // below * subtree_size(levels - upper)
            + address(levels - upper, depth - upper, index % below))


def built_nodes(leaves: np.ndarray, levels: int) -> np.ndarray:
    """All digests of a tree over ``leaves``, in van Emde Boas order. Places without a node are empty."""
    nodes = np.zeros(subtree_size(levels), f"S{DIGEST}")
    for depth in range(levels - 1, -1, -1):
        nodes[address(levels, depth, np.arange(len(leaves)))] = leaves
        leaves = np.array([sha256(leaves[i:i + ARITY].tobytes()).hexdigest() for i in range(0, len(leaves), ARITY)],
                          f"S{DIGEST}") if depth else leaves
    return nodes


def sibling_paths(nodes: np.ndarray, levels: int, n: int) -> list[list[tuple[str, str]]]:
    """Per leaf, from its level up: the digests of its siblings before and after it."""
    paths: list[list[tuple[str, str]]] = [[]]
    for depth in range(1, levels):
        count = -(-n // ARITY ** (levels - 1 - depth))
        row = nodes[address(levels, depth, np.arange(count))].tobytes().decode()
        new = []
        for i in range(count):
            first = i // ARITY * ARITY
            new.append([(row[first * DIGEST:i * DIGEST], row[(i + 1) * DIGEST:(first + ARITY) * DIGEST]), *paths[i // ARITY]])
        paths = new
    return paths


def _build(highest: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        n = table["n"][0].as_py()
        # Every block of a tree is as high as the tree needs, so that their roots are on one level.
        levels = 1 + sum(n > ARITY ** k for k in range(highest - 1))
        nodes = built_nodes(np.array(table["leaf"].to_pylist(), f"S{DIGEST}"), levels)
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "n": [n], "levels": pa.array([levels], pa.int32()),
                         "root": [nodes[0].decode()], "nodes": [nodes.tobytes()]})
    return run


def _block() -> Column:
    return F.floor(F.col("index") / BLOCK_LEAVES).alias("block")


def _climb(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Tables of blocks over the leaves ``(tree, index, n, leaf)``; the last has one block per tree."""
    tables: list[DataFrame] = []
    while not tables or tables[-1].where(F.col("n") > BLOCK_LEAVES).take(1):
        built = leaves.select("tree", "index", "n", "leaf", _block()).groupBy("tree", "block").applyInArrow(_build(BLOCK_LEVELS), _BLOCK)
        tables.append(stored(built, f"{folder}/{len(tables)}"))
        leaves = tables[-1].select("tree", F.col("block").alias("index"), F.ceil(F.col("n") / BLOCK_LEAVES).alias("n"),
                                   F.col("root").alias("leaf"))
    return tables


def _add_paths(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    """The leaves of a block with their siblings up to the root, from the stored digests of the block."""
    leaves = leaves.sort_by("index")
    block = blocks.to_pylist()[0]
    above = [(x["before"], x["after"]) for x in block["above"]]
    paths = sibling_paths(np.frombuffer(block["nodes"], f"S{DIGEST}"), block["levels"], leaves.num_rows)
    steps = [step for path in paths for step in (*path, *above)]
    borders = pa.array(np.arange(len(paths) + 1, dtype=np.int32) * (block["levels"] - 1 + len(above)))
    pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)], ["before", "after"])
    return pa.table({"tree": leaves["tree"], "index": leaves["index"], "row": leaves["row"],
                     "path": pa.ListArray.from_arrays(borders, pairs)})


def _descend(tables: list[DataFrame], leaves: DataFrame, above: DataFrame) -> DataFrame:
    """``(tree, index, row, path)`` of every leaf. ``above`` has the siblings above each tree's root."""
    for k in range(len(tables) - 1, -1, -1):
        below = leaves if k == 0 else tables[k - 1].select("tree", F.col("block").alias("index"), F.struct("root").alias("row"))
        kind = T.StructType([T.StructField("tree", T.LongType()), T.StructField("index", T.LongType()), below.schema["row"],
                             T.StructField("path", _PATH)])
        blocks = tables[k].join(above, ["tree", "block"]).select("tree", "block", "levels", "nodes", "above")
        paths = (below.select("tree", "index", "row", _block()).groupBy("tree", "block")
                 .cogroup(blocks.groupBy("tree", "block")).applyInArrow(_add_paths, kind))
        above = paths.select("tree", F.col("index").alias("block"), F.col("path").alias("above"))
    return paths


@dataclass(frozen=True)
class Manifest:
    """``root`` vouches for all rows (null if there are none); ``proofs`` has a row for each of them."""

    root: str | None
    proofs: DataFrame


def manifest(docs: DataFrame, leaf: Column, part: Column, order: Column) -> Manifest:
    """Build the tree over all rows of ``docs`` and the proof of every row.

    ``leaf`` is a row's digest (see :func:`leaf_digest`). Parts are in order of
    their value (strings by bytes, null first), and so are the rows of a part by
    ``order``; rows that are equal in it follow by digest. Repeated rows are
    leaves of their own. Null texts and columns are values like others.

    ``proofs`` has ``row`` (all columns of ``docs`` in a struct, so that no name
    can clash), ``leaf``, ``subroot`` (of its part) and ``path``: from the leaf to
    the root, the digests of the siblings before and after it. :func:`folded`
    computes the root from them.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "manifest")
    rows = docs.select(part.alias("part"), order.alias("order"), leaf.alias("leaf"), F.struct("*").alias("row"))
    with numbered(rows, [F.col("part").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("leaf")]) as placed:
        placed = stored(placed.drop("order"), f"{folder}/rows")
    # A tree is known by the position of its first row, which also orders the trees.
    trees = stored(placed.groupBy("part").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("n"))
                   .withColumnRenamed("part", "_part"), f"{folder}/trees")
    near = bounded_broadcast(trees)
    leaves = (placed.join(trees if near is None else near, F.col("part").eqNullSafe(F.col("_part")))
              .select("tree", (F.col("position") - F.col("tree")).alias("index"), "n", "leaf",
                      F.struct("leaf", "row").alias("row")))
    tables = _climb(leaves, f"{folder}/parts")
    with numbered(tables[-1].select("tree", "root"), [F.col("tree")]) as ranked:
        parts = stored(ranked.select(F.lit(0).cast("bigint").alias("tree"), (F.col("position") - 1).alias("index"),
                                     F.lit(trees.count()).cast("bigint").alias("n"), F.col("root").alias("leaf"),
                                     F.struct("tree", "root").alias("row")), f"{folder}/subroots")
    crown = _climb(parts, f"{folder}/crown")
    root = crown[-1].select("root").first()
    nothing = spark.range(1).select(F.lit(0).cast("bigint").alias("tree"), F.lit(0).cast("bigint").alias("block"),
                                    F.array().cast(_PATH).alias("above"))
    above = stored(_descend(crown, parts, nothing).select(F.col("row.tree").alias("tree"), F.lit(0).cast("bigint").alias("block"),
                                                          F.col("row.root").alias("subroot"), F.col("path").alias("above")),
                   f"{folder}/above")
    proofs = _descend(tables, leaves, above.drop("subroot"))
    subroots = above.select("tree", "subroot")
    near = bounded_broadcast(subroots)
    proofs = proofs.join(subroots if near is None else near, "tree").select("row.row", "row.leaf", "subroot", "path")
    return Manifest(None if root is None else root[0], proofs)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def siblings(path: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level to the root."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
