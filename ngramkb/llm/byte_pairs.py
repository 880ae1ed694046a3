"""Encode texts by the merge ranks of a byte-level BPE vocabulary, and decode them again.

A text is cut into pieces by a split pattern, and the bytes of a piece are
merged pair by pair, always the pair of least rank and of equal ones the
leftmost. A segment tree over the positions of a piece holds that pair at its
top. A merge changes the pairs of the token's live neighbours only, which are
points of the tree, so a piece of n bytes takes n log n steps; a run of a
million letters without a space is no trouble.

Each worker process keeps the codes of the pieces it has seen.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The split pattern of the rank files; it states which characters a token may join. Most pieces are words, so these are tried first.
SPLIT = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1 << 19
STRETCH = 1 << 20
_NONE = 1 << 62
_PLACE_BITS = 40
_PLACES = (1 << _PLACE_BITS) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Codes of the tokens of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    size = 1 << (n - 1).bit_length()
    # Rank and place of a pair are one number, so that the least is the leftmost. A pair is at the place of its first byte.
    tree = [_NONE] * (2 * size)
    for i in range(n - 1):
        rank = rank_of(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank << _PLACE_BITS | i
    for i in range(size - 1, 0, -1):
        one, two = tree[2 * i], tree[2 * i + 1]
        tree[i] = one if one < two else two
    while tree[1] != _NONE:
        left = tree[1] & _PLACES
        right = after[left]
        end = after[left] = after[right]
        first = before[left]
        tree[size + right] = tree[size + left] = _NONE
        if end < n:
            before[end] = left
            rank = rank_of(piece[left:after[end]])
            if rank is not None:
                tree[size + left] = rank << _PLACE_BITS | left
        if first >= 0:
            rank = rank_of(piece[first:end])
            tree[size + first] = _NONE if rank is None else rank << _PLACE_BITS | first
        for place in (right, left, first) if first >= 0 else (right, left):
            place = size + place >> 1
            while place:
                one, two = tree[2 * place], tree[2 * place + 1]
                if two < one:
                    one = two
                if tree[place] == one:
                    break
                tree[place] = one
                place >>= 1
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at:after[at]]])
        at = after[at]
    return out


def stretches(text: str, length: int = STRETCH) -> Iterator[str]:
    """A long text in parts. They end where a word does and white space follows, which no piece spans."""
    start, word_end = 0, regex.compile(r"\S(?=\s)")
    while len(text) - start > length and (cut := word_end.search(text, start + length)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


class Codes(dict):
    """Packed codes of pieces (little-endian 32-bit integers). What has been worked out is remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __reduce__(self) -> tuple:
        return Codes, (self.ranks,)

    def __missing__(self, piece: str) -> bytes:
        found = merged(piece.encode(), self.ranks)
        self[piece] = packed = pack(f"<{len(found)}I", *found)
        return packed


class Encoder:
    """Texts to packed codes."""

    def __init__(self, codes: Codes, pattern: str = SPLIT):
        self.codes, self.pieces = codes, regex.compile(pattern).findall

    def __call__(self, text: str | None) -> bytes:
        found = b"".join(b"".join(map(self.codes.__getitem__, self.pieces(part))) for part in stretches(text or ""))
        if len(self.codes) > REMEMBERED:
            self.codes.clear()
        return found


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT) -> DataFrame:
    """``(doc_id, codes)``: every whole text as little-endian 32-bit integers, ready to be read as an array.

    The text of special tokens is ordinary text. Null and empty texts have no
    codes. One row per row of ``docs``; only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Codes(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, pattern)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                codes = [encoder(text.as_py()) for text in batch["text"]]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes, pa.binary())], ["doc_id", "codes"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, codes binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, codes, decoded)``: the bytes that the codes of :func:`encode` stand for."""
    tokens = [b""] * (1 + max(ranks.values(), default=0))
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [b"".join(map(token, np.frombuffer(codes.as_py(), "<u4").tolist())) for codes in batch["codes"]]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["codes"], pa.array(texts, pa.binary())],
                                                 ["doc_id", "codes", "decoded"])

    return encoded.select("doc_id", "codes").mapInArrow(
        run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, codes binary, decoded binary")
