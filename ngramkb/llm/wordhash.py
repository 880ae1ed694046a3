"""Word hashes of a whole Arrow batch of texts, computed on its bytes with numpy.

A word is a maximal run of *word bytes*; which bytes those are, and which are
treated as equal (upper and lower case), is set by a 256-entry table. UTF-8
never uses ASCII bytes inside a longer character, so cutting at ASCII
separators on bytes gives the same words as on characters.

The texts are hashed piece by piece (:data:`PIECE_BYTES`), so memory stays
bounded for batches and for single texts of any length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _byte_table(separators: set[int]) -> np.ndarray:
    """A random 64-bit value per byte, 0 for separators, A-Z as a-z."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


# Separators: space and the control characters from tab to carriage return.
WHITESPACE_WORDS = _byte_table({32, *range(9, 14)})
# Separators: every ASCII character but letters and digits.
ALPHANUMERIC_WORDS = _byte_table({b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)})


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, 0xD6E8FEB86659FD93, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(4096)


def _hash_piece(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, start) of each word in ``data``, which begins and ends at word borders."""
    values = table[data]
    inside = values != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    lengths = ends - starts
    powers = _POWERS if lengths.max() <= len(_POWERS) else _powers(int(lengths.max()))
    at = np.flatnonzero(inside)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(at)) - np.repeat(firsts, lengths)
    return mix(np.add.reduceat(values[at] * powers[place], firsts)), starts


def text_words(texts: pa.Array, table: np.ndarray = WHITESPACE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)``: text ``i`` has the words ``hashes[offsets[i]:offsets[i + 1]]``.

    Null texts have no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    hashes, counts = [], np.zeros(n, np.int64)
    i = 0
    while i < n:
        # As many whole texts as fit in a piece, or a single longer one in several pieces.
        j = max(i + 1, int(np.searchsorted(borders, borders[i] + PIECE_BYTES, "right")) - 1)
        j = min(j, n)
        if j == i + 1:
            low, high = int(borders[i]), int(borders[j])
            while low < high:
                cut = min(low + PIECE_BYTES, high)
                while cut < high and table[data[cut]] != 0:
                    cut += 1
                h, _ = _hash_piece(data[low:cut], table)
                hashes.append(h)
                counts[i] += len(h)
                low = cut
        else:
            # A separator after each text keeps words of neighbours apart.
            low, high = int(borders[i]), int(borders[j])
            gaps = borders[i + 1:j] - low
            h, starts = _hash_piece(np.insert(data[low:high], gaps, 32), table)
            hashes.append(h)
            tops = gaps + np.arange(len(gaps))
            counts[i:j] = np.diff(np.searchsorted(starts, tops), prepend=0, append=len(starts))
        i = j
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64),
            np.concatenate([[0], np.cumsum(counts)]))


def shingles(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)`` of each text's runs of ``width`` consecutive words, repeats included.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    n_words = np.diff(offsets)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    out_offsets = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        word = padded[at + k]
        if k:
            word = np.where(at + k < ends, word, np.uint64(0))
        out = mix(out * _MIX + word)
    return out, out_offsets
