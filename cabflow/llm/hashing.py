"""Vectorised 64-bit hashes of the words of a text and of runs of consecutive words.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Both hashes are polynomials modulo 2**64,
computed for all positions at once from a running sum, then mixed.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_BYTE_BASE = 0x9E3779B97F4A7C15 | 5
_RUN_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PIECE_BYTES = 1 << 20


@cache
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < size."""
    def row(b: int) -> np.ndarray:
        steps = np.full(size, b, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return row(base), row(pow(base, -1, 2**64))


def _powers_for(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, 1 << max(12, int(length).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(data: bytes):
    """Cut long texts at white space, so that memory per position stays bounded."""
    start = 0
    while len(data) - start > _PIECE_BYTES:
        window = np.frombuffer(data, np.uint8, offset=start + _PIECE_BYTES)
        gap = int(np.argmax(_IS_SPACE[window])) if len(window) else 0
        if not _IS_SPACE[window[gap]]:
            break
        yield data[start:start + _PIECE_BYTES + gap]
        start += _PIECE_BYTES + gap
    yield data[start:]


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """A hash per word of ``text``, in order; ``lower`` folds the letters A-Z first."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if lower:
        data = data.lower()
    return np.concatenate([_piece_hashes(piece) for piece in _pieces(data)])


def _piece_hashes(data: bytes) -> np.ndarray:
    if not data:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers_for(_BYTE_BASE, len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def run_hashes(values: np.ndarray, length: int, lane: int = 0) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values; empty if there are fewer.

    ``lane`` 0 and 1 give independent hashes, for keys of 128 bits.
    """
    count = len(values) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    up, down = _powers_for(_RUN_BASES[lane], len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[:count])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` lower-cased words of ``text``.

    A text of fewer words gives its whole sequence as one; a text without words, none.
    """
    hashes = word_hashes(text, lower=True)
    if not len(hashes):
        return hashes
    runs = np.sort(run_hashes(hashes, min(words, len(hashes))))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]
