"""Find benchmark items that leaked into texts, with a bounded number of edits.

If an item of m characters occurs with at most k edits, then at least
m + 1 - q * (k + 1) of its runs of q characters (q-grams) occur unchanged, all within k
diagonals of one another, a diagonal being the position in the text less the position in
the item.  Shared q-grams are counted in overlapping bands of diagonals; only regions
that reach the bound are aligned, within their bands.

A q-gram that an item holds several times, as in a ruled line, would match in as many places
wherever a text has it.  Such q-grams are counted once per place of the text instead, which can
only raise a band's count, and neighbouring bands that reach the bound are aligned in one go.  So
the work grows with the text's length, not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.hashing import run_hashes

Q = 12
EDIT_SHARE = 0.05
BLOCK_CHARS = 1 << 22
FILTER_BITS = 22

LEAKS = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"


def _folded(text: str) -> str:
    """Lower case, letter by letter, so that every character keeps its place."""
    return text.replace("\u0130", "i").lower().replace("\u03c2", "\u03c3")


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _align(item: np.ndarray, text: np.ndarray, low: int, high: int, anchored: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Per diagonal from ``low`` to ``high``: fewest edits between the item and a piece of the text, and the piece's end.

    Alignments stay on these diagonals.  The piece may begin anywhere, or only at 0 if ``anchored``.
    """
    diagonals = np.arange(low, high + 1)
    steps = np.arange(len(diagonals))
    far = len(item) + len(text) + 1
    padded = np.full(len(diagonals) + len(item), 0xFFFFFFFF, np.uint32)
    first, last = max(low, 0), min(low + len(padded), len(text))
    padded[first - low:max(last, first) - low] = text[first:last]
    row = np.where((diagonals >= 0) & (diagonals <= len(text)), diagonals if anchored else 0, far)
    for at, letter in enumerate(item):
        change = row + (padded[at:at + len(row)] != letter)
        change[:max(0, -low - at)] = far
        change[max(0, len(text) - low - at):] = far
        best = np.minimum(change, np.append(row[1:], far) + 1)
        row = np.minimum.accumulate(best - steps) + steps
    ends = diagonals + len(item)
    return np.where((ends >= 0) & (ends <= len(text)), row, far), ends


def _gram_length(text: str) -> int:
    """The longest q-gram, up to ``Q``, of which one stays unchanged whatever the allowed edits hit."""
    return min(Q, len(text) // (int(len(text) * EDIT_SHARE) + 1)) if len(text) >= Q else Q


class Items:
    """An index of the q-grams of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]], q: int = Q) -> None:
        self.q = q
        self.ids = [item_id for item_id, _ in items]
        self.texts = [_folded(text) for _, text in items]
        self.letters = [_letters(text) for text in self.texts]
        self.edits = [int(len(text) * EDIT_SHARE) for text in self.texts]
        self.short = [n for n, text in enumerate(self.texts) if 0 < len(text) < Q]
        self.needed = np.array([max(1, len(text) + 1 - q * (edits + 1)) for text, edits in zip(self.texts, self.edits)])
        # Each distinct q-gram of an item, with its place, or -1 if it has several.
        grams = [np.unique(run_hashes(letters.astype(np.uint64), q), return_index=True, return_counts=True) for letters in self.letters]
        hashes = np.concatenate([np.empty(0, np.uint64), *[values for values, _, _ in grams]])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(items)), [len(values) for values, _, _ in grams])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *[np.where(uses > 1, -1, at) for _, at, uses in grams]])[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Each leak as item id, start, end and edits, in order."""
        text = _folded(text or "")
        letters = _letters(text)
        found = {(n, at, at + len(self.texts[n]), 0) for n in self.short for at in _occurrences(self.texts[n], text)}
        hashes = run_hashes(letters.astype(np.uint64), self.q)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        first, last = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        counts = last - first
        if counts.any():
            hits = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            found |= set(self._regions(letters, np.repeat(at, counts), self.item[hits], self.place[hits]))
        return sorted((self.ids[n], start, end, edits) for n, start, end, edits in found)

    def _regions(self, letters: np.ndarray, at: np.ndarray, item: np.ndarray, place: np.ndarray) -> Iterator[tuple]:
        """The leaks of the items that share enough q-grams, given as places in the text and in the item."""
        hits = np.bincount(item, minlength=len(self.ids))
        order = np.argsort(item, kind="stable")
        ends = np.cumsum(hits)
        for n in np.flatnonzero(hits >= self.needed).tolist():
            mine = order[ends[n] - hits[n]:ends[n]]
            for low, high in self._bands(n, at[mine], place[mine], len(letters)):
                yield from self._leaks(n, letters, low, high)

    def _bands(self, n: int, at: np.ndarray, place: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
        """First and last diagonal of each stretch of bands that share enough q-grams with item ``n``."""
        width, size = self.edits[n] + 1, len(self.texts[n])
        once = place >= 0
        band = (at[once] - place[once]) // width
        pairs = np.unique(np.stack([np.concatenate([band, band - 1]), np.tile(place[once], 2)]), axis=1)
        bands, shared = np.unique(pairs[0], return_counts=True)
        if not once.all():
            before = np.concatenate([[0], np.cumsum(np.bincount(at[~once], minlength=length))])
            every = np.arange(-size // width - 1, length // width + 1)
            low = every * width
            several = before[np.clip(low + 2 * width + size, 0, length)] - before[np.clip(low, 0, length)]
            several[bands - every[0]] += shared
            bands, shared = every, several
        bands = bands[shared >= self.needed[n]]
        breaks = np.flatnonzero(np.diff(bands) > 1) + 1
        for stretch in np.split(bands, breaks) if len(bands) else []:
            yield int(stretch[0]) * width, int(stretch[-1] + 2) * width - 1

    def _leaks(self, n: int, letters: np.ndarray, low: int, high: int) -> Iterator[tuple]:
        """Leaks of item ``n`` on these diagonals that don't overlap, from left to right."""
        item, allowed = self.letters[n], self.edits[n]
        start = max(0, low)
        region = letters[start:max(0, high + len(item) + 1)]
        edits, ends = _align(item, region, low - start, high - start)
        near = np.flatnonzero(edits <= allowed)
        reached, i = 0, 0
        while i < len(near):
            best, better = None, near[i]
            while better != best:
                best = better
                rivals = near[np.searchsorted(near, best):np.searchsorted(near, best + 2 * allowed, "right")]
                better = rivals[np.argmin(edits[rivals])]
            end = int(ends[best])
            piece = region[max(0, end - len(item) - allowed):end]
            back, lengths = _align(item[::-1], piece[::-1], -allowed, allowed, anchored=True)
            begin = end - int(lengths[np.argmin(back)])
            if begin >= reached:
                yield n, start + begin, start + end, int(edits[best])
                reached = end
                i = np.searchsorted(near, best + max(1, len(item) - allowed))
            else:
                i += 1


def _occurrences(item: str, text: str) -> Iterator[int]:
    at = text.find(item)
    while at >= 0:
        yield at
        at = text.find(item, at + len(item))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of a bounded number of characters."""
    block, size = [], 0
    for item_id, text in benchmark.where("length(text) > 0").select("item_id", "text").distinct().toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def leaks_from(benchmark: DataFrame) -> Callable[[Column | str], Column]:
    """A column function from a text to its leaks of items of ``benchmark`` (item_id, text).

    A leak is a struct of item_id, start, end (characters, end exclusive) and edits: the
    whole item occurs there with at most ``EDIT_SHARE`` of its length in edits, upper and
    lower case being equal.  Items shorter than ``Q`` characters must occur exactly.  Null or
    empty items and texts have no leaks.  Larger benchmarks are searched in several blocks.
    """
    def searcher(items: list[tuple[int, str]], q: int):
        index = Items([item for item in items if _gram_length(item[1]) == q], q)

        @F.pandas_udf(LEAKS)
        def find(texts: pd.Series) -> pd.Series:
            names = ("item_id", "start", "end", "edits")
            return pd.Series([[dict(zip(names, leak)) for leak in index.find(text)] for text in texts], dtype=object)
        return find

    searchers = [searcher(items, q) for items in _blocks(benchmark)
                 for q in sorted({_gram_length(text) for _, text in items} or {Q})]
    return lambda text: F.concat(*[find(text) for find in searchers])
