"""Byte-pair encoding with word ends, and decoding, for tokenizer files in JSON form.

The distinct new words of a batch are encoded together.  An index maps each
mergeable pair to all its positions; the ranks in use are taken in ascending order,
each merge is applied at all positions of its pair at once, and the lists of the
pairs that appear beside a merged symbol are extended.  Strings between white space
stay encoded for later texts of the same task, within a bound on their number.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

BATCH_CHARS = 1 << 22
KNOWN_STRINGS = 1 << 19

# Python splits at these control characters too, but they are not white space in Unicode.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_STRINGS = regex.compile(r"\P{White_Space}+")


def _byte_letters() -> list[str]:
    """A printable letter for every byte: itself where it is printable, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def read_tokenizer(path: str) -> dict:
    """The parts of a tokenizer file that encoding needs: vocabulary, merges, special tokens, word pattern."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    split = next(step for step in content["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split")
    return {"vocab": content["model"]["vocab"], "merges": [tuple(pair) for pair in content["model"]["merges"]],
            "end": content["model"]["end_of_word_suffix"] or "", "pattern": split["pattern"]["Regex"],
            "special": {token["content"]: token["id"] for token in content["added_tokens"]}}


class Codec:
    """Encodes texts to ids and decodes ids to the tokens' text, joined by spaces."""

    def __init__(self, tokenizer: dict) -> None:
        vocab, end = tokenizer["vocab"], tokenizer["end"]
        self.word = regex.compile(tokenizer["pattern"])
        self.special = tokenizer["special"]
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.first = [vocab[letter] for letter in _byte_letters()]
        self.last = [vocab[letter + end] for letter in _byte_letters()]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in tokenizer["merges"]]
        made = {merged: rank for rank, (_, _, merged) in enumerate(self.merges)}
        if len(made) < len(self.merges) or any(max(made.get(a, -1), made.get(b, -1)) >= rank
                                               for rank, (a, b, _) in enumerate(self.merges)):
            raise ValueError("every merge must come after those that make its parts, and make a new token")
        pairs = np.array([(a << 32) | b for a, b, _ in self.merges], dtype=np.int64)
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]
        self.tokens = {i: token for token, i in (vocab | self.special).items()}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = array("i")
        self.sizes = array("i")
        self.decoded: list[str] = []

    def words(self, strings: list[str]) -> list[list[str]]:
        """The words and special tokens of each string without white space, in order."""
        text = "\n".join(strings)
        if self.specials and self.specials.search(text):
            parts = [self.specials.split(string) for string in strings]
            plain = iter(self.words([part for string in parts for part in string[::2]]))
            return [list(chain.from_iterable([part] if place % 2 else next(plain) for place, part in enumerate(string)))
                    for string in parts]
        # Letter by letter: a capital sigma never becomes the final form.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split("\n")
        return [[string] if string.isalpha() else self.word.findall(string) for string in lowered]

    def decode(self, ids: list[int]) -> str:
        return " ".join([self.tokens[i] for i in ids])

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids and the decoded form of each text."""
        split = [_STRINGS.findall(text) if _SEPARATORS.search(text) else text.split() for text in texts]
        self._learn(set(chain.from_iterable(split)))
        places = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        ends = np.concatenate([[0], np.cumsum([len(strings) for strings in split])])
        sizes, table = np.array(self.sizes, np.int64), np.array(self.ids, np.int32)
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[places]
        reached = np.concatenate([[0], np.cumsum(lengths)])
        ids = table[np.repeat(starts[places] - reached[:-1], lengths) + np.arange(reached[-1])]
        strings = pa.array(self.decoded, pa.string()).take(pa.array(places))
        return (pa.ListArray.from_arrays(pa.array(reached[ends], pa.int32()), pa.array(ids)),
                pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), strings), " "))

    def _learn(self, strings: set[str]) -> None:
        """Encode the strings (free of white space) that are not known yet."""
        if len(self.known) + len(strings) > KNOWN_STRINGS:
            self._forget()
        new = [string for string in strings if string not in self.known]
        split = self.words(new)
        distinct = list(set(chain.from_iterable(split)))
        encoded = dict(zip(distinct, self._encode(distinct)))
        for string, words in zip(new, split):
            ids = list(chain.from_iterable(map(encoded.__getitem__, words)))
            self.known[string] = len(self.sizes)
            self.sizes.append(len(ids))
            self.ids.extend(ids)
            self.decoded.append(self.decode(ids))

    def _encode(self, words: list[str]) -> list[list[int]]:
        symbols: list[int] = []
        starts = []
        for word in words:
            starts.append(len(symbols))
            if word in self.special:
                symbols.append(self.special[word])
                continue
            data = word.encode("utf-8", "surrogatepass")
            symbols += [self.first[b] for b in data[:-1]]
            symbols.append(self.last[data[-1]])
        if not symbols:
            return []
        merged = np.array(symbols, dtype=np.int64)
        self._merge(merged, np.array(starts))
        left = merged >= 0
        ids = merged[left].tolist()
        ends = np.append(np.cumsum(left)[np.array(starts[1:], dtype=np.int64) - 1], len(ids)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _merge(self, symbols: np.ndarray, starts: np.ndarray) -> None:
        """Merge within the words beginning at ``starts``; symbols merged away become -1."""
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        before[starts] = -1
        after[starts[1:] - 1] = after[-1] = -1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            """Enter the pairs that start at these places."""
            pairs = (symbols[places] << 32) | symbols[after[places]]
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            found = self.pairs[at] == pairs
            places, ranks = places[found], self.rank_of[at[found]]
            if not len(places):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(places)]
            for start, end, rank in zip(bounds, bounds[1:], ranks[bounds[:-1]].tolist()):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[start:end])

        add(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            lists = index.pop(rank)
            places = lists[0] if len(lists) == 1 else np.concatenate(lists)
            places = places[(symbols[places] == left) & (after[places] >= 0)]
            places = places[symbols[after[places]] == right]
            if left == right:
                places = _apart(np.unique(places), after)
            followers = after[places]
            beyond = after[followers]
            symbols[places], symbols[followers] = merged, -1
            after[places] = beyond
            inner = beyond >= 0
            before[beyond[inner]] = places[inner]
            previous = before[places]
            add(np.concatenate([previous[previous >= 0], places[inner]]))


def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """From the left, the places that are not the second half of a chosen one."""
    taken, chosen = set(), []
    for place, follower in zip(places.tolist(), after[places].tolist()):
        if place not in taken:
            chosen.append(place)
            taken.add(follower)
    return np.array(chosen, dtype=np.int64)


def _chunks(texts: list[str]):
    """Consecutive texts of a bounded total length (one text at least)."""
    start = size = 0
    for end, text in enumerate(texts):
        if size and size + len(text) > BATCH_CHARS:
            yield start, texts[start:end]
            start, size = end, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]


def encode_texts(docs: DataFrame, tokenizer: dict) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``ids`` (the token ids) and ``decoded``.

    ``decoded`` is the text that the ids stand for, token by token, special tokens
    included.  A null or empty text gives no ids and an empty string.  Ids of rows may
    repeat or be null; other columns are ignored.
    """
    def run(batches):
        codec = Codec(tokenizer)
        for batch in batches:
            for start, texts in _chunks([text or "" for text in batch["text"].to_pylist()]):
                ids, decoded = codec.encode(texts)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(texts)), ids, decoded],
                                                 ["doc_id", "ids", "decoded"])
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")
