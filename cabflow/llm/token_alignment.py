"""Align the tokens of two tokenizers over a corpus, and count which tokens go together.

Both tokenizers cut the same bytes.  Where a token of both ends, a group ends, and the two
tokens that end there are linked.  How often a pair is linked in the whole corpus says how
well the two tokens stand for each other.

Counting works on sorted runs outside memory.  A task gathers its links as (pair, document)
records; when enough have come together, it sorts them with the second token as the major
side, cuts them by radix of that token and writes each part as a run, compressed with zstd.
A merge of the runs over a heap adds up every pair.  In its order all pairs of a second
token lie together, which gives that token's highest count, and the counts flow back run by
run to the documents.  A common pair has one record a run in the merge, however many
documents hold it.

In a linked pair one token's bytes end with the other's, so there are at most as many pairs
as both vocabularies have bytes (below a million for the usual sizes).  This bounds the
counts, which therefore may be sent to every task.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Callable
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabflow.llm.bpe import _byte_letters
from cabflow.session import fresh_work_dir

RADIX = 32
RUN_LINKS = 1 << 22
RUN_DOCUMENTS = 1 << 20
MERGED_RUNS = 256
KNOWN_WORDS = 1 << 18
CHUNK_CHARS = 1 << 20
_PLACE_BITS = 21

# No token of either tokenizer goes on from a visible character to a space, so both cut here.
_WORDS = re.compile(r"(?<=\S) ")

_ROWS = pa.schema([("block", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()), ("groups", pa.string()),
                   ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("radix", pa.int32()),
                   ("pairs", pa.binary()), ("totals", pa.binary()), ("places", pa.binary())])
_ROW_TYPES = ("block long, place long, doc_id long, groups string, n_a long, n_b long, n_groups long, "
              "radix int, pairs binary, totals binary, places binary")


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed differences, the equal-valued bytes of all of them side by side."""
    steps = np.diff(values.astype("<i8"), prepend=0)
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i8").ravel())


def token_groups(a: list[int], b: list[int], length_a: list[int], length_b: list[int]) -> list[tuple[list[int], list[int]]]:
    """Cut two token lists over the same bytes wherever a token of both ends."""
    groups = []
    ahead = end_a = from_a = from_b = 0
    for end_b, token in enumerate(b, 1):
        ahead -= length_b[token]
        while ahead < 0:
            ahead += length_a[a[end_a]]
            end_a += 1
        if ahead == 0:
            groups.append((a[from_a:end_a], b[from_b:end_b]))
            from_a, from_b = end_a, end_b
    return groups


class Aligner:
    """Aligns texts word by word; words stay known for later texts, within a bound on their number."""

    def __init__(self, first: str, second: bytes) -> None:
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        byte_of = {letter: byte for byte, letter in enumerate(_byte_letters())}
        self.size_a, self.size_b = self.first.get_vocab_size(), self.second.get_piece_size()
        special = {token.content for token in self.first.get_added_tokens_decoder().values()}
        self.bytes_a = [b""] * self.size_a
        for token, number in self.first.get_vocab().items():
            self.bytes_a[number] = token.encode() if token in special else bytes(map(byte_of.__getitem__, token))
        self.bytes_b = [bytes([int(piece[3:-1], 16)]) if self.second.is_byte(number) else piece.replace("▁", " ").encode()
                        for number, piece in enumerate(map(self.second.id_to_piece, range(self.size_b)))]
        self.length_a, self.length_b = list(map(len, self.bytes_a)), list(map(len, self.bytes_b))
        # The second token's radix leads, so that a run is one stretch of the sorted pairs.
        self.width = -(-self.size_b // RADIX)
        self.major = [(number % RADIX * self.width + number // RADIX) * self.size_a for number in range(self.size_b)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = [array("q") for _ in range(3)]
        self.starts, self.pairs = array("q", [0]), array("q")

    def learn(self, words: list[str]) -> None:
        """Align words that are new, each with the space before it."""
        found_a = self.first.encode_batch_fast([" " + word for word in words], add_special_tokens=False)
        found_b = self.second.encode(words, num_threads=1)
        for word, a, b in zip(words, found_a, found_b):
            a, b = a.ids, b or [self.second.piece_to_id("▁")]
            text = b" " + word.encode("utf-8", "surrogatepass")
            whole = (b"".join(map(self.bytes_a.__getitem__, a)) == text
                     and b"".join(map(self.bytes_b.__getitem__, b)) == text)
            groups = token_groups(a, b, self.length_a, self.length_b) if whole else []
            self.known[word] = len(self.groups)
            self.groups.append(";".join([f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups]))
            for column, count in zip(self.counts, (len(a), len(b), len(groups))):
                column.append(count)
            self.pairs.extend([self.major[y[-1]] + x[-1] for x, y in groups])
            self.starts.append(len(self.pairs))

    def align(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Groups and counts of each non-empty text, and all links as (pair, number of the text)."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        split = [_WORDS.split(text) for text in texts]
        words = [word for row in split for word in row]
        self.learn([word for word in dict.fromkeys(words) if word not in self.known])
        number = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        begin = np.cumsum(lengths) - lengths
        counts = np.stack([np.array(column)[number] for column in self.counts])
        # A word without groups is one whose bytes a tokenizer changes; its whole text has no tokens then.
        whole = np.minimum.reduceat(counts[2], begin) > 0
        links = counts[2] * np.repeat(whole, lengths)
        at = np.repeat(np.array(self.starts)[number] - (np.cumsum(links) - links), links) + np.arange(links.sum())
        text_of = np.repeat(np.repeat(np.arange(len(texts)), lengths), links)
        groups = [";".join(map(self.groups.__getitem__, number[start:start + length].tolist())) if valid else ""
                  for start, length, valid in zip(begin.tolist(), lengths.tolist(), whole.tolist())]
        return groups, np.add.reduceat(counts, begin, axis=1) * whole, np.array(self.pairs, np.int64)[at], text_of


def _runs(links: list[np.ndarray], span: int):
    """The sorted runs of a block of links, one for each radix that has any."""
    links = np.sort(np.concatenate(links)) if links else np.empty(0, np.int64)
    pairs, places = links >> _PLACE_BITS, links & ((1 << _PLACE_BITS) - 1)
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    ends = np.append(first, len(pairs))
    distinct = pairs[first]
    cuts = np.searchsorted(distinct, np.arange(RADIX + 1) * span).tolist()
    for radix, (low, high) in enumerate(zip(cuts, cuts[1:])):
        if low < high:
            yield {"radix": radix, "pairs": _pack(distinct[low:high]), "totals": _pack(np.diff(ends[low:high + 1])),
                   "places": _pack(places[ends[low]:ends[high]])}


def _chunks(batch: pa.RecordBatch):
    """Rows of a batch as (doc_id, text), by a bounded length of text (one row at least)."""
    rows, size = [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
        text = text.as_py() or ""
        rows.append((doc_id, text))
        size += len(text)
        if size >= CHUNK_CHARS:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def _merge(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
    """One run out of several: a heap gives their pairs in order, equal pairs are added up."""
    sources = [zip(_unpack(pairs).tolist(), _unpack(totals).tolist()) for pairs, totals in zip(runs["pairs"], runs["totals"])]
    merged = [(pair, sum(map(itemgetter(1), same))) for pair, same in groupby(heapq.merge(*sources), itemgetter(0))]
    pairs, totals = np.array(merged, np.int64).T
    return pd.DataFrame({"radix": [key[0]], "block": [key[1]], "pairs": [_pack(pairs)], "totals": [_pack(totals)]})


def count_pairs(runs: DataFrame) -> DataFrame:
    """How often each pair is linked: one run for each radix."""
    runs = runs.select("radix", "block", "pairs", "totals")
    left = runs.select("block").distinct().count()
    while left > 1:
        left = -(-left // MERGED_RUNS)
        runs = (runs.withColumn("block", F.pmod(F.xxhash64("block"), F.lit(left)))
                .groupBy("radix", "block").applyInPandas(_merge, "radix int, block long, pairs binary, totals binary"))
    return runs.select("radix", F.col("pairs").alias("all_pairs"), F.col("totals").alias("all_totals"))


def _contributions(size_a: int):
    """Sums over the links of each document, for runs that meet the counts of their radix."""
    def run(batches):
        for batch in batches:
            sums: dict[int, np.ndarray] = {}
            for row in batch.to_pylist():
                pairs, totals = _unpack(row["all_pairs"]), _unpack(row["all_totals"])
                side = np.flatnonzero(np.diff(pairs // size_a, prepend=-1))
                highest = np.repeat(np.maximum.reduceat(totals, side), np.diff(side, append=len(pairs)))
                at = np.repeat(np.searchsorted(pairs, _unpack(row["pairs"])), _unpack(row["totals"]))
                places = _unpack(row["places"])
                found = sums.get(row["block"], np.zeros((2, 0), np.int64))
                missing = int(places.max()) + 1 - found.shape[1]
                found = np.pad(found, ((0, 0), (0, max(0, missing))))
                np.add.at(found[0], places, (totals == highest)[at].astype(np.int64))
                np.add.at(found[1], places, totals[at])
                sums[row["block"]] = found
            for block, (best, total) in sums.items():
                place = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(place), block)), pa.array(place), pa.array(best[place]), pa.array(total[place])],
                    ["block", "place", "n_best", "count_sum"])
    return run


def align_tokenizers(docs: DataFrame, first: str, second: bytes, keep: Callable[[str], str] = str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its aligned tokens and how common their links are.

    ``first`` is the content of a byte-level tokenizer file in JSON form, ``second`` that of a
    sentencepiece model; both cut the text with a space before it.  Columns: doc_id, ``groups``
    (ids of both as ``a1,a2|b1;a3|b2,b3``, or what ``keep`` makes of that text inside the task),
    n_a, n_b, n_groups, n_links, ``n_best`` (links whose count is the highest of their second
    token, ties included) and ``count_sum`` (the counts of all links).

    A text that is null or empty, or whose bytes a tokenizer changes, has no tokens: zeros, an
    empty ``groups``, no part in the counts.  Ids may repeat or be null, every row counts;
    other columns are ignored.
    """
    folder = fresh_work_dir(docs.sparkSession, "alignment")

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(first, second)
        span = aligner.width * aligner.size_a
        block, place, links, held = TaskContext.get().partitionId() << 32, 0, [], 0
        for batch in batches:
            for rows in _chunks(batch):
                filled = [i for i, (_, text) in enumerate(rows) if text]
                out = [{"block": block, "place": place + i, "doc_id": doc_id, "groups": "", "n_a": 0, "n_b": 0, "n_groups": 0}
                       for i, (doc_id, _) in enumerate(rows)]
                if filled:
                    groups, counts, pairs, text_of = aligner.align([rows[i][1] for i in filled])
                    for i, text, (n_a, n_b, n_groups) in zip(filled, groups, counts.T.tolist()):
                        out[i].update(groups=keep(text) if text else "", n_a=n_a, n_b=n_b, n_groups=n_groups)
                    links.append(pairs << _PLACE_BITS | (np.array(filled)[text_of] + place))
                    held += len(pairs)
                yield pa.RecordBatch.from_pylist(out, _ROWS)
                place += len(rows)
                if held >= RUN_LINKS or place >= RUN_DOCUMENTS:
                    yield pa.RecordBatch.from_pylist([{"block": block, **part} for part in _runs(links, span)], _ROWS)
                    block, place, links, held = block + 1, 0, [], 0
        yield pa.RecordBatch.from_pylist([{"block": block, **part} for part in _runs(links, span)], _ROWS)

    docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, _ROW_TYPES).write.parquet(folder + "/tokens")
    stored = docs.sparkSession.read.parquet(folder + "/tokens")
    runs = stored.where("radix is not null")
    count_pairs(runs).write.parquet(folder + "/counts")
    counts = docs.sparkSession.read.parquet(folder + "/counts")
    sums = (runs.select("radix", "block", "pairs", "totals", "places").join(F.broadcast(counts), "radix")
            .mapInArrow(_contributions(Tokenizer.from_str(first).get_vocab_size()),
                        "block long, place long, n_best long, count_sum long")
            .groupBy("block", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    rows = stored.where("radix is null").select("block", "place", "doc_id", "groups", "n_a", "n_b", "n_groups")
    return rows.join(sums, ["block", "place"], "left").select(
        "doc_id", "groups", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0).cast("long")).alias("n_best"),
        F.coalesce("count_sum", F.lit(0).cast("long")).alias("count_sum"))
