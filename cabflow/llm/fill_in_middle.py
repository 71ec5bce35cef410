"""Fill-in-the-middle: move the middle of a document to its end, behind marks, and back again.

A model that learns from such texts can fill a gap between given parts.  A document is cut
into units (a run of letters A-Z, or any other character), and two places drawn from its id
cut the units into prefix, middle and suffix.

Parts travel as pieces of a bounded number of units, keyed by document and position.  Sorting
the pieces by document and position of the output lets a task read each document from front
to back, piece by piece, whatever its length; sorting once more, by the position in the
original, restores it.  Only the first of these steps moves rows between tasks.
"""

from __future__ import annotations

from collections import Counter
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PIECE_UNITS = 1 << 14
BATCH_CHARS = 1 << 22
PLAIN, SUFFIX_LAST, SUFFIX_FIRST = "plain", "psm", "spm"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

# Order of the parts in the output, and of each part in the original.
_OUTPUT = {SUFFIX_LAST: (PREFIX, SUFFIX, MIDDLE), SUFFIX_FIRST: (SUFFIX, PREFIX, MIDDLE)}
_ORIGINAL = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
_PART_SHIFT = 40
_LAST = 1 << 50

_PIECES = pa.schema([("document", pa.binary()), ("position", pa.int64()), ("text", pa.string()), ("form", pa.string()),
                     ("doc_id", pa.int64()), ("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])
PIECE_TYPES = ("document binary, position long, text string, form string, doc_id long, n long, "
               "prefix_chars long, middle_chars long")


def unit_starts(text: str) -> np.ndarray:
    """Where the units of ``text`` begin, and its length."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = codes | 32
    letter = (folded >= ord("a")) & (folded <= ord("z")) & (codes < 128)
    first = ~letter
    first[1:] |= ~letter[:-1]
    first[:1] = True
    return np.append(np.flatnonzero(first), len(codes))


def _arrange(doc_id: int | None, text: str, seed: int) -> tuple[dict, list[str]]:
    """The columns that hold for the whole document, and its pieces in order of the output."""
    starts = unit_starts(text)
    n = len(starts) - 1
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((first % (n + 1), second % (n + 1)))
    whole = {"form": PLAIN, "doc_id": doc_id, "n": n, "prefix_chars": None, "middle_chars": None}

    def pieces(begin: int, end: int, mark: str = "") -> list[str]:
        cuts = [*starts[begin:end:PIECE_UNITS].tolist(), int(starts[end])]
        found = [text[a:b] for a, b in zip(cuts, cuts[1:])] or [""]
        return [mark + found[0], *found[1:]]

    if not text or any(mark in text for mark in _ORIGINAL) or plain % 100 >= 100 - PLAIN_PERCENT:
        return whole, pieces(0, n)
    whole["form"] = SUFFIX_FIRST if order % 100 < SUFFIX_FIRST_PERCENT else SUFFIX_LAST
    whole["prefix_chars"], whole["middle_chars"] = int(starts[low]), int(starts[high] - starts[low])
    parts = {PREFIX: (0, low), MIDDLE: (low, high), SUFFIX: (high, n)}
    return whole, [piece for mark in _OUTPUT[whole["form"]] for piece in pieces(*parts[mark], mark)]


def _batches(rows, schema: pa.Schema):
    """Rows as record batches of a bounded length of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text") or "") + 100
        if size >= BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def cut_and_move(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The rearranged documents of ``docs`` (doc_id, text) as pieces, in order within each task.

    Columns: ``document`` (a key of the row), ``position`` and ``text`` (the pieces of one
    document, joined by position, are its output), ``form``, doc_id, ``n`` (units),
    ``prefix_chars`` and ``middle_chars``.  The form ``psm`` is prefix, suffix, middle, each
    behind its mark; ``spm`` is suffix, prefix, middle; ``plain`` is the unchanged text, for a
    share of the documents, for empty texts and for those that hold a mark themselves.  A null
    text counts as empty.  All pieces of a document are in one task, one after the other.

    Ids may repeat or be null; each row is a document of its own, also beside an equal one.
    Other columns are ignored.
    """
    def run(batches):
        def rows():
            part, seen = TaskContext.get().partitionId(), Counter()
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    text = text.as_py() or ""
                    # Equal rows of a task get numbers, so that a repeated task makes the same keys in any order of rows.
                    content = blake2b(f"{doc_id} {text}".encode("utf-8", "surrogatepass"), digest_size=12).digest()
                    document = content + part.to_bytes(4) + seen[content].to_bytes(4)
                    seen[content] += 1
                    whole, pieces = _arrange(doc_id, text, seed)
                    for position, piece in enumerate(pieces):
                        yield {"document": document, "position": position, "text": piece, **whole}
        yield from _batches(rows(), _PIECES)

    return (docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, PIECE_TYPES)
            .repartition("document").sortWithinPartitions("document", "position"))


def _documents(batches):
    """The pieces of each document, one document after the other, without holding more than a batch."""
    for batch in batches:
        yield from batch.to_pylist()


def join_pieces(pieces: DataFrame) -> DataFrame:
    """The rearranged text of every document: doc_id, form, text."""
    schema = pa.schema([("doc_id", pa.int64()), ("form", pa.string()), ("text", pa.string())])

    def run(batches):
        def rows():
            last, texts = None, []
            for row in _documents(batches):
                if last and row["document"] != last["document"]:
                    yield {"doc_id": last["doc_id"], "form": last["form"], "text": "".join(texts)}
                    texts = []
                last = row
                texts.append(row["text"])
            if last:
                yield {"doc_id": last["doc_id"], "form": last["form"], "text": "".join(texts)}
        yield from _batches(rows(), schema)
    return pieces.mapInArrow(run, "doc_id long, form string, text string")


def _restoring(rows):
    """Turn the output of each document into pieces of its original, then a row with the output's digest.

    Only the output and its form are used: a piece that begins with a mark begins a part.
    """
    last = digest = None
    for row in rows:
        if last is None or row["document"] != last["document"]:
            if last:
                yield {**last, "position": _LAST, "text": digest.hexdigest()}
            digest, part = sha256(), 0
        last = row
        text = row["text"]
        digest.update(text.encode("utf-8", "surrogatepass"))
        if row["form"] != PLAIN and text[:3] in _ORIGINAL:
            part, text = _ORIGINAL[text[:3]] << _PART_SHIFT, text[3:]
        yield {**row, "position": part + row["position"], "text": text}
    if last:
        yield {**last, "position": _LAST, "text": digest.hexdigest()}


def _digesting(rows):
    """One row per document, from the pieces of its original and the digest of its output."""
    digest = sha256()
    for row in rows:
        if row["position"] == _LAST:
            yield {**row, "output_sha256": row["text"], "restored_sha256": digest.hexdigest(), "text": None}
            digest = sha256()
        else:
            digest.update(row["text"].encode("utf-8", "surrogatepass"))


def restore(pieces: DataFrame) -> DataFrame:
    """Pieces of the original documents, rebuilt from rearranged ones and sorted by document and position.

    After the pieces of a document comes a row at the last position with the SHA-256 of its output.
    """
    return (pieces.mapInArrow(lambda batches: _batches(_restoring(_documents(batches)), _PIECES), PIECE_TYPES)
            .sortWithinPartitions("document", "position"))


def digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of every document's output, and of the text restored from it, both read piece by piece."""
    schema = pa.schema([*[_PIECES.field(name) for name in ("doc_id", "n", "form", "prefix_chars", "middle_chars")],
                        ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
    return restore(pieces).mapInArrow(
        lambda batches: _batches(_digesting(_documents(batches)), schema),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
