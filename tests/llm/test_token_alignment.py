"""Aligned tokens against whole texts cut by the tokenizers themselves.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cabflow.llm import jobs, token_alignment
from cabflow.llm.bpe import _byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [None, "", " ", "  two  spaces ", "\n\t tab", "a\r\n b;\r\n", "naïve İstanbul \U0001f600", "x" * 5_000, "a▁b",
             "<|endoftext|> <s> </s>", "it's 's 't", " no break　wide", " \n \n", "a\x00b\x1cc \x1c d", "1234 5", "1234 5"]


def mixed_texts(count: int) -> list[str]:
    pick = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "the", "ing", "Straße", "été", "'s", "42", "...", "▁", "\r", "ñandú", "{", "}"]
    return ["".join(pick.choices(parts, [9, 2, 1, 1, 5, 5, 3, 3, 2, 2, 2, 0.05, 1, 3, 1, 1], k=60)) for _ in range(count)]


def expected(texts: list[str | None]) -> list[tuple]:
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    byte_of = {letter: byte for byte, letter in enumerate(_byte_letters())}
    aligned, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_b) != (" " + text).encode() or b"".join(bytes_a) != (" " + text).encode():
            aligned.append(None)
            continue
        ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
        common = sorted(set(ends_a) & set(ends_b))
        links = [(a[ends_a.index(end)], b[ends_b.index(end)]) for end in common]
        groups = [(",".join(str(i) for i, e in zip(a, ends_a) if low < e <= high)
                   + "|" + ",".join(str(i) for i, e in zip(b, ends_b) if low < e <= high))
                  for low, high in zip([0, *common], common)]
        counts.update(links)
        aligned.append((";".join(groups), len(a), len(b), links))
    highest = defaultdict(int)
    for (_, b), count in counts.items():
        highest[b] = max(highest[b], count)
    return [("", 0, 0, 0, 0, 0, 0) if found is None else
            (*found[:3], len(found[3]), len(found[3]), sum(counts[link] == highest[link[1]] for link in found[3]),
             sum(counts[link] for link in found[3])) for found in aligned]


def align(spark, texts, partitions=3):
    docs = spark.createDataFrame([(i, text, i, "a") for i, text in enumerate(texts)],
                                 "doc_id long, text string, radix int, groups string").repartition(partitions)
    with open(f"{FOLDER}/byte_bpe_50k.json") as first, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as second:
        found = token_alignment.align_tokenizers(docs, first.read(), second.read())
    return [tuple(row)[1:] for row in found.orderBy("doc_id").collect()]


def test_alignment_equals_whole_texts(spark):
    texts = ODD_TEXTS + mixed_texts(200)
    assert align(spark, texts) == expected(texts)


def test_many_small_runs_merge_in_levels(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "MERGED_RUNS", 3)
    texts = mixed_texts(60)
    assert align(spark, texts, partitions=20) == expected(texts)


def test_table_without_rows(spark):
    assert align(spark, []) == []


def test_null_and_repeated_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (1, "a b"), (1, "a b")], "doc_id long, text string")
    with open(f"{FOLDER}/byte_bpe_50k.json") as first, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as second:
        found = token_alignment.align_tokenizers(docs, first.read(), second.read(), keep=str.upper)
    assert sorted((str(r.doc_id), r.n_links, r.n_best, r.count_sum) for r in found.collect()) == [
        ("1", 2, 2, 6), ("1", 2, 2, 6), ("None", 0, 0, 0), ("None", 2, 2, 6)]


def test_job_columns_and_digests(spark, tiny):
    found = jobs.aligned_tokens(spark, tiny)
    assert found.dtypes == [("doc_id", "bigint"), ("n_a", "bigint"), ("n_b", "bigint"), ("n_groups", "bigint"),
                            ("n_links", "bigint"), ("n_best", "bigint"), ("count_sum", "bigint"), ("groups_sha256", "string")]
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    rows = found.orderBy("doc_id").collect()
    want = [(*values[1:], sha256(values[0].encode()).hexdigest() if values[0] else "") for values in expected([d.text for d in docs])]
    assert [tuple(row)[1:] for row in rows] == want


@pytest.mark.parametrize("values", [[], [0], [5, 5, 9, 1 << 50], [7, 3]])
def test_packed_numbers_come_back(values):
    assert token_alignment._unpack(token_alignment._pack(np.array(values, np.int64))).tolist() == values
