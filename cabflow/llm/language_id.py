"""Language identification by comparing rank orders of character n-grams.

The profile of a text, or of a language, is the list of its most frequent runs of one
to three letters (with word edges), most frequent first.  The distance of a text from a
language is the sum, over the text's profile, of how far each run is out of place in the
language's profile.  The closest language is predicted.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
TEXTS_PER_LANGUAGE = 2000
UNDETERMINED = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SPACE = np.uint64(0x20)


def _ngrams(text: str | None) -> np.ndarray:
    """The runs of one to three letters, packed with 21 bits a letter; words are edged by spaces."""
    letters = _NOT_LETTERS.sub(" ", f" {(text or '').lower()} ")
    if not any(map(str.isalpha, letters)):
        return np.empty(0, np.uint64)
    one = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    two = (one[:-1] << np.uint64(21)) | one[1:]
    three = (two[:-1] << np.uint64(21)) | one[2:]
    return np.concatenate([one[one != _SPACE], two, three[one[1:-1] != _SPACE]])


def _profile(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent runs, most frequent first; ties in order of their letters."""
    if len(runs) > PROFILE_SIZE:
        often = counts >= np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
        runs, counts = runs[often], counts[often]
    return runs[np.lexsort((runs, -counts))][:PROFILE_SIZE]


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A profile per language, from ``labelled`` (doc_id, text, lang) rows with a non-null lang.

    Learns from at most ``TEXTS_PER_LANGUAGE`` texts of each language, picked by a hash of
    their ids; a language has ``PROFILE_SIZE`` entries however many texts there are.
    """
    rows = labelled.where("lang is not null").select("doc_id", "text", "lang")
    ids = rows.select("doc_id", "lang").distinct()
    # The lowest hashes lie well within twice their share of all hashes; only those are ranked.
    share = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    low = (ids.join(ids.groupBy("lang").agg(F.count("doc_id").alias("docs")), "lang")
           .where(share * F.col("docs") <= 2 * TEXTS_PER_LANGUAGE))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (low.withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= TEXTS_PER_LANGUAGE).select("doc_id", "lang"))

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                runs, counts = np.unique(np.concatenate([_ngrams(text) for text in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "run": runs.astype(np.int64), "n": counts})

    # Ids of at most TEXTS_PER_LANGUAGE texts a language fit every task, so that the texts stay where they are.
    counts = (rows.join(F.broadcast(chosen), ["doc_id", "lang"]).select("text", "lang").mapInPandas(count, "lang string, run long, n long")
              .groupBy("lang", "run").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "run")
    top = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= PROFILE_SIZE).toPandas()
    return {lang: rows.sort_values("place")["run"].to_numpy().astype(np.uint64) for lang, rows in top.groupby("lang")}


def language_of(profiles: dict[str, np.ndarray]) -> Callable[[Column | str], Column]:
    """A column function from a text to a struct of ``lang`` and ``score``.

    ``score`` is 1 for a text whose profile equals the language's and 0 for one that
    shares nothing with it.  Texts that are null or have no letter, and all texts if no
    language was learned, get ``und`` and 0.  Equal distances go to the first language by name.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *profiles.values()]))
    places = np.full((len(known) + 1, len(langs)), -1, np.int64)
    for column, lang in enumerate(langs):
        places[np.searchsorted(known, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def classify(text: str | None) -> tuple[str, float]:
        runs, counts = np.unique(_ngrams(text), return_counts=True)
        if not len(runs) or not langs:
            return UNDETERMINED, 0.0
        profile = _profile(runs, counts)
        at = np.searchsorted(known, profile)
        at[np.append(known, 0)[at] != profile] = len(known)
        there = places[at]
        away = np.where(there < 0, PROFILE_SIZE, np.abs(there - np.arange(len(profile))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return langs[best], float(1 - away[best] / (PROFILE_SIZE * len(profile)))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([classify(text) for text in texts], columns=["lang", "score"])

    return predict
