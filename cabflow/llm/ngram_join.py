"""Near-duplicate documents: an exact Jaccard join of word-shingle sets through a token-group matrix.

Two documents link when the sets of their word shingles have a Jaccard
similarity of at least ``percent`` hundredths.  The join finds every component
of linked documents without forming the pairs inside a group of copies:

1. Documents with equal sets are one class; from here on a class is one row.
2. A document may miss at most (100 - percent) % of its own tokens in a
   partner.  Tokens that no other class has count against that budget.  They
   are counted over a fixed quarter of the token space, which can only
   understate them, so every class dropped here provably has no partner.
3. Similar classes are partitioned into groups: classes that agree on some band
   of four minimum hashes are compared with the smallest id among them, and
   true links form the groups.
4. The token-group matrix holds, for each token, the groups whose union of
   tokens contains it.  The same budget now bounds a document's overlap with
   all other groups, which closes nearly all of them.  For the rest, tokens are
   ordered by the number of groups that hold them; a group is opened only where
   one of a document's rarest tokens, with all that follow it, leaves room for
   enough overlap, and only its members with that token are compared.

Before token sets are fetched for a comparison, parity bitmaps of both sets are compared:
the bits in which they differ never outnumber the tokens in which the sets differ.

Tokens are 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.hashing import mix, shingle_set
from cabflow.operators.graph import component_labels
from cabflow.session import checkpoint_root

SAMPLED_BITS = 62
BANDS = 8
BAND_ROWS = 4
PARITY_WORDS = 16

_SEEDS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64))


def _set_key(tokens: np.ndarray) -> tuple[int, int, int]:
    """Size and two order-free digests of a set of tokens."""
    return (len(tokens), int(np.sum(mix(tokens), dtype=np.uint64).astype(np.int64)),
            int(np.sum(mix(tokens ^ _SEEDS[0]), dtype=np.uint64).astype(np.int64)))


def _sampled(tokens: np.ndarray) -> np.ndarray:
    """The tokens in the lowest quarter of the token space (``tokens`` is sorted)."""
    return tokens[:np.searchsorted(tokens, np.uint64(1 << SAMPLED_BITS))].astype(np.int64)


def _bands(tokens: np.ndarray) -> np.ndarray:
    """One hash per band of minimum hashes; equal bands suggest similar sets."""
    lows = np.array([mix(tokens ^ seed).min() for seed in _SEEDS], dtype=np.uint64)
    rows = lows.reshape(BANDS, BAND_ROWS) * _SEEDS[:BAND_ROWS]
    return mix(rows.sum(axis=1, dtype=np.uint64)).astype(np.int64)


def _parity(tokens: np.ndarray) -> np.ndarray:
    """A bit for each part of the token space: whether it holds an odd number of the tokens."""
    parts = (mix(tokens ^ _SEEDS[1]) % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    return np.packbits(np.bincount(parts, minlength=64 * PARITY_WORDS) & 1).view(np.int64)


def _describe(words: int):
    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tokens = shingle_set(text, words)
                rows.append((doc_id, *_set_key(tokens), _sampled(tokens)))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "key1", "key2", "sample"])
            yield out.astype({"doc_id": "Int64"})
    return run


def _tokens(words: int):
    def run(batches):
        for batch in batches:
            rows = []
            for node, size, key1, text in zip(batch["node"], batch["n"], batch["key1"], batch["text"]):
                tokens = shingle_set(text, words)
                if _set_key(tokens)[:2] == (size, key1):
                    rows.append((node, size, tokens.astype(np.int64), _sampled(tokens), _bands(tokens), _parity(tokens)))
            yield pd.DataFrame(rows, columns=["node", "n", "tokens", "sample", "bands", "parity"])
    return run


def _slack(n: str, percent: int) -> Column:
    """How many tokens of a set of ``n`` a partner may lack."""
    return F.floor(F.col(n) * (100 - percent) / F.lit(100))


def _may_link(percent: int) -> Column:
    """Whether sizes and parity bitmaps of two sets (suffixes _a and _b) allow the similarity."""
    apart = sum(F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_WORDS))
    return ((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            & (apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))


def _side(sets: DataFrame, side: str, *columns: str) -> DataFrame:
    return sets.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and parity bitmaps allow the similarity."""
    return (pairs.join(_side(sets, "a", "n", "parity"), "a").join(_side(sets, "b", "n", "parity"), "b")
            .where(_may_link(percent)).select("a", "b"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the similarity; the pairs passed the bitmaps."""
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (pairs.join(_side(sets, "a", "n", "tokens"), "a").join(_side(sets, "b", "n", "tokens"), "b")
            .where(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * percent)
            .select("a", "b"))


def _grouped(sets: DataFrame, links: DataFrame) -> DataFrame:
    labels = component_labels(links).withColumnRenamed("id", "node")
    return sets.join(labels, "node", "left").withColumn("grp", F.coalesce("label", "node")).drop("label")


def _links_in_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Links of each set to the smallest id that shares one of its bands."""
    banded = sets.select("node", F.posexplode("bands").alias("band", "key"))
    leaders = (banded.groupBy("band", "key").agg(F.min("node").alias("b"), F.max("node").alias("last"))
               .where("last > b").drop("last"))
    pairs = (banded.join(leaders, ["band", "key"]).where("node > b")
             .select(F.col("node").alias("a"), "b").distinct())
    return _linked(_near(pairs, sets, percent), sets, percent)


def _open_to_others(sets: DataFrame, percent: int) -> DataFrame:
    """The sets whose overlap with the token unions of other groups may still suffice."""
    cells = sets.select("node", "grp", F.explode("sample").alias("token"))
    own = (cells.groupBy("token").agg(F.min("grp").alias("low"), F.max("grp").alias("high"))
           .where("low = high").select("token"))
    # A document that is there several times has each token once; equal rows already lie together here.
    missed = (cells.join(own, "token").select("node", "token").distinct()
              .groupBy("node").agg(F.count("token").alias("missed")))
    return (sets.join(missed, "node", "left")
            .where(F.coalesce("missed", F.lit(0)) <= _slack("n", percent)).drop("missed"))


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The tokens through which a set can be found, and how many of its tokens follow (``rest``).

    Tokens are ordered by the number of groups that hold them.  Two similar sets share a
    token among the first that each may lack and one more; tokens of one group come first
    and count, but lead nowhere.
    """
    cells = sets.select("node", "n", "grp", F.explode("tokens").alias("token"))
    spread = (cells.select("token", "grp").distinct().groupBy("token")
              .agg(F.count("grp").alias("groups")).where("groups > 1"))
    shared = (cells.join(spread, "token").groupBy("node", "n", "grp")
              .agg(F.array_sort(F.collect_list(F.struct("groups", "token"))).alias("by_rarity"))
              .withColumn("spare", F.size("by_rarity") - (F.col("n") - _slack("n", percent)))
              .where("spare >= 0"))
    first = shared.select("node", "n", "grp", F.size("by_rarity").alias("shared"),
                          F.posexplode(F.expr("slice(by_rarity, 1, int(spare) + 1)")).alias("at", "cell"))
    return first.select("node", "n", "grp", F.col("cell.token").alias("token"), (F.col("shared") - F.col("at")).alias("rest"))


def _links_across_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Every link between sets of different groups, through the token-group matrix.

    The first token that two sets share, in order of rarity, bounds their overlap by what
    follows it in either.  The matrix holds the best such bound of each group, for partners
    of its own size or more, so the larger set of a pair looks for the smaller.
    """
    def enough(rest_a: str, rest_b: str, n_b: str) -> Column:
        return F.least(rest_a, rest_b) * (100 + percent) >= (F.col("n_a") + F.col(n_b)) * percent

    cells = _rarest(sets, percent).checkpoint()
    members = cells.where(F.col("rest") * (100 + percent) >= F.col("n") * (2 * percent)).select(
        "token", F.col("grp").alias("other"), F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("rest").alias("rest_b"))
    matrix = members.groupBy("token", "other").agg(F.max("rest_b").alias("most"), F.min("n_b").alias("least"))
    queries = cells.select("token", "grp", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("rest").alias("rest_a"))
    opened = queries.join(matrix, "token").where((F.col("other") != F.col("grp")) & enough("rest_a", "most", "least"))
    pairs = (opened.drop("grp", "most", "least").join(members, ["token", "other"])
             .where("n_b < n_a or n_b = n_a and b < a").where(enough("rest_a", "rest_b", "n_b"))
             .select("a", "b").distinct())
    return _linked(_near(pairs, sets, percent), sets, percent)


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included.  Texts without words, or null, have no shingles and link with
    nothing.  Copies of a row are returned as often as they occur.  A null
    doc_id never names a component: such a row gets the smallest id of the
    documents it is linked with, or null.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = docs.mapInPandas(
        _describe(words), "doc_id long, n_shingles long, key1 long, key2 long, sample array<long>").checkpoint()
    key = ["n_shingles", "key1", "key2"]
    classes = described.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node"))

    own = (described.select("key1", F.explode("sample").alias("token")).groupBy("token")
           .agg(F.min("key1").alias("key1"), F.max("key1").alias("last")).where("key1 = last")
           .groupBy("key1").agg(F.count("token").alias("missed")))
    partners = (classes.join(own, "key1", "left")
                .where(F.coalesce("missed", F.lit(0)) <= _slack("n_shingles", percent))
                .where("node is not null")
                .select("node", F.col("n_shingles").alias("n"), "key1"))
    sets = (docs.join(partners, docs["doc_id"] == partners["node"]).select("node", "n", "key1", "text")
            .mapInPandas(_tokens(words), "node long, n long, tokens array<long>, sample array<long>, bands array<long>, parity array<long>")
            .checkpoint())

    links = _links_in_groups(sets, percent).checkpoint()
    unsettled = _open_to_others(_grouped(sets, links), percent).checkpoint()
    links = links.unionByName(_links_across_groups(unsettled, percent))
    labels = component_labels(links).withColumnRenamed("id", "node")
    named = (classes.join(labels, "node", "left")
             .select(*key, F.coalesce("label", "node").alias("component_id")))
    linked = described.drop("sample").join(named, key, "left")
    return linked.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
