"""Nearest neighbours by inner product, with randomly rotated one-bit codes.

Vectors are centred, turned by a random rotation and kept as the signs of their
coordinates, one bit each, with two correction scalars: the length of the centred
vector, and how well the signs represent its direction.  Between a query and the
packed bits this gives an unbiased estimate of the inner product and a bound on its
error.  Only vectors whose upper bound reaches the best lower bounds seen so far are
compared with their original values.

The rotation and the centre are fitted on a bounded sample; every vector is coded.
Queries are searched in blocks of ``QUERY_BLOCK`` against blocks of all vectors, so a
task holds two blocks however many rows there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIT_ROWS = 4096
QUERY_BLOCK = 4096
VECTOR_BLOCK = 16384
BOUND_WIDTH = 2.5
STEP = 256


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


def _rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length of the centred vector, and its cosine with the signs' direction."""
    turned = (vectors - centre) @ rotation
    lengths = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / np.maximum(lengths, 1e-300)
    return np.packbits(turned > 0, axis=1), lengths, np.maximum(fit, 1e-12)


def _search(queries: pd.DataFrame, rows: pd.DataFrame, k: int, centre: np.ndarray, rotation: np.ndarray) -> pd.DataFrame:
    """The k best rows of the block for each query, by exact inner product."""
    rows = rows.sort_values("vec_id", kind="stable")
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
    dims = vectors.shape[1]
    codes = np.stack([np.frombuffer(code, np.uint8) for code in rows["code"]])
    signs = (np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1) / np.sqrt(dims)
    length, fit = rows["length"].to_numpy(), rows["fit"].to_numpy()
    offset = vectors @ centre
    spread = length * np.sqrt(np.maximum(0, 1 - fit**2)) / fit / np.sqrt(max(1, dims - 1)) * BOUND_WIDTH
    found = []
    for start in range(0, len(queries), STEP):
        part = queries.iloc[start:start + STEP]
        asked = np.stack(part["vector"].to_numpy()).astype(np.float64)
        turned = (asked @ rotation).astype(np.float32)
        # <q, v> = <q, centre> + <q, v - centre>; the second part is estimated from the signs.
        estimate = (turned @ signs.T) * (length / fit).astype(np.float32) + (asked @ centre)[:, None]
        error = np.linalg.norm(asked, axis=1)[:, None] * spread
        keep = min(k + 1, len(ids))
        floor = -np.partition(error - estimate, keep - 1, axis=1)[:, keep - 1]
        for at, (query_id, query) in enumerate(zip(part["vec_id"].to_numpy(), asked)):
            near = np.flatnonzero((estimate[at] + error[at] >= floor[at]) & (ids != query_id))
            score = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, seed: int = 7) -> DataFrame:
    """The ``k`` nearest other rows of each query among ``vectors`` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the inner product of the original
    vectors in double precision; ties go to the smaller vec_id.  Rows with a null id, and
    vectors that are null, all zero or not finite take no part.  All vectors must have
    one length.  Rows that share an id are searched one by one; each id is found once a query,
    with its best score.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), is_query.alias("asks"))
    fitted = rows.select("vector").limit(FIT_ROWS).toPandas()["vector"]
    result = "query_id long, vec_id long, score double"
    if fitted.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centre = np.stack(fitted.to_numpy()).astype(np.float64).mean(axis=0)
    rotation = _rotation(len(centre), seed)

    def index(batches):
        for batch in batches:
            if len(batch):
                code, length, fit = encode(np.stack(batch["vector"].to_numpy()).astype(np.float64), centre, rotation)
                yield batch.assign(code=[c.tobytes() for c in code], length=length, fit=fit)

    total, asked = rows.agg(F.count("vec_id"), F.count_if("asks")).first()
    blocks, query_blocks = total // VECTOR_BLOCK + 1, asked // QUERY_BLOCK + 1
    coded = rows.mapInPandas(index, "vec_id long, vector array<double>, asks boolean, code binary, length double, fit double")
    block_of = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks))
    searched = coded.select("*", block_of.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("group"))
    queries = (rows.where("asks").withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
               .select("vec_id", "vector", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")))

    def search(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search(asking, block, k, centre, rotation)

    found = queries.groupBy("group", "block").cogroup(searched.groupBy("group", "block")).applyInPandas(search, result)
    # A query that is there twice finds every neighbour twice.
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
