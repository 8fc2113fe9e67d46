"""Approximate nearest neighbours by inner product, with a forest of sorted hash strings.

Vectors are dealt into shards. Each shard keeps several trees; a tree is the sorted
array of its vectors' long hash strings (signs of random projections). A query
descends to the longest prefix it shares with any string of each tree, then ascends
all trees together, one character at a time, until enough candidates are gathered.
Candidates are ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.common import read_table, stored

NEIGHBOURS = 20
QUERY_STEP = 20
TREES = 128
HASH_BITS = 32
# A query gathers this share of a shard's distinct hash strings, summed over the trees.
# Nearly isotropic vectors need a large one; clustered vectors do with far less.
CANDIDATE_SHARE = 1.0
SHARD_ROWS = 16_384
QUERY_BLOCK_ROWS = 8_192
SEED = 17

FOUND = "query_id long, vec_id long, score double"


class HashForest:
    """Sorted hash strings of the rows of ``vectors``, one array per tree.

    The largest inner product becomes the smallest angle once every vector gets one
    more component that brings all of them to the longest vector's length.
    """

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = SEED):
        self.vectors = vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        lift = np.sqrt(np.maximum(squares.max() - squares, 0.0))
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, HASH_BITS))
        self.order, self.strings, self.distinct = [], [], []
        for plane in self.planes:
            strings = self.hash(vectors, lift, plane)
            order = np.argsort(strings, kind="stable")
            strings = strings[order]
            self.order.append(order)
            self.strings.append(strings)
            # How many distinct strings come before each place: copies of one vector count once.
            self.distinct.append(np.concatenate([[0], np.cumsum(np.diff(strings, prepend=-1) != 0)]))

    @staticmethod
    def hash(vectors: np.ndarray, lift: np.ndarray, plane: np.ndarray) -> np.ndarray:
        signs = vectors @ plane[:-1] + lift[:, None] * plane[-1] > 0
        return signs.astype(np.int64) @ (1 << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, least: float, rows: int) -> Iterator[np.ndarray]:
        """Per query the rows that share the longest prefixes with it: at least ``rows`` rows
        and ``least`` distinct strings over all trees, besides one per tree for the query itself."""
        hashes = [self.hash(queries, np.zeros(len(queries)), plane) for plane in self.planes]
        low = np.zeros((len(self.planes), len(queries)), dtype=np.int64)
        high, waiting = low.copy(), np.arange(len(queries))
        for dropped in range(HASH_BITS + 1):  # ascend: one character less in every tree
            gathered, widest = np.zeros((2, len(waiting)), dtype=np.int64)
            for t, strings in enumerate(self.strings):
                prefix = hashes[t][waiting] >> dropped << dropped
                low[t, waiting] = np.searchsorted(strings, prefix)
                high[t, waiting] = np.searchsorted(strings, prefix + (1 << dropped))
                gathered += self.distinct[t][high[t, waiting]] - self.distinct[t][low[t, waiting]]
                widest = np.maximum(widest, high[t, waiting] - low[t, waiting])
            waiting = waiting[(gathered < least + len(self.planes)) | (widest < rows)]
            if not len(waiting):
                break
        found = np.zeros(len(self.vectors), dtype=bool)
        for q in range(len(queries)):
            found[:] = False
            for t, order in enumerate(self.order):
                found[order[low[t, q]:high[t, q]]] = True
            yield np.flatnonzero(found)


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, share: float) -> pd.DataFrame:
    """The best ``k`` candidates of one shard for each query, equal scores by smaller id."""
    forest, rows = HashForest(vectors), []
    least = share * len(np.unique(forest.strings[0]))
    for q, near in enumerate(forest.candidates(queries, least, k + 1)):
        near = near[ids[near] != query_ids[q]]
        rough = vectors[near] @ queries[q]
        if len(near) > k:
            edge = np.partition(rough, len(near) - k)[len(near) - k]
            near = near[rough >= edge - 1e-9 * (1 + abs(edge))]
        # Summed row by row, equal vectors get equal scores wherever they stand.
        scores = (vectors[near] * queries[q]).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        rows.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[near[best]], "score": scores[best]}))
    return pd.concat(rows) if rows else pd.DataFrame({c.split()[0]: [] for c in FOUND.split(", ")})


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) whose vector is neither null, empty nor zero and all finite."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.select("vec_id", x.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(finite & F.exists("embedding", lambda v: v != 0)))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """The usable vectors, one for each vec_id: of several, the smallest component by component."""
    return usable(vectors).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, share: float = CANDIDATE_SHARE,
            shard_rows: int = SHARD_ROWS, block_rows: int = QUERY_BLOCK_ROWS) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows of ``vectors`` for each query.

    Both inputs hold (vec_id, embedding). Unusable vectors (see :func:`usable`) take no
    part, and only vectors of the query's own length are compared. A query's own
    row is left out; equal scores go to the smaller vec_id. Repeated rows count once, as
    query and as candidate (see :func:`one_per_id`). Each block of queries
    meets each shard once, so no task holds more than one of either.
    """
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, shard_rows), (queries, block_rows)))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row in one part of its own side, repeated for every part of the other."""
        part = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(parts)).cast("int")
        return one_per_id(df).select("*", F.size("embedding").alias("dims"), part.alias(own),
                                 F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    rows, asked = dealt(vectors, "shard", shards, "block", blocks), dealt(queries, "block", blocks, "shard", shards)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({c.split()[0]: [] for c in FOUND.split(", ")})
        return search_shard(left["vec_id"].to_numpy(), np.stack(left["embedding"]),
                            right["vec_id"].to_numpy(), np.stack(right["embedding"]), k, share)

    keys = ["shard", "block", "dims"]
    found = stored(rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, FOUND), "neighbours")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, among all embeddings."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
