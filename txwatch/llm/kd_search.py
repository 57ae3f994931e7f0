"""Exact search for the largest inner products with a KD-tree in each shard.

Vectors are dealt into shards. Each shard splits its vectors at medians into
leaves with tight bounding boxes. A query's inner product with anything in a
box is at most the sum, over the dimensions, of the larger product with the
box's two sides. Leaves are visited from the highest bound down until no bound
can beat the query's k-th best. All queries visit one
shard first; its k-th best scores are the limits with which they start in the
others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.llm.common import saved

LEAF = 256
#: Vectors in a shard and queries in a block, on average.
SHARD = 16_384
BLOCK = 2_048


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def leaves(points: np.ndarray, most: int = LEAF) -> list[np.ndarray]:
    """Row numbers of the leaves: halves at the median of the widest dimension, until a half is small enough."""
    open_, done = [np.arange(len(points))], []
    while open_:
        rows = open_.pop()
        if len(rows) <= most:
            done.append(rows)
            continue
        own = points[rows]
        widest = np.argmax(own.max(0) - own.min(0))
        order = np.argpartition(own[:, widest], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


class Tree:
    """One shard's leaves and their boxes. Scores are exact while they stay below 2^53."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], points[order].astype(np.float64)
        self.leaves = [np.sort(x) for x in leaves(self.points)]
        self.low = np.array([self.points[x].min(0) for x in self.leaves])
        self.high = np.array([self.points[x].max(0) for x in self.leaves])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, kth: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its position, the best ids, and their scores, none below its ``kth``."""
        queries = queries.astype(np.float64)
        above, below = np.maximum(queries, 0), np.minimum(queries, 0)
        bounds = above @ self.high.T + below @ self.low.T
        for i, q in enumerate(queries):
            limit, names, scores = kth[i], np.empty(0, np.int64), np.empty(0)
            for leaf in np.argsort(-bounds[i]):
                if bounds[i, leaf] < limit:
                    break
                rows = self.leaves[leaf]
                got = self.points[rows] @ q
                keep = (got >= limit) & (self.ids[rows] != ids[i])
                names, scores = np.concatenate([names, self.ids[rows[keep]]]), np.concatenate([scores, got[keep]])
                if len(names) > k:
                    best = np.lexsort((names, -scores))[:k]
                    names, scores = names[best], scores[best]
                if len(names) == k:
                    limit = max(limit, scores.min())
            yield i, names, scores


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. Vectors
    of different lengths have no product. Of equal scores the smaller id comes first. A query is no
    candidate of its own. Rows that share an id count one by one as candidates,
    while a repeated query gets one answer for its id. Every block of queries
    meets every shard once.
    """
    queries = saved(queries.dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")))
    vectors = saved(vectors)
    shards = max(1, -(-vectors.count() // SHARD))
    rounds = min(2, shards)
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int"))
    blocks = max(1, -(-queries.count() // BLOCK))
    best = None

    def meet(key: tuple, own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        lengths, wanted = own["vector"].map(len), asked["query"].map(len)
        for length in set(lengths) & set(wanted):
            points, queries = own[lengths == length], asked[wanted == length]
            tree = Tree(points["vec_id"].to_numpy(), np.stack(points["vector"]))
            ids = queries["query_id"].to_numpy()
            for i, names, scores in tree.search(ids, np.stack(queries["query"]), k, queries["kth"].to_numpy()):
                out.append(pd.DataFrame({"query_id": ids[i], "vec_id": names, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    for turn in range(rounds):
        # The first round is one shard, which gives most queries a good limit for the rest.
        first, last = (turn, shards - 1 if turn or rounds == 1 else 0)
        asked = queries.withColumn("kth", F.lit(float("-inf")))
        if best is not None:
            limits = best.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("kth"))
            asked = queries.join(limits, "query_id", "left").fillna(float("-inf"), "kth")
        asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
        pairs = asked.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last))))
        held = dealt.where(F.col("shard").between(first, last)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        found = held.groupBy("shard", "block").cogroup(pairs.groupBy("shard", "block")).applyInPandas(meet, "query_id long, vec_id long, score long")
        found = found if best is None else found.union(best.select("query_id", "vec_id", "score"))
        best = saved(found.withColumn("rank", rank).where(F.col("rank") <= k))
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_by_product(embeddings: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others with the largest inner product.

    ``embeddings`` has ``vec_id`` and ``embedding``. Components become the whole
    part (rounded down) of ``scale`` times their value. Vectors that are null,
    empty or hold null or non-finite components take no part; nor do rows
    without an id.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    return search(vectors, vectors.where(F.col("vec_id") % every == 0), k)
