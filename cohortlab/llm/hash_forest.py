"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

Each tree gives every vector a long string of hash characters; a character
names the largest in size of a few random projections and its sign.  A tree is
the sorted array of its strings.  A query descends in all trees to the vectors
that share the longest prefixes with it, then ascends in all trees at the same
time, to shorter prefixes and more vectors, until it has enough candidates.
Only these are scored.

Vectors are spread over shards of bounded size by a hash, and each shard has a
forest of its own, so any number of vectors and queries becomes equal tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cohortlab.session import work_dir

TREES, CHARACTERS, PROJECTIONS = 96, 8, 8
#: Vectors of a shard, and queries that meet it in one task.
SHARD_ROWS, QUERY_ROWS = 16_384, 4_096
#: A query ascends until it has met so many vectors, repeats in several trees included.
VISITED = 7_000


class HashForest:
    """The sorted hash strings of ``vectors`` (one row each) in every tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors
        draw = np.random.default_rng([seed, vectors.shape[1]])
        self._projections = [draw.standard_normal((vectors.shape[1], CHARACTERS * PROJECTIONS), dtype=np.float32) for _ in range(TREES)]
        strings = self.strings(vectors)
        self._order = np.argsort(strings, axis=1, kind="stable")
        self._sorted = np.take_along_axis(strings, self._order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The string of each vector in each tree, four bits to a character, first character highest."""
        out = np.zeros((TREES, len(vectors)), dtype=np.int64)
        scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
        for tree, projections in enumerate(self._projections):
            seen = (scaled @ projections).reshape(len(vectors), CHARACTERS, PROJECTIONS)
            largest = np.abs(seen).argmax(axis=2)
            negative = np.take_along_axis(seen, largest[:, :, None], axis=2)[:, :, 0] < 0
            for k in range(CHARACTERS):
                out[tree] = out[tree] << 4 | largest[:, k] << 1 | negative[:, k]
        return out

    def candidates(self, queries: np.ndarray):
        """For each query the positions of its candidates."""
        n = len(self.vectors)
        strings = self.strings(queries)
        # Where the vectors with a common prefix begin and end in each tree, from whole strings up to the root.
        ends = np.empty((CHARACTERS + 1, 2, TREES, len(queries)), dtype=np.int64)
        for up in range(CHARACTERS + 1):
            low = strings >> 4 * up << 4 * up
            for tree in range(TREES):
                ends[up, 0, tree] = np.searchsorted(self._sorted[tree], low[tree])
                ends[up, 1, tree] = np.searchsorted(self._sorted[tree], low[tree] + (1 << 4 * up))
        found = ends[:, 1] - ends[:, 0]
        for q in range(len(queries)):
            total = found[:, :, q].sum(axis=1)
            enough = int(np.argmax(total >= VISITED)) if total[-1] >= VISITED else CHARACTERS
            # The trees go up to the last level one after the other, and stop once there are enough.
            below = found[enough - 1, :, q] if enough else np.zeros(TREES, dtype=np.int64)
            gained = below.sum() + np.cumsum(found[enough, :, q] - below)
            up = np.where(np.arange(TREES) <= np.searchsorted(gained, VISITED), enough, max(0, enough - 1))
            met = np.zeros(n, dtype=bool)
            for tree, level in enumerate(up.tolist()):
                met[self._order[tree, ends[level, 0, tree, q]:ends[level, 1, tree, q]]] = True
            yield np.flatnonzero(met)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_in_shard(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that finds the ``k`` nearest of a shard's vectors for each of its queries."""

    def matrix(table: pa.Table) -> np.ndarray:
        vectors = table.column("vector").combine_chunks()
        return vectors.flatten().to_numpy().reshape(len(vectors), -1)

    def run(points: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(points) and len(queries):
            vectors, asked, ids = matrix(points), matrix(queries), points.column("ids").to_pylist()
            for own, query, met in zip(queries.column("vec_id").to_pylist(), asked, HashForest(vectors).candidates(asked), strict=True):
                scores = vectors[met] @ query
                # One vector more than asked for, as the query's own may be among them; equal scores stay together.
                least = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -np.inf
                best = sorted((-s, i) for s, at in zip(scores[scores >= least].tolist(), met[scores >= least].tolist(), strict=True)
                              for i in ids[at] if i != own)[:k]
                out[0] += [own] * len(best)
                out[1] += [i for _, i in best]
                out[2] += [-s for s, _ in best]
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2], pa.float64())})

    return run


def nearest(embeddings: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each row that the condition ``queries`` (on ``vec_id``) selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id.  Vectors that are
    null, zero, or hold null or non-finite components take no part, nor do rows
    without an id.  Vectors are compared with those of their own length.  Rows
    that repeat an id and its vector count once, and a query never finds its
    own id.  Other columns are not read.
    """
    path = work_dir(embeddings.sparkSession, "hash_forest")
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).groupBy("vector", "vec_id").agg(F.count("*").alias("n"))
    # Of equal vectors only the smallest ids can be among the nearest.
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("place") <= k + 1)
    first.groupBy("vector").agg(F.collect_list("vec_id").alias("ids")).write.parquet(f"{path}/vectors")
    vectors = embeddings.sparkSession.read.parquet(f"{path}/vectors")
    asked = rows.where(queries).select("vec_id", "vector")
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, SHARD_ROWS), (asked, QUERY_ROWS)))
    number = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    points = vectors.withColumn("shard", number("vector", shards)).withColumn("block", every(blocks)).withColumn("length", F.size("vector"))
    asked = asked.withColumn("block", number("vec_id", blocks)).withColumn("shard", every(shards)).withColumn("length", F.size("vector"))
    keys = ["length", "shard", "block"]
    found = points.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(nearest_in_shard(k), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
