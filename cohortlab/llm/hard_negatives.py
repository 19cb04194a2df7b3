"""Hard negatives for contrastive training, found by Fagin's threshold algorithm.

A shard of candidates keeps, for every dimension, its rows in the order of
their values.  An anchor reads all these lists side by side, each from the end
that its own sign favours, and scores every row that it meets.  The values
reached so far bound what an unseen row can score; once that bound is strictly
below the last place of every window of scores that is asked for, no unseen
row can change the answer.

Anchors meet every shard, in blocks of bounded size on both sides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cohortlab.session import work_dir

#: Candidates of a shard, and anchors that meet it in one task.
SHARD_ROWS, ANCHOR_ROWS = 8_192, 1_024
#: Rows read from each list at first; every further step goes twice as deep.
FIRST_DEPTH = 16
#: A component is this times the original one, rounded down.
SCALE = 256
LARGEST = (1 << 63) - 1

LISTS = "length int, shard int, ids array<long>, labels array<long>, values binary, orders binary"
FOUND = "anchor_id long, window long, vec_id long, score long"


def finite(vector: Column) -> Column:
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)), F.lit(False))


def sorted_lists(rows: pa.Table) -> pa.Table:
    """One shard as one row: its values by dimension, and the order of the rows in each dimension."""
    values = np.array(rows.column("vector").combine_chunks().flatten(), np.int64).reshape(len(rows), -1).T
    orders = np.argsort(values, axis=1, kind="stable").astype(np.int32)
    return pa.table({"length": rows.column("length")[:1], "shard": rows.column("shard")[:1], "ids": [rows.column("vec_id").to_pylist()],
                     "labels": [rows.column("label").to_pylist()], "values": [np.ascontiguousarray(values).tobytes()], "orders": [orders.tobytes()]},
                    schema=pa.schema([("length", pa.int32()), ("shard", pa.int32()), ("ids", pa.list_(pa.int64())),
                                      ("labels", pa.list_(pa.int64())), ("values", pa.binary()), ("orders", pa.binary())]))


class CandidateLists:
    """A shard's rows, for sorted access by dimension and random access by row."""

    def __init__(self, ids: Iterable[int], labels: Iterable[int], values: bytes, orders: bytes):
        self.ids, self.labels = np.array(ids, np.int64), np.array(labels, np.int64)
        self._values = np.frombuffer(values, np.int64).reshape(-1, len(self.ids))
        self._orders = np.frombuffer(orders, np.int32).reshape(-1, len(self.ids))
        self._rows = np.ascontiguousarray(self._values.T.astype(float))
        self._largest = np.abs(self._rows).max(initial=0)

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products; those beyond 64 bits count as the largest or smallest number."""
        if self._largest * np.abs(anchor.astype(float)).sum() < 1 << 53:
            return (self._rows[rows] @ anchor.astype(float)).astype(np.int64)
        exact = self._values.T[rows].astype(object) @ anchor.astype(object)
        return np.array([min(max(x, -LARGEST), LARGEST) for x in exact], np.int64)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores its ``k`` best allowed rows, as row numbers and scores."""
        n, dimension = len(self.ids), np.arange(len(anchor))
        falling, met = anchor >= 0, np.zeros(n, bool)
        rows, scores, depth, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, FIRST_DEPTH
        while depth < n:
            until = min(n, depth + step)
            reached = np.concatenate([self._orders[falling, n - until:n - depth].ravel(), self._orders[~falling, depth:until].ravel()])
            new = np.zeros(n, bool)
            new[reached] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            new = new[allowed[new]]
            rows, scores = np.append(rows, new), np.append(scores, self.scores(new, anchor))
            last = self._orders[dimension, np.where(falling, n - until, until - 1)]
            bound = sum(a * b for a, b in zip(anchor.tolist(), self._values[dimension, last].tolist(), strict=True))
            depth, step = until, 2 * step
            inside = [scores[(scores >= low) & (scores <= high)] for low, high in windows]
            if met.all() or all(high < low or (len(x) >= k and np.partition(x, -k)[-k] > bound) for x, (low, high) in zip(inside, windows, strict=True)):
                break
        found = []
        for low, high in windows:
            at = np.flatnonzero((scores >= low) & (scores <= high))
            at = at[np.lexsort((self.ids[rows[at]], -scores[at]))[:k]]
            found.append((rows[at], scores[at]))
        return found


def positive_windows(anchor: dict) -> list[tuple[int, int, int]]:
    """One window that takes every score."""
    return [(0, -LARGEST, LARGEST)]


def negative_windows(lowest: int, highest: int) -> Callable[[dict], list[tuple[int, int, int]]]:
    """For each positive score: the scores from ``lowest`` to ``highest`` percent of it."""
    return lambda anchor: [(s, -(-lowest * s // 100), highest * s // 100) for s in anchor["positive_scores"]]


def search(lists: DataFrame, anchors: DataFrame, blocks: int, shards: int, windows: Callable[[dict], list[tuple[int, int, int]]],
           same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of all shards in each window of each anchor, with the anchor's own label or with any other."""

    def run(shard: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "window": [], "vec_id": [], "score": []}
        if len(shard) and len(asked):
            candidates = CandidateLists(*(shard.column(c)[0].as_py() for c in ("ids", "labels", "values", "orders")))
            for anchor in asked.to_pylist():
                wanted = windows(anchor)
                allowed = ((candidates.labels == anchor["label"]) == same_label) & (candidates.ids != anchor["vec_id"])
                found = candidates.best(np.array(anchor["vector"], np.int64), allowed, [w[1:] for w in wanted], k)
                for (name, _, _), (rows, scores) in zip(wanted, found, strict=True):
                    out["anchor_id"] += [anchor["vec_id"]] * len(rows)
                    out["window"] += [name] * len(rows)
                    out["vec_id"] += candidates.ids[rows].tolist()
                    out["score"] += scores.tolist()
        return pa.table({name: pa.array(x, pa.int64()) for name, x in out.items()})

    keys = ["length", "shard", "block"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    found = lists.withColumn("block", every(blocks)).groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(run, FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows with another label that are close to an anchor, but not as close as its positives.

    Anchors are the rows that the condition ``anchors`` (on ``vec_id``) selects.
    An anchor's positives are the ``positives`` best rows with its own label; for
    each of them the ``negatives`` best rows with another label return whose
    score lies between ``lowest`` and ``highest`` percent of the positive's.
    Scores are inner products of the vectors' components times 256, rounded down;
    equal scores come in the order of the ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, a label or a
    vector take no part, nor do vectors with null or non-finite components.
    Vectors are compared with those of their own length; of rows that repeat an
    id the first by label and vector counts.  Other columns are not read.
    """
    spark, path = embeddings.sparkSession, work_dir(embeddings.sparkSession, "hard_negatives")
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector")) & (F.size("vector") > 0))
    scaled = F.transform("vector", lambda x: F.floor(x * SCALE).cast("long"))
    rows.groupBy("vec_id").agg(F.min(F.struct("label", scaled.alias("vector"))).alias("row")).select(
        "vec_id", "row.*", F.size("row.vector").alias("length")).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    asked = rows.where(anchors)
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, SHARD_ROWS), (asked, ANCHOR_ROWS)))
    rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).groupBy("length", "shard").applyInArrow(
        sorted_lists, LISTS).write.parquet(f"{path}/lists")
    lists = spark.read.parquet(f"{path}/lists")
    search(lists, asked, blocks, shards, positive_windows, True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{path}/positives")
    chosen = spark.read.parquet(f"{path}/positives")
    scores = chosen.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("positive_scores"))
    asked = asked.join(scores, asked["vec_id"] == scores["anchor_id"]).drop("anchor_id")
    found = search(lists, asked, blocks, shards, negative_windows(lowest, highest), False, negatives).select(
        "anchor_id", F.col("window").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return chosen.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
