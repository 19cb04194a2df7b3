"""Boruta all-relevant feature selection with shadow features and MLlib random forests.

Every round adds a shadow copy of each feature still in play: that feature's
values permuted over the samples, independently per feature and round.  A
class-balanced random forest is fitted on the features plus their shadows,
and a feature scores a hit when its impurity importance beats the best
shadow's.  After each round the hit counts are tested against
Binomial(rounds, 1/2) in both tails, with Benjamini-Hochberg across features
and Bonferroni across rounds.  Features judged unimportant leave later
rounds.  At the end, an undecided feature is tentative when its median
importance beats the median of the best shadow's, else rejected.

Spark does the work on the rows.  Shadows for a block of rounds are built at
once on the long layout: each (round, feature)'s samples are ranked under a
seeded hash, with bucketed ranks so that no feature's samples sort in one
task, and the ranks are joined back to sample positions.  The forests of a
block are fitted side by side.  Only importances (rounds x features) reach
the driver.  Decisions are taken after every round in the order the rounds
were drawn; a feature rejected within a block is ignored for the rest of it.
"""

from __future__ import annotations

import math
import statistics
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.ranking import global_position
from cohortlab.operators.stats import to_long

# Deepest tree the engine grows; stands in for unlimited depth.
MAX_TREE_DEPTH = 30
# Split statistics gathered per pass over the rows.  Unlimited-depth trees have
# thousands of nodes each; a larger budget splits more of them per pass, and
# cached node ids (checkpointed every 10 levels) spare re-walking the trees.
FOREST_NODE_MEMORY_MB = 1024


def binomial_upper(hits: int, rounds: int) -> float:
    """P(X >= hits) for X ~ Binomial(rounds, 1/2), exact."""
    return sum(math.comb(rounds, k) for k in range(max(hits, 0), rounds + 1)) / 2 ** rounds


def binomial_lower(hits: int, rounds: int) -> float:
    """P(X <= hits) for X ~ Binomial(rounds, 1/2), exact."""
    return sum(math.comb(rounds, k) for k in range(0, min(hits, rounds) + 1)) / 2 ** rounds


def benjamini_hochberg(ps: list[float], alpha: float) -> list[bool]:
    """Which hypotheses the step-up procedure rejects at level ``alpha``."""
    m = len(ps)
    order = sorted(range(m), key=lambda i: ps[i])
    k = max((r + 1 for r, i in enumerate(order) if ps[i] <= alpha * (r + 1) / m), default=0)
    out = [False] * m
    for i in order[:k]:
        out[i] = True
    return out


def tree_count(active: int) -> int:
    """Trees per forest: enough for every feature and shadow to be drawn about 100 times
    at depth 10 with square-root column sampling, i.e. 10 * sqrt(2 * active)."""
    return max(1, int(10 * math.sqrt(2 * active)))


@dataclass
class BorutaState:
    features: list[str]
    alpha: float
    decision: dict = field(default_factory=dict)       # feature -> 'undecided' | 'confirmed' | 'rejected'
    hits: dict = field(default_factory=dict)
    history: dict = field(default_factory=dict)        # feature -> importances of the rounds it was in
    shadow_max: list = field(default_factory=list)
    rounds: int = 0

    def __post_init__(self):
        for f in self.features:
            self.decision[f] = "undecided"
            self.hits[f] = 0
            self.history[f] = []

    def active(self) -> list[str]:
        return [f for f in self.features if self.decision[f] != "rejected"]

    def undecided(self) -> bool:
        return any(d == "undecided" for d in self.decision.values())

    def record(self, importance: dict[str, float], best_shadow: float) -> None:
        """One round: count hits of the features still in play, then test them."""
        self.rounds += 1
        self.shadow_max.append(best_shadow)
        live = self.active()
        for f in live:
            self.history[f].append(importance[f])
            if importance[f] > best_shadow:
                self.hits[f] += 1
        t = self.rounds
        up = [binomial_upper(self.hits[f], t) for f in live]
        down = [binomial_lower(self.hits[f], t) for f in live]
        accept = [a and p <= self.alpha / t for a, p in zip(benjamini_hochberg(up, self.alpha), up)]
        reject = [a and p <= self.alpha / t for a, p in zip(benjamini_hochberg(down, self.alpha), down)]
        for f, acc, rej in zip(live, accept, reject):
            if self.decision[f] == "undecided":
                if acc:
                    self.decision[f] = "confirmed"
                elif rej:
                    self.decision[f] = "rejected"

    def final(self) -> list[tuple[str, int, str, bool]]:
        """(feature, hits, decision, selected); all features are selected when none would be."""
        mid = statistics.median(self.shadow_max) if self.shadow_max else 0.0
        out = {}
        for f in self.features:
            d = self.decision[f]
            if d == "undecided":
                d = "tentative" if self.history[f] and statistics.median(self.history[f]) > mid else "rejected"
            out[f] = d
        none_kept = all(d == "rejected" for d in out.values())
        return [(f, self.hits[f], out[f], none_kept or out[f] != "rejected") for f in self.features]


def shadow_vectors(long: DataFrame, positions: DataFrame, rounds: list[int], features: list[str],
                   seed: int, id_col: str = "Sample_ID", labels: DataFrame | None = None) -> DataFrame:
    """(round, id, label, weight, features) with features = active values then their shadows.

    ``long`` is (id, label, weight, feature, value) without missing values,
    ``positions`` numbers the samples 1..n and ``labels`` gives (id, label,
    weight) once per sample (taken from ``long`` when not given).  The shadow of feature f for the
    sample at position q, in round r, is f's value of the sample ranked q-th
    under the hash of (seed, r, f, id): a fresh permutation per round and
    feature, and the same one when a task is retried.
    """
    slot = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    a = len(features)
    live = long.where(F.col("feature").isin(features)).withColumn("_slot", slot[F.col("feature")])
    per_round = live.withColumn("round", F.explode(F.array(*[F.lit(r) for r in rounds])))
    keyed = per_round.withColumn(
        "_h", F.xxhash64(F.lit("shadow"), F.lit(int(seed)), F.col("round"), F.col("feature"), F.col(id_col))
        .cast("double"))
    ranked = global_position(keyed.select("round", "feature", "_slot", id_col, "value", "_h"),
                             value="_h", tiebreak=id_col, out="_q", keys=["round", "feature"])
    shadows = ranked.select("round", F.col("_q").alias("_pos"), (F.col("_slot") + a).alias("_slot"),
                            F.col("value")) \
        .join(positions.select(id_col, "_pos"), "_pos").drop("_pos")
    cells = per_round.select("round", id_col, "_slot", "value").unionByName(shadows.select(
        "round", id_col, "_slot", "value"))
    if labels is None:
        labels = long.select(id_col, "label", "weight").dropDuplicates([id_col])
    vec = cells.groupBy("round", id_col).agg(
        F.array_sort(F.collect_list(F.struct("_slot", "value"))).alias("_cells")) \
        .select("round", id_col, array_to_vector(F.transform("_cells", lambda c: c["value"])).alias("features"))
    return vec.join(labels, id_col)


def by_boruta(df: DataFrame, features: list[str], label: str = "label", seed: int = 42, alpha: float = 0.1,
              max_rounds: int = 200, block_size: int = 16, id_col: str = "Sample_ID") -> DataFrame:
    """(feature, hits, decision, selected) from Boruta rounds of class-balanced random forests.

    ``df`` holds one row per sample with no missing feature values.  Rounds run
    in blocks of ``block_size`` forests fitted side by side, the same on every
    cluster, since decisions depend on it (a larger block decides later, so up
    to a block of rounds can follow the last decision).
    """
    spark = df.sparkSession
    schema = "feature string, hits int, decision string, selected boolean"
    if not features:
        return spark.createDataFrame([], schema)
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    # "Balanced" weights: each class weighs as much in total as the other.
    weight = F.create_map(*[x for c, k in counts.items()
                            for x in (F.lit(float(c)), F.lit(n / (len(counts) * k)))])
    rows = df.select(id_col, F.col(label).cast("double").alias("label"), *features) \
        .withColumn("weight", weight[F.col("label")])
    long = to_long(rows, [id_col, "label", "weight"], features).checkpoint(eager=True)
    pos = global_position(rows.select(id_col, F.xxhash64(F.lit("positions"), F.col(id_col)).cast("double")
                                      .alias("_h")), value="_h", tiebreak=id_col, out="_pos")
    pos = pos.select(id_col, "_pos").checkpoint(eager=True)
    labels = rows.select(id_col, "label", "weight")
    state = BorutaState(list(features), alpha)

    def build(block: list[int], built_for: list[str]):
        data = shadow_vectors(long, pos, block, built_for, seed, id_col, labels=labels)
        return block, built_for, data.checkpoint(eager=True)

    def fit(r: int, data: DataFrame, built_for: list[str], active: list[str]):
        # The block was built for ``built_for``; features rejected since then leave this forest.
        a = len(built_for)
        keep = [i for i, f in enumerate(built_for) if f in set(active)]
        rows_r = data.where(F.col("round") == r)
        if len(keep) < a:
            rows_r = VectorSlicer(inputCol="features", outputCol="_kept", indices=keep + [a + i for i in keep]) \
                .transform(rows_r).drop("features").withColumnRenamed("_kept", "features")
        forest = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                        numTrees=tree_count(len(active)), maxDepth=MAX_TREE_DEPTH,
                                        featureSubsetStrategy="sqrt", bootstrap=True, seed=int(seed) * 1000 + r,
                                        maxMemoryInMB=FOREST_NODE_MEMORY_MB, cacheNodeIds=True)
        return forest.fit(rows_r).featureImportances.toArray()

    def next_rounds(after: int) -> list[int]:
        return list(range(after + 1, min(after + block_size, max_rounds) + 1))

    with ThreadPoolExecutor(max_workers=block_size + 1) as pool:
        pending = pool.submit(build, next_rounds(0), state.active())
        while True:
            block, built_for, data = pending.result()
            active = state.active()
            # The next block's shadows are built while this block's forests grow.
            following = next_rounds(block[-1])
            pending = pool.submit(build, following, active) if following else None
            results = list(pool.map(lambda r: fit(r, data, built_for, active), block))
            k = len(active)
            for imp in results:
                state.record({f: float(imp[i]) for i, f in enumerate(active)}, float(max(imp[k:2 * k])))
                if not state.undecided():
                    break
            if pending is None or not state.undecided():
                break
    return spark.createDataFrame(state.final(), schema)
