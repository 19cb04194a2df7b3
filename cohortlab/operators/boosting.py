"""Cross-validated boosting: per-round curves, early stopping and parameter search.

Cross-validation and the search train binned trees, all folds, trials and
rounds in one Spark job (``tree_search``).

Staged scores of an MLlib model come from one pass over the rows: the fitted
model's ``leafCol`` gives every tree's leaf index for a row; the leaf values
are read back from the saved model as a small table (trees x leaves); a join
and a running sum over trees give each row's margin after every round.  The
probability is 1 / (1 + exp(-2 margin)), as in MLlib's logistic loss.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators import models as MD
from cohortlab.operators import splits as SP
from cohortlab.operators import tree_search as TS

METRICS = ("error", "logloss", "auc", "aucpr")
HIGHER_IS_BETTER = ("auc", "aucpr", "map")
# Search ranges of the boosted-tree parameters.
SEARCH_SPACE = {
    "learning_rate": (0.01, 0.05),   # log scale
    "max_depth": (2, 5),
    "subsample": (0.6, 0.9),
    "min_child_weight": (1, 3),
    "split_penalty": (0.0, 0.5),
    "colsample": (0.3, 0.8),
}


@dataclass
class CVSettings:
    folds: int = 3
    max_rounds: int = 500
    patience: int = 100
    metrics: tuple = METRICS
    seed: int = 42
    concurrency: int = 8


def leaf_values(model: PipelineModel, work: str, spark: SparkSession) -> DataFrame:
    """(tree from 1, leaf index, weighted leaf value) of a fitted boosted model.

    The model is written once to ``work`` and its node table read back; leaf
    indices number a tree's leaves left to right, which is their order by
    pre-order node id.  Bounded by trees x 2^depth rows.
    """
    gbt = MD.classifier_of(model)
    path = f"{work}/gbt-{uuid.uuid4().hex}"
    gbt.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        (F.col("treeID") + 1).alias("tree"), F.col("nodeData.id").alias("node"),
        F.col("nodeData.prediction").alias("prediction"), F.col("nodeData.leftChild").alias("left"))
    weights = spark.createDataFrame([(i + 1, float(w)) for i, w in enumerate(gbt.treeWeights)], "tree int, w double")
    leaves = nodes.where(F.col("left") < 0).withColumn(
        "leaf", (F.row_number().over(Window.partitionBy("tree").orderBy("node")) - 1).cast("int"))
    return leaves.join(weights, "tree").select("tree", "leaf", (F.col("prediction") * F.col("w")).alias("value"))


def staged_scores(model: PipelineModel, rows: DataFrame, keep: list[str], work: str) -> DataFrame:
    """``keep`` columns, ``round`` (1..trees) and ``score`` after that many rounds, for every row."""
    gbt = MD.classifier_of(model)
    values = F.broadcast(leaf_values(model, work, rows.sparkSession))  # trees x leaves, bounded by rounds x 2^depth
    prev = gbt.getLeafCol() if gbt.isSet("leafCol") else ""
    gbt.setLeafCol("_leaves")
    try:
        leaves = model.transform(rows).select(*keep, F.posexplode(vector_to_array("_leaves")).alias("_t", "_leaf"))
        # Materialise while the leaf column is set; the rest of the plan reads the result.
        leaves = leaves.select(*keep, (F.col("_t") + 1).cast("int").alias("tree"),
                               F.col("_leaf").cast("int").alias("leaf")).checkpoint(eager=True)
    finally:
        gbt.setLeafCol(prev)
    contrib = leaves.join(values, ["tree", "leaf"])
    w = Window.partitionBy(*keep).orderBy("tree").rowsBetween(Window.unboundedPreceding, 0)
    margin = F.sum("value").over(w)
    return contrib.select(*keep, F.col("tree").alias("round"),
                          (F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))).alias("score"))


def stop_round(mean_by_round: dict[int, float], metric: str, patience: int, max_rounds: int,
               fitted: int) -> int | None:
    """Last round under early stopping, or None if more rounds must be fitted to know it."""
    better = (lambda a, b: a > b) if metric in HIGHER_IS_BETTER else (lambda a, b: a < b)
    best_r, best_v = None, None
    for r in range(1, fitted + 1):
        v = mean_by_round.get(r)
        if v is not None and (best_v is None or better(v, best_v)):
            best_r, best_v = r, v
        if best_r is not None and r - best_r >= patience:
            return r
    return min(fitted, max_rounds) if fitted >= max_rounds else None


def best_round(mean_by_round: dict[int, float], metric: str) -> tuple[int, float]:
    """First round with the best mean value: highest for auc, aucpr and map, else lowest."""
    sign = -1.0 if metric in HIGHER_IS_BETTER else 1.0
    r = min((sign * v, r) for r, v in mean_by_round.items() if v is not None)[1]
    return r, mean_by_round[r]


def _fit_many(jobs: list, concurrency: int):
    """Run independent fits concurrently: Spark schedules their jobs side by side."""
    if len(jobs) == 1 or concurrency <= 1:
        return [j() for j in jobs]
    with ThreadPoolExecutor(max_workers=min(concurrency, len(jobs))) as pool:
        return list(pool.map(lambda j: j(), jobs))


def cv_boosting(train: DataFrame, names: TS.Predictors, params: MD.BoostParams, settings: CVSettings,
                stop_metric: str | None = None, fold_col: str | None = None) -> DataFrame:
    """Per fold, round, split and metric: the metric of the model with that many trees.

    Folds are shuffled folds of ``train`` unless ``fold_col`` is given.  All
    folds stop at the same round: ``patience`` rounds after the best mean test
    value of the stopping metric (the last listed metric by default), or at
    ``max_rounds``.  Each fold's model is class-weighted by its own training rows.
    All rounds of all folds are trained in one Spark job.
    """
    if fold_col is None:
        train, fold_col = SP.shuffled_folds(train, settings.folds, settings.seed, purpose="inner"), "fold"
    trial = {**asdict(params), "trial": 1, "stop_metric": stop_metric or settings.metrics[-1]}
    packed = TS.pack(train.withColumnRenamed(fold_col, "fold"), names)
    curves = TS.boosting_curves(packed, len(names.names), [trial], settings.max_rounds, settings.patience, params.seed).checkpoint(eager=True)
    return curves.where(F.col("metric").isin(*settings.metrics)).select("fold", "round", "split", "metric", "value")


def learning_curves(curves: DataFrame) -> DataFrame:
    """Mean and population std across folds per trial, round, split and metric, with a one-std band."""
    if "trial" not in curves.columns:
        curves = curves.withColumn("trial", F.lit(1))
    return curves.groupBy("trial", "round", "split", "metric").agg(
        F.count("value").alias("n_folds"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")) \
        .withColumn("lower", F.col("mean") - F.col("std")).withColumn("upper", F.col("mean") + F.col("std"))


def best_rounds(curves_summary: DataFrame, metric: str = "aucpr") -> DataFrame:
    """Per trial: the first round with the best mean test value of ``metric``."""
    t = curves_summary.where((F.col("split") == "test") & (F.col("metric") == metric))
    sign = F.lit(-1.0 if metric in HIGHER_IS_BETTER else 1.0)
    pick = F.min_by(F.struct("round", "mean"), F.struct(sign * F.col("mean"), F.col("round")))
    return t.groupBy("trial").agg(pick.alias("_b")).select(
        "trial", F.lit(metric).alias("metric"), F.col("_b.round").cast("int").alias("best_round"),
        F.col("_b.mean").alias("best_value"))


def draw_trials(n: int, seed: int, metrics=METRICS) -> list[dict]:
    """Seeded random search: one parameter set per trial, each inside its range."""
    rng = np.random.default_rng(seed)
    out = []
    for t in range(1, n + 1):
        lo, hi = SEARCH_SPACE["learning_rate"]
        out.append({
            "trial": t,
            "learning_rate": float(math.exp(rng.uniform(math.log(lo), math.log(hi)))),
            "max_depth": int(rng.integers(SEARCH_SPACE["max_depth"][0], SEARCH_SPACE["max_depth"][1] + 1)),
            "subsample": float(rng.uniform(*SEARCH_SPACE["subsample"])),
            "min_child_weight": int(rng.integers(SEARCH_SPACE["min_child_weight"][0],
                                                 SEARCH_SPACE["min_child_weight"][1] + 1)),
            "split_penalty": float(rng.uniform(*SEARCH_SPACE["split_penalty"])),
            "colsample": float(rng.uniform(*SEARCH_SPACE["colsample"])),
            "stop_metric": str(metrics[int(rng.integers(0, len(metrics)))]),
        })
    return out


def tune_parameters(train: DataFrame, names: TS.Predictors, settings: CVSettings, trials: int = 20,
                    primary: str = "auc") -> tuple[list[dict], DataFrame]:
    """Cross-validate every trial, all in one job; pick the best by mean test ``primary`` at its best round.

    Returns one dict per trial (parameters, best round, cv score, is_best) and
    the learning curves of all trials.
    """
    drawn = draw_trials(trials, settings.seed, settings.metrics)
    packed = TS.pack(SP.shuffled_folds(train, settings.folds, settings.seed, purpose="inner"), names)
    curves = TS.boosting_curves(packed, len(names.names), drawn, settings.max_rounds, settings.patience, settings.seed).checkpoint(eager=True)
    means: dict = {}
    for r in curves.where("split = 'test'").groupBy("trial", "metric", "round").agg(F.avg("value").alias("mean")).collect():
        means.setdefault((r["trial"], r["metric"]), {})[r["round"]] = r["mean"]
    rows = []
    for t in drawn:
        by_round = means[t["trial"], t["stop_metric"]]
        last = best_round(by_round, t["stop_metric"])[0] if any(v is not None for v in by_round.values()) else 1
        rows.append({**t, "best_round": last, "cv_auc": means[t["trial"], primary][last]})
    best = max(rows, key=lambda r: (r["cv_auc"] if r["cv_auc"] is not None else -1.0, -r["trial"]))
    for r in rows:
        r["is_best"] = r is best
    return rows, curves


TRIAL_SCHEMA = ("trial int, learning_rate double, max_depth int, subsample double, min_child_weight int, "
                "split_penalty double, colsample double, stop_metric string, best_round int, cv_auc double, "
                "is_best boolean")


def trial_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [c.split()[0] for c in TRIAL_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], TRIAL_SCHEMA)


def consensus_parameters(fold_params: DataFrame) -> DataFrame:
    """Median of each numeric parameter over folds (integer ones rounded half to even), the
    truncated median best round as ``num_boost_round``, and text parameters from the lowest fold.

    Input: (fold, parameter, value double, text_value string, best_round int).
    """
    rounded = ("max_depth", "max_delta_step", "seed")
    num = fold_params.where(F.col("value").isNotNull()).groupBy("parameter").agg(F.median("value").alias("m"))
    num = num.select("parameter", F.when(F.col("parameter").isin(*rounded), F.bround("m", 0)).otherwise(F.col("m"))
                     .alias("value"), F.lit(None).cast("string").alias("text_value"))
    text = fold_params.where(F.col("value").isNull() & F.col("text_value").isNotNull()).groupBy("parameter").agg(
        F.min_by("text_value", "fold").alias("text_value"))
    text = text.select("parameter", F.lit(None).cast("double").alias("value"), "text_value")
    rounds = fold_params.select("fold", "best_round").distinct().agg(F.median("best_round").alias("m"))
    rounds = rounds.select(F.lit("num_boost_round").alias("parameter"), F.floor("m").cast("double").alias("value"),
                           F.lit(None).cast("string").alias("text_value"))
    return num.unionByName(text).unionByName(rounds)
