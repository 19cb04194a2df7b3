"""Reports over stored run results: seed intervals, comparisons, fold checks and model health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators import metrics as M

RUN = ["experiment", "selector", "seed"]


def seed_interval(runs: DataFrame) -> DataFrame:
    """Per experiment, algorithm and selector: n_runs and the 2.5th, 50th and 97.5th percentiles of AUC."""
    ok = runs.where((F.col("status") == "ok") & F.col("auc").isNotNull())
    q = F.percentile(F.col("auc"), F.array(F.lit(0.025), F.lit(0.5), F.lit(0.975)))
    return ok.groupBy("experiment", "algorithm", "selector").agg(F.count(F.lit(1)).alias("n_runs"), q.alias("_q")) \
        .select("experiment", "algorithm", "selector", "n_runs", F.col("_q")[0].alias("ci_low"),
                F.col("_q")[1].alias("median"), F.col("_q")[2].alias("ci_high"))


def compare_experiments(intervals: DataFrame, final_auc: DataFrame | None = None) -> DataFrame:
    """Centre (final AUC when given, else median), distances to the interval ends, and order by centre."""
    if final_auc is None:
        final_auc = intervals.select("experiment", "selector", F.lit(None).cast("double").alias("final_auc")).limit(0)
    t = intervals.join(final_auc, ["experiment", "selector"], "left")
    t = t.withColumn("centre", F.coalesce("final_auc", "median"))
    # One row per experiment and selector: the ordering spans the report, not the data.
    w = Window.orderBy(F.col("centre").desc_nulls_last(), "experiment", "selector")
    return t.select("experiment", "selector", "median", "final_auc", "centre",
                    (F.col("centre") - F.col("ci_low")).alias("below"),
                    (F.col("ci_high") - F.col("centre")).alias("above"),
                    F.row_number().over(w).cast("int").alias("order"))


def seed_summary(runs: DataFrame) -> DataFrame:
    """Seed interval with distances from the median and a rank over the whole report."""
    t = seed_interval(runs)
    w = Window.orderBy(F.col("median").desc_nulls_last(), "experiment", "selector")
    return t.select("*", (F.col("median") - F.col("ci_low")).alias("below"),
                    (F.col("ci_high") - F.col("median")).alias("above"),
                    F.row_number().over(w).cast("int").alias("rank"))


def auc_matrix(holdout_rows: DataFrame) -> DataFrame:
    """Per selector: median holdout AUC and median pooled CV AUC over seeds, and seeds with a holdout AUC."""
    return holdout_rows.groupBy("selector").agg(
        F.median("holdout_auc").alias("holdout_auc"), F.median("pooled_cv_auc").alias("cv_auc"),
        F.count("holdout_auc").alias("n_seeds"))


def pooled_fold_auc(predictions: DataFrame) -> DataFrame:
    """One ROC AUC per run over all its outer folds' held-out predictions."""
    auc = M.roc_auc(predictions, RUN, probabilities=True)
    n = predictions.groupBy(*RUN).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("fold").cast("int").alias("folds"))
    return n.join(auc, RUN).select(*RUN, "n", "folds", "auc")


def holdout_curves(predictions: DataFrame) -> DataFrame:
    """ROC (``x`` false, ``y`` true positive rate) and precision-recall curves (``x`` recall, ``y`` precision) of each run.

    Runs whose predictions lack a class give no rows.
    """
    classes = predictions.groupBy(*RUN).agg(F.min("label").alias("lowest"), F.max("label").alias("highest")).where("lowest < highest")
    both = predictions.join(classes, RUN, "left_semi")
    point = lambda curve, x, y: [*RUN, F.lit(curve).alias("curve"), "point", "threshold", F.col(x).alias("x"), F.col(y).alias("y")]
    return M.roc_curve(both, RUN, probabilities=True).select(point("roc", "fpr", "tpr")).unionByName(
        M.pr_curve(both, RUN, probabilities=True).select(point("pr", "recall", "precision")))


def degenerate_folds(predictions: DataFrame) -> DataFrame:
    """Predicted and actual class totals per run and fold; degenerate when class 0 is never predicted."""
    p = (F.col("score") > 0.5).cast("int")
    return predictions.groupBy(*RUN, "fold").agg(
        F.count_if(p == 0).alias("predicted_0"), F.count_if(p == 1).alias("predicted_1"),
        F.count_if(F.col("label") == 0).alias("actual_0"), F.count_if(F.col("label") == 1).alias("actual_1")) \
        .withColumn("degenerate", F.col("predicted_0") == 0)


def health_flags(stats: DataFrame) -> DataFrame:
    """Boolean flags from each run's statistics; a null statistic gives a null flag."""
    flags = {
        "shallow": F.col("max_depth") <= 2, "heavy_child": F.col("min_child_weight") >= 10,
        "weak_fit": F.col("train_accuracy") < 0.6, "no_trees": F.col("n_trees") == 0,
        "few_trees": F.col("n_trees") < 10, "no_importance": F.col("n_important") == 0,
        "few_patterns": F.col("leaf_vectors") <= 2,
    }
    out = stats.select(*RUN, *[c.alias(k) for k, c in flags.items()])
    any_flag = F.greatest(*[F.col(k).cast("int") for k in flags]).cast("boolean")
    return out.withColumn("any_flag", any_flag)


def selection_stability(selected: DataFrame) -> DataFrame:
    """Share of a selector's fits that kept each feature offered to it, and the feature's rank by that share."""
    keys = ["experiment", "selector"]
    fits = selected.select(*RUN, "fold").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n_fits"))
    kept = selected.groupBy(*keys, "feature").agg(F.count_if("selected").alias("n_selected")).join(fits, keys)
    share = F.col("n_selected") / F.col("n_fits")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n_selected"), "feature")).cast("int")
    return kept.select(*keys, "feature", "n_fits", "n_selected", share.alias("share"), rank.alias("rank"))


def selector_benefit(runs: DataFrame) -> DataFrame:
    """Median holdout AUC with the selected and with all features, and the gain within each run; runs without an AUC don't count."""
    gain = F.col("holdout_auc") - F.col("all_features_auc")
    return runs.where(gain.isNotNull()).groupBy("experiment", "selector").agg(
        F.count(F.lit(1)).alias("n_runs"), F.median("holdout_auc").alias("median_selected"), F.median("all_features_auc").alias("median_all"),
        F.median(gain).alias("median_gain"), F.avg((gain > 0).cast("double")).alias("share_better"))


def fold_report(predictions: DataFrame, fold_results: DataFrame) -> DataFrame:
    """Rounds, confusion counts and metrics of each run's outer folds over their held-out samples."""
    keys, hit = [*RUN, "fold"], F.col("score") > 0.5
    rounds = fold_results.groupBy(*keys).agg(F.max("best_round").alias("best_round"))
    count = lambda label, predicted: F.count_if((F.col("label") == label) & (hit if predicted else ~hit))
    counts = predictions.groupBy(*keys).agg(count(0, False).alias("tn"), count(0, True).alias("fp"), count(1, False).alias("fn"), count(1, True).alias("tp"))
    return rounds.join(counts, keys).join(M.evaluate(predictions, keys, probabilities=True), keys).select(
        *keys, "best_round", "n", "tn", "fp", "fn", "tp", "accuracy", "log_loss", "roc_auc", "average_precision")
