"""Reports over the stored experiment sweep, and diagnostics of its trained runs.

The sweep stores, under the shared checkpoint folder, run results partitioned
by version and subversion, per-run fold predictions and fold results, holdout
rows and one final model per run.  These jobs read what is stored for the given
data folder; where nothing is stored yet, the first of them trains the study's first seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import metrics as M
from cohortlab.operators import reports as RP
from cohortlab.plans import study_jobs
from cohortlab.session import path_exists, store_dir, work_dir
from cohortlab.sources import results as R
from cohortlab.sources.tables import read_table

VERSION, SUBVERSION = study_jobs.VERSION, study_jobs.SUBVERSION


def sweep_root(spark: SparkSession, data_dir: str) -> str:
    return store_dir(spark, "experiment_sweep", data_dir)


def stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rows of the study over ``data_dir``, for the experiments that its settings still have."""
    runs = study_jobs.study_runs(spark, data_dir, sweep_root(spark, data_dir))
    return runs.join(read_table(spark, data_dir, "experiments").select("experiment").distinct(), "experiment", "left_semi")


def _stored(spark: SparkSession, data_dir: str, sub: str, schema: str) -> DataFrame:
    """A side table of the stored runs; no rows when it is absent."""
    path = f"{sweep_root(spark, data_dir)}/{sub}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).parquet(path)


def write_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the sweep's run rows under a version and subversion (replacing only that partition)."""
    out = out_dir or work_dir(spark, "write_results")
    R.write_results(stored_runs(spark, data_dir), out, VERSION, SUBVERSION)
    return R.partition_counts(spark, out)


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored run rows of one version and subversion, instead of training again."""
    return stored_runs(spark, data_dir).select("experiment", "selector", "seed", "algorithm", "auc", "status")


def seed_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.seed_interval(stored_runs(spark, data_dir))


def compare_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.compare_experiments(RP.seed_interval(stored_runs(spark, data_dir)))


def seed_summary_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seed intervals ranked for comparison; the summary table is written as well."""
    summary = RP.seed_summary(stored_runs(spark, data_dir)).checkpoint(eager=True)
    summary.write.mode("overwrite").parquet(f"{out_dir or work_dir(spark, 'seed_summary_report')}/summary")
    return summary


def auc_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median holdout and pooled CV AUC per selector for the first experiment with stored runs."""
    rows = holdout_runs(spark, data_dir)
    first = rows.select("experiment").orderBy("experiment").first()
    return RP.auc_matrix(rows.where(F.col("experiment") == (first[0] if first else None)))


FOLD_PREDICTIONS = "experiment string, selector string, seed int, fold int, Sample_ID string, label int, score double"


def fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out predictions of the successful runs' outer folds."""
    runs = ok_runs(spark, data_dir)
    rows = _stored(spark, data_dir, f"fold_predictions/version={VERSION}", FOLD_PREDICTIONS)
    return rows.join(runs, RP.RUN, "left_semi").select(*RP.RUN, "fold", "Sample_ID", "label", "score")


HOLDOUT_PREDICTIONS = "experiment string, selector string, seed int, Sample_ID string, label int, score double"


def holdout_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall curves of every successful run's holdout predictions."""
    runs = ok_runs(spark, data_dir)
    return RP.holdout_curves(_stored(spark, data_dir, f"holdout_predictions/version={VERSION}", HOLDOUT_PREDICTIONS).join(runs, RP.RUN, "left_semi"))


def pooled_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.pooled_fold_auc(fold_predictions(spark, data_dir))


def degenerate_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.degenerate_folds(fold_predictions(spark, data_dir))


def ok_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys of the stored runs that succeeded."""
    return stored_runs(spark, data_dir).where("status = 'ok'").select(*RP.RUN).distinct()


def side_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """What the successful runs stored under ``name``, with their keys."""
    runs = ok_runs(spark, data_dir)  # before the table is read: it may be stored only now
    return _stored(spark, data_dir, f"{name}/version={VERSION}", f"experiment string, selector string, seed int, {schema}").join(runs, RP.RUN, "left_semi")


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful run what was noted of its final model when it was trained, and its degenerate folds."""
    degenerate = RP.degenerate_folds(fold_predictions(spark, data_dir)).groupBy(*RP.RUN).agg(F.count_if("degenerate").cast("int").alias("degenerate_folds"))
    return side_table(spark, data_dir, "run_statistics", study_jobs.STATISTICS_SCHEMA).join(degenerate, RP.RUN, "left")


def holdout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout results of the successful runs."""
    return side_table(spark, data_dir, "holdout_runs", study_jobs.STORED_RUN_SCHEMA.split("seed int, ")[1])


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each selector kept each feature, over the outer folds of all its runs."""
    return RP.selection_stability(side_table(spark, data_dir, "selected_features", study_jobs.SELECTED_SCHEMA))


def selector_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout AUC of the models on selected features against their twins on every predictor."""
    return RP.selector_benefit(holdout_runs(spark, data_dir))


def fold_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How each outer fold of every run performed on its held-out samples; the class reports are written beside it."""
    predictions = fold_predictions(spark, data_dir).checkpoint(eager=True)
    M.class_report(predictions.withColumn("predicted", M.threshold(F.col("score"))), [*RP.RUN, "fold"]).write.mode("overwrite").parquet(
        f"{out_dir or work_dir(spark, 'fold_report')}/class_report")
    return RP.fold_report(predictions, side_table(spark, data_dir, "fold_results", study_jobs.FOLD_SCHEMA))


def model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags of suspicious trained runs from their statistics."""
    return RP.health_flags(run_statistics(spark, data_dir).withColumnRenamed("leaf_patterns", "leaf_vectors"))


def model_debugging_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trained run: score spread, median-threshold accuracy, degenerate folds, trees and leaf patterns, with flags."""
    stats = run_statistics(spark, data_dir)
    flags = RP.health_flags(stats.withColumnRenamed("leaf_patterns", "leaf_vectors")).drop("no_trees", "any_flag")
    return stats.join(flags, RP.RUN).select(
        *RP.RUN, "n_trees", "score_count", "score_min", "score_max", "score_mean", "score_std", "median_accuracy",
        "degenerate_folds", "leaf_patterns", "shallow", "heavy_child", "weak_fit", "few_trees", "no_importance",
        "few_patterns")
