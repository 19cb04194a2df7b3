"""The logistic baseline that the boosted trees have to beat, on the same holdout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import boosting as B
from cohortlab.operators import metrics as M
from cohortlab.operators import models as MD
from cohortlab.operators import selection as S
from cohortlab.operators import splits as SP
from cohortlab.plans.study_jobs import experiment_cohorts
from cohortlab.session import work_dir

SCORES = "experiment string, Sample_ID string, label int, score double"
COEFFICIENTS = "experiment string, feature string, coefficient double, abs_rank int"
RESULT = ("experiment string, status string, n_train bigint, n_holdout bigint, n_positive bigint, n_features int, "
          "roc_auc double, average_precision double")


def ranked_coefficients(coefficients: list[tuple[str, float]]) -> list[tuple[str, float, int | None]]:
    """Coefficients by absolute size, ties by name, with their rank; the intercept comes last and has none."""
    named = sorted((c for c in coefficients if c[0] != "(intercept)"), key=lambda c: (-abs(c[1]), c[0]))
    return [(f, v, i) for i, (f, v) in enumerate(named, 1)] + [(f, v, None) for f, v in coefficients if f == "(intercept)"]


def fit_on_training(split: DataFrame, numeric: list[str]) -> tuple[DataFrame | None, list[tuple[str, float]], int]:
    """Scores of the holdout rows, the model's coefficients and the number of its predictors.

    ``split`` has ``Sample_ID``, ``label``, ``split`` and the ``numeric``
    columns.  The predictors, their fills and the model are learned from
    training rows alone.  No scores if these lack a class or hold no predictor.
    """
    train, holdout = split.where("split = 'train'"), split.where("split != 'train'")
    present = S.present_features(train, numeric)
    if not present or train.select("label").distinct().count() < 2:
        return None, [], len(present)
    spec = MD.FeatureSpec(present, [], MD.feature_spec(train, present).fills, [])
    model = MD.fit_logistic(train, spec)
    return MD.score(model, holdout, ["Sample_ID", "label"]), MD.coefficients(model, spec), len(present)


def logistic_baseline(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Holdout ROC AUC and average precision of an L2 logistic model for each experiment.

    Experiments that can't run have only a status.  Metrics are null where the
    training or the holdout part lacks a class.  Written to ``out_dir``: the
    holdout's ``roc_curve`` and ``pr_curve``, and the ranked ``coefficients``.
    """
    out = out_dir or work_dir(spark, "logistic_baseline")
    experiments, cohorts = experiment_cohorts(spark, data_dir)

    def run(e) -> tuple:
        cohort = cohorts[e.name]
        if not e.label_known:
            return (e.name, "unknown_label", *[None] * 4), None, []
        if cohort.error is not None or cohort.rows.select("label").distinct().count() < 2:
            return (e.name, "one_class", *[None] * 4), None, []
        split = SP.stratified_holdout(cohort.rows, 0.25, seed).checkpoint(eager=True)
        n = split.agg(F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") != "train").alias("holdout"),
                      F.count_if((F.col("split") != "train") & (F.col("label") == 1)).alias("positive")).first()
        scored, coefficients, n_features = fit_on_training(split, cohort.numeric)
        if scored is not None:
            scored = scored.select(F.lit(e.name).alias("experiment"), "Sample_ID", F.col("label").cast("int").alias("label"), "score")
        return ((e.name, "ok", n.train, n.holdout, n.positive, n_features), scored,
                [(e.name, *c) for c in ranked_coefficients(coefficients)])

    rows, scores, coefficients = zip(*B._fit_many([lambda e=e: run(e) for e in experiments], 8), strict=True) if experiments else ((), (), ())
    scored = reduce(DataFrame.unionByName, [s for s in scores if s is not None], spark.createDataFrame([], SCORES)).checkpoint(eager=True)
    keys = ["experiment"]
    M.roc_curve(scored, keys, probabilities=True).write.mode("overwrite").parquet(f"{out}/roc_curve")
    M.pr_curve(scored, keys, probabilities=True).write.mode("overwrite").parquet(f"{out}/pr_curve")
    spark.createDataFrame([c for each in coefficients for c in each], COEFFICIENTS).write.mode("overwrite").parquet(f"{out}/coefficients")
    metrics = {r.experiment: r for r in M.evaluate(scored, keys).collect()}  # one row for each experiment
    found = []
    for row in rows:
        m = metrics.get(row[0])
        both = m is not None and 0 < m.positives < m.n
        found.append((*row, m.roc_auc if both else None, m.average_precision if both else None))
    return spark.createDataFrame(found, RESULT)
