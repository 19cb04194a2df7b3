"""The logistic baseline learns from training rows alone and reports every experiment."""

import numpy as np
from pyspark.sql import functions as F

from cohortlab.plans.logistic_baseline import fit_on_training, logistic_baseline


def table(spark, change=0.0):
    """Made-up samples; ``change`` moves the holdout's values and turns its labels round."""
    draw = np.random.default_rng(4)
    rows = []
    for i in range(200):
        a, b, held = float(draw.normal()), float(draw.normal()), i % 4 == 0
        label = int(a + 0.5 * draw.normal() > 0)
        rows.append((f"PT{i}", 1 - label if held and change else label, "test" if held else "train", a + change * held,
                     None if i % 7 == 0 else b * (1 + change * held), 1.0 if held else None))
    return spark.createDataFrame(rows, "Sample_ID string, label int, split string, a double, `b-1` double, only_held double")


def test_holdout_changes_no_coefficient(spark):
    scored, coefficients, n = fit_on_training(table(spark), ["a", "b-1", "only_held"])
    assert n == 2 and scored.count() == 50 and [f for f, _ in coefficients] == ["a", "b-1", "(intercept)"]
    _, again, _ = fit_on_training(table(spark, 3.0), ["a", "b-1", "only_held"])
    assert again == coefficients
    # At the optimum the gradient of the summed log loss plus half the squared weights is 0.
    rows = table(spark).where("split = 'train'").toPandas()
    x = np.column_stack([rows["a"], rows["b-1"].fillna(rows["b-1"].median()), np.ones(len(rows))])
    w = np.array([v for _, v in coefficients])
    gradient = x.T @ (1 / (1 + np.exp(-x @ w)) - rows["label"]) + w * [1, 1, 0]
    assert np.abs(gradient).max() < 1e-4


def test_one_class_has_no_model(spark):
    scored, coefficients, n = fit_on_training(table(spark).withColumn("label", F.lit(1)), ["a"])
    assert scored is None and coefficients == [] and n == 1


def test_every_experiment_has_a_row(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    got = {r.experiment: r for r in logistic_baseline(spark, folder, out_dir=str(tmp_path)).collect()}
    assert {*got} == {r.experiment for r in spark.read.parquet(f"{folder}/experiments.parquet").select("experiment").collect()}
    for r in got.values():
        assert (r.n_train is None) == (r.status != "ok") and (r.roc_auc is None or 0 <= r.roc_auc <= 1)
    ran = {e for e, r in got.items() if r.roc_auc is not None}
    assert ran and {r.experiment for r in spark.read.parquet(f"{tmp_path}/roc_curve").select("experiment").distinct().collect()} == ran
