"""End-to-end study run with a small search budget: sweep, stored results and reports."""

import pytest

from cohortlab.operators import cohort as C
from cohortlab.plans import report_jobs as RJ
from cohortlab.plans import study_jobs as SJ
from cohortlab.sources import results as R

SMALL = SJ.StudyBudget(trials=2, max_rounds=6, patience=3)


@pytest.fixture(scope="module")
def stored(spark, sf01, tmp_path_factory):
    """A store of its own for the reports."""
    root = str(tmp_path_factory.mktemp("sweep"))
    with pytest.MonkeyPatch.context() as patch:
        for module in (RJ, SJ):
            patch.setattr(module, "store_dir", lambda *_: root)
        SJ.sweep(spark, sf01, root, seeds=(42, 43), budget=SMALL, only=("quartile_extremes",))
        yield sf01


def test_runs_are_stored_once_and_resume(spark, stored):
    runs = RJ.read_results(spark, stored).collect()
    assert len(runs) == 4 and all(r["status"] == "ok" and 0 <= r["auc"] <= 1 for r in runs)
    again = SJ.sweep(spark, stored, RJ.sweep_root(spark, stored), seeds=(42, 43), budget=SMALL, only=("quartile_extremes",))
    assert again.count() == 4


def test_every_training_sample_predicted_once(spark, stored):
    preds = RJ.fold_predictions(spark, stored)
    per_run = preds.groupBy("experiment", "selector", "seed").agg({"Sample_ID": "count"}).collect()
    distinct = preds.select("experiment", "selector", "seed", "Sample_ID").distinct().count()
    assert sum(r[3] for r in per_run) == distinct
    assert preds.where("score < 0 OR score > 1").count() == 0


def test_reports(spark, stored):
    assert RJ.seed_interval(spark, stored).count() == 2
    assert RJ.seed_summary_report(spark, stored).where("rank = 1").count() == 1
    assert RJ.degenerate_folds(spark, stored).count() == 12
    curves = RJ.holdout_curves(spark, stored)
    assert curves.where("curve = 'roc' AND x = 1 AND y = 1").count() == 4 and curves.where("curve = 'pr' AND threshold IS NULL").count() == 4
    pooled = RJ.pooled_fold_auc(spark, stored).collect()
    assert len(pooled) == 4 and all(r["folds"] == 3 for r in pooled)
    health = RJ.model_health(spark, stored).collect()
    assert len(health) == 4 and all(r["few_trees"] == (True) for r in health if r["few_trees"] is not None)


def test_selection_reports(spark, stored):
    stability = RJ.selection_stability(spark, stored).collect()
    assert {r["n_fits"] for r in stability} == {6} and all(r["share"] == 1 for r in stability if r["selector"] == "none")
    benefit = {r["selector"]: r for r in RJ.selector_benefit(spark, stored).collect()}
    medians = {r["selector"]: r["median"] for r in RJ.seed_interval(spark, stored).collect()}
    assert benefit["none"]["median_gain"] == 0 and {k: r["median_selected"] for k, r in benefit.items()} == medians
    folds = RJ.fold_report(spark, stored).collect()
    assert len(folds) == 12 and all(r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n"] for r in folds)


def test_saved_model_scores_new_samples(spark, stored):
    scores = {r["Sample_ID"]: r["score"] for r in SJ.score_new_samples(spark, stored).collect()}
    held = spark.read.parquet(SJ.run_path(RJ.sweep_root(spark, stored), "holdout_predictions", "v1", "quartile_extremes", "none", 42)).collect()
    assert held and all(scores[r["Sample_ID"]] == r["score"] for r in held)


def test_results_are_replaced_by_version(spark, tmp_path):
    runs = spark.createDataFrame([("e", "none", 1, "boosted_trees", 0.5, "ok", None)], R.RUN_SCHEMA)
    R.write_results(runs, str(tmp_path), "v1", "s1")
    R.write_results(runs, str(tmp_path), "v2", "s1")
    R.write_results(runs.limit(0), str(tmp_path), "v1", "s1")
    assert R.read_results(spark, str(tmp_path), "v1", "s1").count() == 0 and R.read_results(spark, str(tmp_path), "v2", "s1").collect() == runs.collect()
    assert R.read_results(spark, str(tmp_path), "v3", "s1").count() == 0


def test_failed_experiment_is_recorded(spark, sf01, tmp_path):
    out = SJ.sweep(spark, sf01, str(tmp_path), seeds=(42,), budget=SMALL, only=("misnamed_label",)).collect()
    assert len(out) == 1 and out[0]["status"] == "failed" and out[0]["auc"] is None and out[0]["error"]


def test_only_cohorts_with_open_runs_are_stored(spark, tmp_path, monkeypatch):
    kept = []

    class Rows:
        def __init__(self, name):
            self.name = name

        def checkpoint(self, eager):
            kept.append(self.name)
            return self

    def fail(*_):
        raise ValueError("not trained in this test")

    found = [C.Experiment("a", "x", ("mrmr",)), C.Experiment("b", "x", ("boruta_rf",))]
    monkeypatch.setattr(SJ, "experiment_cohorts", lambda *_: (found, {e.name: SJ.Cohort(e.name, Rows(e.name), [], []) for e in found}))
    monkeypatch.setattr(SJ, "holdout_evaluation_run", fail)
    runs = SJ.sweep(spark, "", str(tmp_path), seeds=(42,), selectors=("mrmr",)).collect()
    assert kept == ["a"] and [(r.experiment, r.status) for r in runs] == [("a", "failed")]
