import pytest

from cohortlab.operators import boosting as B
from cohortlab.plans import study_jobs as SJ


def test_best_round_golden():
    assert B.best_round({1: 0.5, 2: 0.7, 3: 0.7}, "auc") == (2, 0.7)
    assert B.best_round({1: 0.5, 2: 0.3, 3: 0.3}, "logloss") == (2, 0.3)


def test_stop_round_rule():
    means = {r: (r if r <= 10 else 10 - 0.01 * r) for r in range(1, 200)}
    assert B.stop_round(means, "auc", patience=100, max_rounds=500, fitted=199) == 110
    assert B.stop_round({r: float(r) for r in range(1, 51)}, "auc", 100, 500, 50) is None
    assert B.stop_round({r: float(r) for r in range(1, 501)}, "auc", 100, 500, 500) == 500


def test_trials_in_range_and_seeded():
    a, b = B.draw_trials(20, 42), B.draw_trials(20, 42)
    assert a == b
    for t in a:
        assert 0.01 <= t["learning_rate"] <= 0.05 and 2 <= t["max_depth"] <= 5
        assert 0.6 <= t["subsample"] <= 0.9 and 1 <= t["min_child_weight"] <= 3
        assert 0.0 <= t["split_penalty"] <= 0.5 and 0.3 <= t["colsample"] <= 0.8


def test_consensus_golden(spark):
    rows = [(1, "max_depth", 2.0, None, 10), (2, "max_depth", 3.0, None, 13),
            (1, "eval_metric", None, "auc", 10), (2, "eval_metric", None, "logloss", 13)]
    df = spark.createDataFrame(rows, "fold int, parameter string, value double, text_value string, best_round int")
    got = {r["parameter"]: r for r in B.consensus_parameters(df).collect()}
    assert got["max_depth"]["value"] == 2.0
    assert got["num_boost_round"]["value"] == 11.0
    assert got["eval_metric"]["text_value"] == "auc"


def test_learning_curve_and_best_round_tables(spark):
    rows = [(f, r, "test", "aucpr", v) for f in (1, 2) for r, v in ((1, 0.5), (2, 0.7), (3, 0.7))]
    curves = spark.createDataFrame(rows, "fold int, round int, split string, metric string, value double")
    s = B.learning_curves(curves)
    b = B.best_rounds(s).collect()[0]
    assert b["best_round"] == 2 and b["best_value"] == pytest.approx(0.7)


def test_cross_validation_takes_few_jobs_for_all_rounds(spark, sf001):
    jobs = lambda: {*spark.sparkContext.statusTracker().getJobIdsForGroup(None)}
    before = jobs()
    curves = SJ.cv_boosting(spark, sf001).toPandas()
    assert len(jobs() - before) < 80
    last = curves["round"].max()
    assert 100 < last <= 500 and len(curves) == len(curves.drop_duplicates(["fold", "round", "split", "metric"])) == 3 * last * 2 * 4
    means = curves[(curves.split == "test") & (curves.metric == "aucpr")].groupby("round")["value"].mean()
    assert last == min(500, means.idxmax() + 100)
