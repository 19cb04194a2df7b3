import pytest

from cohortlab.functions.columns import missing_token_to_null, text_to_double
from cohortlab.operators import reports as RP
from cohortlab.plans import baseline_jobs as BJ
from cohortlab.plans import study_jobs as SJ
from tests.oracle import assert_same, duck


def _runs(spark):
    rows = [("e", "none", s, "boosted_trees", a, "ok", None) for s, a in zip(range(4), (0.5, 0.6, 0.7, 0.9))]
    rows += [("e", "none", 9, "boosted_trees", None, "failed", "boom")]
    return spark.createDataFrame(rows, "experiment string, selector string, seed int, algorithm string, auc double, "
                                       "status string, error string")


def test_seed_interval_golden(spark):
    r = RP.seed_interval(_runs(spark)).collect()[0]
    assert r["n_runs"] == 4
    assert r["ci_low"] == pytest.approx(0.5075) and r["median"] == pytest.approx(0.65)
    assert r["ci_high"] == pytest.approx(0.885)


def test_compare_and_summary(spark):
    iv = RP.seed_interval(_runs(spark))
    c = RP.compare_experiments(iv).collect()[0]
    assert c["centre"] == pytest.approx(0.65) and c["order"] == 1
    s = RP.seed_summary(_runs(spark)).collect()[0]
    assert s["below"] == pytest.approx(0.65 - 0.5075) and s["rank"] == 1


def test_fold_checks(spark):
    rows = [("e", "none", 42, f, f"S{f}{i}", i % 2, 0.9 if f == 1 else i / 10) for f in (1, 2) for i in range(6)]
    p = spark.createDataFrame(rows, "experiment string, selector string, seed int, fold int, Sample_ID string, "
                                    "label int, score double")
    d = {r["fold"]: r for r in RP.degenerate_folds(p).collect()}
    assert d[1]["degenerate"] and not d[2]["degenerate"]
    a = RP.pooled_fold_auc(p).collect()[0]
    assert a["n"] == 12 and a["folds"] == 2 and 0 <= a["auc"] <= 1


def test_health_flags_nulls(spark):
    s = spark.createDataFrame([("e", "none", 42, 2, 1, 0.9, 100, 5, 50), ("e", "x", 42, None, 1, 0.5, 5, 0, 2)],
                              "experiment string, selector string, seed int, max_depth int, min_child_weight int, "
                              "train_accuracy double, n_trees int, n_important int, leaf_vectors bigint")
    r = {x["selector"]: x for x in RP.health_flags(s).collect()}
    assert r["none"]["shallow"] and not r["none"]["weak_fit"] and r["none"]["any_flag"]
    assert r["x"]["shallow"] is None and r["x"]["weak_fit"] and r["x"]["few_patterns"]


def test_holdout_curves_give_the_metrics_of_each_run(spark):
    scores = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.4), (0, 0.3), (0, 0.3), (0, 0.1)]
    rows = [("e", "none", 42, y, s) for y, s in scores] + [("e", "none", 43, 1, 0.5)]
    curves = RP.holdout_curves(spark.createDataFrame(rows, "experiment string, selector string, seed int, label int, score double")).collect()
    assert {r["seed"] for r in curves} == {42}
    roc, pr = ([(r["x"], r["y"]) for r in sorted(curves, key=lambda r: r["point"]) if r["curve"] == c] for c in ("roc", "pr"))
    pairs = [(a > b) + (a == b) / 2 for y, a in scores if y for z, b in scores if not z]
    assert roc[0] == (0, 0) and roc[-1] == (1, 1)
    assert sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(roc, roc[1:])) == pytest.approx(sum(pairs) / len(pairs))
    assert pr[0][0] == 1 and pr[-1] == (0, 1)
    assert sum((a[0] - b[0]) * a[1] for a, b in zip(pr, pr[1:])) == pytest.approx((1 + 2 / 3 + 3 / 4) / 3)


def test_metrics_of_each_fold(spark):
    rows = [(42, 1, 1, 0.9), (42, 1, 0, 0.7), (42, 1, 0, 0.1), (42, 2, 1, 0.2), (42, 2, 0, 0.1)]
    tables = SJ.fold_metrics(spark.createDataFrame(rows, "seed int, fold int, label int, score double"))
    metrics = {r["fold"]: r for r in tables["fold_metrics"].collect()}
    assert metrics[1]["accuracy"] == pytest.approx(2 / 3) and metrics[2]["roc_auc"] == 1
    cells = {(r["fold"], r["label"], r["predicted"]): r["n"] for r in tables["fold_confusion_matrix"].collect()}
    assert cells == {(1, 0, 0): 1, (1, 0, 1): 1, (1, 1, 0): 0, (1, 1, 1): 1, (2, 0, 0): 1, (2, 0, 1): 0, (2, 1, 0): 1, (2, 1, 1): 0}
    recall = {(r["fold"], r["class_name"]): r["recall"] for r in tables["fold_class_report"].collect()}
    assert recall[1, "1"] == 1 and recall[2, "1"] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_measurement_auc_equals_all_pairs(spark, data_root, folder):
    assert_same(BJ.feature_auc(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), BJ.FEATURE_AUC_SQL)


def test_missing_tokens_between_any_white_space(spark):
    """Made-up cells with tabs and line ends around them."""
    cells = spark.createDataFrame([("\tNA\n",), ("\t \r\n",), ("\t4.5 ",), ("NAN",)], "c string")
    got = cells.select(missing_token_to_null(cells["c"]), text_to_double(cells["c"])).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), ("\t4.5 ", 4.5), ("NAN", None)]
