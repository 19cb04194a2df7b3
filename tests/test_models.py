import numpy as np
import pytest

from cohortlab.plans import model_jobs as MJ


def _newton_l2(x, y, iters=100):
    """Minimise sum(log loss) + 0.5 * |w|^2 with a free intercept (reference solution for the test)."""
    n, p = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(p + 1)
    reg = np.eye(p + 1)
    reg[p, p] = 0.0
    for _ in range(iters):
        z = xa @ w
        mu = 1 / (1 + np.exp(-z))
        grad = xa.T @ (mu - y) + reg @ w
        hess = xa.T @ (xa * (mu * (1 - mu))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_l2_matches_optimum(spark, sf01):
    got = {r["feature"]: r["coefficient"] for r in MJ.logistic_l2(spark, sf01).collect()}
    c, spec = MJ._filled_cohort(spark, sf01)
    pdf = c.rows.select("label", *spec.numeric).toPandas()
    x = np.column_stack([pdf[f].fillna(spec.fills[f]).to_numpy(float) for f in spec.numeric])
    w = _newton_l2(x, pdf["label"].to_numpy(float))
    for i, f in enumerate(spec.numeric):
        assert got[f] == pytest.approx(w[i], rel=1e-4, abs=1e-7)
    assert got["(intercept)"] == pytest.approx(w[-1], rel=1e-4, abs=1e-7)


def test_saved_model_rescores_identically(spark, sf001):
    rows = MJ.save_model(spark, sf001).collect()
    assert rows and all(r["score_before"] == r["score_after"] for r in rows)


def test_tree_table_shape(spark, sf001):
    rows = MJ.fit_boosted_trees(spark, sf001).collect()
    assert len(rows) == 100 and all(1 <= r["n_leaves"] <= 8 for r in rows)


def test_staged_scores_end_at_model_probability(spark, sf001):
    from pyspark.sql import functions as F

    from cohortlab.operators import boosting as B
    from cohortlab.operators import models as MD
    from cohortlab.session import work_dir

    d = MJ.site_model_data(spark, sf001)
    model = MD.fit_boosted(d.train, d.spec, MD.BoostParams(rounds=7))
    staged = B.staged_scores(model, d.test, ["Sample_ID"], work_dir(spark, "test"))
    last = staged.where(F.col("round") == 7).select("Sample_ID", F.col("score").alias("staged"))
    direct = MD.score(model, d.test, ["Sample_ID"])
    rows = last.join(direct, "Sample_ID").collect()
    assert len(rows) == d.test.count() and rows
    assert all(abs(r["staged"] - r["score"]) < 1e-9 for r in rows)
    assert staged.select("round").distinct().count() == 7
