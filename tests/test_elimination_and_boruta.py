import itertools
import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cohortlab.operators import boruta as BO
from cohortlab.operators import elimination as EL
from cohortlab.operators import selection as S
from cohortlab.operators import splits as SP
from cohortlab.operators.ranking import global_position
from cohortlab.operators.stats import to_long
from cohortlab.plans import site_jobs as SJ
from cohortlab.plans import study_jobs as STJ


def _built_rows(n=60, seed=3):
    """Made-up samples: f_strong and f_weak carry the label, the rest is noise; odd rows included."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        y = int(i % 3 == 0)
        rows.append((f"s{i:03d}", y, float(2.0 * y + rng.normal(0, 0.7)), float(0.5 * y + rng.normal(0, 1.0)),
                     float(rng.normal(0, 1.0)), float(round(rng.normal(0, 1.0), 1)), 7.0))
    # A tied-value row and a repeated-value column (f_const) are deliberate odd cases.
    rows.append(("s900", 1, 1.0, 1.0, 0.0, 0.0, 7.0))
    rows.append(("s901", 0, 1.0, 1.0, 0.0, 0.0, 7.0))
    return rows


FEATURES = ["f_strong", "f_weak", "f_noise1", "f_noise2", "f_const"]
SCHEMA = "Sample_ID string, label int, f_strong double, f_weak double, f_noise1 double, f_noise2 double, f_const double"


def _brute_elimination(x, y, names, stop=1):
    """Least squares with intercept on the rows themselves (centred, so a constant column gets slope 0),
    dropping the smallest squared slope."""
    active = list(range(len(names)))
    steps, last = [], {}
    xc, yc = x - x.mean(axis=0), y - y.mean()
    while True:
        w, *_ = np.linalg.lstsq(xc[:, active], yc, rcond=None)
        full = np.zeros(len(names))
        full[active] = w
        steps.append((len(active), full))
        if len(active) <= stop:
            last.update({names[i]: len(active) for i in active})
            return steps, last
        k = min(range(len(active)), key=lambda j: (round(w[j] ** 2, 12), names[active[j]]))
        last[names[active[k]]] = len(active)
        active.pop(k)


def test_elimination_matches_brute_force(spark):
    df = spark.createDataFrame(_built_rows(), SCHEMA)
    folded = SP.stratified_folds(df, 5, 42).collect()
    names = FEATURES
    x = np.array([[r[f] for f in names] for r in folded])
    y = np.array([float(r["label"]) for r in folded])
    fold = np.array([r["fold"] for r in folded])
    per_size = {}
    for f in range(1, 6):
        tr, te = fold != f, fold == f
        steps, _ = _brute_elimination(x[tr], y[tr], names)
        for size, w in steps:
            predicted = x[te] @ w + y[tr].mean() - x[tr].mean(axis=0) @ w
            per_size.setdefault(size, []).append(1 - ((y[te] - predicted) ** 2).sum() / ((y[te] - y[te].mean()) ** 2).sum())
    mean = {s: np.mean(v) for s, v in per_size.items()}
    best = min(mean, key=lambda s: (-round(mean[s], 12), s))
    _, last = _brute_elimination(x, y, names, stop=best)
    want = {(f, max(1, last[f] - best + 1), last[f] <= best) for f in names}
    got = {tuple(r) for r in EL.by_elimination(df, names, folds=5, seed=42).collect()}
    assert got == want
    assert ("f_strong", 1, True) in got


def test_cross_product_sums_exact(spark):
    df = spark.createDataFrame(_built_rows(12), SCHEMA)
    zz = EL.cross_product_sums(df, FEATURES)[0]
    rows = df.collect()
    z = np.array([[1.0] + [r[f] for f in FEATURES] + [float(r["label"])] for r in rows])
    assert np.allclose(zz, z.T @ z)


def test_binomial_tails_and_bh_exact():
    for n in (1, 5, 12):
        for h in range(n + 1):
            up = sum(1 for bits in itertools.product((0, 1), repeat=n) if sum(bits) >= h) / 2 ** n
            down = sum(1 for bits in itertools.product((0, 1), repeat=n) if sum(bits) <= h) / 2 ** n
            assert BO.binomial_upper(h, n) == pytest.approx(up)
            assert BO.binomial_lower(h, n) == pytest.approx(down)
    ps = [0.01, 0.04, 0.03, 0.2]
    # Sorted p: 0.01 <= 0.025, 0.03 <= 0.05, 0.04 <= 0.075, 0.2 > 0.1 -> the first three.
    assert BO.benjamini_hochberg(ps, 0.1) == [True, True, True, False]
    assert BO.benjamini_hochberg([0.5, 0.6], 0.1) == [False, False]


def test_shadows_permute_each_feature(spark):
    df = spark.createDataFrame(_built_rows(30), SCHEMA).withColumn("label", F.col("label").cast("double")) \
        .withColumn("weight", F.lit(1.0))
    long = to_long(df, ["Sample_ID", "label", "weight"], FEATURES)
    pos = global_position(df.select("Sample_ID", F.xxhash64("Sample_ID").cast("double").alias("_h")),
                          value="_h", tiebreak="Sample_ID", out="_pos")
    active = ["f_strong", "f_noise1"]
    vec = BO.shadow_vectors(long, pos, [1, 2], active, seed=42)
    got = [(r["round"], r["Sample_ID"], r["v"]) for r in
           vec.select("round", "Sample_ID", vector_to_array("features").alias("v")).collect()]
    base = {r["Sample_ID"]: r for r in df.collect()}
    assert len(got) == 2 * len(base)
    for rnd in (1, 2):
        vs = [v for r, _, v in got if r == rnd]
        for i, f in enumerate(active):
            # Real values sit in their own slot; shadow slot holds the same multiset, permuted.
            assert all(v[i] == base[s][f] for r, s, v in got if r == rnd)
            assert sorted(v[len(active) + i] for v in vs) == sorted(b[f] for b in base.values())
    shadow_r1 = [v[2] for r, s, v in sorted(got) if r == 1]
    shadow_r2 = [v[2] for r, s, v in sorted(got) if r == 2]
    assert shadow_r1 != shadow_r2


def test_boruta_confirms_signal_and_rejects_noise(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(80):
        y = int(i % 2 == 0)
        # Made-up features: two carry the label cleanly, three are noise.
        rows.append((f"s{i:03d}", y, float(3 * y + rng.normal(0, 0.5)), float(-3 * y + rng.normal(0, 0.5)),
                     float(rng.normal()), float(rng.normal()), float(rng.normal())))
    names = ["a", "b", "n1", "n2", "n3"]
    df = spark.createDataFrame(rows, "Sample_ID string, label int, " + ", ".join(f"{c} double" for c in names))
    out = {r["feature"]: r for r in BO.by_boruta(df, names, max_rounds=16, block_size=8).collect()}
    assert set(out) == set(names)
    assert out["a"]["decision"] == "confirmed" and out["b"]["decision"] == "confirmed"
    assert all(out[f]["decision"] != "confirmed" for f in ("n1", "n2", "n3"))
    assert all(r["selected"] == (r["decision"] != "rejected") for r in out.values())
    assert all(0 <= r["hits"] <= 16 for r in out.values())


def test_boruta_state_keeps_all_when_everything_rejected():
    st = BO.BorutaState(["x", "y"], 0.1)
    for _ in range(8):
        st.record({"x": 0.0, "y": 0.0}, 1.0)
    final = st.final()
    assert [d for _, _, d, _ in final] == ["rejected", "rejected"]
    assert all(sel for *_, sel in final)


def test_site_elimination_row_set(spark, sf001):
    c = SJ.site_cohort(spark, sf001)
    out = SJ.select_by_elimination(spark, sf001).collect()
    assert sorted(r["feature"] for r in out) == sorted(c.features)
    assert any(r["selected"] for r in out)
    assert all(r["elimination_rank"] == 1 for r in out if r["selected"])
    dropped = sorted(r["elimination_rank"] for r in out if not r["selected"])
    assert dropped == list(range(2, 2 + len(dropped)))


def test_fill_medians(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("b", 3.0, None), ("c", None, None), ("d", 10.0, None)],
                               "Sample_ID string, x double, y double")
    got = {r["Sample_ID"]: (r["x"], r["y"]) for r in S.fill_medians(df, ["x", "y"]).collect()}
    assert got["c"] == (3.0, 0.0) and got["d"] == (10.0, 0.0)
    assert math.isclose(got["a"][0], 1.0)


@pytest.mark.parametrize("selector", ["smv_rfe", "variable_features"])
def test_select_per_fold(spark, sf001, selector):
    c = SJ.site_cohort(spark, sf001)
    out = STJ.select_per_fold(spark, sf001, selector, k=3).collect()
    assert sorted({r["fold"] for r in out}) == [1, 2, 3]
    for f in (1, 2, 3):
        mine = [r for r in out if r["fold"] == f]
        assert sorted(r["feature"] for r in mine) == sorted(c.features)
        assert any(r["selected"] for r in mine)
