import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import stats as ST
from cohortlab.operators import selection as S
from cohortlab.plans import site_jobs as SJ
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [(SJ.select_by_variance, SJ.SELECT_BY_VARIANCE_SQL),
                                     (SJ.residualize, SJ.RESIDUALIZE_SQL)],
                         ids=["select_by_variance", "residualize"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)


def _golden_long(spark):
    rows = [("s1", 0.1, "non-responder", 1.0), ("s2", 0.2, "non-responder", 2.0), ("s3", 0.3, "non-responder", 4.0),
            ("s4", 0.2, "responder", 4.0), ("s5", 0.3, "responder", 6.0), ("s6", 0.4, "responder", 7.0),
            ("s7", None, "responder", 9.0)]
    df = spark.createDataFrame(rows, "Sample_ID string, x double, g string, value double")
    return df.withColumn("feature", F.lit("f"))


def test_ancova_and_group_means_golden(spark):
    long = _golden_long(spark)
    a = ST.ancova(long).collect()[0]
    assert a["n"] == 6 and a["d1"] == 1 and a["d2"] == 3
    assert a["f_stat"] == pytest.approx(33.0, rel=1e-9)
    assert a["p"] == pytest.approx(0.010477, abs=1e-6)
    m = {r["g"]: r for r in ST.group_means(long).collect()}
    assert m["non-responder"]["mean"] == pytest.approx(2.333333, abs=1e-6)
    assert m["responder"]["mean"] == pytest.approx(5.666667, abs=1e-6)
    assert m["non-responder"]["adjusted_mean"] == pytest.approx(3.083333, abs=1e-6)
    assert m["responder"]["adjusted_mean"] == pytest.approx(4.916667, abs=1e-6)


def test_fdr_golden(spark):
    t = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", 0.2)], "feature string, p double")
    r = {x["feature"]: x for x in ST.fdr_adjust(t).collect()}
    assert r["a"]["p_adj"] == pytest.approx(0.04)
    assert r["b"]["p_adj"] == pytest.approx(0.053333, abs=1e-6)
    assert r["c"]["p_adj"] == pytest.approx(0.053333, abs=1e-6)
    assert r["d"]["p_adj"] == pytest.approx(0.2)
    assert [k for k, v in r.items() if v["significant"]] == ["a"]


def test_variance_rule_golden(spark):
    base = spark.range(13).select(F.concat(F.lit("s"), F.col("id").cast("string")).alias("Sample_ID"),
                                  *[(F.col("id") * (i + 1)).cast("double").alias(f"f{i}") for i in range(6)])
    feats = [f"f{i}" for i in range(6)]
    assert all(r["selected"] for r in S.by_variance(base, feats).collect())
    twelve = base.limit(12)
    sel = sorted(r["feature"] for r in S.by_variance(twelve, feats).collect() if r["selected"])
    assert sel == ["f4", "f5"]


def test_residuals_golden(spark):
    df = spark.createDataFrame([("a", 1.0, 0), ("b", 2.0, 0), ("c", 3.0, 1), ("d", 4.0, 1)],
                               "Sample_ID string, x double, label int")
    r = {x["Sample_ID"]: x for x in S.residuals(df, ["x"]).collect()}
    assert r["a"]["slope"] == pytest.approx(0.4) and r["a"]["intercept"] == pytest.approx(-0.5)
    assert [round(r[k]["residual"], 6) for k in "abcd"] == [-0.1, 0.3, -0.3, 0.1]


def test_pca_matches_numpy(spark, sf01):
    c = SJ.site_cohort(spark, sf01)
    got = {r["feature"]: r for r in S.pca_loadings(c.rows, c.features).collect()}
    x = np.array(c.rows.dropna(subset=c.features).select(*c.features).collect(), dtype=float)
    x = x - x.mean(axis=0)
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(w)[::-1]
    for j in range(2):
        vec = v[:, order[j]]
        if vec[np.argmax(np.abs(vec))] < 0:
            vec = -vec
        for i, f in enumerate(c.features):
            assert got[f][f"loading_{j + 1}"] == pytest.approx(vec[i], abs=1e-6)
        assert got[c.features[0]][f"explained_{j + 1}"] == pytest.approx(w[order[j]] / w.sum(), abs=1e-6)


def test_correlations_take_one_pass_whatever_the_number_of_features(spark):
    draw = np.random.default_rng(0)
    values = draw.normal(size=(40, 100)) + draw.normal(size=(40, 1))
    values[draw.random(values.shape) < 0.1] = np.nan
    values[:, 3] = 2.0
    names, jobs = [f"f{i}" for i in range(100)], []
    rows = spark.createDataFrame([[None if np.isnan(x) else float(x) for x in row] for row in values], ", ".join(f"{f} double" for f in names))
    for n in (10, 100):
        spark.sparkContext.setJobGroup(f"correlations of {n}", "")
        found = S.correlations(rows, names[:n])
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"correlations of {n}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]
    expected = rows.toPandas().corr()
    assert all(r is None if "f3" in pair else r == pytest.approx(expected.loc[pair], abs=1e-9) for pair, r in found.items())
    assert len(found) == 100 * 99


def test_mrmr_matches_brute_force(spark, sf01):
    c = SJ.site_cohort(spark, sf01)
    got = S.by_mrmr(c.rows, c.features).orderBy("step").collect()
    pdf = c.rows.select("label", *c.features).toPandas()
    rel = {}
    for f in c.features:
        d = pdf[[f, "label"]].dropna()
        groups = [d[d.label == k][f].to_numpy() for k in (0, 1)]
        n = len(d)
        grand = d[f].mean()
        between = sum(len(g) * (g.mean() - grand) ** 2 for g in groups) / 1
        within = sum(((g - g.mean()) ** 2).sum() for g in groups) / (n - 2)
        rel[f] = between / within
    corr = pdf[c.features].corr()
    chosen = []
    for step in range(math.ceil(0.5 * len(c.features))):
        best = None
        for f in sorted(set(c.features) - set(chosen)):
            score = rel[f] if not chosen else rel[f] / np.mean([max(abs(corr.loc[f, k]), 0.001) for k in chosen])
            if best is None or score > best[1]:
                best = (f, score)
        chosen.append(best[0])
        assert got[step]["feature"] == best[0]
        assert got[step]["score"] == pytest.approx(best[1], rel=1e-6)
