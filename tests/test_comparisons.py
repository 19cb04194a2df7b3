"""Comparisons of versions and patients against plain versions and the laws that they keep."""

import math
import os
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.quantiles import exact_quantiles
from cohortlab.plans import comparison_jobs, score_log_jobs
from tests.oracle import assert_same, duck


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such folder")
    return path


def test_versions_against_all_pairs(spark, folder):
    scored = {}
    for r in score_log_jobs.scored_set(spark, folder).collect():
        scored.setdefault(r.model_version, {})[r.Sample_ID] = (r.label, r.score)
    got = {(r.version_a, r.version_b): r for r in comparison_jobs.compare_model_versions(spark, folder).collect()}
    for a, b in combinations(sorted(scored), 2):
        both = [(scored[a][s][0], scored[a][s][1], scored[b][s][1]) for s in scored[a].keys() & scored[b].keys()]
        pos, neg = ([r[1:] for r in both if r[0] == k] for k in (1, 0))
        wins = np.array([[[(p[v] > n[v]) + (p[v] == n[v]) / 2 for v in (0, 1)] for n in neg] for p in pos])
        change = wins[:, :, 1] - wins[:, :, 0]
        error = math.sqrt(change.mean(axis=1).var(ddof=1) / len(pos) + change.mean(axis=0).var(ddof=1) / len(neg))
        z = change.mean() / error
        want = (len(both), len(pos), *wins.mean(axis=(0, 1)), change.mean(), error, z, math.erfc(abs(z) / math.sqrt(2)))
        assert got.pop((a, b))[2:] == pytest.approx(want, rel=1e-9, abs=1e-12)
    assert not got


def test_normal_tail_and_versions_with_one_class(spark):
    values = [0.0, 0.1, 1.0, 1.96, 2.99, 3.01, 5.0, -8.0]
    rows = spark.createDataFrame([(z,) for z in values], "z double").select("z", comparison_jobs.normal_tail(F.col("z")).alias("p")).collect()
    assert all(r.p == pytest.approx(math.erfc(abs(r.z) / math.sqrt(2)), rel=1e-9) for r in rows)
    scored = spark.createDataFrame([(v, f"s{i}", 1, i / 10) for v in "ab" for i in range(4)], "model_version string, Sample_ID string, label int, score double")
    row = comparison_jobs.compare_versions(scored).first()
    assert (row.n, row.positives) == (4, 4) and row[4:] == (None,) * 6


def test_calibration(spark, folder):
    assert_same(comparison_jobs.calibration_report(spark, folder), duck(folder), comparison_jobs.CALIBRATION_REPORT_SQL)


BASELINE_NUMBERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM outcome_sheet WHERE TFx_C1 >= 0.03 AND NOT isnan(TFx_C1)),
c AS (SELECT * FROM clinical_sheet WHERE Sample_ID IN (SELECT Sample_ID FROM clinical_sheet GROUP BY 1 HAVING count(*) = 1)),
j AS (SELECT coalesce(survival_days < 252, false) AS bad, age_at_start::DOUBLE AS age_at_start, nullif(LOH_Score_C1, 'nan'::DOUBLE) AS LOH_Score_C1,
        CASE WHEN visceral_mets IS NULL OR trim(visceral_mets) IN ('', 'NA', 'N/A', 'nan') THEN NULL
             ELSE (lower(trim(visceral_mets)) = 'yes')::INT::DOUBLE END AS yes
      FROM o JOIN c USING (Sample_ID)),
v AS (SELECT 'age_at_start' AS variable, '' AS level, bad, age_at_start AS value FROM j UNION ALL
      SELECT 'LOH_Score_C1', '', bad, LOH_Score_C1 FROM j UNION ALL SELECT 'visceral_mets', 'yes', bad, yes FROM j)
SELECT variable, level, count(value) FILTER (bad) AS n_nonresponder, count(value) FILTER (NOT bad) AS n_responder,
  avg(value) FILTER (bad) AS mean_nonresponder, avg(value) FILTER (NOT bad) AS mean_responder,
  (avg(value) FILTER (bad) - avg(value) FILTER (NOT bad)) / sqrt((var_samp(value) FILTER (bad) + var_samp(value) FILTER (NOT bad)) / 2) AS smd
FROM v GROUP BY variable, level
"""


def test_quantiles_of_many_values_ties_and_nulls(spark):
    draw = np.random.default_rng(1)
    a, b = draw.standard_normal(200_000), np.where(draw.random(200_000) < 0.4, 7.0, draw.integers(0, 50, 200_000))
    rows = spark.createDataFrame(pd.DataFrame({"a": a, "b": b})).withColumn("none", F.lit(None).cast("double"))
    shares = [0.0, 0.25, 0.5, 0.975, 1.0]
    got = exact_quantiles(rows, ["a", "b", "none"], shares)
    assert got["a"] == pytest.approx(np.quantile(a, shares).tolist(), rel=1e-12) and got["b"] == np.quantile(b, shares).tolist() and got["none"] is None
    assert exact_quantiles(rows.limit(1), ["a"], [0.5])["a"] == [rows.limit(1).first()["a"]]
