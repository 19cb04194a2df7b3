import pytest
from pyspark.sql import functions as F

from cohortlab.operators import splits as SP


def _cohort(spark, neg, pos):
    rows = [(f"S{i:03d}", 0) for i in range(neg)] + [(f"S{neg + i:03d}", 1) for i in range(pos)]
    return spark.createDataFrame(rows, "Sample_ID string, label int")


def test_quotas_golden():
    assert SP.class_quotas({0: 7, 1: 3}, 0.25) == {0: 2, 1: 1}


def test_holdout_exact_and_stable(spark):
    df = _cohort(spark, 7, 3)
    a = {r["Sample_ID"]: r["split"] for r in SP.stratified_holdout(df).collect()}
    b = {r["Sample_ID"]: r["split"] for r in SP.stratified_holdout(df.repartition(5).orderBy(F.rand())).collect()}
    assert a == b
    test = [s for s, v in a.items() if v == "test"]
    assert len(test) == 3
    assert sum(1 for s in test if s >= "S007") == 1


def test_folds_balanced(spark):
    df = _cohort(spark, 50, 23)
    rows = SP.stratified_folds(df, k=3).collect()
    assert len({r["Sample_ID"] for r in rows}) == 73
    for c in (0, 1):
        sizes = [sum(1 for r in rows if r["label"] == c and r["fold"] == f) for f in (1, 2, 3)]
        assert max(sizes) - min(sizes) <= 1
    totals = [sum(1 for r in rows if r["fold"] == f) for f in (1, 2, 3)]
    assert max(totals) - min(totals) <= 1
    again = {r["Sample_ID"]: r["fold"] for r in SP.stratified_folds(df.repartition(3), k=3).collect()}
    assert again == {r["Sample_ID"]: r["fold"] for r in rows}


def test_shuffled_folds_sizes(spark):
    rows = SP.shuffled_folds(_cohort(spark, 20, 11), k=3).collect()
    totals = [sum(1 for r in rows if r["fold"] == f) for f in (1, 2, 3)]
    assert max(totals) - min(totals) <= 1 and sum(totals) == 31


def test_class_weights_golden(spark):
    w = SP.class_weights(_cohort(spark, 6, 2).withColumn("e", F.lit("x")), ["e"]).collect()[0]
    assert w["pos_weight"] == pytest.approx(3.0) and w["status"] == "ok"
    z = SP.class_weights(_cohort(spark, 6, 0).withColumn("e", F.lit("x")), ["e"]).collect()[0]
    assert z["pos_weight"] is None and z["status"] == "error"
