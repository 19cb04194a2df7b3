import pytest
from pyspark.sql import functions as F

from cohortlab.operators.cohort import MANY_ROWS, pathway_matrix
from cohortlab.plans import pathway_jobs as PJ
from tests.oracle import assert_same, duck

CASES = [
    (PJ.pathway_matrix_check, PJ.PATHWAY_MATRIX_CHECK_SQL),
    (PJ.select_pathways_by_variance, PJ.SELECT_PATHWAYS_BY_VARIANCE_SQL),
    (PJ.encode_categoricals, PJ.ENCODE_CATEGORICALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)


def test_approx_quartiles_within_rank_error(spark, sf01):
    got = {r["pathway"]: r for r in PJ.approx_pathway_quartiles(spark, sf01).collect()}
    con = duck(sf01)
    rows = con.execute("SELECT pathway, list_sort(list(score)) FROM pathway_scores "
                       "WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY pathway").fetchall()
    assert len(rows) == len(got)
    for pathway, values in rows:
        n = len(values)
        g = got[pathway]
        assert g["n"] == n
        for p, q in ((0.25, g["q1"]), (0.5, g["q2"]), (0.75, g["q3"])):
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1e-9


def test_scores_move_once_to_become_a_row(spark):
    scores = spark.createDataFrame([("b1", "s", "up", 1.0), ("b1", "s", "up", 1.0), ("b1", "s", "down", None), ("b2", "s", "down", 3.0)],
                                   "batch_id string, sample_tag string, pathway string, score double")
    matrix = pathway_matrix(scores)
    assert matrix.columns == ["batch_id", "sample_tag", "down", "up"]
    assert sorted(map(tuple, matrix.collect())) == [("b1", "s", None, 1.0), ("b2", "s", 3.0, None)]
    assert matrix._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1


def test_a_control_in_every_batch_does_not_fill_a_task(spark):
    control = [(f"b{i}", "control", "up", 1.0) for i in range(MANY_ROWS + 1)]
    scores = spark.createDataFrame([*control, ("b1", "a", "up", 1.0), ("b1", "a", "up", 1.0), ("b1", "c", "up", 1.0), ("b2", "c", "up", 1.0)],
                                   "batch_id string, sample_tag string, pathway string, score double")
    tags = scores.groupBy("sample_tag").agg(F.count_distinct("batch_id").alias("batches"))
    assert [tuple(r) for r in PJ.single_runs(scores, tags).select("batch_id", "sample_tag", "score").collect()] == [("b1", "a", 1.0)]


def test_pathways_of_a_tag_are_counted_over_its_batches(spark, tmp_path):
    rows = [("b1", "s", f"p{i}", 1.0) for i in range(70)] + [("b2", "s", f"p{i}", None) for i in range(60, 100)] + [("b2", "t", "p99", 1.0)] * 2
    spark.createDataFrame(rows, "batch_id string, sample_tag string, pathway string, score double").write.parquet(f"{tmp_path}/pathway_scores.parquet")
    found = PJ.pathway_matrix_check(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [("s", 2, 110, 100, 40, False, True), ("t", 1, 1, 1, 0, False, False)]
