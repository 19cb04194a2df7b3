import pytest

from cohortlab.operators import cohort as C
from cohortlab.plans import cohort_jobs as CJ
from tests.oracle import assert_same, duck

CASES = [
    (CJ.cohort_key_audit, CJ.COHORT_KEY_AUDIT_SQL),
    (CJ.clean_inputs, CJ.CLEAN_INPUTS_SQL),
    (CJ.join_cohort, CJ.JOIN_COHORT_SQL),
    (CJ.restrict_cohort, CJ.RESTRICT_COHORT_SQL),
    (CJ.rekey_clinical, CJ.REKEY_CLINICAL_SQL),
    (CJ.normalize_missing_tokens, CJ.NORMALIZE_MISSING_TOKENS_SQL),
    (CJ.filter_min_value, CJ.FILTER_MIN_VALUE_SQL),
    (CJ.filter_cycle, CJ.FILTER_CYCLE_SQL),
    (CJ.drop_empty_columns, CJ.DROP_EMPTY_COLUMNS_SQL),
    (CJ.drop_empty_rows, CJ.DROP_EMPTY_ROWS_SQL),
    (CJ.strip_id_suffix, CJ.STRIP_ID_SUFFIX_SQL),
    (CJ.extract_cycle, CJ.EXTRACT_CYCLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)


def test_ids_on_very_many_rows_leave_before_a_join(spark):
    ids = [("control",)] * (C.MANY_ROWS + 1) + [("a",), ("b",), ("b",)]
    rows = spark.createDataFrame(ids, "Sample_ID string")
    assert sorted(r[0] for r in C.without_frequent_keys(rows).collect()) == ["a", "b", "b"]
