"""Subgroups, survival order, batches, later cycles, missing values and text imports against plain versions."""

import os

import pandas as pd
import pytest

from cohortlab.functions.columns import MISSING_TOKENS
from cohortlab.operators.concordance import concordance
from cohortlab.operators.ranking import group_medians
from cohortlab.plans import  import_jobs, missing_data_jobs
from tests.oracle import duck


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such folder")
    return path


def test_concordance_of_ties_and_single_rows(spark):
    rows = [("a", 1.0, 0.9), ("a", 1.0, 0.2), ("a", 2.0, 0.9), ("a", 3.5, 0.1), ("b", 7.0, 0.5), ("c", 4.0, 0.5), ("c", 4.0, 0.6)]
    df = spark.createDataFrame(rows, "k string, t double, score double")
    got = {r.k: tuple(r)[1:] for r in concordance(df, ["k"], "t").collect()}
    assert got == {"a": (4, 5, 3, 1), "b": (1, 0, 0, 0), "c": (2, 0, 0, 0)}
    assert concordance(df.limit(0), ["k"], "t").count() == 0


def test_medians_of_groups(spark):
    rows = [("odd", i, v) for i, v in enumerate([5.0, 1.0, 1.0, None])] + [("even", i, v) for i, v in enumerate([4.0, 1.0, 2.0, 9.0])] + [("one", 0, 3.0)]
    df = spark.createDataFrame(rows, "k string, i int, v double")
    assert {r.k: r["median"] for r in group_medians(df, ["k"], "v", "i").collect()} == {"odd": 1.0, "even": 3.0, "one": 3.0}


def test_missing_values_by_group(spark, folder):
    con = duck(folder)
    table = lambda sql: con.execute(sql).df().drop_duplicates()
    died = table("SELECT Sample_ID, coalesce(survival_days < 252, false) AS died FROM outcome_sheet WHERE TFx_C1 >= 0.03 AND NOT isnan(TFx_C1)")
    untagged = "regexp_replace(sample_tag, '_[A-Z]_C[0-9]+$', '') AS Sample_ID"
    scores = table(f"SELECT batch_id, {untagged}, sample_tag, pathway, score FROM pathway_scores WHERE regexp_matches(sample_tag, 'C1$') "
                   "AND NOT regexp_matches(sample_tag, 'C[0-9]+C1$')")
    inputs = {
        "outcomes": table("SELECT * FROM outcome_sheet WHERE TFx_C1 >= 0.03 AND NOT isnan(TFx_C1)"),
        "sites": table("SELECT * FROM site_features WHERE time_point = 1 AND tumor_fraction >= 0.03 AND NOT isnan(tumor_fraction)"),
        "burden": table("SELECT * FROM genome_burden WHERE time_point = 'C1' AND tumor_fraction >= 0.03 AND NOT isnan(tumor_fraction)"),
        "clinical": table("SELECT * EXCLUDE record_id FROM (SELECT DISTINCT * FROM clinical_sheet)"),
        "entropy": table(f"SELECT {untagged}, * FROM entropy_features WHERE cycle = 'C1'").drop(columns="sample_tag"),
        "pathways": scores.groupby(["batch_id", "sample_tag", "Sample_ID", "pathway"]).score.max().unstack().dropna(how="all").reset_index().drop(
            columns=["batch_id", "sample_tag"]),
    }
    want = {}
    for name, rows in inputs.items():
        rows = rows.drop_duplicates("Sample_ID", keep=False).merge(died, on="Sample_ID")
        for c in rows.columns.difference(["Sample_ID", "died"]):
            gone = rows[c].isna() | rows[c].map(lambda v: isinstance(v, str) and v.strip() in ("", *MISSING_TOKENS))
            bad, good = gone[rows.died], gone[~rows.died]
            want[name, c] = (len(bad), len(good), bad.sum(), good.sum(), bad.mean() - good.mean())
    got = {(r.input_name, r.column_name): r for r in missing_data_jobs.missing_data_report(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key][2:7] == pytest.approx(values), key
    assert got["outcomes", "survival_days"].missing_nonresponder == 0


def test_text_import_keeps_cells_and_finds_types(spark, tmp_path):
    # Made-up sheet: quotes, separators and line breaks inside cells, missing tokens, and equal numbers written differently.
    text = ['plain', ' a, "b"\nc ', 'Zürich\t1', None]
    pd.DataFrame({"id": ["s1", "s2", "s3", "s3"], "note": text, "size": ["1.0", " 1", "NA", "4e0"], "none": [None] * 4}).to_csv(tmp_path / "sheet.csv", index=False)
    (tmp_path / "empty.tsv").write_text("id\tx\n")
    files = {"sheet": (f"{tmp_path}/sheet.csv", ","), "empty": (f"{tmp_path}/empty.tsv", "\t")}
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in import_jobs.import_text_tables(spark, files, f"{tmp_path}/out").collect()}
    assert got == {("sheet", "id"): (1, "text", 4, 0, 3, None), ("sheet", "note"): (2, "text", 3, 1, 3, None), ("sheet", "size"): (3, "number", 3, 1, 2, 2.0),
                   ("sheet", "none"): (4, "number", 0, 4, 0, None), ("empty", "id"): (1, "number", 0, 0, 0, None), ("empty", "x"): (2, "number", 0, 0, 0, None)}
    sheet = spark.read.parquet(f"{tmp_path}/out/sheet")
    assert dict(sheet.dtypes) == {"id": "string", "note": "string", "size": "double", "none": "double"}
    assert {r.note for r in sheet.collect()} == set(text)
