import tempfile

from pyspark.sql import functions as F

from cohortlab.sources.tables import read_keyed_csv, read_keyed_tsv, read_table


def _same(a, b):
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    return sorted(map(key, a.collect())) == sorted(map(key, b.collect()))


def test_csv_round_trip_declared_table(spark, sf001):
    want = read_table(spark, sf001, "outcome_sheet")
    out = tempfile.mkdtemp(prefix="text-") + "/outcome_sheet"
    want.write.option("header", True).csv(out)
    got = read_keyed_csv(spark, out, table="outcome_sheet")
    assert got.schema == want.schema
    assert _same(got, want)


def test_tsv_round_trip_open_layout(spark, sf001):
    want = read_table(spark, sf001, "site_features")
    out = tempfile.mkdtemp(prefix="text-") + "/site_features"
    want.write.option("header", True).option("sep", "\t").csv(out)
    got = read_keyed_tsv(spark, out, table="site_features")
    assert got.columns == want.columns and got.schema == want.schema
    assert _same(got, want)


def test_untyped_csv_tokens_and_inferred_types(spark):
    path = tempfile.mkdtemp(prefix="text-") + "/sheet.csv"
    # Made-up export: the key column has no header name, cells use several missing tokens.
    with open(path, "w") as fh:
        fh.write(",psa,ecog,score\n")
        fh.write("PT1,12.5,1,NA\n")
        fh.write("PT2,n/a,unknown,3e-2\n")
        fh.write("PT3, 7 ,#N/A,\n")
    got = read_keyed_csv(spark, path, key="Sample_ID")
    assert dict(got.dtypes) == {"Sample_ID": "string", "psa": "double", "ecog": "string", "score": "double"}
    rows = {r["Sample_ID"]: r for r in got.collect()}
    assert rows["PT1"]["psa"] == 12.5 and rows["PT1"]["score"] is None
    assert rows["PT2"]["psa"] is None and rows["PT2"]["ecog"] == "unknown" and rows["PT2"]["score"] == 0.03
    assert rows["PT3"]["psa"] == 7.0 and rows["PT3"]["ecog"] is None
    assert got.where(F.col("Sample_ID").isNull()).count() == 0
