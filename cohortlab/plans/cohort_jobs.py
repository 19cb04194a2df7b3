"""Cohort jobs: cleaning the six inputs, choosing columns and joining them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import count_non_null, extract_cycle as cycle_of, strip_id_tag
from cohortlab.operators import cohort as C
from cohortlab.operators import labels as L
from cohortlab.session import work_dir
from cohortlab.sources.tables import read_table

OUTCOME_COLUMNS = set(L.OUTCOME_SOURCE_COLUMNS)


def _rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def build(spark: SparkSession, data_dir: str, experiments=None) -> C.CohortBuild:
    """Build every experiment's cohort (or the given experiments')."""
    inputs = C.load_inputs(spark, data_dir)
    exps = experiments if experiments is not None else C.load_experiments(spark, data_dir)
    return C.build_cohorts(inputs, exps)


def write_cohorts(b: C.CohortBuild, out_dir: str) -> None:
    """Write each experiment's wide cohort, the quarantined keys and the failed experiments."""
    for name, wide in b.wide.items():
        if name in b.errors:
            continue
        wide.write.mode("overwrite").parquet(f"{out_dir}/cohorts/experiment={name}")
    b.quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantined_keys")
    spark = b.members.sparkSession
    _rows(spark, sorted(b.errors.items()), "experiment string, error string") \
        .write.mode("overwrite").parquet(f"{out_dir}/failed_experiments")


def build_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every experiment's modelling cohort: (experiment, Sample_ID, group, label).

    Side outputs under ``out_dir``: each experiment's wide cohort with its
    chosen columns, the quarantined repeated keys and the failed experiments.
    """
    b = build(spark, data_dir)
    write_cohorts(b, out_dir or work_dir(spark, "build_cohort"))
    return b.members


def clean_inputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The study's fixed cleaning of the six inputs: rows in and out, keys and repeated keys."""
    inputs = C.load_inputs(spark, data_dir)
    settings = C.settings_frame(spark, [C.STUDY_DEFAULT])
    out_dir = out_dir or work_dir(spark, "clean_inputs")
    rows = []
    for name in C.INPUTS:
        cleaned = C.clean_stacked(inputs, name, settings).drop("experiment", "group")
        cleaned.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        cleaned = spark.read.parquet(f"{out_dir}/{name}")
        per_key = cleaned.groupBy(C.KEY).agg(F.count(F.lit(1)).alias("n"))
        st = per_key.agg(F.sum("n").alias("rows_out"), F.count(F.lit(1)).alias("keys_out"),
                         F.count_if(F.col("n") > 1).alias("repeated_keys")).first()
        rows_in = read_table(spark, data_dir, C.SOURCE_TABLE[name]).count()
        rows.append((name, rows_in, st["rows_out"] or 0, st["keys_out"], st["repeated_keys"]))
    return _rows(spark, rows, "input_name string, rows_in bigint, rows_out bigint, keys_out bigint, "
                              "repeated_keys bigint")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment's per-input column choice resolved to exact column names."""
    b = build(spark, data_dir)
    rows = [(exp, name, col, ok) for exp, chosen in sorted(b.chosen.items())
            for name in C.INPUTS for col, ok in chosen[name]]
    return _rows(spark, rows, "experiment string, input_name string, column_name string, present boolean")


def _role(column: str, dtype: T.DataType, label_col: str, source: str | None) -> str:
    if column == C.KEY:
        return "key"
    if column == label_col:
        return "label"
    if source in OUTCOME_COLUMNS or (source or "").startswith(L.LABEL_PREFIX):
        return "outcome"
    return "numeric" if isinstance(dtype, T.NumericType) else "categorical"


def cohort_roles(b: C.CohortBuild) -> list[tuple[str, str, str, str | None]]:
    """(experiment, column, role, input) for each column of every successful cohort."""
    out = []
    for exp, wide in sorted(b.wide.items()):
        if exp in b.errors:
            continue
        chosen = b.chosen[exp]
        present = {name: [c for c, ok in chosen[name] if ok] for name in C.INPUTS}
        names = C.cohort_column_names(present)
        source = {v: k for k, v in names.items()}
        label_col = next(e for e in _experiments_of(b) if e.name == exp).responder_group
        types = {f.name: f.dataType for f in wide.schema.fields}
        out.append((exp, C.KEY, "key", None))
        for (inp, col), out_name in names.items():
            role = _role(col, types[out_name], label_col if inp == "outcomes" else None, col)
            out.append((exp, out_name, role, inp))
    return out


def _experiments_of(b: C.CohortBuild):
    return b.experiments


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each cohort column: key, label, excluded outcome, numeric or categorical predictor."""
    b = build(spark, data_dir)
    rows = [(e, c, r) for e, c, r, _ in cohort_roles(b)]
    return _rows(spark, rows, "experiment string, column_name string, role string")


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and class balance of each experiment's cohort, with its status."""
    b = build(spark, data_dir)
    counts = {r["experiment"]: r for r in b.members.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n1"),
        F.count_if(F.col("label") == 0).alias("n0")).collect()}
    rows = []
    for e in b.experiments:
        r = counts.get(e.name)
        n, n1, n0 = (r["n"], r["n1"], r["n0"]) if r else (0, 0, 0)
        n_cols = sum(1 for name in C.INPUTS for _, ok in b.chosen[e.name][name] if ok)
        status = "unknown_label" if not e.label_known else ("ok" if n1 > 0 and n0 > 0 else "one_class")
        rows.append((e.name, n, n1, n0, n_cols, status))
    return _rows(spark, rows, "experiment string, n_samples bigint, n_nonresponder bigint, n_responder bigint, "
                              "n_columns bigint, status string")


def experiment_problems(b: C.CohortBuild) -> list[tuple[str, str, str]]:
    out = []
    for e in b.experiments:
        if not e.label_known:
            out.append((e.name, "unknown_label", e.responder_group))
        for s in e.selectors:
            if s is not None and s not in C.SELECTORS:
                out.append((e.name, "unknown_selector", s))
        for name in C.INPUTS:
            for col, ok in b.chosen[e.name][name]:
                if not ok:
                    out.append((e.name, "unknown_column", f"{name}.{col}"))
        if e.tfx_cutoff is None or not (0.0 <= e.tfx_cutoff <= 1.0):
            out.append((e.name, "bad_cutoff", str(e.tfx_cutoff)))
    return sorted(set(out))


def validate_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem in the experiments' settings: unknown labels, selectors, columns, bad cutoffs."""
    b = build(spark, data_dir)
    return _rows(spark, experiment_problems(b), "experiment string, kind string, detail string")


JOIN_CHOICE = {"outcomes": ("TFx_C1",), "sites": ("tumor_fraction",), "burden": ("tumor_fraction", "FGA"),
               "clinical": ("age_at_start",), "pathways": None, "entropy": ("ent_promoter_cov",)}


def join_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Six-way inner join with a fixed column choice; repeated keys quarantined and written."""
    exp = C.Experiment(name="study", responder_group=C.STUDY_DEFAULT.responder_group, tfx_cutoff=0.03,
                       cycle_filter="C1", choices=JOIN_CHOICE)
    b = build(spark, data_dir, [exp])
    out_dir = out_dir or work_dir(spark, "join_cohort")
    b.quarantined.drop("experiment").write.mode("overwrite").parquet(f"{out_dir}/excluded_keys")
    wide = b.wide["study"]
    want = ["Sample_ID", "label", "TFx_C1", "sites_tumor_fraction", "burden_tumor_fraction", "FGA",
            "age_at_start", "ent_promoter_cov"]
    return wide.select(*[F.col(c) if c in wide.columns else F.lit(None).cast("double").alias(c) for c in want])


def restrict_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome samples that have a cycle-1 entropy row, with or without values; the entropy input adds no column."""
    sheet = read_table(spark, data_dir, "outcome_sheet").distinct().where(F.col("TFx_C1") >= 0.03)
    ent = read_table(spark, data_dir, "entropy_features")
    keys = ent.where(F.col("cycle") == "C1").select(strip_id_tag(F.col("sample_tag")).alias("Sample_ID"))
    return sheet.join(keys, "Sample_ID", "left_semi").select("Sample_ID", "TFx_C1")


def cohort_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ids on more than one cleaned row of an input, per input."""
    inputs = C.load_inputs(spark, data_dir)
    settings = C.settings_frame(spark, [C.STUDY_DEFAULT])
    parts = []
    for name in C.INPUTS:
        cleaned = C.clean_stacked(inputs, name, settings)
        parts.append(C.repeated_keys(cleaned.drop("experiment"))
                     .select(F.lit(name).alias("input_name"), F.col(C.KEY).alias("sample_id"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rekey_clinical(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clinical sheet keyed by sample id (old record id kept); samples with several records quarantined."""
    clin = read_table(spark, data_dir, "clinical_sheet")
    reps = clin.groupBy("Sample_ID").agg(F.count(F.lit(1)).alias("n_records")).where("n_records > 1")
    reps.write.mode("overwrite").parquet(f"{out_dir or work_dir(spark, 'rekey_clinical')}/quarantined")
    kept = clin.join(reps.select("Sample_ID"), "Sample_ID", "left_anti")
    return kept.select(F.col("Sample_ID").alias("sample_id"), "record_id", "age_at_start")


def normalize_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical text cells: missing tokens to null, numeric text to double."""
    clin = C.normalize_clinical(read_table(spark, data_dir, "clinical_sheet"))
    return clin.select("record_id", "Sample_ID", "ecog", "psa_baseline", "visceral_mets")


def filter_min_value(spark: SparkSession, data_dir: str, threshold: float = 0.03) -> DataFrame:
    """Binding-site rows whose tumour fraction reaches the threshold (repeats kept)."""
    s = read_table(spark, data_dir, "site_features")
    return s.where(F.col("tumor_fraction") >= threshold).select("Sample_ID", "time_point", "tumor_fraction")


def filter_cycle(spark: SparkSession, data_dir: str, cycle: str = "C1") -> DataFrame:
    """Copy-number rows of one cycle, matched exactly (repeats kept)."""
    b = read_table(spark, data_dir, "genome_burden")
    return b.where(F.col("time_point") == F.lit(cycle)).select("Sample_ID", "time_point", "FGA")


def drop_empty_columns(spark: SparkSession, data_dir: str, threshold: float = 0.03) -> DataFrame:
    """Per column of the filtered binding-site rows: values held and whether the column is kept."""
    s = read_table(spark, data_dir, "site_features")
    s = s.where((F.col("time_point") == 1) & (F.col("tumor_fraction") >= threshold))
    cols = [c for c in s.columns if c != "Sample_ID"]
    counts = s.agg(F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(F.col(c)).alias("non_null"))
                             for c in cols]).alias("_a"))
    return counts.select(F.explode("_a").alias("x")).select(
        "x.column_name", "x.non_null", (F.col("x.non_null") > 0).alias("kept"))


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy rows with any value (cycle or features), with the count of feature values."""
    e = read_table(spark, data_dir, "entropy_features")
    ent = [c for c in e.columns if c.startswith("ent_")]
    return (e.where(count_non_null(["cycle"] + ent) > 0)
            .select("sample_tag", "cycle", count_non_null(ent).cast("int").alias("n_values")))


def strip_id_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy sample tags with the trailing draw-and-cycle tag removed."""
    e = read_table(spark, data_dir, "entropy_features")
    return e.select("sample_tag", strip_id_tag(F.col("sample_tag")).alias("sample_id"))


def extract_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment cycle read from the end of each distinct pathway sample tag."""
    p = read_table(spark, data_dir, "pathway_scores").select("sample_tag").distinct()
    return p.select("sample_tag", cycle_of(F.col("sample_tag")).alias("cycle"))


_CLEAN_CTES = """
o AS (SELECT DISTINCT * FROM outcome_sheet),
oc AS (SELECT * FROM o WHERE (CASE WHEN isnan(TFx_C1) THEN NULL ELSE TFx_C1 END) >= 0.03),
sc AS (SELECT DISTINCT * FROM site_features
       WHERE time_point = 1 AND (CASE WHEN isnan(tumor_fraction) THEN NULL ELSE tumor_fraction END) >= 0.03),
bc AS (SELECT DISTINCT * FROM genome_burden
       WHERE time_point = 'C1' AND (CASE WHEN isnan(tumor_fraction) THEN NULL ELSE tumor_fraction END) >= 0.03),
cc AS (SELECT DISTINCT * FROM clinical_sheet),
pc AS (SELECT batch_id, sample_tag, regexp_replace(sample_tag, '_[A-Z]_C[0-9]+$', '') AS Sample_ID
       FROM (SELECT DISTINCT * FROM pathway_scores)
       WHERE regexp_extract(sample_tag, '(C[0-9]+)$', 1) = 'C1'
       GROUP BY batch_id, sample_tag HAVING count(CASE WHEN isnan(score) THEN NULL ELSE score END) > 0),
ec AS (SELECT *, regexp_replace(sample_tag, '_[A-Z]_C[0-9]+$', '') AS Sample_ID
       FROM (SELECT DISTINCT * FROM entropy_features) WHERE cycle = 'C1'),
cleaned AS (
  SELECT 'outcomes' AS input_name, Sample_ID FROM oc
  UNION ALL SELECT 'sites', Sample_ID FROM sc
  UNION ALL SELECT 'burden', Sample_ID FROM bc
  UNION ALL SELECT 'clinical', Sample_ID FROM cc
  UNION ALL SELECT 'pathways', Sample_ID FROM pc
  UNION ALL SELECT 'entropy', Sample_ID FROM ec),
per_key AS (SELECT input_name, Sample_ID, count(*) AS n FROM cleaned GROUP BY input_name, Sample_ID)
"""

COHORT_KEY_AUDIT_SQL = "WITH " + _CLEAN_CTES + """
SELECT input_name, Sample_ID AS sample_id, n AS n_rows FROM per_key WHERE n > 1
"""

CLEAN_INPUTS_SQL = "WITH " + _CLEAN_CTES + """,
rows_in AS (
  SELECT 'outcomes' AS input_name, count(*) AS rows_in FROM outcome_sheet
  UNION ALL SELECT 'sites', count(*) FROM site_features
  UNION ALL SELECT 'burden', count(*) FROM genome_burden
  UNION ALL SELECT 'clinical', count(*) FROM clinical_sheet
  UNION ALL SELECT 'pathways', count(*) FROM pathway_scores
  UNION ALL SELECT 'entropy', count(*) FROM entropy_features)
SELECT r.input_name, r.rows_in, coalesce(sum(k.n), 0) AS rows_out, count(k.Sample_ID) AS keys_out,
       count(*) FILTER (WHERE k.n > 1) AS repeated_keys
FROM rows_in r LEFT JOIN per_key k USING (input_name) GROUP BY r.input_name, r.rows_in
"""

JOIN_COHORT_SQL = "WITH " + _CLEAN_CTES + """,
uniq AS (SELECT input_name, Sample_ID FROM per_key WHERE n = 1)
SELECT oc.Sample_ID,
       CASE WHEN (CASE WHEN isnan(oc.survival_days) THEN NULL ELSE oc.survival_days END) < 252 THEN 1 ELSE 0 END AS label,
       CASE WHEN isnan(oc.TFx_C1) THEN NULL ELSE oc.TFx_C1 END AS TFx_C1,
       CASE WHEN isnan(sc.tumor_fraction) THEN NULL ELSE sc.tumor_fraction END AS sites_tumor_fraction,
       CASE WHEN isnan(bc.tumor_fraction) THEN NULL ELSE bc.tumor_fraction END AS burden_tumor_fraction,
       CASE WHEN isnan(bc.FGA) THEN NULL ELSE bc.FGA END AS FGA,
       cc.age_at_start,
       CASE WHEN isnan(ec.ent_promoter_cov) THEN NULL ELSE ec.ent_promoter_cov END AS ent_promoter_cov
FROM oc JOIN sc USING (Sample_ID) JOIN bc USING (Sample_ID) JOIN cc USING (Sample_ID)
     JOIN ec USING (Sample_ID)
WHERE oc.Sample_ID IN (SELECT Sample_ID FROM uniq WHERE input_name = 'outcomes')
  AND oc.Sample_ID IN (SELECT Sample_ID FROM uniq WHERE input_name = 'sites')
  AND oc.Sample_ID IN (SELECT Sample_ID FROM uniq WHERE input_name = 'burden')
  AND oc.Sample_ID IN (SELECT Sample_ID FROM uniq WHERE input_name = 'clinical')
  AND oc.Sample_ID IN (SELECT Sample_ID FROM uniq WHERE input_name = 'pathways')
  AND oc.Sample_ID IN (SELECT Sample_ID FROM uniq WHERE input_name = 'entropy')
"""

_ENTROPY_COUNTS = """
ent_nulled AS (SELECT sample_tag, cycle, CASE WHEN isnan(COLUMNS('^ent_')) THEN NULL ELSE COLUMNS('^ent_') END
               FROM entropy_features),
ent_counted AS (SELECT sample_tag, cycle, list_count(list_value(*COLUMNS('^ent_'))) AS n_values FROM ent_nulled)
"""

RESTRICT_COHORT_SQL = """
SELECT Sample_ID, CASE WHEN isnan(TFx_C1) THEN NULL ELSE TFx_C1 END AS TFx_C1
FROM (SELECT DISTINCT * FROM outcome_sheet)
WHERE (CASE WHEN isnan(TFx_C1) THEN NULL ELSE TFx_C1 END) >= 0.03
  AND Sample_ID IN (SELECT regexp_replace(sample_tag, '_[A-Z]_C[0-9]+$', '') FROM entropy_features WHERE cycle = 'C1')
"""

REKEY_CLINICAL_SQL = """
SELECT Sample_ID AS sample_id, record_id, age_at_start FROM clinical_sheet
WHERE Sample_ID IN (SELECT Sample_ID FROM clinical_sheet GROUP BY Sample_ID HAVING count(*) = 1)
"""

_TOKENS = ("'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#NA', '#N/A', "
           "'#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")

NORMALIZE_MISSING_TOKENS_SQL = f"""
SELECT record_id, Sample_ID,
       CASE WHEN trim(ecog) = '' OR trim(ecog) IN ({_TOKENS}) THEN NULL ELSE ecog END AS ecog,
       CASE WHEN trim(psa_baseline) = '' OR trim(psa_baseline) IN ({_TOKENS}) THEN NULL
            ELSE TRY_CAST(trim(psa_baseline) AS DOUBLE) END AS psa_baseline,
       CASE WHEN trim(visceral_mets) = '' OR trim(visceral_mets) IN ({_TOKENS}) THEN NULL ELSE visceral_mets END
         AS visceral_mets
FROM clinical_sheet
"""

FILTER_MIN_VALUE_SQL = """
SELECT Sample_ID, time_point, tumor_fraction FROM site_features
WHERE (CASE WHEN isnan(tumor_fraction) THEN NULL ELSE tumor_fraction END) >= 0.03
"""

FILTER_CYCLE_SQL = """
SELECT Sample_ID, time_point, CASE WHEN isnan(FGA) THEN NULL ELSE FGA END AS FGA
FROM genome_burden WHERE time_point = 'C1'
"""

DROP_EMPTY_COLUMNS_SQL = """
WITH s AS (SELECT CAST(COLUMNS(* EXCLUDE (Sample_ID)) AS DOUBLE) FROM site_features
           WHERE time_point = 1 AND (CASE WHEN isnan(tumor_fraction) THEN NULL ELSE tumor_fraction END) >= 0.03),
u AS (FROM s UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(CASE WHEN isnan(v) THEN NULL ELSE v END) AS non_null,
       count(CASE WHEN isnan(v) THEN NULL ELSE v END) > 0 AS kept
FROM u GROUP BY column_name
"""

DROP_EMPTY_ROWS_SQL = "WITH " + _ENTROPY_COUNTS + """
SELECT sample_tag, cycle, n_values::INT AS n_values FROM ent_counted WHERE cycle IS NOT NULL OR n_values > 0
"""

STRIP_ID_SUFFIX_SQL = """
SELECT sample_tag, regexp_replace(sample_tag, '_[A-Z]_C[0-9]+$', '') AS sample_id FROM entropy_features
"""

EXTRACT_CYCLE_SQL = """
SELECT sample_tag, nullif(regexp_extract(sample_tag, '(C[0-9]+)$', 1), '') AS cycle
FROM (SELECT DISTINCT sample_tag FROM pathway_scores)
"""
