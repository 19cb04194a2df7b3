"""How well single baseline measurements separate the outcome groups, without fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import labels as L
from cohortlab.operators import metrics as M
from cohortlab.sources.tables import read_table

TFX_CUTOFF = 0.03
MEASUREMENTS = ("TFx_C1", "tumor_fraction", "FGA")


def baseline_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples at the first cycle: label (1 for death within the survival cutoff) and measurements.

    Joins outcome rows to first-cycle copy-number rows, both with a tumour
    fraction of at least 0.03; samples with several such copy-number rows are
    left out.  A missing survival time counts as survival.
    """
    outcomes = read_table(spark, data_dir, "outcome_sheet").distinct().where(F.col("TFx_C1") >= TFX_CUTOFF)
    burden = read_table(spark, data_dir, "genome_burden").distinct().where(
        (F.col("time_point") == "C1") & (F.col("tumor_fraction") >= TFX_CUTOFF))
    single = burden.groupBy("Sample_ID").agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in MEASUREMENTS[1:]]).where("n = 1")
    died = F.coalesce(F.col("survival_days") < L.SURVIVAL_CUTOFF_DAYS, F.lit(False)).cast("int")
    return outcomes.select("Sample_ID", "TFx_C1", died.alias("label")).join(single, "Sample_ID")


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each baseline measurement for death within the survival cutoff.

    One row for each measurement, over the samples of the baseline cohort that
    have it; the AUC is null when a class is missing.
    """
    cohort = baseline_cohort(spark, data_dir)
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("feature"), F.col(m).alias("score")) for m in MEASUREMENTS]))
    rows = cohort.select("label", values.alias("m")).select("label", "m.*").where("score IS NOT NULL")
    every = spark.createDataFrame([(m,) for m in MEASUREMENTS], "feature string")
    none = F.lit(0).cast("long")
    return every.join(M.roc_auc(rows, ["feature"]), "feature", "left").select(
        "feature", F.coalesce(F.col("positives") + F.col("negatives"), none).alias("n"),
        F.coalesce("positives", none).alias("positives"), F.col("auc").alias("roc_auc"))


FEATURE_AUC_SQL = """
WITH outcomes AS (
  SELECT DISTINCT * REPLACE (CASE WHEN isnan(TFx_C1) THEN NULL ELSE TFx_C1 END AS TFx_C1, CASE WHEN isnan(survival_days) THEN NULL ELSE survival_days END AS survival_days,
    CASE WHEN isnan(PSA_prog_days) THEN NULL ELSE PSA_prog_days END AS PSA_prog_days, CASE WHEN isnan(tfx_prog_days) THEN NULL ELSE tfx_prog_days END AS tfx_prog_days,
    CASE WHEN isnan(LOH_Score_C1) THEN NULL ELSE LOH_Score_C1 END AS LOH_Score_C1, CASE WHEN isnan(TMB_C1) THEN NULL ELSE TMB_C1 END AS TMB_C1)
  FROM outcome_sheet),
burden AS (
  SELECT DISTINCT * REPLACE (CASE WHEN isnan(tumor_fraction) THEN NULL ELSE tumor_fraction END AS tumor_fraction, CASE WHEN isnan(FGA) THEN NULL ELSE FGA END AS FGA,
    CASE WHEN isnan(LOH_fraction) THEN NULL ELSE LOH_fraction END AS LOH_fraction, CASE WHEN isnan(ploidy) THEN NULL ELSE ploidy END AS ploidy)
  FROM genome_burden),
first_cycle AS (
  SELECT *, count(*) OVER (PARTITION BY Sample_ID) AS n_rows FROM burden WHERE time_point = 'C1' AND tumor_fraction >= 0.03),
cohort AS (
  SELECT o.TFx_C1, b.tumor_fraction, b.FGA, coalesce(o.survival_days < 252, false) AS died
  FROM outcomes o JOIN first_cycle b USING (Sample_ID) WHERE o.TFx_C1 >= 0.03 AND b.n_rows = 1),
measured AS (
  SELECT 'TFx_C1' AS feature, TFx_C1 AS v, died FROM cohort
  UNION ALL SELECT 'tumor_fraction', tumor_fraction, died FROM cohort
  UNION ALL SELECT 'FGA', FGA, died FROM cohort),
pairs AS (
  SELECT p.feature, avg(CASE WHEN p.v > q.v THEN 1.0 WHEN p.v = q.v THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM measured p JOIN measured q ON p.feature = q.feature AND p.died AND NOT q.died
  WHERE p.v IS NOT NULL AND q.v IS NOT NULL GROUP BY p.feature)
SELECT feature, count(v) AS n, count(v) FILTER (died) AS positives, any_value(roc_auc) AS roc_auc
FROM measured LEFT JOIN pairs USING (feature) GROUP BY feature
"""
