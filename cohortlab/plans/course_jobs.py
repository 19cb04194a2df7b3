"""How tumour fraction changes under treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import metrics as M
from cohortlab.operators.ranking import group_medians
from cohortlab.plans.baseline_jobs import baseline_cohort
from cohortlab.sources.tables import read_table


def tumour_fraction_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does tumour fraction fall under treatment, and does its change tell non-responders from responders?

    One row for each later cycle: the ratio to the first cycle's tumour
    fraction in both groups, and how well it separates them.  Samples without
    exactly one row at the cycle, or without a value there, count as lost.
    """
    later = read_table(spark, data_dir, "genome_burden").distinct().where(
        F.col("time_point").rlike(r"^C[0-9]+\z") & (F.col("time_point") != "C1")).withColumnRenamed("time_point", "cycle")
    single = later.groupBy("cycle", "Sample_ID").agg(F.count("*").alias("n"), F.first("tumor_fraction").alias("later")).where("n = 1 AND later IS NOT NULL")
    baseline = baseline_cohort(spark, data_dir).select("Sample_ID", "label", "tumor_fraction").checkpoint(eager=True)
    ratios = single.join(baseline, "Sample_ID").select(
        "cycle", "Sample_ID", "label", (F.col("later") / F.col("tumor_fraction")).alias("ratio")).checkpoint(eager=True)
    of = lambda label: F.max(F.when(F.col("label") == label, F.col("median")))
    medians = group_medians(ratios, ["cycle", "label"], "ratio", "Sample_ID").groupBy("cycle").agg(
        of(1).alias("median_nonresponder"), of(0).alias("median_responder"))
    n, positives = F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)), F.coalesce(F.col("positives"), F.lit(0))
    return later.select("cycle").distinct().join(M.roc_auc(ratios, ["cycle"], score="ratio"), "cycle", "left").join(medians, "cycle", "left").select(
        "cycle", n.alias("n"), (F.lit(baseline.count()) - n).alias("n_lost"), positives.alias("positives"), "median_nonresponder", "median_responder",
        F.col("auc").alias("roc_auc"))


TUMOUR_FRACTION_COURSE_SQL = """
WITH burden AS (
  SELECT DISTINCT * REPLACE (CASE WHEN isnan(tumor_fraction) THEN NULL ELSE tumor_fraction END AS tumor_fraction, CASE WHEN isnan(FGA) THEN NULL ELSE FGA END AS FGA,
    CASE WHEN isnan(LOH_fraction) THEN NULL ELSE LOH_fraction END AS LOH_fraction, CASE WHEN isnan(ploidy) THEN NULL ELSE ploidy END AS ploidy)
  FROM genome_burden),
outcomes AS (
  SELECT DISTINCT Sample_ID, coalesce(survival_days < 252, false) AS died FROM outcome_sheet WHERE TFx_C1 >= 0.03 AND NOT isnan(TFx_C1)),
first_cycle AS (
  SELECT Sample_ID, tumor_fraction AS base FROM burden WHERE time_point = 'C1' AND tumor_fraction >= 0.03
  QUALIFY count(*) OVER (PARTITION BY Sample_ID) = 1),
baseline AS (SELECT * FROM outcomes JOIN first_cycle USING (Sample_ID)),
later AS (
  SELECT time_point AS cycle, Sample_ID, tumor_fraction FROM burden WHERE regexp_full_match(time_point, 'C[0-9]+') AND time_point <> 'C1'
  QUALIFY count(*) OVER (PARTITION BY time_point, Sample_ID) = 1),
ratios AS (SELECT cycle, died, tumor_fraction / base AS ratio FROM later JOIN baseline USING (Sample_ID) WHERE tumor_fraction IS NOT NULL),
pairs AS (
  SELECT p.cycle, avg(CASE WHEN p.ratio > q.ratio THEN 1.0 WHEN p.ratio = q.ratio THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM ratios p JOIN ratios q ON p.cycle = q.cycle AND p.died AND NOT q.died GROUP BY p.cycle)
SELECT cycle, count(ratio) AS n, (SELECT count(*) FROM baseline) - count(ratio) AS n_lost, count(ratio) FILTER (died) AS positives,
  median(ratio) FILTER (died) AS median_nonresponder, median(ratio) FILTER (NOT died) AS median_responder, any_value(roc_auc) AS roc_auc
FROM (SELECT DISTINCT time_point AS cycle FROM burden WHERE regexp_full_match(time_point, 'C[0-9]+') AND time_point <> 'C1')
LEFT JOIN ratios USING (cycle) LEFT JOIN pairs USING (cycle) GROUP BY cycle
"""
