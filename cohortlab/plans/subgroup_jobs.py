"""Deployed models' scores against survival time, and their quality within clinical subgroups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import MISSING_TOKENS, WHITE_SPACE, missing_token_to_null
from cohortlab.operators import metrics as M
from cohortlab.operators.concordance import concordance
from cohortlab.plans import score_log_jobs
from cohortlab.sources.tables import read_table

TEXT_VARIABLES = ("enrolment_site", "ecog", "visceral_mets", "prior_therapy")


def survival_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do higher risk scores mean shorter survival?  Every deployed version over the samples with a survival time."""
    survival = read_table(spark, data_dir, "outcome_sheet").groupBy("Sample_ID").agg(F.max("survival_days").alias("survival_days"))
    latest = score_log_jobs.score_log_dedup(spark, data_dir).select("model_version", "Sample_ID", "score")
    rows = latest.join(survival.where("survival_days IS NOT NULL"), "Sample_ID").checkpoint(eager=True)
    c_index = F.when(F.col("comparable") > 0, (F.col("concordant") + F.col("tied") / 2) / F.col("comparable"))
    return concordance(rows, ["model_version"], "survival_days", probabilities=True).withColumn("c_index", c_index)


SURVIVAL_CONCORDANCE_SQL = f"""
WITH latest AS ({score_log_jobs.SCORE_LOG_DEDUP_SQL.strip().rstrip(';')}),
outcomes AS (
  SELECT Sample_ID, max(survival_days) AS days FROM outcome_sheet WHERE NOT isnan(survival_days) GROUP BY Sample_ID),
scored AS (SELECT model_version, score, days FROM latest JOIN outcomes USING (Sample_ID)),
pairs AS (
  SELECT a.model_version, count(*) AS comparable, count(*) FILTER (a.score > b.score) AS concordant, count(*) FILTER (a.score = b.score) AS tied
  FROM scored a JOIN scored b ON a.model_version = b.model_version AND a.days < b.days GROUP BY a.model_version)
SELECT model_version, n, coalesce(comparable, 0) AS comparable, coalesce(concordant, 0) AS concordant, coalesce(tied, 0) AS tied,
  (concordant + tied / 2) / comparable AS c_index
FROM (SELECT model_version, count(*) AS n FROM scored GROUP BY model_version) LEFT JOIN pairs USING (model_version)
"""


def _levels(variable: str) -> Column:
    """The levels of a clinical variable that a record belongs to; none where it has no value."""
    if variable == "age_at_start":
        found = F.array((F.floor(F.col(variable) / 10) * 10).cast("string"))
    else:
        text = missing_token_to_null(F.col(variable))
        parts = F.split(text, ";") if variable == "prior_therapy" else F.array(text)
        found = F.array_distinct(F.transform(parts, lambda x: F.lower(F.trim(x, F.lit(WHITE_SPACE)))))
    named = F.transform(F.filter(found, lambda x: x != ""), lambda x: F.struct(F.lit(variable).alias("variable"), x.alias("level")))
    return F.coalesce(named, F.array().cast("array<struct<variable:string,level:string>>"))


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the deployed models work equally well for all patients?

    Each version's scores within every centre, performance status, metastasis
    state, earlier therapy and decade of age, over the samples with an outcome
    and one clinical record.  ``auc_gap`` compares a subgroup's ROC AUC with the
    version's own over all these samples.
    """
    variables = (*TEXT_VARIABLES, "age_at_start")
    records = read_table(spark, data_dir, "clinical_sheet").groupBy("Sample_ID").agg(
        F.count("*").alias("n"), *[F.first(c).alias(c) for c in variables]).where("n = 1")
    everyone = F.array(F.struct(F.lit("").alias("variable"), F.lit("").alias("level")))
    levels = records.select("Sample_ID", F.concat(everyone, *map(_levels, variables)).alias("levels"))
    rows = score_log_jobs.scored_set(spark, data_dir).join(levels, "Sample_ID").select(
        "model_version", "label", "score", F.explode("levels").alias("l")).select("model_version", "l.*", "label", "score").checkpoint(eager=True)
    keys = ["model_version", "variable", "level"]
    measured = M.roc_auc(rows, keys, probabilities=True).join(rows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.avg("score").alias("mean_score")), keys).checkpoint(eager=True)
    whole = measured.where("variable = ''").select("model_version", F.col("auc").alias("whole_auc"))
    return measured.where("variable <> ''").join(whole, "model_version").select(
        *keys, "n", "positives", (F.col("positives") / F.col("n")).alias("observed"), "mean_score", F.col("auc").alias("roc_auc"),
        (F.col("auc") - F.col("whole_auc")).alias("auc_gap"))


SUBGROUP_PERFORMANCE_SQL = f"""
WITH latest AS ({score_log_jobs.SCORE_LOG_DEDUP_SQL.strip().rstrip(';')}),
outcomes AS (SELECT DISTINCT Sample_ID, coalesce(survival_days < 252, false) AS died FROM outcome_sheet),
records AS (SELECT * FROM clinical_sheet QUALIFY count(*) OVER (PARTITION BY Sample_ID) = 1),
cells AS (
  SELECT Sample_ID, 'enrolment_site' AS variable, enrolment_site AS cell FROM records UNION ALL SELECT Sample_ID, 'ecog', ecog FROM records
  UNION ALL SELECT Sample_ID, 'visceral_mets', visceral_mets FROM records UNION ALL SELECT Sample_ID, 'prior_therapy', prior_therapy FROM records
  UNION ALL SELECT Sample_ID, 'age_at_start', (age_at_start // 10 * 10)::VARCHAR FROM records),
parts AS (
  SELECT Sample_ID, variable, unnest(CASE variable WHEN 'prior_therapy' THEN string_split(cell, ';') ELSE [cell] END) AS part
  FROM cells WHERE trim(cell, E' \\t\\n\\r') NOT IN ({", ".join(f"'{t}'" for t in MISSING_TOKENS)})),
levels AS (
  SELECT DISTINCT Sample_ID, variable, lower(trim(part, E' \\t\\n\\r')) AS level FROM parts WHERE trim(part, E' \\t\\n\\r') <> ''
  UNION ALL SELECT Sample_ID, '', '' FROM records),
scored AS (
  SELECT model_version, variable, level, score, died FROM latest JOIN outcomes USING (Sample_ID) JOIN levels USING (Sample_ID)),
pairs AS (
  SELECT p.model_version, p.variable, p.level, avg(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM scored p JOIN scored q ON p.model_version = q.model_version AND p.variable = q.variable AND p.level = q.level AND p.died AND NOT q.died
  GROUP BY ALL),
measured AS (
  SELECT model_version, variable, level, count(*) AS n, count(*) FILTER (died) AS positives, avg(died::INT) AS observed, avg(score) AS mean_score
  FROM scored GROUP BY ALL)
SELECT m.*, p.roc_auc, p.roc_auc - w.roc_auc AS auc_gap
FROM measured m LEFT JOIN pairs p USING (model_version, variable, level)
LEFT JOIN pairs w ON w.model_version = m.model_version AND w.variable = '' WHERE m.variable <> ''
"""
