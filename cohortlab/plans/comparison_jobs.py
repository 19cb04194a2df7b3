"""Comparison of deployed models: paired tests between versions, and how far their scores can be taken at face value."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators.ranking import running_sums
from cohortlab.plans import score_log_jobs
from cohortlab.sources.tables import read_table

PAIR = ["version_a", "version_b"]
BANDS = 10


def normal_tail(z: Column) -> Column:
    """Two-sided tail probability of a standard normal variable, by a continued fraction where the density is small and a series elsewhere."""
    x = F.abs(z)
    density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    fraction = F.aggregate(F.sequence(F.lit(60), F.lit(1)), F.lit(0.0), lambda f, k: k / (x + f))
    series = F.aggregate(F.sequence(F.lit(1), F.lit(40)), F.struct(x.alias("term"), x.alias("total")), lambda s, k: F.struct(
        (s["term"] * x * x / (2 * k + 1)).alias("term"), (s["total"] + s["term"] * x * x / (2 * k + 1)).alias("total")))
    return F.when(x > 3, 2 * density / (x + fraction)).otherwise(1 - 2 * density * series["total"])


def compare_versions(scored: DataFrame) -> DataFrame:
    """Paired test of the ROC AUC difference for every two versions (``model_version``, ``Sample_ID``, ``label``, ``score``).

    A positive's place among the negatives, and a negative's among the
    positives, under both versions give the variance of the difference.  The
    places come from running sums over distinct scores, so no positive meets
    a negative.
    """
    a, b = (scored.select("Sample_ID", "label", F.col("model_version").alias(f"version_{x}"), F.col("score").alias(f"score_{x}")) for x in "ab")
    pairs = a.join(b.drop("label"), "Sample_ID").where("version_a < version_b")
    sides = F.explode(F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(c).alias("score")) for sign, c in ((-1, "score_a"), (1, "score_b"))]))
    rows = pairs.select(*PAIR, "Sample_ID", "label", sides.alias("x")).select(*PAIR, "Sample_ID", "label", "x.*")
    keys = [*PAIR, "sign"]
    groups = rows.groupBy(*keys, "score").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    groups = running_sums(groups, keys, "score", ["pos", "neg"], bounds=(0.0, 1.0))
    totals = pairs.groupBy(*PAIR).agg(F.count("*").alias("n"), F.sum("label").alias("positives"))
    negatives = F.col("n") - F.col("positives")
    place = F.when(F.col("label") == 1, (F.col("cum_neg") - F.col("neg") / 2) / negatives).otherwise(
        (F.col("positives") - F.col("cum_pos") + F.col("pos") / 2) / F.col("positives"))
    placed = rows.join(groups, [*keys, "score"]).join(F.broadcast(totals), PAIR)  # one row for each two versions
    samples = placed.withColumn("place", F.when((negatives > 0) & (F.col("positives") > 0), place)).groupBy(*PAIR, "Sample_ID", "label").agg(
        F.sum(F.col("place") * F.col("sign")).alias("change"), F.sum(F.when(F.col("sign") == -1, F.col("place"))).alias("place_a"),
        F.sum(F.when(F.col("sign") == 1, F.col("place"))).alias("place_b"))
    of = lambda label, c: F.when(F.col("label") == label, F.col(c))
    tested = samples.groupBy(*PAIR).agg(
        F.avg(of(1, "place_a")).alias("auc_a"), F.avg(of(1, "place_b")).alias("auc_b"), F.avg(of(1, "change")).alias("difference"),
        F.var_samp(of(1, "change")).alias("var_1"), F.var_samp(of(0, "change")).alias("var_0")).join(totals, PAIR)
    enough = (F.col("positives") >= 2) & (negatives >= 2)
    error = F.when(enough, F.sqrt(F.col("var_1") / F.col("positives") + F.col("var_0") / negatives))
    tested = tested.withColumn("std_error", error).withColumn("z", F.when(F.col("std_error") >= 1e-9, F.col("difference") / F.col("std_error")))
    return tested.select(*PAIR, "n", "positives", "auc_a", "auc_b", "difference", "std_error", "z", normal_tail(F.col("z")).alias("p"))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the newer model better?  Every two deployed versions on the samples that both have scored."""
    return compare_versions(score_log_jobs.scored_set(spark, data_dir).checkpoint(eager=True))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed non-response, and survival, in ten score bands of each version."""
    survival = read_table(spark, data_dir, "outcome_sheet").groupBy("Sample_ID").agg(F.max("survival_days").alias("survival_days"))
    scored = score_log_jobs.scored_set(spark, data_dir).join(survival, "Sample_ID")
    # Compared with the edges themselves: multiplied scores can round into the next band.
    band = sum((F.col("score") >= k / BANDS).cast("int") for k in range(1, BANDS)) + 1
    bands = scored.groupBy("model_version", band.alias("band")).agg(
        F.count("*").alias("n"), F.avg("score").alias("mean_score"), F.avg("label").alias("observed"), F.median("survival_days").alias("median_survival"))
    gap, version = F.col("mean_score") - F.col("observed"), Window.partitionBy("model_version")  # at most ten rows
    return bands.select("model_version", "band", "n", "mean_score", "observed", gap.alias("gap"), "median_survival",
                        (F.sum(F.abs(gap) * F.col("n")).over(version) / F.sum("n").over(version)).alias("version_error"))


CALIBRATION_REPORT_SQL = f"""
WITH outcomes AS (
  SELECT Sample_ID, max(CASE WHEN isnan(survival_days) THEN NULL ELSE survival_days END) AS survival_days FROM outcome_sheet GROUP BY Sample_ID),
latest AS ({score_log_jobs.SCORE_LOG_DEDUP_SQL.strip().rstrip(';')}),
bands AS (
  SELECT model_version, 1 + (score >= 0.1::DOUBLE)::INT + (score >= 0.2::DOUBLE)::INT + (score >= 0.3::DOUBLE)::INT + (score >= 0.4::DOUBLE)::INT
    + (score >= 0.5::DOUBLE)::INT + (score >= 0.6::DOUBLE)::INT + (score >= 0.7::DOUBLE)::INT + (score >= 0.8::DOUBLE)::INT
    + (score >= 0.9::DOUBLE)::INT AS band, count(*) AS n, avg(score) AS mean_score,
    avg(CASE WHEN survival_days < 252 THEN 1.0 ELSE 0.0 END) AS observed, median(survival_days) AS median_survival
  FROM latest JOIN outcomes USING (Sample_ID) GROUP BY ALL)
SELECT *, mean_score - observed AS gap,
  sum(abs(mean_score - observed) * n) OVER (PARTITION BY model_version) / sum(n) OVER (PARTITION BY model_version) AS version_error
FROM bands
"""
