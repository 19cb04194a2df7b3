"""Evaluation of deployed models' logged scores against survival-based outcomes.

The score log arrives as sent: a message may be resent (same ``log_id``), a
sample may be scored many times, and some scores are invalid.  The scored set
keeps one valid message per log id, the latest per model version and sample,
joined to the outcome sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import labels as L
from cohortlab.operators import metrics as M
from cohortlab.sources.tables import read_table

VERSION = ["model_version"]


def valid_score(c):
    """A probability: not null (NaN was read as null) and within [0, 1]."""
    return c.isNotNull() & (c >= 0.0) & (c <= 1.0)


def messages(log: DataFrame) -> DataFrame:
    """One row per log id: the earliest-received copy of each message.

    ``min_by`` aggregates partially per map task, so a message resent many
    times never gathers in one task.
    """
    fields = [c for c in log.columns if c != "log_id"]
    # Earliest receipt wins; copies received at the same instant are ordered by content.
    order = F.struct("received_at", "model_version", "Sample_ID", "scored_at",
                     F.coalesce(F.col("score"), F.lit(-1.0)))
    first = F.min_by(F.struct(*[F.col(c) for c in fields]), order)
    return log.groupBy("log_id").agg(first.alias("_m")).select("log_id", *[F.col(f"_m.{c}").alias(c) for c in fields])


def latest_valid(msgs: DataFrame) -> DataFrame:
    """Per (model_version, Sample_ID): the valid message with the latest scored_at (ties: larger log_id)."""
    valid = msgs.where(valid_score(F.col("score")))
    pick = F.max_by(F.struct("log_id", "scored_at", "score"), F.struct("scored_at", "log_id"))
    return (valid.groupBy("model_version", "Sample_ID")
            .agg(pick.alias("_p"), F.count(F.lit(1)).alias("n_messages"))
            .select("model_version", "Sample_ID", "_p.log_id", "_p.scored_at", "_p.score", "n_messages"))


def survival_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Sample_ID, label) from distinct outcome rows: 1 when survival is under 252 days."""
    sheet = read_table(spark, data_dir, "outcome_sheet").select("Sample_ID", "survival_days").distinct()
    return sheet.select("Sample_ID", L.encode(L.by_cutoff(F.col("survival_days"), L.SURVIVAL_CUTOFF_DAYS)).alias("label"))


def score_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid, latest score per model version and sample, with its message count."""
    return latest_valid(messages(read_table(spark, data_dir, "score_log")))


def scored_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_version, Sample_ID, score, label): latest valid scores of samples with an outcome."""
    latest = score_log_dedup(spark, data_dir).select("model_version", "Sample_ID", "score")
    return latest.join(survival_labels(spark, data_dir), "Sample_ID").select("model_version", "Sample_ID", "score", "label")


def threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored set with predicted = 1 strictly above 0.5."""
    return scored_set(spark, data_dir).withColumn("predicted", M.threshold(F.col("score")))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy(threshold_scores(spark, data_dir), VERSION)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.log_loss(scored_set(spark, data_dir), VERSION)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(threshold_scores(spark, data_dir), VERSION)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.class_report(threshold_scores(spark, data_dir), VERSION)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_curve(scored_set(spark, data_dir), VERSION, probabilities=True)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(scored_set(spark, data_dir), VERSION, probabilities=True)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pr_curve(scored_set(spark, data_dir), VERSION, probabilities=True)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.average_precision(scored_set(spark, data_dir), VERSION, probabilities=True)


def evaluate_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: n, positives, accuracy, log loss, ROC AUC and average precision."""
    return M.evaluate(scored_set(spark, data_dir), VERSION, probabilities=True)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of valid logged scores per version (every message once), with the invalid count."""
    msgs = messages(read_table(spark, data_dir, "score_log"))
    ok = valid_score(F.col("score"))
    s = F.when(ok, F.col("score"))
    return msgs.groupBy("model_version").agg(
        F.count_if(ok).cast("long").alias("n_valid"), F.count_if(~ok | F.col("score").isNull()).cast("long").alias("n_invalid"),
        F.min(s).alias("min_score"), F.max(s).alias("max_score"), F.avg(s).alias("mean_score"),
        F.stddev_pop(s).alias("std_score"))


def median_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 1 strictly above each version's median score; class counts and accuracy."""
    s = scored_set(spark, data_dir)
    med = s.groupBy("model_version").agg(F.median("score").alias("median"))
    pred = s.join(med, "model_version").withColumn("_p", (F.col("score") > F.col("median")).cast("int"))
    return pred.groupBy("model_version").agg(
        F.first("median").alias("median"), F.count_if(F.col("_p") == 1).cast("long").alias("predicted_1"),
        F.count_if(F.col("_p") == 0).cast("long").alias("predicted_0"),
        F.avg((F.col("_p") == F.col("label")).cast("double")).alias("accuracy"))


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` thresholded predictions of each version by sample id, with a match flag."""
    t = threshold_scores(spark, data_dir)
    top = M.first_by_key(t, VERSION, [F.col("Sample_ID").asc()], n)
    return top.select("model_version", "Sample_ID", "label", "predicted", "score",
                      (F.col("predicted") == F.col("label")).alias("match"))


SCORED_SET_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY received_at, model_version, Sample_ID, scored_at,
                               coalesce(CASE WHEN isnan(score) THEN NULL ELSE score END, -1.0)) AS copy_no
  FROM score_log),
msg AS (
  SELECT log_id, model_version, Sample_ID, scored_at, CASE WHEN isnan(score) THEN NULL ELSE score END AS score
  FROM numbered WHERE copy_no = 1),
vmsg AS (SELECT * FROM msg WHERE score IS NOT NULL AND score >= 0 AND score <= 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model_version, Sample_ID ORDER BY scored_at DESC, log_id DESC) AS rn,
             count(*) OVER (PARTITION BY model_version, Sample_ID) AS n_messages FROM vmsg),
latest AS (SELECT model_version, Sample_ID, log_id, scored_at, score, n_messages FROM ranked WHERE rn = 1),
outc AS (SELECT DISTINCT Sample_ID, CASE WHEN (CASE WHEN isnan(survival_days) THEN NULL ELSE survival_days END) < 252 THEN 1 ELSE 0 END AS label
      FROM (SELECT DISTINCT * FROM outcome_sheet)),
s AS (SELECT l.model_version, l.Sample_ID, l.score, outc.label FROM latest l JOIN outc USING (Sample_ID))
"""

SCORE_LOG_DEDUP_SQL = SCORED_SET_SQL + """
SELECT model_version, Sample_ID, log_id, scored_at, score, n_messages FROM latest
"""

THRESHOLD_SCORES_SQL = SCORED_SET_SQL + """
SELECT model_version, Sample_ID, score, label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted FROM s
"""

ACCURACY_SQL = SCORED_SET_SQL + """
SELECT model_version, count(*) AS n,
       avg(CASE WHEN (score > 0.5)::INT = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN (score > 0.5)::INT = label THEN 1.0 ELSE 0.0 END) AS error
FROM s GROUP BY model_version
"""

LOG_LOSS_SQL = SCORED_SET_SQL + """
SELECT model_version, count(*) AS n,
       -avg(label * ln(least(greatest(score, 1e-15), 1 - 1e-15))
            + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15))) AS log_loss
FROM s GROUP BY model_version
"""

CONFUSION_MATRIX_SQL = SCORED_SET_SQL + """
, cells AS (SELECT DISTINCT s.model_version, a.l AS label, p.p AS predicted
            FROM s, (VALUES (0), (1)) a(l), (VALUES (0), (1)) p(p))
SELECT c.model_version, c.label, c.predicted,
       count(s.Sample_ID) AS n
FROM cells c LEFT JOIN s ON s.model_version = c.model_version AND s.label = c.label
                        AND (s.score > 0.5)::INT = c.predicted
GROUP BY c.model_version, c.label, c.predicted
"""

ROC_AUC_SQL = SCORED_SET_SQL + """
, g AS (SELECT model_version, score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY model_version, score),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC) AS cum_pos FROM g)
SELECT model_version, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (cum_pos - pos + pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY model_version
"""

AVERAGE_PRECISION_SQL = SCORED_SET_SQL + """
, g AS (SELECT model_version, score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY model_version, score),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY model_version ORDER BY score DESC) AS fp FROM g)
SELECT model_version, sum(pos)::BIGINT AS positives,
       CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS ap
FROM c GROUP BY model_version
"""

ROC_CURVE_SQL = SCORED_SET_SQL + """
, g AS (SELECT model_version, score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY model_version, score),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             row_number() OVER w AS idx, count(*) OVER (PARTITION BY model_version) AS d,
             sum(pos) OVER (PARTITION BY model_version) AS p_tot, sum(neg) OVER (PARTITION BY model_version) AS n_tot
      FROM g WINDOW w AS (PARTITION BY model_version ORDER BY score DESC)),
n AS (SELECT *, lag(tp) OVER w AS ptp, lag(fp) OVER w AS pfp, lead(tp) OVER w AS ntp, lead(fp) OVER w AS nfp
      FROM c WINDOW w AS (PARTITION BY model_version ORDER BY score DESC)),
k AS (SELECT * FROM n WHERE p_tot > 0 AND n_tot > 0
      AND (idx = 1 OR idx = d OR NOT (2 * fp = pfp + nfp AND 2 * tp = ptp + ntp)))
SELECT model_version, 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
FROM k GROUP BY model_version
UNION ALL
SELECT model_version, row_number() OVER (PARTITION BY model_version ORDER BY score DESC) AS point,
       score AS threshold, fp / n_tot AS fpr, tp / p_tot AS tpr
FROM k
"""

PR_CURVE_SQL = SCORED_SET_SQL + """
, g AS (SELECT model_version, score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY model_version, score),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             row_number() OVER (PARTITION BY model_version ORDER BY score ASC) AS point,
             count(*) OVER (PARTITION BY model_version) AS d, sum(pos) OVER (PARTITION BY model_version) AS p_tot
      FROM g WINDOW w AS (PARTITION BY model_version ORDER BY score DESC))
SELECT model_version, point, score AS threshold, tp / (tp + fp) AS precision, tp / p_tot AS recall
FROM c WHERE p_tot > 0
UNION ALL
SELECT model_version, max(d) + 1, NULL::DOUBLE, 1.0, 0.0 FROM c WHERE p_tot > 0 GROUP BY model_version
"""

CLASS_REPORT_SQL = SCORED_SET_SQL + """
, t AS (SELECT model_version, label, (score > 0.5)::INT AS pred FROM s),
k AS (SELECT model_version, cls,
             count(*) FILTER (WHERE pred = cls AND label = cls) AS tp,
             count(*) FILTER (WHERE pred = cls) AS npred,
             count(*) FILTER (WHERE label = cls) AS support
      FROM t, (VALUES (0), (1)) c(cls) GROUP BY model_version, cls),
mc AS (SELECT model_version, cls::VARCHAR AS class_name,
             coalesce(CASE WHEN npred > 0 THEN tp / npred END, 0.0) AS precision,
             coalesce(CASE WHEN support > 0 THEN tp / support END, 0.0) AS recall, support FROM k),
f AS (SELECT *, coalesce(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END, 0.0) AS f1 FROM mc)
SELECT model_version, class_name, precision, recall, f1, support FROM f
UNION ALL
SELECT model_version, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
       coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0),
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), sum(support)
FROM f GROUP BY model_version
"""

EVALUATE_SCORE_LOG_SQL = SCORED_SET_SQL + """
, g AS (SELECT model_version, score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY model_version, score),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM g
      WINDOW w AS (PARTITION BY model_version ORDER BY score DESC)),
r AS (SELECT model_version,
             CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos + pos / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc,
             CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS average_precision
      FROM c GROUP BY model_version),
b AS (SELECT model_version, count(*) AS n, sum(label)::BIGINT AS positives,
             avg(CASE WHEN (score > 0.5)::INT = label THEN 1.0 ELSE 0.0 END) AS accuracy,
             -avg(label * ln(least(greatest(score, 1e-15), 1 - 1e-15))
                  + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15))) AS log_loss
      FROM s GROUP BY model_version)
SELECT b.*, r.roc_auc, r.average_precision FROM b JOIN r USING (model_version)
"""

SCORE_SUMMARY_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY received_at, model_version, Sample_ID, scored_at,
                               coalesce(CASE WHEN isnan(score) THEN NULL ELSE score END, -1.0)) AS copy_no
  FROM score_log),
m AS (SELECT log_id, model_version, CASE WHEN isnan(score) THEN NULL ELSE score END AS score
      FROM numbered WHERE copy_no = 1),
v AS (SELECT *, score IS NOT NULL AND score >= 0 AND score <= 1 AS ok FROM m)
SELECT model_version, count(*) FILTER (WHERE ok) AS n_valid, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS n_invalid,
       min(score) FILTER (WHERE ok) AS min_score, max(score) FILTER (WHERE ok) AS max_score,
       avg(score) FILTER (WHERE ok) AS mean_score, stddev_pop(score) FILTER (WHERE ok) AS std_score
FROM v GROUP BY model_version
"""

MEDIAN_THRESHOLD_SQL = SCORED_SET_SQL + """
, med AS (SELECT model_version, quantile_cont(score, 0.5) AS median FROM s GROUP BY model_version)
SELECT s.model_version, any_value(med.median) AS median,
       count(*) FILTER (WHERE s.score > med.median) AS predicted_1,
       count(*) FILTER (WHERE NOT (s.score > med.median)) AS predicted_0,
       avg(CASE WHEN (s.score > med.median)::INT = s.label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s JOIN med USING (model_version) GROUP BY s.model_version
"""

PREDICTION_PREVIEW_SQL = SCORED_SET_SQL + """
, t AS (SELECT *, (score > 0.5)::INT AS predicted,
               row_number() OVER (PARTITION BY model_version ORDER BY Sample_ID) AS rn FROM s)
SELECT model_version, Sample_ID, label, predicted, score, predicted = label AS "match" FROM t WHERE rn <= 20
"""
