"""Binary classification metrics as grouped Spark aggregates.

Input rows are ``(keys..., label, score)`` with label 1 the positive class
(non-responder).  Every metric takes grouping keys, so one job evaluates all
model versions, runs or folds at once.  Ranking metrics first collapse rows to
distinct scores per group (partial aggregation, so tied scores never gather in
one task), then take running counts with bucketed windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.ranking import running_sums

LOG_CLIP = 1e-15


def threshold(score, t: float = 0.5):
    """Predicted class: 1 when the score is strictly above ``t``."""
    return (score > F.lit(t)).cast("int")


def accuracy(df: DataFrame, keys: list[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    acc = F.avg((F.col(label) == F.col(predicted)).cast("double"))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), acc.alias("accuracy")) \
        .withColumn("error", F.lit(1.0) - F.col("accuracy"))


def log_loss(df: DataFrame, keys: list[str], label: str = "label", score: str = "score") -> DataFrame:
    s = F.least(F.greatest(F.col(score), F.lit(LOG_CLIP)), F.lit(1 - LOG_CLIP))
    y = F.col(label).cast("double")
    ll = -F.avg(y * F.log(s) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - s))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), ll.alias("log_loss"))


def confusion_matrix(df: DataFrame, keys: list[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Counts per (keys, label, predicted), every cell of the 2 x 2 grid present."""
    counts = df.groupBy(*keys).agg(*[
        F.count_if((F.col(label) == a) & (F.col(predicted) == p)).alias(f"_c{a}{p}") for a in (0, 1) for p in (0, 1)])
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(p).alias("predicted"), F.col(f"_c{a}{p}").alias("n"))
                      for a in (0, 1) for p in (0, 1)])
    return counts.select(*keys, F.explode(cells).alias("_x")).select(*keys, "_x.label", "_x.predicted", "_x.n")


def class_report(df: DataFrame, keys: list[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and support-weighted averages."""
    c = df.groupBy(*keys).agg(*[
        F.count_if((F.col(label) == a) & (F.col(predicted) == p)).alias(f"c{a}{p}") for a in (0, 1) for p in (0, 1)])

    def z(x):
        return F.coalesce(x, F.lit(0.0))

    per_class = []
    for k in (0, 1):
        other = 1 - k
        tp, fp, fn = F.col(f"c{k}{k}"), F.col(f"c{other}{k}"), F.col(f"c{k}{other}")
        prec = z(F.try_divide(tp.cast("double"), (tp + fp).cast("double")))
        rec = z(F.try_divide(tp.cast("double"), (tp + fn).cast("double")))
        f1 = z(F.try_divide(2 * prec * rec, prec + rec))
        per_class.append((prec, rec, f1, (tp + fn)))
    cols = []
    for k, (p, r, f, s) in enumerate(per_class):
        cols += [p.alias(f"p{k}"), r.alias(f"r{k}"), f.alias(f"f{k}"), s.alias(f"s{k}")]
    wide = c.select(*keys, *cols)
    total = F.col("s0") + F.col("s1")

    def w(m):
        return z(F.try_divide(F.col(f"{m}0") * F.col("s0") + F.col(f"{m}1") * F.col("s1"), total.cast("double")))

    def row(name, p, r, f, sup):
        return F.struct(F.lit(name).alias("class_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        sup.cast("long").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, total),
        row("weighted avg", w("p"), w("r"), w("f"), total),
    )
    return wide.select(*keys, F.explode(rows).alias("_r")).select(
        *keys, "_r.class_name", "_r.precision", "_r.recall", "_r.f1", F.col("_r.support").cast("long").alias("support"))


def score_groups(df: DataFrame, keys: list[str], label: str = "label", score: str = "score",
                 probabilities: bool = False) -> DataFrame:
    """One row per (keys, distinct score) with its positive and negative counts and running counts.

    ``cum_pos``/``cum_neg`` count rows with a score at or above this one;
    ``idx`` numbers the distinct scores 1, 2, ... from the highest.  With
    ``probabilities`` the scores are known to lie in [0, 1].
    """
    g = df.groupBy(*keys, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("neg"),
    ).withColumn("one", F.lit(1).cast("long"))
    r = running_sums(g, keys, "score", ["pos", "neg", "one"], descending=True,
                     bounds=(0.0, 1.0) if probabilities else None)
    return r.withColumnRenamed("cum_one", "idx").drop("one")


def _auc_expr():
    return F.sum(F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0))


def _ap_expr():
    prec = F.col("cum_pos").cast("double") / (F.col("cum_pos") + F.col("cum_neg")).cast("double")
    return F.sum(F.col("pos").cast("double") * prec)


def roc_auc(df: DataFrame, keys: list[str], label: str = "label", score: str = "score",
            probabilities: bool = False) -> DataFrame:
    """Trapezoidal ROC AUC per group: P(score+ > score-) with ties counted one half; null with one class."""
    g = score_groups(df, keys, label, score, probabilities)
    area = g.groupBy(*keys).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                _auc_expr().alias("_a"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_a") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return area.select(*keys, "positives", "negatives", auc.alias("auc"))


def average_precision(df: DataFrame, keys: list[str], label: str = "label", score: str = "score",
                      probabilities: bool = False) -> DataFrame:
    """Step-wise sum over distinct scores (descending) of precision times recall gained; null with no positive."""
    g = score_groups(df, keys, label, score, probabilities)
    agg = g.groupBy(*keys).agg(F.sum("pos").alias("positives"), _ap_expr().alias("_s"))
    ap = F.when(F.col("positives") > 0, F.col("_s") / F.col("positives").cast("double"))
    return agg.select(*keys, "positives", ap.alias("ap"))


def roc_curve(df: DataFrame, keys: list[str], label: str = "label", score: str = "score",
              probabilities: bool = False) -> DataFrame:
    """ROC points per group with both classes: start (0, 0), then each distinct score descending.

    A point whose false- and true-positive counts both equal the mean of its
    neighbours' lies on a straight segment and is dropped; the first and last
    distinct scores are always kept.  ``point`` renumbers kept points.
    The distinct-score table is read three times (totals, neighbours, points),
    so it is checkpointed once rather than recomputed.
    """
    g = score_groups(df, keys, label, score, probabilities).checkpoint(eager=True)
    totals = g.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.max("idx").alias("D"))
    totals = totals.where((F.col("P") > 0) & (F.col("N") > 0))
    nxt = g.select(*keys, (F.col("idx") - 1).alias("idx"), F.col("cum_pos").alias("next_tp"),
                   F.col("cum_neg").alias("next_fp"))
    pts = g.join(totals, keys).join(nxt, keys + ["idx"], "left")
    prev_tp, prev_fp = F.col("cum_pos") - F.col("pos"), F.col("cum_neg") - F.col("neg")
    collinear = ((2 * F.col("cum_neg") == prev_fp + F.col("next_fp"))
                 & (2 * F.col("cum_pos") == prev_tp + F.col("next_tp")))
    keep = (F.col("idx") == 1) | (F.col("idx") == F.col("D")) | ~F.coalesce(collinear, F.lit(False))
    kept = pts.where(keep).withColumn("one", F.lit(1).cast("long"))
    numbered = running_sums(kept, keys, "score", ["one"], descending=True, prefix="point_",
                            bounds=(0.0, 1.0) if probabilities else None)
    curve = numbered.select(*keys, F.col("point_one").cast("int").alias("point"),
                            F.col("score").alias("threshold"),
                            (F.col("cum_neg") / F.col("N")).alias("fpr"), (F.col("cum_pos") / F.col("P")).alias("tpr"))
    start = totals.select(*keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(curve)


def pr_curve(df: DataFrame, keys: list[str], label: str = "label", score: str = "score",
             probabilities: bool = False) -> DataFrame:
    """Precision and recall at each distinct score (ascending), then the point recall 0, precision 1."""
    g = score_groups(df, keys, label, score, probabilities)
    totals = g.groupBy(*keys).agg(F.sum("pos").alias("P"), F.max("idx").alias("D")).where(F.col("P") > 0)
    pts = g.join(totals, keys)
    curve = pts.select(*keys, (F.col("D") - F.col("idx") + 1).cast("int").alias("point"),
                       F.col("score").alias("threshold"),
                       (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                       (F.col("cum_pos") / F.col("P")).alias("recall"))
    end = totals.select(*keys, (F.col("D") + 1).cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return curve.unionByName(end)


def evaluate(df: DataFrame, keys: list[str], label: str = "label", score: str = "score",
             probabilities: bool = True, t: float = 0.5) -> DataFrame:
    """n, positives, accuracy at ``t``, log loss, ROC AUC and average precision per group.

    All six come from one aggregate over the distinct-score groups, so the
    scored rows are read and shuffled once.
    """
    g = score_groups(df, keys, label, score, probabilities)
    s = F.least(F.greatest(F.col("score"), F.lit(LOG_CLIP)), F.lit(1 - LOG_CLIP))
    above = F.col("score") > F.lit(t)
    agg = g.groupBy(*keys).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"), F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.when(above, F.col("pos")).otherwise(F.col("neg"))).alias("_correct"),
        F.sum(F.col("pos") * F.log(s) + F.col("neg") * F.log(F.lit(1.0) - s)).alias("_ll"),
        _auc_expr().alias("_a"), _ap_expr().alias("_ap"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(
        *keys, "n", "positives", (F.col("_correct") / F.col("n")).alias("accuracy"),
        (-F.col("_ll") / F.col("n")).alias("log_loss"),
        F.when(both, F.col("_a") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("_ap") / F.col("positives").cast("double")).alias("average_precision"))


def score_summary(df: DataFrame, keys: list[str], score: str = "score") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(score).alias("count"), F.min(score).alias("min"), F.max(score).alias("max"),
                                 F.avg(score).alias("mean"), F.stddev_pop(score).alias("std"))


def first_by_key(df: DataFrame, keys: list[str], order: list, n: int) -> DataFrame:
    """The first ``n`` rows per group by ``order`` (a top-k report)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
