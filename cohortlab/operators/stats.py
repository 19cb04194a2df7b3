"""Per-feature statistics on the long layout ``(Sample_ID, feature, value, ...)``.

One ``groupBy("feature", ...)`` replaces a loop over columns: every test runs
for all features in one job, and partial aggregation keeps each feature's
rows spread over the map tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_long(df: DataFrame, ids: list[str], features: list[str], name: str = "feature",
            value: str = "value") -> DataFrame:
    """Wide to long: one row per id and feature (nulls kept)."""
    return df.select(*ids, *[F.col(f).cast("double").alias(f) for f in features]) \
        .unpivot(ids, features, name, value)


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(F(d1, d2) > f), from the regularized incomplete beta function of the JVM's math library.

    P = I_x(d2/2, d1/2) with x = d2 / (d2 + d1 f).  ``reflect`` fails on null
    arguments, so the call is guarded.
    """
    x = d2 / (d2 + d1 * f)
    call = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                           x.cast("double"), (d2 / 2.0).cast("double"), (d1 / 2.0).cast("double"))
    ok = f.isNotNull() & d1.isNotNull() & d2.isNotNull() & (d1 > 0) & (d2 > 0) & (f >= 0)
    return F.when(ok, call.cast("double"))


def ancova(long: DataFrame, x: str = "x", y: str = "value", group: str = "g",
           feature: str = "feature") -> DataFrame:
    """Group effect on y adjusted for covariate x, per feature, over complete cases.

    SSE = Syy - Sxy^2/Sxx; the full model pools within-group sums over groups,
    the reduced model uses overall sums.  F = ((SSE_red - SSE_full)/d1) /
    (SSE_full/d2) with d1 = groups - 1 and d2 = n - groups - 1.  Rows: features
    with at least two groups and d2 >= 1.
    """
    cc = long.where(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(group).isNotNull())
    within = cc.groupBy(feature, group).agg(
        F.count(F.lit(1)).alias("n_g"), F.regr_sxx(F.col(y), F.col(x)).alias("sxx_g"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy_g"), F.regr_syy(F.col(y), F.col(x)).alias("syy_g"))
    pooled = within.groupBy(feature).agg(
        F.count(F.lit(1)).alias("groups"), F.sum("sxx_g").alias("wxx"), F.sum("sxy_g").alias("wxy"),
        F.sum("syy_g").alias("wyy"))
    overall = cc.groupBy(feature).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"), F.regr_syy(F.col(y), F.col(x)).alias("syy"))
    t = pooled.join(overall, feature)
    sse_full = F.col("wyy") - F.try_divide(F.col("wxy") * F.col("wxy"), F.col("wxx"))
    sse_red = F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx"))
    d1 = (F.col("groups") - 1).cast("int")
    d2 = (F.col("n") - F.col("groups") - 1).cast("int")
    t = t.select(feature, "n", d1.alias("d1"), d2.alias("d2"), sse_full.alias("_full"), sse_red.alias("_red"))
    t = t.where((F.col("d1") >= 1) & (F.col("d2") >= 1))
    fstat = F.try_divide((F.col("_red") - F.col("_full")) / F.col("d1"), F.col("_full") / F.col("d2"))
    t = t.withColumn("f_stat", fstat)
    return t.select(feature, "n", "d1", "d2", "f_stat",
                    f_upper_tail(F.col("f_stat"), F.col("d1").cast("double"), F.col("d2").cast("double")).alias("p"))


def fdr_adjust(tests: DataFrame, p: str = "p", feature: str = "feature", alpha: float = 0.05) -> DataFrame:
    """Benjamini-Hochberg adjusted p values; one row per test.

    The input has one row per tested feature, so the ranking window covers
    the feature list, not the samples.
    """
    order = Window.orderBy(F.col(p).asc_nulls_last(), F.col(feature))
    ranked = tests.withColumn("rank", F.row_number().over(order)).withColumn("_m", F.count(F.lit(1)).over(
        Window.partitionBy()))
    raw = F.least(F.lit(1.0), F.col(p) * F.col("_m") / F.col("rank"))
    later = Window.orderBy(F.col("rank").desc()).rowsBetween(Window.unboundedPreceding, 0)
    adj = ranked.withColumn("p_adj", F.min(raw).over(later))
    return adj.select(feature, p, F.col("rank").cast("int").alias("rank"), "p_adj",
                      (F.col("p_adj") <= alpha).alias("significant"))


def group_means(long: DataFrame, x: str = "x", y: str = "value", group: str = "g",
                feature: str = "feature") -> DataFrame:
    """Plain and covariate-adjusted means per feature and group over complete cases.

    adjusted = mean_y(g) - b * (mean_x(g) - mean_x), with b the pooled within-group slope.
    """
    cc = long.where(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(group).isNotNull())
    g = cc.groupBy(feature, group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"), F.avg(x).alias("mean_x"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx_g"), F.regr_sxy(F.col(y), F.col(x)).alias("sxy_g"))
    o = cc.groupBy(feature).agg(F.avg(x).alias("grand_x"))
    w = Window.partitionBy(feature)
    b = F.try_divide(F.sum("sxy_g").over(w), F.sum("sxx_g").over(w))
    return (g.join(o, feature)
            .withColumn("_b", b)
            .select(feature, group, "n", "mean",
                    (F.col("mean") - F.col("_b") * (F.col("mean_x") - F.col("grand_x"))).alias("adjusted_mean")))


def box_stats(long: DataFrame, y: str = "value", group: str = "g", feature: str = "feature") -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and maximum per feature and group (exact, interpolated quartiles)."""
    v = long.where(F.col(y).isNotNull())
    q = v.groupBy(feature, group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col(y), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max(y).alias("max_value"))
    q = q.select(feature, group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"), "max_value")
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    w = v.join(q.select(feature, group, lo.alias("_lo"), hi.alias("_hi")), [feature, group]).groupBy(feature, group).agg(
        F.min(F.when(F.col(y) >= F.col("_lo"), F.col(y))).alias("whisker_low"),
        F.max(F.when(F.col(y) <= F.col("_hi"), F.col(y))).alias("whisker_high"))
    return q.join(w, [feature, group]).select(feature, group, "n", "q1", "median", "q3", "whisker_low",
                                              "whisker_high", "max_value")


def keep_all_or_top_fifth(n_samples: int, n_features: int) -> int | None:
    """Rank cut of the variance screen: None keeps all (p < n/2), else ceil(0.2 p)."""
    if n_features < n_samples / 2:
        return None
    return math.ceil(0.2 * n_features)
