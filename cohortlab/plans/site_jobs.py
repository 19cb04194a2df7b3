"""Jobs on the binding-site cohort: group comparisons and feature selectors.

The site cohort joins distinct outcome rows (tumour fraction at least 0.03)
to distinct cycle-1 binding-site rows (tumour fraction at least 0.03); a
sample with more than one such site row is left out.  Its group is the
survival cutoff label (under 252 days: non-responder, label 1).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import boruta as BO
from cohortlab.operators import elimination as EL
from cohortlab.operators import labels as L
from cohortlab.operators import selection as S
from cohortlab.operators import stats as ST
from cohortlab.session import work_dir
from cohortlab.sources.tables import read_table

SITE_KEYS = ("Sample_ID", "time_point", "tumor_fraction")
TFX_CUTOFF = 0.03


@dataclass
class SiteCohort:
    rows: DataFrame          # Sample_ID, TFx_C1, T_cycles, group, label, tumor_fraction, <features>
    named: list[str]         # every site feature column (not time point or tumour fraction)
    features: list[str]      # named features that hold at least one value
    n: int                   # samples


def site_cohort(spark: SparkSession, data_dir: str, cache: bool = True) -> SiteCohort:
    sheet = (read_table(spark, data_dir, "outcome_sheet").distinct()
             .where(F.col("TFx_C1") >= TFX_CUTOFF))
    sites = (read_table(spark, data_dir, "site_features").distinct()
             .where((F.col("time_point") == 1) & (F.col("tumor_fraction") >= TFX_CUTOFF)))
    reps = sites.groupBy("Sample_ID").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sites = sites.join(reps.select("Sample_ID"), "Sample_ID", "left_anti")
    named = [c for c in sites.columns if c not in SITE_KEYS]
    g = L.by_cutoff(F.col("survival_days"), L.SURVIVAL_CUTOFF_DAYS)
    rows = sheet.select("Sample_ID", "TFx_C1", "T_cycles", g.alias("group"), L.encode(g).alias("label")) \
        .join(sites.select("Sample_ID", "tumor_fraction", *named), "Sample_ID")
    if cache:
        rows = rows.checkpoint(eager=True)
    features = S.present_features(rows, named)
    return SiteCohort(rows, named, features, rows.count())


def _long(c: SiteCohort, features: list[str] | None = None) -> DataFrame:
    long = ST.to_long(c.rows, ["Sample_ID", "TFx_C1", "group"], features or c.named)
    return long.withColumnRenamed("TFx_C1", "x").withColumnRenamed("group", "g")


def ancova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site feature: ANCOVA F for the responder group adjusted for TFx_C1, and its p value."""
    return ST.ancova(_long(site_cohort(spark, data_dir)))


def fdr_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benjamini-Hochberg adjustment of the site ANCOVA p values."""
    return ST.fdr_adjust(ancova(spark, data_dir))


def group_means(spark: SparkSession, data_dir: str, max_p: float = 0.1) -> DataFrame:
    """Plain and adjusted group means of features with ANCOVA p at most ``max_p``."""
    c = site_cohort(spark, data_dir)
    long = _long(c)
    tests = ST.ancova(long).where(F.col("p") <= max_p).select("feature")
    return ST.group_means(long.join(tests, "feature", "left_semi")).withColumnRenamed("g", "group")


def group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics per significant feature and responder group."""
    c = site_cohort(spark, data_dir)
    long = _long(c)
    sig = ST.fdr_adjust(ST.ancova(long)).where("significant").select("feature")
    cc = long.where(F.col("x").isNotNull() & F.col("value").isNotNull()).join(sig, "feature", "left_semi")
    return ST.box_stats(cc).withColumnRenamed("g", "group")


def significance_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """ANCOVA, FDR and plain group means per site feature; box statistics of significant ones are written."""
    c = site_cohort(spark, data_dir)
    long = _long(c).checkpoint(eager=True)
    tests = ST.ancova(long)
    adj = ST.fdr_adjust(tests).select("feature", "p_adj", "significant")
    cc = long.where(F.col("x").isNotNull() & F.col("value").isNotNull())
    means = cc.groupBy("feature").agg(
        F.avg(F.when(F.col("g") == L.NON_RESPONDER, F.col("value"))).alias("mean_nonresp"),
        F.avg(F.when(F.col("g") == L.RESPONDER, F.col("value"))).alias("mean_resp"))
    report = tests.join(adj, "feature").join(means, "feature").select(
        "feature", "n", "f_stat", "p", "p_adj", "significant", "mean_nonresp", "mean_resp").checkpoint(eager=True)
    box = ST.box_stats(cc.join(report.where("significant").select("feature"), "feature", "left_semi"))
    box.withColumnRenamed("g", "group").write.mode("overwrite").parquet(
        f"{out_dir or work_dir(spark, 'significance_report')}/box_statistics")
    return report


def select_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    c = site_cohort(spark, data_dir)
    return S.by_variance(c.rows, c.features, c.n)


def residualize(spark: SparkSession, data_dir: str) -> DataFrame:
    c = site_cohort(spark, data_dir)
    return S.residuals(c.rows, c.features)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    c = site_cohort(spark, data_dir)
    return S.pca_loadings(c.rows, c.features)


def select_by_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    c = site_cohort(spark, data_dir)
    return S.by_pca(c.rows, c.features)


def select_by_mrmr(spark: SparkSession, data_dir: str) -> DataFrame:
    c = site_cohort(spark, data_dir)
    return S.by_mrmr(c.rows, c.features)


def select_by_boruta(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Boruta shadow-feature selection over the site cohort (median-filled features, alpha 0.1, 200 rounds)."""
    c = site_cohort(spark, data_dir)
    rows = S.fill_medians(c.rows.select("Sample_ID", "label", *c.features), c.features)
    return BO.by_boruta(rows, c.features, seed=seed)


def select_by_elimination(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Recursive elimination with a linear model over the site cohort, size chosen by 5-fold CV AUC."""
    c = site_cohort(spark, data_dir)
    rows = S.fill_medians(c.rows.select("Sample_ID", "label", *c.features), c.features)
    return EL.by_elimination(rows, c.features, folds=5, seed=seed)


SITE_COHORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM outcome_sheet),
oc AS (SELECT Sample_ID, CASE WHEN isnan(TFx_C1) THEN NULL ELSE TFx_C1 END AS TFx_C1,
              CASE WHEN (CASE WHEN isnan(survival_days) THEN NULL ELSE survival_days END) < 252 THEN 1 ELSE 0 END AS label
       FROM o WHERE (CASE WHEN isnan(TFx_C1) THEN NULL ELSE TFx_C1 END) >= 0.03),
s AS (SELECT DISTINCT * FROM site_features
      WHERE time_point = 1 AND (CASE WHEN isnan(tumor_fraction) THEN NULL ELSE tumor_fraction END) >= 0.03),
su AS (SELECT * FROM s WHERE Sample_ID IN (SELECT Sample_ID FROM s GROUP BY Sample_ID HAVING count(*) = 1)),
cohort AS (SELECT oc.Sample_ID, oc.label, su.* EXCLUDE (Sample_ID, time_point, tumor_fraction)
           FROM oc JOIN su USING (Sample_ID)),
long AS (FROM (SELECT Sample_ID, label, CAST(COLUMNS(* EXCLUDE (Sample_ID, label)) AS DOUBLE) FROM cohort)
         UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (Sample_ID, label))))),
vals AS (SELECT Sample_ID, label, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM long)
"""

SELECT_BY_VARIANCE_SQL = SITE_COHORT_SQL + """,
present AS (SELECT feature, var_pop(value) AS variance FROM vals GROUP BY feature HAVING count(value) > 0),
np AS (SELECT (SELECT count(*) FROM cohort) AS n, (SELECT count(*) FROM present) AS p)
SELECT feature, variance, rank, CASE WHEN np.p < np.n / 2.0 THEN true ELSE rank <= ceil(0.2 * np.p) END AS selected
FROM (SELECT *, row_number() OVER (ORDER BY variance DESC NULLS LAST, feature) AS rank FROM present), np
"""

RESIDUALIZE_SQL = SITE_COHORT_SQL + """,
present AS (SELECT feature FROM vals GROUP BY feature HAVING count(value) > 0),
fit AS (SELECT feature, regr_slope(label, value) AS slope,
               coalesce(regr_intercept(label, value), avg(label)) AS intercept
        FROM vals WHERE value IS NOT NULL GROUP BY feature)
SELECT v.feature, v.Sample_ID, f.slope, f.intercept,
       f.intercept + coalesce(f.slope, 0) * v.value - v.label AS residual
FROM vals v JOIN fit f USING (feature)
WHERE v.value IS NOT NULL AND v.feature IN (SELECT feature FROM present)
"""
