"""Model jobs on the binding-site cohort and the splits of the joined cohort.

The site model: the site cohort is split by a class-balanced holdout (a
quarter, seed 42); its predictors are the variance-screened site features,
filled with training medians and flagged where missing; the boosted model is
class-weighted by negatives / positives of the training rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import models as MD
from cohortlab.operators import selection as S
from cohortlab.operators import splits as SP
from cohortlab.plans import cohort_jobs, site_jobs
from cohortlab.session import work_dir

SEED = 42
HOLDOUT = 0.25
# Inverse penalty strengths searched by the elastic-net model: ten log-spaced values from 1e-4 to 1e4.
INVERSE_STRENGTHS = [float(c) for c in np.logspace(-4, 4, 10)]
# Mixing ratios (share of L1 in the penalty) searched by the elastic-net model.
L1_RATIOS = [0.1, 0.5, 0.9]


@dataclass
class SiteModelData:
    rows: DataFrame        # site cohort with ``split``
    train: DataFrame
    test: DataFrame
    spec: MD.FeatureSpec
    cohort: site_jobs.SiteCohort


def site_model_data(spark: SparkSession, data_dir: str, seed: int = SEED) -> SiteModelData:
    c = site_jobs.site_cohort(spark, data_dir)
    rows = SP.stratified_holdout(c.rows, HOLDOUT, seed).checkpoint(eager=True)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    return SiteModelData(rows, train, test, MD.feature_spec(train, c.features), c)


def fitted_site_model(spark: SparkSession, data_dir: str, params: MD.BoostParams | None = None):
    d = site_model_data(spark, data_dir)
    model = MD.fit_boosted(d.train, d.spec, params or MD.BoostParams())
    return d, model


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted boosted trees (rate 0.03, depth 3, subsample 0.8, 100 rounds): one row per tree."""
    _, model = fitted_site_model(spark, data_dir)
    return spark.createDataFrame(MD.tree_table(model), "tree int, tree_weight double, n_leaves int")


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows scored by the site model: probability of non-response and predicted class."""
    d, model = fitted_site_model(spark, data_dir)
    s = MD.score(model, d.test, ["Sample_ID", "label"])
    return s.select("Sample_ID", "label", "score", (F.col("score") > 0.5).cast("int").alias("predicted"))


def tree_importance(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten features with the largest split-gain importance (normalised to sum 1)."""
    d, model = fitted_site_model(spark, data_dir)
    imp = sorted([(f, v) for f, v in MD.importances(model, d.spec) if v > 0], key=lambda t: (-t[1], t[0]))[:top]
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(imp)],
                                 "feature string, importance double, rank int")


def leaf_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct leaves of the first tree and distinct leaf vectors over the training rows."""
    d, model = fitted_site_model(spark, data_dir)
    return MD.leaf_patterns(model, d.train)


def run_model_path(root: str, experiment: str, selector: str, seed: int, version: str) -> str:
    """One folder per run, so runs never overwrite each other."""
    return f"{root}/models/version={version}/experiment={experiment}/selector={selector}/seed={seed}"


def save_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the site model to its run path, reload it and rescore the holdout."""
    d, model = fitted_site_model(spark, data_dir)
    path = run_model_path(out_dir or work_dir(spark, "save_model"), "site_model", "none", SEED, "v1")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    before = MD.score(model, d.test, ["Sample_ID"]).withColumnRenamed("score", "score_before")
    after = MD.score(again, d.test, ["Sample_ID"]).withColumnRenamed("score", "score_after")
    return before.join(after, "Sample_ID")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill and missing count of each numeric site column over the cycle-1 training rows."""
    from cohortlab.sources.tables import read_table
    s = (read_table(spark, data_dir, "site_features").distinct()
         .where((F.col("time_point") == 1) & (F.col("tumor_fraction") >= 0.03)))
    numeric = [c for c in s.columns if c not in ("Sample_ID", "time_point")]
    return MD.fit_fills(s, numeric).select("feature", "n_rows", "n_missing", "fill", "has_flag")


def _filled_cohort(spark: SparkSession, data_dir: str):
    """The site cohort with its site features filled by their medians over all its rows (no flags)."""
    c = site_jobs.site_cohort(spark, data_dir)
    fitted = MD.feature_spec(c.rows, c.features)
    return c, MD.FeatureSpec(c.features, [], fitted.fills, [])


def logistic_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic baseline (inverse strength 1, intercept free) on median-filled site features."""
    c, spec = _filled_cohort(spark, data_dir)
    model = MD.fit_logistic(c.rows, spec, 1.0, 0.0, c.n)
    coefs = MD.coefficients(model, spec)
    named = sorted([t for t in coefs if t[0] != "(intercept)"], key=lambda t: (-abs(t[1]), t[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(named)] + [("(intercept)", coefs[-1][1], None)]
    return spark.createDataFrame(rows, "feature string, coefficient double, abs_rank int")


def coefficient_importance(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top ten L2 logistic coefficients by absolute size, with direction."""
    l2 = logistic_l2(spark, data_dir).where(F.col("abs_rank").isNotNull() & (F.col("abs_rank") <= top))
    direction = F.when(F.col("coefficient") > 0, "up").when(F.col("coefficient") < 0, "down").otherwise("none")
    return l2.select("feature", "coefficient", F.abs("coefficient").alias("abs_coefficient"),
                     direction.alias("direction"), F.col("abs_rank").alias("rank"))


def tune_elastic_net(train: DataFrame, spec: MD.FeatureSpec, seed: int = SEED, k: int = 3):
    """3-fold stratified CV over mixing ratio x inverse strength, by mean accuracy; refit on all rows.

    Fits run concurrently (``parallelism``); each grid point's penalty is
    1 / (C n) with n the mean fold-training size.  Returns the refitted
    model, the grid with mean accuracies and the chosen point.
    """
    spark = train.sparkSession
    folded = SP.stratified_folds(train, k, seed).withColumn("fold", (F.col("fold") - 1).cast("int"))
    folded = MD.with_weights(folded, 1.0).drop("weight").checkpoint(eager=True)
    n = folded.count()
    n_fit = n * (k - 1) / k
    stages = MD.prepare_stages(spec)
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    lr = LogisticRegression(labelCol="label", featuresCol="features", standardization=False, maxIter=500, tol=1e-8)
    grid_points = [(l1, c) for l1 in L1_RATIOS for c in INVERSE_STRENGTHS]
    grid = (ParamGridBuilder().addGrid(lr.elasticNetParam, L1_RATIOS)
            .addGrid(lr.regParam, [1.0 / (c * n_fit) for c in INVERSE_STRENGTHS]).build())
    cv = CrossValidator(estimator=Pipeline(stages=stages + [lr]), estimatorParamMaps=grid,
                        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"), foldCol="fold",
                        parallelism=8, seed=seed)
    cvm = cv.fit(folded)
    metrics = list(cvm.avgMetrics)
    best = max(range(len(grid)), key=lambda i: (metrics[i], -i))
    l1 = grid[best][lr.elasticNetParam]
    c = INVERSE_STRENGTHS[[abs(1.0 / (x * n_fit) - grid[best][lr.regParam]) for x in INVERSE_STRENGTHS].index(
        min(abs(1.0 / (x * n_fit) - grid[best][lr.regParam]) for x in INVERSE_STRENGTHS))]
    table = [(p[lr.elasticNetParam], INVERSE_STRENGTHS[i % len(INVERSE_STRENGTHS)], float(m))
             for i, (p, m) in enumerate(zip(grid, metrics))]
    model = MD.fit_logistic(folded.drop("fold"), spec, c, l1, n)
    return model, table, (l1, c)


def logistic_elastic_net(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Elastic-net logistic model tuned by CV on the training split; scores for every sample."""
    d = site_model_data(spark, data_dir)
    spec = replace(d.spec, flagged=[])  # missing values are filled, not flagged
    model, table, _ = tune_elastic_net(d.train, spec)
    out = out_dir or work_dir(spark, "logistic_elastic_net")
    spark.createDataFrame(table, "l1_ratio double, inverse_strength double, mean_accuracy double") \
        .write.mode("overwrite").parquet(f"{out}/grid")
    spark.createDataFrame(MD.coefficients(model, spec), "feature string, coefficient double") \
        .write.mode("overwrite").parquet(f"{out}/coefficients")
    return MD.score(model, d.rows, ["Sample_ID", "split", "label"])


def select_by_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top fifth of site features by absolute coefficient of the CV-tuned elastic-net model."""
    c, spec = _filled_cohort(spark, data_dir)
    model, _, _ = tune_elastic_net(c.rows, spec)
    coefs = [t for t in MD.coefficients(model, spec) if t[0] != "(intercept)"]
    order = sorted(coefs, key=lambda t: (-abs(t[1]), t[0]))
    cut = math.ceil(0.2 * len(order))
    return spark.createDataFrame([(f, v, i + 1, i + 1 <= cut) for i, (f, v) in enumerate(order)],
                                 "feature string, coefficient double, rank int, selected boolean")


def multiclass_boosting(spark: SparkSession, data_dir: str, rounds: int = 100, out_dir: str | None = None) -> DataFrame:
    """One-vs-rest boosted trees over treatment-cycle classes; argmax class and its probability.

    Each class model's margin m gives sigmoid(2m); the per-class values are
    normalised to sum to one.  The class models are fitted concurrently.
    """
    c, spec = _filled_cohort(spark, data_dir)
    rows = c.rows.where(F.col("T_cycles").isNotNull())
    classes = sorted(r[0] for r in rows.select("T_cycles").distinct().collect())
    index = {v: i for i, v in enumerate(classes)}
    mapping = F.create_map(*[x for v in classes for x in (F.lit(v), F.lit(float(index[v])))])
    rows = rows.withColumn("_target", mapping[F.col("T_cycles")])
    split = SP.stratified_holdout(rows, HOLDOUT, SEED, label="_target").checkpoint(eager=True)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    from pyspark.ml import Pipeline
    gbt = GBTClassifier(maxIter=rounds, maxDepth=3, stepSize=0.03, subsamplingRate=0.8, seed=SEED)
    ovr = OneVsRest(classifier=gbt, labelCol="_target", featuresCol="features", parallelism=max(1, len(classes)))
    model = Pipeline(stages=MD.prepare_stages(spec) + [ovr]).fit(train)
    raw = model.transform(test).select("Sample_ID", "T_cycles", vector_to_array("rawPrediction").alias("_m"))
    probs = F.transform("_m", lambda m: F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * m)))
    norm = raw.withColumn("_p", probs).withColumn("_s", F.aggregate("_p", F.lit(0.0), lambda a, x: a + x)) \
        .withColumn("_p", F.transform("_p", lambda x: x / F.col("_s")))
    best = (F.array_position("_p", F.array_max("_p")) - 1).cast("int")
    codes = F.array(*[F.lit(int(v)) for v in classes])
    out = norm.select("Sample_ID", F.col("T_cycles").alias("actual"), F.element_at(codes, best + 1).alias("predicted"),
                      F.array_max("_p").alias("probability"), "_p")
    out = out.checkpoint(eager=True)
    side = out_dir or work_dir(spark, "multiclass_boosting")
    truth_p = F.element_at("_p", F.array_position(codes, F.col("actual")).cast("int"))
    out.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"),
            (-F.avg(F.log(F.greatest(truth_p, F.lit(1e-15))))).alias("log_loss")) \
        .write.mode("overwrite").parquet(f"{side}/metrics")
    grid = spark.createDataFrame([(int(a), int(p)) for a in classes for p in classes], "actual int, predicted int")
    counts = out.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    grid.join(counts, ["actual", "predicted"], "left").fillna(0, ["n"]) \
        .write.mode("overwrite").parquet(f"{side}/confusion_matrix")
    return out.drop("_p")


def _joined_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_jobs.join_cohort(spark, data_dir).select("Sample_ID", "label").checkpoint(eager=True)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced quarter holdout of the joined cohort (seed 42)."""
    return SP.stratified_holdout(_joined_labels(spark, data_dir), HOLDOUT, SEED)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Class-balanced folds 1..k of the holdout's training rows."""
    train = stratified_holdout(spark, data_dir).where("split = 'train'").drop("split")
    return SP.stratified_folds(train, k, SEED).select("Sample_ID", "label", "fold")


def shuffled_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Shuffled folds 1..k of the holdout's training rows, without regard to class."""
    train = stratified_holdout(spark, data_dir).where("split = 'train'").drop("split")
    return SP.shuffled_folds(train, k, SEED).select("Sample_ID", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class weight per experiment cohort."""
    b = cohort_jobs.build(spark, data_dir)
    return SP.class_weights(b.members, ["experiment"])
