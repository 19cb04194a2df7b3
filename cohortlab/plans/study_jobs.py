"""The study: nested cross-validation, holdout evaluation, the experiment sweep and its reports.

A run is (experiment, selector, seed).  For each run the experiment's cohort
is split by a class-balanced holdout; nested cross-validation on the training
part (per outer fold: class weights, selector fitted on the fold's training
rows, seeded parameter search by inner CV, refit, scores for the held-out
rows) gives fold results; their consensus parameters refit the model on all
training rows, which then scores the holdout.  Results are written per run
under a version and subversion, so a stopped sweep resumes where it stopped.
"""

from __future__ import annotations

import traceback
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import boosting as B
from cohortlab.operators import boruta as BO
from cohortlab.operators import elimination as EL
from cohortlab.operators import cohort as C
from cohortlab.operators import metrics as M
from cohortlab.operators import models as MD
from cohortlab.operators import selection as S
from cohortlab.operators import splits as SP
from cohortlab.operators import tree_search as TS
from cohortlab.plans import cohort_jobs, model_jobs, site_jobs
from cohortlab.session import checkpoint_root, path_exists, store_dir, work_dir
from cohortlab.sources import results as R

SEEDS = tuple(range(42, 142))


@dataclass
class StudyBudget:
    """Sizes of the search; the defaults are the study's settings."""

    holdout: float = 0.25
    outer_folds: int = 3
    inner_folds: int = 3
    trials: int = 20
    max_rounds: int = 500
    patience: int = 100
    concurrency: int = 8

    def cv(self, seed: int) -> B.CVSettings:
        return B.CVSettings(folds=self.inner_folds, max_rounds=self.max_rounds, patience=self.patience,
                            seed=seed, concurrency=self.concurrency)


@dataclass
class Cohort:
    """An experiment's modelling rows and predictor roles."""

    name: str
    rows: DataFrame                 # Sample_ID, label, predictors
    numeric: list[str]
    categorical: list[str]
    error: str | None = None


def experiment_cohorts(spark: SparkSession, data_dir: str) -> tuple[list[C.Experiment], dict[str, Cohort]]:
    b = cohort_jobs.build(spark, data_dir)
    roles = cohort_jobs.cohort_roles(b)
    out = {}
    for e in b.experiments:
        if e.name in b.errors:
            out[e.name] = Cohort(e.name, None, [], [], b.errors[e.name])
            continue
        mine = [(c, r) for x, c, r, _ in roles if x == e.name]
        numeric = [c for c, r in mine if r == "numeric"]
        categorical = [c for c, r in mine if r == "categorical"]
        rows = b.wide[e.name].select("Sample_ID", "label", *numeric, *categorical)
        out[e.name] = Cohort(e.name, rows, numeric, categorical)
    return b.experiments, out


def site_study_cohort(spark: SparkSession, data_dir: str) -> Cohort:
    c = site_jobs.site_cohort(spark, data_dir)
    return Cohort("site_cohort", c.rows.select("Sample_ID", "label", *c.features), c.features, [])


def select_features(selector: str | None, train: DataFrame, numeric: list[str], seed: int) -> list[str]:
    """Numeric predictors kept by a selector fitted on ``train`` only (categoricals always pass)."""
    if selector in (None, "none"):
        return list(numeric)
    present = S.present_features(train, numeric)
    if not present:
        return []
    if selector == "variable_features":
        t = S.by_variance(train, present)
    elif selector == "absolute_PCA":
        t = S.by_pca(S.fill_medians(train.select("Sample_ID", "label", *present), present), present)
    elif selector == "mrmr":
        t = S.by_mrmr(train, present).withColumn("selected", F.lit(True))
    elif selector == "ElasticNet":
        spec = MD.feature_spec(train, present)
        model, _, _ = model_jobs.tune_elastic_net(train, MD.FeatureSpec(present, [], spec.fills, []), seed)
        coefs = sorted([t for t in MD.coefficients(model, MD.FeatureSpec(present, [], spec.fills, []))
                        if t[0] != "(intercept)"], key=lambda t: (-abs(t[1]), t[0]))
        import math
        return [f for f, _ in coefs[:math.ceil(0.2 * len(coefs))]]
    elif selector == "boruta_rf":
        t = BO.by_boruta(S.fill_medians(train.select("Sample_ID", "label", *present), present), present, seed=seed)
    elif selector == "smv_rfe":
        t = EL.by_elimination(S.fill_medians(train.select("Sample_ID", "label", *present), present), present,
                              folds=5, seed=seed)
    else:
        raise ValueError(f"unknown selector {selector!r}")
    keep = {r["feature"] for r in t.where("selected").collect()}
    return [f for f in present if f in keep]


TUNED = ("learning_rate", "max_depth", "subsample", "min_child_weight", "split_penalty", "colsample")


@dataclass
class NestedResult:
    predictions: DataFrame                  # seed, fold, Sample_ID, label, score
    fold_results: list = field(default_factory=list)   # (fold, parameter, value, text_value, best_round)
    curves: DataFrame | None = None
    selected: list = field(default_factory=list)       # (fold, feature, selected)


def nested_cv(cohort: Cohort, train: DataFrame, selector: str | None, seed: int, budget: StudyBudget) -> NestedResult:
    """Outer stratified folds, side by side; per fold select, tune, refit and score the held-out rows."""
    folded = SP.stratified_folds(train, budget.outer_folds, seed).checkpoint(eager=True)

    def run(f: int) -> tuple:
        fit_rows = folded.where(F.col("fold") != f).drop("fold")
        MD.positive_weight(fit_rows)  # fails where there is no positive sample
        chosen = select_features(selector, fit_rows, cohort.numeric, seed)
        names = TS.predictors(fit_rows, chosen, cohort.categorical)
        trials, curves = B.tune_parameters(fit_rows, names, budget.cv(seed), budget.trials)
        best = next(t for t in trials if t["is_best"])
        model = TS.fit_committee(fit_rows, names, {**best, "rounds": best["best_round"]}, seed)
        scored = model.score(folded.where(F.col("fold") == f), ["fold", "Sample_ID", "label"]).drop("leaves")
        rounds = int(best["best_round"])
        results = [(f, k, float(best[k]), None, rounds) for k in TUNED]
        results += [(f, "stop_metric", None, best["stop_metric"], rounds), (f, "seed", float(seed), None, rounds)]
        return scored, results, curves.withColumn("outer_fold", F.lit(f)), [(f, x, x in {*chosen}) for x in cohort.numeric] + [
            (f, x, True) for x in cohort.categorical]

    scored, results, curves, selected = zip(*B._fit_many([lambda f=f: run(f) for f in range(1, budget.outer_folds + 1)], budget.concurrency), strict=True)
    predictions = reduce(DataFrame.unionByName, scored).select(F.lit(int(seed)).alias("seed"), "fold", "Sample_ID", "label", "score")
    return NestedResult(predictions.checkpoint(eager=True), [*chain(*results)], reduce(DataFrame.unionByName, curves), [*chain(*selected)])


def fold_metrics(predictions: DataFrame) -> dict[str, DataFrame]:
    """Metrics, class report and confusion matrix of each outer fold's held-out predictions."""
    keys, predicted = ["seed", "fold"], predictions.withColumn("predicted", M.threshold(F.col("score")))
    return {"fold_metrics": M.evaluate(predictions, keys), "fold_class_report": M.class_report(predicted, keys),
            "fold_confusion_matrix": M.confusion_matrix(predicted, keys)}


FOLD_SCHEMA = "fold int, parameter string, value double, text_value string, best_round int"


def consensus(spark: SparkSession, fold_rows: list) -> dict:
    table = B.consensus_parameters(spark.createDataFrame(fold_rows, FOLD_SCHEMA)).collect()
    return {r["parameter"]: (r["value"] if r["value"] is not None else r["text_value"]) for r in table}


def run_path(out: str, table: str, version: str, experiment: str, selector: str, seed: int) -> str:
    """Where one run keeps its part of a side table."""
    return f"{out}/{table}/version={version}/experiment={experiment}/selector={selector}/seed={seed}"


STATISTICS_SCHEMA = ("n_trees int, score_count bigint, score_min double, score_max double, score_mean double, score_std double, "
                     "median_accuracy double, leaf_patterns bigint, max_depth int, min_child_weight int, train_accuracy double, n_important int")
SELECTED_SCHEMA = "fold int, feature string, selected boolean"


def training_statistics(model: TS.Committee, train: DataFrame, params: dict) -> DataFrame:
    """One row on a fitted model: the spread of its scores over the training rows, their accuracy, trees, leaves and parameters."""
    scored = model.score(train, ["label"]).checkpoint(eager=True)
    right = lambda limit: F.avg(((F.col("score") > limit).cast("int") == F.col("label")).cast("double"))
    middle = scored.agg(F.median("score").alias("middle"))
    return scored.crossJoin(F.broadcast(middle)).agg(  # one row
        F.lit(model.n_trees).alias("n_trees"), F.count("score").alias("score_count"), F.min("score").alias("score_min"),
        F.max("score").alias("score_max"), F.avg("score").alias("score_mean"), F.stddev_pop("score").alias("score_std"),
        right(F.col("middle")).alias("median_accuracy"), F.count_distinct("leaves").alias("leaf_patterns"),
        F.lit(int(params["max_depth"])).alias("max_depth"), F.lit(int(params["min_child_weight"])).alias("min_child_weight"),
        right(F.lit(0.5)).alias("train_accuracy"), F.lit(int((model.gains > 0).sum())).alias("n_important"))


def holdout_evaluation_run(cohort: Cohort, selector: str | None, seed: int, budget: StudyBudget, out: str,
                           version: str = "v1") -> dict:
    """One run: split, nested CV, consensus refit, holdout scores.

    The consensus parameters also fit a twin on every predictor, which shows
    what the selection is worth.  Writes the model, the predictions, the fold
    results, the features that each fold kept and the model's statistics.
    """
    spark, sel = cohort.rows.sparkSession, selector or "none"
    split = SP.stratified_holdout(cohort.rows, budget.holdout, seed).checkpoint(eager=True)
    train, test = split.where("split = 'train'").drop("split"), split.where("split = 'test'").drop("split")
    nested = nested_cv(cohort, train, selector, seed, budget)
    params = consensus(spark, nested.fold_results)
    params = {**params, "max_depth": int(params["max_depth"]), "rounds": max(1, int(params["num_boost_round"]))}
    fit = lambda features: TS.fit_committee(train, TS.predictors(train, features, cohort.categorical), params, seed)
    final = fit(select_features(selector, train, cohort.numeric, seed))
    twin = final if selector is None else fit(cohort.numeric)
    path = lambda table: run_path(out, table, version, cohort.name, sel, seed)
    final.save(spark, path("models"))
    scored = final.score(test, ["Sample_ID", "label"]).drop("leaves").checkpoint(eager=True)
    run_keys = {"experiment": cohort.name, "selector": sel, "seed": int(seed)}
    keyed = lambda rows: rows.select(*[F.lit(v).alias(k) for k, v in run_keys.items()], *[c for c in rows.columns if c not in run_keys])
    for table, rows in (("holdout_predictions", scored), ("fold_predictions", nested.predictions),
                        ("fold_results", spark.createDataFrame(nested.fold_results, FOLD_SCHEMA)),
                        ("selected_features", spark.createDataFrame(nested.selected, SELECTED_SCHEMA)),
                        ("run_statistics", training_statistics(final, train, params))):
        keyed(rows).write.mode("overwrite").parquet(path(table))
    whole = lambda rows: M.evaluate(rows.withColumn("_k", F.lit(1)), ["_k"]).first()
    ev, twin_ev = whole(scored), None if twin is final else whole(twin.score(test, ["label"]))
    pooled = M.roc_auc(nested.predictions.withColumn("_k", F.lit(1)), ["_k"], probabilities=True).first()
    return {**run_keys, "n_holdout": int(ev["n"]), "n_positive": int(ev["positives"]), "holdout_auc": ev["roc_auc"],
            "holdout_ap": ev["average_precision"], "pooled_cv_auc": pooled["auc"], "all_features_auc": (twin_ev or ev)["roc_auc"]}


HOLDOUT_SCHEMA = ("experiment string, selector string, seed int, n_holdout bigint, n_positive bigint, "
                  "holdout_auc double, holdout_ap double, pooled_cv_auc double")
STORED_RUN_SCHEMA = f"{HOLDOUT_SCHEMA}, all_features_auc double"


def _first_runnable(spark: SparkSession, data_dir: str):
    exps, cohorts = experiment_cohorts(spark, data_dir)
    for e in exps:
        c = cohorts[e.name]
        if c.error is None and all(s in (None,) + C.SELECTORS for s in e.selectors):
            return e, c
    raise ValueError("no experiment can run")


def holdout_evaluation(spark: SparkSession, data_dir: str, budget: StudyBudget | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """One seed of the study for the first runnable experiment and its first selector."""
    e, c = _first_runnable(spark, data_dir)
    row = holdout_evaluation_run(c, e.selectors[0], 42, budget or StudyBudget(),
                                 out_dir or work_dir(spark, "holdout_evaluation"))
    return spark.createDataFrame([tuple(row[k.split()[0]] for k in HOLDOUT_SCHEMA.split(", "))], HOLDOUT_SCHEMA)


def nested_cv_job(spark: SparkSession, data_dir: str, budget: StudyBudget | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Nested CV predictions on the training part of the first runnable experiment's cohort."""
    budget = budget or StudyBudget()
    out = out_dir or work_dir(spark, "nested_cv")
    e, c = _first_runnable(spark, data_dir)
    split = SP.stratified_holdout(c.rows, budget.holdout, 42)
    train = split.where("split = 'train'").drop("split").checkpoint(eager=True)
    res = nested_cv(c, train, e.selectors[0], 42, budget)
    spark.createDataFrame(res.fold_results, FOLD_SCHEMA).write.mode("overwrite").parquet(f"{out}/fold_results")
    res.curves.write.mode("overwrite").parquet(f"{out}/learning_curves")
    for name, table in fold_metrics(res.predictions).items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return res.predictions


def cv_boosting(spark: SparkSession, data_dir: str, budget: StudyBudget | None = None) -> DataFrame:
    """Per-round train/test metrics of 3 shuffled folds on the site model's training rows."""
    budget = budget or StudyBudget()
    d = model_jobs.site_model_data(spark, data_dir)
    return B.cv_boosting(d.train, TS.Predictors(d.spec.numeric), MD.BoostParams(), budget.cv(42))


def learning_curves(spark: SparkSession, data_dir: str, budget: StudyBudget | None = None) -> DataFrame:
    return B.learning_curves(cv_boosting(spark, data_dir, budget))


def best_round(spark: SparkSession, data_dir: str, budget: StudyBudget | None = None) -> DataFrame:
    return B.best_rounds(learning_curves(spark, data_dir, budget))


def tune_parameters(spark: SparkSession, data_dir: str, budget: StudyBudget | None = None) -> DataFrame:
    """Seeded random search over boosted-tree parameters on the site model's training rows."""
    budget = budget or StudyBudget()
    checkpoint_root(spark)
    d = model_jobs.site_model_data(spark, data_dir)
    rows, _ = B.tune_parameters(d.train, TS.Predictors(d.spec.numeric), budget.cv(42), budget.trials)
    return B.trial_table(spark, rows)


def consensus_parameters(spark: SparkSession, data_dir: str, budget: StudyBudget | None = None) -> DataFrame:
    """Consensus of the outer folds' tuned parameters from nested CV on the site cohort."""
    budget = budget or StudyBudget()
    c = site_study_cohort(spark, data_dir)
    split = SP.stratified_holdout(c.rows, budget.holdout, 42)
    train = split.where("split = 'train'").drop("split").checkpoint(eager=True)
    res = nested_cv(c, train, None, 42, budget)
    return B.consensus_parameters(spark.createDataFrame(res.fold_results, FOLD_SCHEMA))


VERSION, SUBVERSION = "v1", "s1"
#: What a report trains where no run is stored yet: one seed, without selection and with the quickest selector that looks at the label.
FIRST_SEEDS, FIRST_SELECTORS = (42,), (None, "mrmr")


def stored_runs(spark: SparkSession, out: str, version: str = VERSION, subversion: str = SUBVERSION) -> DataFrame:
    """The run rows of a sweep, each kept in a folder of its own; no rows where nothing is stored."""
    path = f"{out}/runs/version={version}/subversion={subversion}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], R.RUN_SCHEMA)
    return spark.read.schema(R.RUN_SCHEMA).option("basePath", path).parquet(path).select(*R.RUN_COLUMNS)


def study_runs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The stored runs over ``data_dir``; where there are none, the study's first ones are trained and stored."""
    out = out or store_dir(spark, "experiment_sweep", data_dir)
    runs = stored_runs(spark, out)
    return sweep(spark, data_dir, out, FIRST_SEEDS, selectors=FIRST_SELECTORS) if runs.isEmpty() else runs


def sweep(spark: SparkSession, data_dir: str, out: str, seeds=SEEDS, budget: StudyBudget | None = None,
          version: str = VERSION, subversion: str = SUBVERSION, only: tuple | None = None, selectors: tuple | None = None) -> DataFrame:
    """Every experiment x selector x seed (or the experiments in ``only`` and their ``selectors``), several side by side; failed
    runs recorded; runs already stored are skipped."""
    budget = budget or StudyBudget()
    exps, cohorts = experiment_cohorts(spark, data_dir)
    exps = [e for e in exps if only is None or e.name in only]
    done = {tuple(r) for r in stored_runs(spark, out, version, subversion).select("experiment", "selector", "seed").collect()}
    # All selectors of a seed before the next seed, so that a stopped sweep can already be compared.
    todo = [(e, s, int(seed)) for seed in seeds for e in exps for s in e.selectors
            if (selectors is None or s in selectors) and (e.name, s or "none", int(seed)) not in done]

    def store(c: Cohort) -> None:
        c.rows = c.rows.checkpoint(eager=True)

    needed = [cohorts[name] for name in sorted({e.name for e, _, _ in todo}) if cohorts[name].error is None]
    if needed:
        B._fit_many([lambda c=c: store(c) for c in needed], budget.concurrency)

    def run(e: C.Experiment, selector: str | None, seed: int) -> tuple:
        name, c = selector or "none", cohorts[e.name]
        if c.error is not None:
            return (e.name, name, seed, "boosted_trees", None, "failed", c.error)
        try:
            r = holdout_evaluation_run(c, selector, seed, budget, out, version)
            spark.createDataFrame([tuple(r[k.split()[0]] for k in STORED_RUN_SCHEMA.split(", "))], STORED_RUN_SCHEMA).coalesce(1).write.mode(
                "overwrite").parquet(run_path(out, "holdout_runs", version, e.name, name, seed))
            return (e.name, name, seed, "boosted_trees", r["holdout_auc"], "ok", None)
        except Exception as exc:  # a failed run must not stop the others
            message = f"{type(exc).__name__}: {exc}".strip() or traceback.format_exc(limit=1)
            return (e.name, name, seed, "boosted_trees", None, "failed", message)

    with ThreadPoolExecutor(max_workers=budget.concurrency) as pool:
        for found in as_completed([pool.submit(run, *r) for r in todo]):
            row = found.result()
            spark.createDataFrame([row], R.RUN_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
                run_path(out, "runs", f"{version}/subversion={subversion}", *row[:3]))
    return stored_runs(spark, out, version, subversion)


def experiment_sweep(spark: SparkSession, data_dir: str, seeds=SEEDS, budget: StudyBudget | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """The full sweep, stored under the shared checkpoint folder so a restart resumes it."""
    out = out_dir or store_dir(spark, "experiment_sweep", data_dir)
    return sweep(spark, data_dir, out, seeds, budget)


def score_new_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a run's saved final model and score its experiment's cohort rows built without the label filter."""
    out = out_dir or store_dir(spark, "experiment_sweep", data_dir)
    run = study_runs(spark, data_dir, out).where("status = 'ok'").orderBy("experiment", "selector", "seed").first()
    if run is None:
        return spark.createDataFrame([], "Sample_ID string, score double, predicted int")
    model = TS.Committee.load(spark, run_path(out, "models", VERSION, run["experiment"], run["selector"], run["seed"]))
    exps = [e for e in C.load_experiments(spark, data_dir) if e.name == run["experiment"]]
    inputs = C.load_inputs(spark, data_dir)
    rows = unlabelled_cohort(inputs, exps[0])
    s = model.score(rows, ["Sample_ID"])
    return s.select("Sample_ID", "score", (F.col("score") > 0.5).cast("int").alias("predicted"))


def unlabelled_cohort(inputs: C.StudyInputs, exp: C.Experiment) -> DataFrame:
    """The experiment's wide cohort without requiring a label value (new samples to score)."""
    free = C.Experiment(name=exp.name, responder_group=f"{C.L.LABEL_PREFIX}PSA_Progression",
                        selectors=exp.selectors, tfx_cutoff=exp.tfx_cutoff, cycle_filter=exp.cycle_filter,
                        choices=exp.choices)
    b = C.build_cohorts(inputs, [free])
    return b.wide[exp.name]


def select_per_fold(spark: SparkSession, data_dir: str, selector: str | None = "variable_features",
                    k: int = 3, seed: int = 42) -> DataFrame:
    """Features kept per outer fold by a selector fitted on the other folds' training rows only."""
    if selector not in (None, "none") and selector not in C.SELECTORS:
        raise ValueError(f"unknown selector {selector!r}")
    c = site_study_cohort(spark, data_dir)
    train = SP.stratified_holdout(c.rows, 0.25, seed).where("split = 'train'").drop("split")
    folded = SP.stratified_folds(train, k, seed).checkpoint(eager=True)
    rows = []
    for f in range(1, k + 1):
        kept = set(select_features(selector, folded.where(F.col("fold") != f).drop("fold"), c.numeric, seed))
        rows += [(f, feat, feat in kept) for feat in c.numeric]
    return spark.createDataFrame(rows, "fold int, feature string, selected boolean")


def prepare_cohort(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Per experiment: class-balanced split, encoded label, and a feature list written with roles
    (numeric predictors screened by variance on training rows only, every categorical kept)."""
    exps, cohorts = experiment_cohorts(spark, data_dir)
    parts, features = [], []
    for e in exps:
        c = cohorts[e.name]
        if c.error is not None:
            continue
        split = SP.stratified_holdout(c.rows, 0.25, seed).checkpoint(eager=True)
        train = split.where("split = 'train'")
        present = S.present_features(train, c.numeric)
        kept = {r["feature"] for r in S.by_variance(train, present).where("selected").collect()} if present else set()
        features += [(e.name, f, "numeric") for f in present if f in kept]
        features += [(e.name, f, "categorical") for f in c.categorical]
        parts.append(split.select(F.lit(e.name).alias("experiment"), "Sample_ID", "label", "split"))
    spark.createDataFrame(features, "experiment string, feature string, role string").write.mode("overwrite") \
        .parquet(f"{out_dir or work_dir(spark, 'prepare_cohort')}/feature_lists")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
