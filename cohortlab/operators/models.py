"""Model fitting on Spark MLlib: fill and flag, assemble, boosted trees, logistic models.

A fitted model is a ``PipelineModel``: an ``SQLTransformer`` holding the
training-set fills and missing flags, optional ``StringIndexer`` stages for
categorical predictors, a ``VectorAssembler`` and the classifier.  Saving and
reloading it therefore reproduces the scores exactly, and new rows with
missing values or unseen categories are still scored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.stats import to_long


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class FeatureSpec:
    """Predictors of a model and their training-set fills."""

    numeric: list[str]
    categorical: list[str] = field(default_factory=list)
    fills: dict = field(default_factory=dict)          # numeric feature -> training median
    flagged: list[str] = field(default_factory=list)   # numeric features missing somewhere in training

    def vector_names(self) -> list[str]:
        """Names of the assembled vector's positions, in order."""
        return self.numeric + [f"{f}__missing" for f in self.flagged] + self.categorical


def fit_fills(train: DataFrame, numeric: list[str], id_col: str = "Sample_ID") -> DataFrame:
    """Per numeric feature over training rows: n_rows, n_missing, fill (exact interpolated median)."""
    long = to_long(train, [id_col], numeric)
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.percentile(F.col("value"), F.lit(0.5)).alias("fill")) \
        .withColumn("has_flag", F.col("n_missing") > 0)


def feature_spec(train: DataFrame, numeric: list[str], categorical: list[str] | None = None) -> FeatureSpec:
    """Fills and flags from training rows only (one aggregate, one row per feature)."""
    rows = {r["feature"]: r for r in fit_fills(train, numeric).collect()} if numeric else {}
    fills = {f: (rows[f]["fill"] if rows[f]["fill"] is not None else 0.0) for f in numeric}
    flagged = [f for f in numeric if rows[f]["n_missing"] > 0]
    return FeatureSpec(list(numeric), list(categorical or []), fills, flagged)


def prepare_stages(spec: FeatureSpec, out: str = "features") -> list:
    """Fill-and-flag, categorical indexing and assembly stages."""
    sel = ["*"]
    for i, f in enumerate(spec.numeric):
        sel.append(f"coalesce(CAST({_q(f)} AS DOUBLE), CAST({spec.fills[f]!r} AS DOUBLE)) AS _n{i}")
    for i, f in enumerate(spec.flagged):
        sel.append(f"CAST({_q(f)} IS NULL AS DOUBLE) AS _m{i}")
    for i, f in enumerate(spec.categorical):
        sel.append(f"CAST({_q(f)} AS STRING) AS _s{i}")
    stages = [SQLTransformer(statement=f"SELECT {', '.join(sel)} FROM __THIS__")]
    cat_cols = []
    for i, _ in enumerate(spec.categorical):
        stages.append(StringIndexer(inputCol=f"_s{i}", outputCol=f"_c{i}", stringOrderType="alphabetAsc",
                                    handleInvalid="keep"))
        cat_cols.append(f"_c{i}")
    inputs = [f"_n{i}" for i in range(len(spec.numeric))] + [f"_m{i}" for i in range(len(spec.flagged))] + cat_cols
    stages.append(VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="keep"))
    return stages


@dataclass
class BoostParams:
    """Boosted-tree settings (MLlib names in comments)."""

    learning_rate: float = 0.03     # stepSize
    max_depth: int = 3              # maxDepth
    subsample: float = 0.8          # subsamplingRate
    min_child_weight: int = 1       # minInstancesPerNode (rows, not hessian mass)
    split_penalty: float = 0.0      # minInfoGain
    colsample: float = 1.0          # featureSubsetStrategy fraction (per node)
    rounds: int = 100               # maxIter
    seed: int = 42

    def classifier(self, weight_col: str | None = "weight") -> GBTClassifier:
        kw = dict(labelCol="label", featuresCol="features", maxIter=int(self.rounds), maxDepth=int(self.max_depth),
                  stepSize=float(self.learning_rate), subsamplingRate=float(self.subsample),
                  minInstancesPerNode=int(self.min_child_weight), minInfoGain=float(self.split_penalty),
                  featureSubsetStrategy="all" if self.colsample >= 1.0 else str(float(self.colsample)),
                  seed=int(self.seed), lossType="logistic", maxBins=64)
        if weight_col:
            kw["weightCol"] = weight_col
        return GBTClassifier(**kw)


def with_weights(df: DataFrame, pos_weight: float, label: str = "label") -> DataFrame:
    """Add ``weight``: the positive-class weight for label 1, 1 otherwise, and a double label."""
    return df.withColumn("weight", F.when(F.col(label) == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0))) \
        .withColumn("label", F.col(label).cast("double"))


def positive_weight(train: DataFrame, label: str = "label") -> float:
    """negatives / positives of the training rows; no positive is an error."""
    r = train.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")).first()
    if not r["pos"]:
        raise ValueError("training rows hold no positive sample")
    return r["neg"] / r["pos"]


def fit_boosted(train: DataFrame, spec: FeatureSpec, params: BoostParams, pos_weight: float | None = None) -> PipelineModel:
    """Fit the full pipeline on training rows with class weights."""
    w = positive_weight(train) if pos_weight is None else pos_weight
    data = with_weights(train, w)
    prepared = Pipeline(stages=prepare_stages(spec)).fit(data)
    # A tree needs a bin for each value of a categorical feature, unseen ones included.
    categories = [len(s.labels) + 1 for s in prepared.stages if isinstance(s, StringIndexerModel)]
    trees = params.classifier().setMaxBins(max([64, *categories])).fit(prepared.transform(data))
    return PipelineModel(stages=[*prepared.stages, trees])


def classifier_of(model: PipelineModel):
    return model.stages[-1]


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``score`` = probability of class 1 (non-responder)."""
    out = model.transform(rows)
    return out.select(*keep, vector_to_array(F.col("probability"))[1].alias("score"))


def tree_table(model: PipelineModel) -> list[tuple[int, float, int]]:
    """(tree from 1, tree weight, leaves) of a boosted model."""
    gbt = classifier_of(model)
    return [(i + 1, float(w), (t.numNodes + 1) // 2) for i, (t, w) in enumerate(zip(gbt.trees, gbt.treeWeights))]


def importances(model: PipelineModel, spec: FeatureSpec) -> list[tuple[str, float]]:
    """(feature, split-gain importance normalised to sum 1) for every vector position."""
    imp = classifier_of(model).featureImportances.toArray()
    return list(zip(spec.vector_names(), [float(v) for v in imp]))


def leaf_patterns(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row: n_rows, distinct leaves of tree 1, distinct leaf vectors over all trees."""
    gbt = classifier_of(model)
    prev = gbt.getLeafCol() if gbt.isSet("leafCol") else ""
    gbt.setLeafCol("_leaves")
    try:
        leaves = model.transform(rows).select(vector_to_array("_leaves").alias("_l"))
        out = leaves.agg(F.count(F.lit(1)).alias("n_rows"),
                         F.count_distinct(F.col("_l")[0]).cast("int").alias("first_tree_leaves"),
                         F.count_distinct(F.col("_l")).alias("leaf_vectors"))
        out = out.checkpoint(eager=True)
    finally:
        gbt.setLeafCol(prev)
    return out


def fit_logistic(train: DataFrame, spec: FeatureSpec, inverse_strength: float = 1.0, l1_ratio: float = 0.0,
                 n_rows: int | None = None) -> PipelineModel:
    """Logistic model minimising C * sum(log loss) + penalty, penalty = l1*|w|_1 + (1-l1)/2*|w|^2.

    MLlib minimises mean loss + regParam * penalty, so regParam = 1 / (C n).
    Features are not standardised and the intercept is not penalised.
    """
    n = n_rows if n_rows is not None else train.count()
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=1.0 / (inverse_strength * n),
                            elasticNetParam=float(l1_ratio), standardization=False, fitIntercept=True,
                            maxIter=2000, tol=1e-12)
    data = train.withColumn("label", F.col("label").cast("double"))
    return Pipeline(stages=prepare_stages(spec) + [lr]).fit(data)


def coefficients(model: PipelineModel, spec: FeatureSpec) -> list[tuple[str, float]]:
    lr = classifier_of(model)
    return list(zip(spec.vector_names(), [float(v) for v in lr.coefficients.toArray()])) + \
        [("(intercept)", float(lr.intercept))]
