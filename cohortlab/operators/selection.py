"""Feature selectors.  Each returns one row per feature with its score and rank.

Selectors see a wide cohort (one row per sample, one column per feature) and
a 0/1 ``label``.  Aggregates run on Spark over the rows; only the per-feature
results (bounded by the number of features) reach the driver where a greedy
or matrix step needs them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators.stats import keep_all_or_top_fifth, to_long


def _rank_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def present_features(df: DataFrame, features: list[str]) -> list[str]:
    """Features holding at least one value (one aggregate, collected as p counts)."""
    if not features:
        return []
    r = df.agg(*[F.count(F.col(f)).alias(f"_{i}") for i, f in enumerate(features)]).first()
    return [f for i, f in enumerate(features) if r[f"_{i}"] > 0]


def fill_medians(df: DataFrame, features: list[str], id_col: str = "Sample_ID") -> DataFrame:
    """Missing feature values replaced by the feature's median over ``df`` (0 for a feature with none)."""
    from cohortlab.operators.models import fit_fills
    fills = {r["feature"]: r["fill"] for r in fit_fills(df, features, id_col).collect()} if features else {}
    rest = [c for c in df.columns if c not in set(features)]
    return df.select(*rest, *[F.coalesce(F.col(f).cast("double"), F.lit(float(fills.get(f) or 0.0))).alias(f)
                              for f in features])


def by_variance(df: DataFrame, features: list[str], n_samples: int | None = None,
                id_col: str = "Sample_ID") -> DataFrame:
    """Population variance per feature; keep all when p < n/2, else the top ceil(0.2 p)."""
    n = n_samples if n_samples is not None else df.count()
    long = to_long(df, [id_col], features)
    var = long.groupBy("feature").agg(F.count("value").alias("_n"), F.var_pop("value").alias("variance"))
    p = len(features)
    cut = keep_all_or_top_fifth(n, p)
    # One row per feature: the ranking window spans the feature list only.
    ranked = var.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("variance").desc_nulls_last(), F.col("feature"))).cast("int"))
    sel = F.lit(True) if cut is None else (F.col("rank") <= cut)
    return ranked.select("feature", "variance", "rank", sel.alias("selected"))


def regression_lines(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Least squares of label on each feature with intercept: (feature, slope, intercept).

    A constant feature has a null slope; its line predicts the mean label.
    """
    long = to_long(df, [label], features).where(F.col("value").isNotNull())
    y, x = F.col(label).cast("double"), F.col("value")
    return long.groupBy("feature").agg(
        F.regr_slope(y, x).alias("slope"),
        F.coalesce(F.regr_intercept(y, x), F.avg(y)).alias("intercept"))


def residuals(df: DataFrame, features: list[str], label: str = "label", id_col: str = "Sample_ID") -> DataFrame:
    """Per feature and sample where it has a value: predicted minus actual label."""
    lines = regression_lines(df, features, label)
    long = to_long(df, [id_col, label], features).where(F.col("value").isNotNull())
    pred = F.col("intercept") + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("value")
    # ``lines`` has one row per feature.
    return long.join(F.broadcast(lines), "feature").select(
        "feature", id_col, "slope", "intercept", (pred - F.col(label).cast("double")).alias("residual"))


def principal_components(df: DataFrame, features: list[str], k: int = 2):
    """Loadings (p x k) and explained-variance ratios of the centred, unscaled features.

    MLlib's PCA aggregates the covariance with a tree aggregate over the rows;
    the p x p matrix it decomposes is bounded by the feature count.  Each
    component's sign makes its largest absolute entry positive.
    """
    vec = VectorAssembler(inputCols=[f"`{f}`" if "." in f else f for f in features], outputCol="_v",
                          handleInvalid="skip").transform(df.select(*features))
    model = PCA(k=min(k, len(features)), inputCol="_v", outputCol="_pc").fit(vec)
    pc = np.array(model.pc.toArray(), copy=True)
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return pc, list(model.explainedVariance.toArray())


def pca_loadings(df: DataFrame, features: list[str]) -> DataFrame:
    spark = df.sparkSession
    complete = df.dropna(subset=features)
    pc, ev = principal_components(complete, features, 2)
    ev = ev + [None] * (2 - len(ev))
    rows = [(f, float(pc[i, 0]), float(pc[i, 1]) if pc.shape[1] > 1 else None,
             float(ev[0]), float(ev[1]) if ev[1] is not None else None) for i, f in enumerate(features)]
    return _rank_table(spark, rows, "feature string, loading_1 double, loading_2 double, "
                                    "explained_1 double, explained_2 double")


def by_pca(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Top fifth by signed first loading of the PCA of label residuals (the input is not changed)."""
    spark = df.sparkSession
    complete = df.dropna(subset=features)
    lines = {r["feature"]: (r["slope"], r["intercept"]) for r in regression_lines(complete, features, label).collect()}
    res = complete.select(*[
        (F.lit(lines[f][1]) + F.lit(lines[f][0] or 0.0) * F.col(f) - F.col(label).cast("double")).alias(f)
        for f in features])
    pc, _ = principal_components(res, features, 1)
    load = [(f, float(pc[i, 0])) for i, f in enumerate(features)]
    order = sorted(load, key=lambda t: (-t[1], t[0]))
    cut = math.ceil(0.2 * len(features))
    rows = [(f, v, r + 1, r + 1 <= cut) for r, (f, v) in enumerate(order)]
    return _rank_table(spark, rows, "feature string, loading_1 double, rank int, selected boolean")


def anova_f(df: DataFrame, features: list[str], label: str = "label") -> dict[str, float | None]:
    """One-way ANOVA F of each feature across the label classes (rows where it has a value)."""
    long = to_long(df, [label], features).where(F.col("value").isNotNull() & F.col(label).isNotNull())
    g = long.groupBy("feature", label).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"),
                                           (F.var_pop("value") * F.count(F.lit(1))).alias("ss"))
    out = {f: None for f in features}
    per: dict[str, list] = {}
    for r in g.collect():
        per.setdefault(r["feature"], []).append((r["n"], r["m"], r["ss"]))
    for f, groups in per.items():
        n = sum(x[0] for x in groups)
        k = len(groups)
        if k < 2 or n - k <= 0:
            continue
        grand = sum(x[0] * x[1] for x in groups) / n
        between = sum(x[0] * (x[1] - grand) ** 2 for x in groups) / (k - 1)
        within = sum(x[2] for x in groups) / (n - k)
        out[f] = between / within if within > 0 else None
    return out


def correlations(df: DataFrame, features: list[str]) -> dict[tuple[str, str], float | None]:
    """Pearson correlation of every feature pair over rows where both have values.

    Each task turns its rows into four matrix products: for every pair, the
    number of rows that hold both values, and the sums of the first value, of its
    square and of the product over them.  Spark adds the products up, one row for
    each feature.  A constant column gives null.
    """
    p = len(features)
    if p < 2:
        return {}
    # Values are shifted by their feature's mean, so the one-pass sums do not cancel.
    centre = df.agg(*[F.avg(F.col(f).cast("double")).alias(f"_{i}") for i, f in enumerate(features)]).first()
    rows = df.select(*[(F.col(f).cast("double") - F.lit(float(centre[f"_{i}"] or 0.0))).alias(f"_{i}") for i, f in enumerate(features)])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, p, p))
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1).astype(float)  # null: NaN
            known = (~np.isnan(x)).astype(float)
            x = np.where(known > 0, x, 0.0)
            sums += known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(p), pa.int32()), pa.array([*sums.transpose(1, 0, 2).reshape(p, -1)], pa.list_(pa.float64()))],
                                         ["feature", "sums"])

    summed = rows.mapInArrow(products, "feature int, sums array<double>").groupBy("feature").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect()
    found = np.zeros((p, 4, p))
    for r in summed:
        found[r["feature"]] = np.reshape(r["sums"], (4, p))
    n, a, aa, ab = found.transpose(1, 0, 2)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean, square = a / n, aa / n
        spread = square - mean ** 2
        varies = spread > 1e-12 * np.maximum(square, 1e-300)
        r = np.clip((ab / n - mean * mean.T) / np.sqrt(spread * spread.T), -1, 1)
    return {(features[i], features[j]): float(r[i, j]) if varies[i, j] and varies[j, i] else None for i in range(p) for j in range(p) if i != j}


def by_mrmr(df: DataFrame, features: list[str], label: str = "label", k: int | None = None,
            floor: float = 0.001) -> DataFrame:
    """Greedy maximum-relevance minimum-redundancy selection of ceil(p/2) features.

    Relevance is the ANOVA F; redundancy the mean of max(|r|, floor) with the
    features already picked.  Both come from two aggregates over the rows;
    the greedy loop runs over the p x p statistics on the driver.
    """
    spark = df.sparkSession
    k = k if k is not None else math.ceil(0.5 * len(features))
    rel = anova_f(df, features, label)
    cor = correlations(df, features)
    chosen, rows = [], []
    remaining = [f for f in features]
    for step in range(1, k + 1):
        best = None
        for f in sorted(remaining):
            r = rel.get(f)
            r = r if r is not None else 0.0
            if not chosen:
                red, score = None, r
            else:
                red = sum(max(abs(cor.get((f, c)) or 0.0), floor) for c in chosen) / len(chosen)
                score = r / red
            if best is None or score > best[3]:
                best = (f, r, red, score)
        if best is None:
            break
        chosen.append(best[0])
        remaining.remove(best[0])
        rows.append((best[0], step, float(best[1]), best[2], float(best[3])))
    return _rank_table(spark, rows, "feature string, step int, relevance double, redundancy double, score double")
