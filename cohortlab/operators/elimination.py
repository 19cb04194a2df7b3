"""Recursive feature elimination with a least-squares linear model.

The model is ordinary least squares of the 0/1 label on the features, with an
intercept.  Its fit needs only the cross-products of ``(1, features, label)``
over the training rows.  One distributed pass sums them per fold; a
training set's sums are the total minus its own fold's.  Every elimination
step then solves a small system on the driver (p x p, bounded by the feature
count), so no step rereads the rows.

Cross-validation picks the size.  For each fold, elimination runs on the
other folds' sums.  A model's squared error on the held-out rows follows from
their own sums, so R squared for every fold and size needs no further pass.
The size with the best mean R squared is kept (the fewest features on ties),
and elimination on all rows stops at that size.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import splits as SP


def cross_product_sums(df: DataFrame, features: list[str], label: str = "label",
                       group: str | None = None, shift: list[float] | None = None) -> dict:
    """Upper triangle of z z' summed over rows, z = (1, features - shift, label), per ``group`` value.

    The products are built with array functions on the JVM and summed by
    MLlib's ``Summarizer``: each aggregation buffer holds (p + 2)(p + 3) / 2
    numbers, whatever the row count.  Centred cross-products do not depend on
    ``shift``; shifting by the feature means keeps the sums from cancelling.
    """
    m = len(features) + 2
    shift = shift or [0.0] * len(features)
    z = F.array(F.lit(1.0), *[F.col(f).cast("double") - F.lit(float(c)) for f, c in zip(features, shift)],
                F.col(label).cast("double"))
    products = F.expr(f"flatten(transform(sequence(0, {m - 1}), "
                      f"i -> transform(slice(_z, i + 1, {m} - i), v -> _z[i] * v)))")
    rows = df.select(*([F.col(group).alias("_g")] if group else [F.lit(0).alias("_g")]), z.alias("_z"))
    summed = rows.select("_g", array_to_vector(products).alias("_zz")) \
        .groupBy("_g").agg(vector_to_array(Summarizer.sum(F.col("_zz"))).alias("_s"))
    out = {}
    for r in summed.collect():
        full = np.zeros((m, m))
        full[np.triu_indices(m)] = np.array(r["_s"])
        out[r["_g"]] = full + np.triu(full, 1).T
    return out


def _centred(zz: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centred feature cross-products and feature-label cross-products from raw sums."""
    n = zz[0, 0]
    mean = zz[0, 1:] / n
    c = zz[1:, 1:] - n * np.outer(mean, mean)
    return c[:-1, :-1], c[:-1, -1]


def least_squares(sxx: np.ndarray, sxy: np.ndarray, active: list[int]) -> np.ndarray:
    """Slopes of the active features (minimum-norm solution when they are collinear)."""
    w, *_ = np.linalg.lstsq(sxx[np.ix_(active, active)], sxy[active], rcond=None)
    return w


def eliminate(zz: np.ndarray, features: list[str], stop: int = 1) -> tuple[list, dict[str, int]]:
    """Drop the feature with the smallest squared slope, refit, until ``stop`` remain.

    Returns (size, slopes over all features, zero where dropped) for every
    size from p down to ``stop``, and for each feature the smallest size whose
    model still holds it.  Ties drop the feature named first.
    """
    sxx, sxy = _centred(zz)
    active = list(range(len(features)))
    steps, last_size = [], {}
    while True:
        w = least_squares(sxx, sxy, active)
        full = np.zeros(len(features))
        full[active] = w
        steps.append((len(active), full))
        if len(active) <= stop:
            last_size.update({features[i]: len(active) for i in active})
            return steps, last_size
        drop = min(range(len(active)), key=lambda k: (w[k] ** 2, features[active[k]]))
        last_size[features[active[drop]]] = len(active)
        active.pop(drop)


def r_squared(train: np.ndarray, held: np.ndarray, slopes: np.ndarray) -> float | None:
    """R squared, on rows known by the sums ``held``, of a model fitted on the sums ``train``; None where all held-out labels are equal."""
    intercept = (train[0, -1] - train[0, 1:-1] @ slopes) / train[0, 0]
    error = np.concatenate([[-intercept], -slopes, [1.0]])  # label minus prediction, as weights of (1, features, label)
    deviation = held[-1, -1] - held[0, -1] ** 2 / held[0, 0]
    return 1 - float(error @ held @ error) / deviation if deviation > 1e-9 else None


def by_elimination(df: DataFrame, features: list[str], label: str = "label", folds: int = 5, seed: int = 42,
                   id_col: str = "Sample_ID") -> DataFrame:
    """(feature, elimination_rank, selected) by cross-validated recursive elimination.

    ``df`` holds one row per sample with no missing feature values.  Kept
    features have rank 1; the feature dropped last before the chosen size has
    rank 2, and so on up to the first one dropped.
    """
    spark = df.sparkSession
    p = len(features)
    folded = SP.stratified_folds(df.select(id_col, label, *features), folds, seed, label, id_col)
    folded = folded.checkpoint(eager=True)
    means = folded.agg(*[F.avg(F.col(f).cast("double")).alias(f"_{i}") for i, f in enumerate(features)]).first()
    sums = cross_product_sums(folded, features, label, group="fold",
                              shift=[float(means[f"_{i}"] or 0.0) for i in range(p)])
    total = sum(sums.values())
    scores: dict[int, list[float]] = {}
    for held in sums.values():
        for size, slopes in eliminate(total - held, features)[0]:
            found = r_squared(total - held, held, slopes)
            if found is not None:
                scores.setdefault(size, []).append(found)
    # With no fold scored (a single class), nothing favours a smaller model: keep all.
    best = min(scores, key=lambda size: (-round(float(np.mean(scores[size])), 12), size)) if scores else p
    _, last_size = eliminate(total, features, stop=best)
    rows = [(f, max(1, last_size[f] - best + 1), last_size[f] <= best) for f in features]
    return spark.createDataFrame(rows, "feature string, elimination_rank int, selected boolean")
