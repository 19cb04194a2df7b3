"""Reproducible class-balanced splits and folds.

Membership depends only on the sample id, a purpose and a seed, through a
64-bit hash; it is the same for any row order or partitioning.  Ranks within
a class use bucketed running counts, so no class is sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.ranking import global_position


def shuffle_key(purpose: str, seed: int, id_col: str = "Sample_ID"):
    """A pseudo-random 64-bit order key for each sample, fixed by purpose and seed."""
    return F.xxhash64(F.lit(purpose), F.lit(int(seed)), F.col(id_col))


def class_quotas(counts: dict, fraction: float) -> dict:
    """Holdout places per class: floor of the proportional share, then one more place each
    for the classes with the largest fractional parts (ties to the smaller label)."""
    n = sum(counts.values())
    h = math.ceil(fraction * n)
    base = {c: (h * k) // n for c, k in counts.items()}
    left = h - sum(base.values())
    order = sorted(counts, key=lambda c: (-((h * counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def _ranked(df: DataFrame, keys: list[str], purpose: str, seed: int, id_col: str) -> DataFrame:
    keyed = df.withColumn("_h", shuffle_key(purpose, seed, id_col).cast("double"))
    return global_position(keyed, value="_h", tiebreak=id_col, out="_r", keys=keys).drop("_h")


def stratified_holdout(df: DataFrame, fraction: float = 0.25, seed: int = 42, label: str = "label",
                       id_col: str = "Sample_ID", keys: list[str] | None = None) -> DataFrame:
    """Add ``split`` = 'test' for exactly each class's quota of samples, else 'train'.

    Quotas come from one small aggregate (one row per key group and class).
    """
    keys = keys or []
    counts = df.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_n")).collect()
    by_group: dict = {}
    for r in counts:
        by_group.setdefault(tuple(r[k] for k in keys), {})[r[label]] = r["_n"]
    quota_rows = []
    for g, cnt in by_group.items():
        for c, q in class_quotas(cnt, fraction).items():
            quota_rows.append((*g, c, q))
    schema = ", ".join([f"`{k}` {dict(df.dtypes)[k]}" for k in keys] + [f"`{label}` {dict(df.dtypes)[label]}",
                                                                        "_quota bigint"])
    quotas = df.sparkSession.createDataFrame(quota_rows, schema)
    ranked = _ranked(df, keys + [label], "holdout", seed, id_col)
    # quotas has one row per key group and class.
    out = ranked.join(F.broadcast(quotas), keys + [label])
    return out.withColumn("split", F.when(F.col("_r") <= F.col("_quota"), F.lit("test")).otherwise(F.lit("train"))) \
        .drop("_r", "_quota")


def stratified_folds(df: DataFrame, k: int = 3, seed: int = 42, label: str = "label", id_col: str = "Sample_ID",
                     keys: list[str] | None = None, purpose: str = "folds") -> DataFrame:
    """Add ``fold`` in 1..k: within each class consecutive ranks take consecutive folds, and each
    class starts where the previous class ended, so class and total fold sizes differ by at most one."""
    keys = keys or []
    counts = df.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    # counts has one row per key group and class.
    offsets = counts.select(*keys, label, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    ranked = _ranked(df, keys + [label], purpose, seed, id_col)
    out = ranked.join(F.broadcast(offsets), keys + [label])
    return out.withColumn("fold", (F.pmod(F.col("_off") + F.col("_r") - 1, F.lit(k)) + 1).cast("int")) \
        .drop("_r", "_off")


def shuffled_folds(df: DataFrame, k: int = 3, seed: int = 42, id_col: str = "Sample_ID",
                   keys: list[str] | None = None, purpose: str = "inner") -> DataFrame:
    """Add ``fold`` in 1..k by shuffled rank, without regard to class."""
    keys = keys or []
    ranked = _ranked(df, keys, purpose, seed, id_col)
    return ranked.withColumn("fold", (F.pmod(F.col("_r") - 1, F.lit(k)) + 1).cast("int")).drop("_r")


def class_weights(df: DataFrame, keys: list[str], label: str = "label") -> DataFrame:
    """negatives, positives, pos_weight = negatives / positives and status per group."""
    agg = df.groupBy(*keys).agg(F.count_if(F.col(label) == 0).cast("long").alias("negatives"),
                                F.count_if(F.col(label) == 1).cast("long").alias("positives"))
    ok = F.col("positives") > 0
    return agg.select(*keys, "negatives", "positives",
                      F.when(ok, F.col("negatives") / F.col("positives")).alias("pos_weight"),
                      F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"))
