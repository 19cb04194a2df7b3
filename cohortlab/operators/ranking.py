"""Ranks and running sums that never put a whole key group into one task.

A window partitioned only by a grouping key sorts the whole group in one
task.  Here the ordering value is first cut into value-range buckets; bucket
totals (at most ``buckets`` rows per group) give each bucket its offset, and
the window runs within (group, bucket).  The result equals the plain window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def _bucket(value, lo, hi, buckets: int, descending: bool):
    scaled = F.floor((value - lo) / (hi - lo) * F.lit(buckets))
    b = F.when(value.isNull(), F.lit(buckets)).when(hi == lo, F.lit(0)).otherwise(
        F.least(scaled, F.lit(buckets - 1)))
    if descending:
        b = F.when(value.isNull(), F.lit(buckets)).otherwise(F.lit(buckets - 1) - b)
    return b.cast("int")


def running_sums(df: DataFrame, keys: list[str], order: str, sums: list[str], *, descending: bool = False,
                 tiebreak: list[str] | None = None, buckets: int = DEFAULT_BUCKETS,
                 prefix: str = "cum_", bounds: tuple[float, float] | None = None) -> DataFrame:
    """Add inclusive running sums of ``sums`` within ``keys`` in order of ``order`` (then ``tiebreak``).

    Nulls of ``order`` come last.  Rows with equal order and tiebreak values
    must not occur (aggregate them first), or their relative order is open.
    ``bounds`` gives the value range when it is known (probabilities), which
    saves the pass that finds it.
    """
    tiebreak = tiebreak or []
    v = F.col(order)
    if bounds is not None:
        with_b = df.withColumns({"_lo": F.lit(float(bounds[0])), "_hi": F.lit(float(bounds[1]))})
    elif keys:
        bounds = df.groupBy(*keys).agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"))
        with_b = df.join(bounds, keys)
    else:
        row = df.agg(F.min(order).alias("_lo"), F.max(order).alias("_hi")).first()
        with_b = df.withColumns({"_lo": F.lit(row["_lo"]), "_hi": F.lit(row["_hi"])})
    with_b = with_b.withColumn("_bucket", _bucket(v.cast("double"), F.col("_lo").cast("double"),
                                                  F.col("_hi").cast("double"), buckets, descending)).drop("_lo", "_hi")
    totals = with_b.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket",
                            *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums])
    # offsets has at most ``buckets + 1`` rows per key group.
    joined = with_b.join(offsets, keys + ["_bucket"])
    ordering = [v.desc_nulls_last() if descending else v.asc_nulls_last()] + [F.col(t).asc() for t in tiebreak]
    within = Window.partitionBy(*keys, "_bucket").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(*df.columns, *[(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"{prefix}{c}")
                                        for c in sums])


def global_position(df: DataFrame, value: str, tiebreak: str, out: str = "position",
                    descending: bool = False, keys: list[str] | None = None,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Row position 1..n by ``value`` (nulls last) then ``tiebreak``, within optional ``keys``."""
    ranked = running_sums(df.withColumn("_one", F.lit(1).cast("long")), keys or [], value, ["_one"],
                          descending=descending, tiebreak=[tiebreak], buckets=buckets, prefix="_pos")
    return ranked.withColumnRenamed("_pos_one", out).drop("_one")


def group_medians(df: DataFrame, keys: list[str], value: str, tiebreak: str) -> DataFrame:
    """Exact median of each group's values, from the rows in the middle; no task holds a whole group.

    Even counts give the mean of both middle values.  Nulls don't count.
    """
    rows = df.where(F.col(value).isNotNull())
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    middle = (2 * F.col("_place")).between(F.col("_n"), F.col("_n") + 2)
    return global_position(rows, value, tiebreak, "_place", keys=keys).join(sizes, keys).where(middle).groupBy(*keys).agg(F.avg(value).alias("median"))
