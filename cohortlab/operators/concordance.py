"""Concordance of scores with survival times, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.metrics import score_groups
from cohortlab.operators.ranking import global_position


def concordance(df: DataFrame, keys: list[str], time: str, score: str = "score", probabilities: bool = False) -> DataFrame:
    """Per group: rows, pairs with different times, and those of them in which the shorter time has the higher or an equal score.

    The distinct times are the leaves of a binary tree, so two rows with
    different times part at exactly one node: the shorter time goes left.  The
    pairs of a node follow from running counts over its scores.  A row takes
    part once a level, so the work grows with n log n.  Times and scores must
    not be null.
    """
    times = global_position(df.select(F.col(time).alias("_time")).distinct(), "_time", "_time", "_place").checkpoint(eager=True)
    levels = max(1, ((times.agg(F.max("_place")).first()[0] or 1) - 1).bit_length())
    rows = df.select(*keys, F.col(time).alias("_time"), F.col(score).alias("_score")).join(times, "_time").select(
        *keys, "_score", (F.col("_place") - 1).alias("_leaf"), F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("_level"))
    left = (F.expr("shiftright(_leaf, _level)") % 2 == 0).cast("int")
    nodes = rows.select(*keys, "_level", F.expr("shiftright(_leaf, _level + 1)").alias("_node"), left.alias("_left"), "_score")
    # Scores descend, so the running counts hold the rows with a higher score.
    groups = score_groups(nodes, [*keys, "_level", "_node"], "_left", "_score", probabilities)
    return groups.groupBy(*keys).agg(
        F.sum(F.when(F.col("_level") == 0, F.col("pos") + F.col("neg")).otherwise(0)).alias("n"),
        F.sum(F.col("neg") * F.col("cum_pos") + F.col("pos") * (F.col("cum_neg") - F.col("neg"))).alias("comparable"),
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos"))).alias("concordant"),
        F.sum(F.col("pos") * F.col("neg")).alias("tied"))
