"""Outcome labels.

Every label is a nullable group, ``'non-responder'`` or ``'responder'``; the
positive class of every model is non-responder (label 1).  Quantile-based labels
use quantiles of the whole outcome sheet, before any filter or split, because
they define the label rather than a model input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.quantiles import exact_quantiles

NON_RESPONDER = "non-responder"
RESPONDER = "responder"
# Category order used to encode a group as an integer: position from 0.
CATEGORIES = (RESPONDER, NON_RESPONDER)

LABEL_PREFIX = "progression_group_"
DURATIONS = ("survival_days", "PSA_prog_days", "tfx_prog_days")
SURVIVAL_CUTOFF_DAYS = 252.0

# Contrasts on the number of treatment cycles: name -> (responder values, non-responder values).
CYCLE_CONTRASTS = {
    "1_vs_6": ((6,), (1,)),
    "2_vs_6": ((6,), (2,)),
    "1_2_vs_5_6": ((5, 6), (1, 2)),
    "1-5_vs_6": ((6,), (1, 2, 3, 4, 5)),
}

OUTCOME_SOURCE_COLUMNS = ("survival_days", "PSA_prog_days", "PSA_Progression", "tfx_prog_days", "T_cycles")


def label_names() -> list[str]:
    """The twelve label columns added to an outcome sheet, in the order they are added."""
    names = [f"{LABEL_PREFIX}survival_days_252_cutoff",
             f"{LABEL_PREFIX}survival_days_median", f"{LABEL_PREFIX}survival_days_quartile",
             f"{LABEL_PREFIX}PSA_prog_days_median", f"{LABEL_PREFIX}PSA_prog_days_quartile",
             f"{LABEL_PREFIX}PSA_Progression",
             f"{LABEL_PREFIX}tfx_prog_days_median", f"{LABEL_PREFIX}tfx_prog_days_quartile"]
    names += [f"{LABEL_PREFIX}T_cycles_{name}" for name in CYCLE_CONTRASTS]
    return names


def by_flag(flag: Column) -> Column:
    """Non-responder when the flag is 1; anything else, null included, responder."""
    return F.when(flag == 1, F.lit(NON_RESPONDER)).otherwise(F.lit(RESPONDER))


def by_value_sets(value: Column, high: tuple, low: tuple) -> Column:
    """Responder for ``high`` values, non-responder for ``low`` values, else null."""
    return F.when(value.isin(*high), F.lit(RESPONDER)).when(value.isin(*low), F.lit(NON_RESPONDER))


def by_cutoff(value: Column, cutoff: float | Column) -> Column:
    """Non-responder strictly below the cutoff; otherwise (null included) responder."""
    return F.when(value < cutoff, F.lit(NON_RESPONDER)).otherwise(F.lit(RESPONDER))


def by_quartile(value: Column, q1: Column, q3: Column) -> Column:
    """Non-responder at or below q1 (tested first), responder at or above q3, else null."""
    return F.when(value <= q1, F.lit(NON_RESPONDER)).when(value >= q3, F.lit(RESPONDER))


def encode(group: Column) -> Column:
    """Position of the group in ``CATEGORIES`` (responder 0, non-responder 1); null stays null."""
    return F.when(group == RESPONDER, F.lit(0)).when(group == NON_RESPONDER, F.lit(1))


def encode_strict(group: Column, categories: tuple[str, ...] = CATEGORIES) -> Column:
    """Position of the group in ``categories``; a value outside the list raises."""
    pos = F.array_position(F.array(*[F.lit(c) for c in categories]), group)
    return (F.when(group.isNull(), F.lit(None).cast("int"))
            .when(pos > 0, (pos - 1).cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit("label value outside categories: "), group)).cast("int")))


def duration_quartiles(sheet: DataFrame, durations=DURATIONS) -> dict[str, list[float]]:
    """Lower quartile, median and upper quartile of each duration over its non-null values, interpolated; nulls where there is none."""
    found = exact_quantiles(sheet, list(durations), [0.25, 0.5, 0.75])
    return {d: found[d] or [None, None, None] for d in durations}


def add_outcome_labels(sheet: DataFrame) -> DataFrame:
    """The outcome sheet with all twelve ``progression_group_*`` label columns.

    The quartiles of the three durations, nine numbers, enter the plan as
    literals, so the labelling itself is a projection with no shuffle of the sheet.
    """
    quartiles = duration_quartiles(sheet)
    new = {f"{LABEL_PREFIX}survival_days_252_cutoff": by_cutoff(F.col("survival_days"), SURVIVAL_CUTOFF_DAYS)}
    for d in DURATIONS:
        q1, q2, q3 = (F.lit(v).cast("double") for v in quartiles[d])
        new[f"{LABEL_PREFIX}{d}_median"] = by_cutoff(F.col(d), q2)
        new[f"{LABEL_PREFIX}{d}_quartile"] = by_quartile(F.col(d), q1, q3)
    new[f"{LABEL_PREFIX}PSA_Progression"] = by_flag(F.col("PSA_Progression"))
    for name, (high, low) in CYCLE_CONTRASTS.items():
        new[f"{LABEL_PREFIX}T_cycles_{name}"] = by_value_sets(F.col("T_cycles"), high, low)
    ordered = {name: new[name] for name in label_names()}
    return sheet.withColumns(ordered)


def label_long(labelled: DataFrame, names: list[tuple[str, str]], name_col: str) -> DataFrame:
    """Unpivot chosen label columns to (Sample_ID, name_col, group, label)."""
    stacked = labelled.select(
        "Sample_ID",
        F.explode(F.array(*[F.struct(F.lit(n).alias(name_col), F.col(c).alias("group")) for n, c in names])).alias("_l"),
    )
    return stacked.select("Sample_ID", f"_l.{name_col}", "_l.group", encode(F.col("_l.group")).alias("label"))
