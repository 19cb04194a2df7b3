"""Whether missing measurements go together with the outcome."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import missing_token_to_null
from cohortlab.operators import cohort as C
from cohortlab.operators import labels as L

#: Columns of a cleaned input that identify its rows or were added to it.
NOT_MEASURED = {C.KEY, "sample_tag", "record_id", "batch_id", "experiment", "group"}


def missing_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each column of the six cleaned inputs is missing in non-responders and in responders.

    Pathways count as columns.  Only samples with one row in an input take part
    in its figures; ``z`` tests the difference of the two shares.
    """
    inputs, settings = C.load_inputs(spark, data_dir), C.settings_frame(spark, [C.STUDY_DEFAULT])
    cleaned = {name: C.clean_stacked(inputs, name, settings) for name in C.INPUTS}
    groups = cleaned["outcomes"].select(C.KEY, L.encode(F.col("group")).alias("label")).distinct()
    counts = reduce(DataFrame.unionByName, [_missing(name, rows, groups) for name, rows in cleaned.items()])
    bad, good = F.col("n_nonresponder"), F.col("n_responder")
    both = F.try_divide(F.col("missing_nonresponder") + F.col("missing_responder"), bad + good)
    difference = F.try_divide(F.col("missing_nonresponder"), bad) - F.try_divide(F.col("missing_responder"), good)
    error = F.sqrt(both * (1 - both) * (F.try_divide(F.lit(1), bad) + F.try_divide(F.lit(1), good)))
    return counts.select("*", difference.alias("difference"), F.try_divide(difference, error).alias("z"))


def _missing(name: str, rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Samples of both groups, and those without a value, for each column of one input."""
    columns = [f for f in rows.schema.fields if f.name not in NOT_MEASURED and not f.name.startswith(L.LABEL_PREFIX)]
    value = lambda f: missing_token_to_null(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
    samples = rows.groupBy(C.KEY).agg(F.count("*").alias("rows"), *[F.count(value(f)).alias(f"v{i}") for i, f in enumerate(columns)])
    in_group = {"nonresponder": F.col("label") == 1, "responder": F.col("label") == 0}
    sums = samples.where("rows = 1").join(groups, C.KEY).agg(
        *[F.count_if(here).alias(f"n_{group}") for group, here in in_group.items()],
        *[F.count_if(here & (F.col(f"v{i}") == 0)).alias(f"{group}{i}") for i in range(len(columns)) for group, here in in_group.items()])
    each = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), *[F.col(f"{group}{i}").alias(f"missing_{group}") for group in in_group])
                               for i, f in enumerate(columns)]))
    return sums.select("n_nonresponder", "n_responder", each.alias("c")).select(
        F.lit(name).alias("input_name"), "c.column_name", "n_nonresponder", "n_responder", "c.missing_nonresponder", "c.missing_responder")
