"""Run results stored as Parquet partitioned by version and subversion.

Rewriting a version and subversion replaces only that partition (dynamic
partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import path_exists

RUN_SCHEMA = "experiment string, selector string, seed int, algorithm string, auc double, status string, error string"
RUN_COLUMNS = ["experiment", "selector", "seed", "algorithm", "auc", "status", "error"]


def results_path(root: str) -> str:
    return f"{root}/results"


def write_results(runs: DataFrame, root: str, version: str, subversion: str) -> None:
    """Replace the stored rows of one version and subversion with ``runs``; other partitions stay."""
    if runs.isEmpty():  # a dynamic overwrite would leave the partition as it is
        part = f"{results_path(root)}/version={version}/subversion={subversion}"
        if path_exists(runs.sparkSession, part):
            runs.select(*RUN_COLUMNS).write.mode("overwrite").parquet(part)
        return
    (runs.withColumn("version", F.lit(version)).withColumn("subversion", F.lit(subversion))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version", "subversion").parquet(results_path(root)))


def read_results(spark: SparkSession, root: str, version: str, subversion: str) -> DataFrame:
    """Rows stored under one version and subversion (partition-pruned read); empty when absent."""
    part = f"{results_path(root)}/version={version}/subversion={subversion}"
    if not path_exists(spark, part):
        return spark.createDataFrame([], RUN_SCHEMA)
    df = spark.read.parquet(results_path(root)).where(
        (F.col("version") == version) & (F.col("subversion") == subversion))
    return df.select(*RUN_COLUMNS)


def partition_counts(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, results_path(root)):
        return spark.createDataFrame([], "version string, subversion string, n_rows bigint")
    # The schema is given, as a store may hold no file yet.
    return spark.read.schema(f"{RUN_SCHEMA}, version string, subversion string").parquet(results_path(root)).groupBy("version", "subversion").agg(
        F.count(F.lit(1)).alias("n_rows"))
