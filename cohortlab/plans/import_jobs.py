"""Study inputs that arrive as delimited text: typed tables, and a profile of every column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import missing_token_to_null, text_to_double
from cohortlab.session import work_dir
from cohortlab.sources.tables import read_cells


def import_text_tables(spark: SparkSession, files: Mapping[str, tuple[str, str]], out_dir: str | None = None) -> DataFrame:
    """Loads text files with a header line; ``files`` gives each table's path and separator.

    A column is numeric if all its cells are decimal numbers or missing, else
    its text stays unchanged.  The typed tables are written under ``out_dir``.
    Returns one row for each column: its place, type, values, missing cells,
    distinct values and mean.
    """
    out_dir = out_dir or work_dir(spark, "import_text_tables")
    cells = {name: read_cells(spark, path, sep) for name, (path, sep) in files.items()}
    profile = reduce(DataFrame.unionByName, [_profile(name, table) for name, table in cells.items()]).checkpoint(eager=True)
    numbers = {(r.table_name, r.column_name) for r in profile.where("type = 'number'").select("table_name", "column_name").collect()}
    for name, table in cells.items():
        value = lambda c: text_to_double(F.col(f"`{c}`")) if (name, c) in numbers else missing_token_to_null(F.col(f"`{c}`"))
        table.select(*[value(c).alias(c) for c in table.columns]).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return profile


def _profile(name: str, table: DataFrame) -> DataFrame:
    """Figures of each column, from the counts of its distinct cells."""
    spark, places = table.sparkSession, enumerate(table.columns, start=1)
    columns = spark.createDataFrame([(name, c, i) for i, c in places], "table_name string, column_name string, position int")
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").alias("cell")) for i, c in enumerate(table.columns, start=1)]))
    distinct = table.select(pairs.alias("p")).groupBy("p.position", "p.cell").agg(F.count("*").alias("n"))
    values = distinct.select("position", "n", missing_token_to_null(F.col("cell")).alias("text")).withColumn("number", text_to_double(F.col("text")))
    has = F.col("text").isNotNull()
    sums = values.groupBy("position").agg(
        F.sum(F.when(has, F.col("n")).otherwise(0)).alias("n_values"), F.sum(F.when(has, 0).otherwise(F.col("n"))).alias("n_missing"),
        F.count_if(has & F.col("number").isNull()).alias("words"), F.count("text").alias("texts"), F.count_distinct("number").alias("numbers"),
        F.sum(F.col("number") * F.col("n")).alias("total"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    numeric = count(F.col("words")) == 0
    return columns.join(sums, "position", "left").select(
        "table_name", "column_name", "position", F.when(numeric, "number").otherwise("text").alias("type"), count(F.col("n_values")).alias("n_values"),
        count(F.col("n_missing")).alias("n_missing"), count(F.when(numeric, F.col("numbers")).otherwise(F.col("texts"))).alias("n_distinct"),
        F.when(numeric & (F.col("n_values") > 0), F.col("total") / F.col("n_values")).alias("mean"))
