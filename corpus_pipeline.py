"""From raw documents to token ids: the stages in order, each written as Parquet and read again for the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm import stages
from cohortlab.session import work_dir

STAGES = [
    ("identify_languages", stages.identify_languages),
    ("judge_quality", stages.judge_quality),
    ("drop_near_copies", stages.drop_near_copies),
    ("mix_sources", stages.mix_sources),
    ("encode", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Takes the documents of a folder through all stages; one row of token ids for each document of the mix."""
    docs, path = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
