"""Stages that take documents to training data.

Each takes the session, the documents that the stage before it kept, and the
folder of the source tables.  All but the last return rows of the documents
with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlab.llm import byte_bpe, jobs, language_crf, near_dedup, quality_votes, source_mix
from cohortlab.session import work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language that the corpus's labels know; those without letters go."""
    return language_crf.keep_identified(docs, jobs.learn_languages(docs))


def judge_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that the quality rules, weighed against each other, take for good."""
    text_key = F.xxhash64("text")  # equal texts get equal verdicts
    judged = quality_votes.judge_quality(docs.select(text_key.alias("text_key"), "text"), id_col="text_key")
    rejected = judged.where(~F.col("kept")).select(F.col("doc_id").alias("text_key")).distinct()
    return docs.join(rejected, text_key == rejected["text_key"], "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id.

    Rows with the same id and text are one document; different texts under one
    id are documents of their own.
    """
    text_key = F.xxhash64("text")
    repeated = docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("repeated_id")).agg(
        F.count("*").alias("n"), (F.min(text_key) != F.max(text_key)).alias("differ")).where("n > 1")
    if repeated.where("differ").isEmpty():
        return _first_of_copies(docs, "doc_id", repeated.select("repeated_id"))
    # Numbers in the order of the ids, one for each id and text, stored so that they stay the same.
    path = f"{work_dir(spark, 'document_numbers')}/numbers"
    pairs = docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id"), text_key.alias("text_key")).agg(F.count("*").alias("n"))
    pairs.orderBy("id", "text_key").withColumn("document_number", F.monotonically_increasing_id()).write.parquet(path)
    numbers = spark.read.parquet(path)
    number = "document_number"
    while number in docs.columns:
        number += "_"
    numbered = docs.join(numbers, (docs["doc_id"] == numbers["id"]) & (F.xxhash64(docs["text"]) == numbers["text_key"]), "left").select(
        docs["*"], numbers["document_number"].alias(number))
    repeated = numbers.where("n > 1").select(F.col("document_number").alias("repeated_id"))
    return _first_of_copies(numbered, number, repeated).drop(number)


def _first_of_copies(docs: DataFrame, id_col: str, repeated: DataFrame) -> DataFrame:
    """The document with the smallest id of each group, once; ``repeated`` has the ids of more than one row, all with the same text."""
    found = near_dedup.find_near_copies(docs, id_col).where(~F.col("kept")).select("doc_id")
    copies = near_dedup.listed(found, f"{work_dir(docs.sparkSession, 'copies')}/ids").withColumnRenamed("doc_id", "copy_id")
    kept = docs.join(copies, docs[id_col] == copies["copy_id"], "left_anti")
    if repeated.isEmpty():
        return kept
    same_id = kept[id_col] == repeated["repeated_id"]
    return kept.join(repeated, same_id, "left_anti").unionByName(kept.join(repeated, same_id, "left_semi").dropDuplicates([id_col]))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out whole documents until each source has its share of the words."""
    return source_mix.repeat_documents(docs, source_mix.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the digest of the text that they decode to."""
    definition = byte_bpe.tokenizer_from_ranks(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(docs, definition)
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
