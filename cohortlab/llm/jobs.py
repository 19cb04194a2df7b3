"""The operators over whole tables: each job takes the session and the folder that holds the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlab.llm import (byte_bpe, hash_forest, language_crf, license_match, line_dedup, near_dedup, phrase_mining, quality_votes,
                           source_mix, token_counts, token_files, url_filter)
from cohortlab.session import checkpoint_root, work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that ``TOKENIZER_DIR`` names; read once, on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def write_and_check_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token-id files and reads them back: position, length and checksum of each document's ids."""
    path = work_dir(spark, "token_files") + "/files"
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json").decode())
    return token_files.checksums(token_files.read_token_files(spark, path))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document with the multilingual byte-level vocabulary and decodes the ids: digests of both."""
    definition = byte_bpe.tokenizer_from_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.digests(byte_bpe.encode_documents(table(spark, data_dir, "documents"), definition))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 4096 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


#: Sites that the crawl takes or leaves whatever the model says.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks the URL of every page."""
    checkpoint_root(spark)
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes all sources to weights 3, 1, 2 in turn over one and a half times the corpus: words taken from every document."""
    mixed = source_mix.mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    judged = quality_votes.judge_quality(table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and which document of each group stays."""
    return near_dedup.find_near_copies(table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return hash_forest.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def learn_languages(docs: DataFrame) -> language_crf.LanguageModel | None:
    """A language model from the documents that are not held out."""
    return language_crf.train(docs.where(~language_crf.held_out() & F.col("doc_id").isNotNull()))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a mark on those that the model was not allowed to learn from."""
    docs = table(spark, data_dir, "documents")
    found = language_crf.identify(docs, learn_languages(docs))
    return found.select("doc_id", language_crf.held_out().alias("held_out"), "lang_pred", "score")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the corpus, with its place and the words in which it differs from the usual wording."""
    return license_match.find_licenses(table(spark, data_dir, "documents"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most, 2,000 a language."""
    return phrase_mining.mine_phrases(table(spark, data_dir, "documents"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, those that go because many documents have them, and a digest of the text that stays."""
    kept = line_dedup.drop_repeated_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
