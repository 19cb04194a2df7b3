"""Mixing sources of documents to target weights.

Every document gets a hash-random key.  Sorted by key, the documents of a
source are taken from the front until the source's budget of words is spent;
a budget beyond the source's size starts another epoch over it.  The running
sums are made in two steps, so no source is ever sorted in one task: equal
ranges of the key are summed first, and sums run on within each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from cohortlab.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"


def document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words (null text: 0) and the hash-random ``sort_key`` of each document."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       sort_key(seed).alias("sort_key"))


def sort_key(seed: int):
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: int) -> DataFrame:
    """The budget of each source: ``source``, ``source_size``, ``target``.

    Sources in the order of their code points, a missing source last, take
    ``weights`` in turn and divide ``share`` of all words between them.  No
    target exceeds ``most_epochs`` times its source; what is over goes to the
    others by weight.  One row per source, put in order by a single task.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    # A source is full if the words suffice to raise all to its own level, most / weight.
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    return (
        per_source.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_epochs))
        .withColumn("level", F.col("most") / F.col("weight")).withColumn("budget", F.sum("source_size").over(everywhere) * share)
        .withColumn("below", F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("others", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("full", F.col("below") + F.col("level") * F.col("others") <= F.col("budget"))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everywhere), F.lit(0.0)))
        .withColumn("open_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everywhere))
        .select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(
            F.least("most", F.col("left") * F.col("weight") / F.col("open_weight"))).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_epochs: int = 2,
                seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    One row per input row: ``doc_id``, ``size``, ``source``, ``source_size``,
    ``target``, ``taken`` and ``copies``.  The words taken from a source add up
    to its target, rounded: whole epochs, then documents in key order, the last
    of them in part.  ``copies`` counts that one as whole.  A missing source is
    a source of its own; documents without words are never taken.  The same
    rows give the same mix in every run.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "source_mix")
    document_sizes(docs, seed).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    # About as many ranges as rows in each: neither the ranges of a source nor the rows of a range outgrow a task.
    bits = max(1, (sizes.count().bit_length() + 1) // 2)
    sizes = sizes.withColumn("key_range", F.shiftright("sort_key", 64 - bits))
    before_range = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.groupBy("source", "key_range").agg(F.sum("size").alias("range_size")).select(
        "source", "key_range", F.coalesce(F.sum("range_size").over(before_range), F.lit(0)).alias("range_start"))
    in_range = Window.partitionBy("source", "key_range").orderBy("sort_key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    running = sizes.withColumn("start_in_range", F.coalesce(F.sum("size").over(in_range), F.lit(0)))
    budgets = source_targets(sizes, weights, share, most_epochs).withColumn("words", F.round("target").cast("long")).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(0))
    place = ranges.join(budgets, ranges["source"].eqNullSafe(budgets["source"])).drop(budgets["source"])
    rest = F.col("words") - F.col("epochs") * F.col("source_size") - F.col("range_start") - F.col("start_in_range")
    taken = F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return (
        running.join(place, running["source"].eqNullSafe(place["source"]) & (running["key_range"] == place["key_range"]))
        .select("doc_id", "size", running["source"], "source_size", "target", taken.alias("taken"))
        .withColumn("copies", F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")))


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` takes them, whole, with the columns of ``docs``.

    Rows that share a ``doc_id`` are taken alike, as often as the one taken most.
    """
    copies = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("taken_copies"))
    # The row travels as one value, so that its columns may have any names.
    taken = docs.join(copies, docs["doc_id"].cast("long").eqNullSafe(copies["taken_id"])).select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.explode(F.sequence(F.lit(1), copies["taken_copies"])))
    return taken.select("document.*")
