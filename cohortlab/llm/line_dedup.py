"""Removal of lines that stand in many documents, as maps of the lines to keep.

Every long line becomes a 128-bit hash with its document and position.  The
hashes are range-partitioned and sorted by document and position, so the
copies of a line pass by in order and the document that keeps it comes first.
What returns to the documents is not text but a bitmap of the lines to keep for
each document, compressed to the runs of lines that it loses.

A line that stands in a large share of all documents is spread over slices by
its document, and only one row of each slice meets the others.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, functions as F

#: White space that doesn't count at either end of a line.
MARGIN = " \t\n\x0b\x0c\r"
LINE = ["hash_a", "hash_b"]
#: Rows are one document if they agree in both: texts that share an id by mistake keep maps of their own.
DOCUMENT = ["doc_id", "text_hash"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(MARGIN))


def long_lines(docs: DataFrame, min_chars: int, slices: int) -> DataFrame:
    """Hash, slice, document and position of every line of at least ``min_chars`` characters."""
    lines = docs.select(*DOCUMENT, F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    key = F.translate(_stripped(F.col("line")), string.ascii_uppercase, string.ascii_lowercase)
    return lines.where(F.length(_stripped(F.col("line"))) >= min_chars).select(
        F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b"), F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice"),
        *DOCUMENT, "position")


def lost_runs(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The map of each document that loses lines: ``lost``, an array of (``start``, ``length``) in ascending order."""
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = long_lines(docs, min_chars, slices).repartitionByRange(slices, *LINE, "slice")
    passing = Window.partitionBy(*LINE, "slice").orderBy(F.desc_nulls_last("doc_id"), "text_hash", "position")
    # The first line of each document's copies as they pass by; a missing id is an id of its own.
    first = (F.row_number().over(passing) == 1) | ~F.lag("doc_id").over(passing).eqNullSafe(F.col("doc_id"))
    in_slice = ordered.withColumn("first", first).groupBy(*LINE, "slice").agg(F.count_if("first").alias("docs"), F.max("doc_id").alias("last_id"))
    whole_line = Window.partitionBy(*LINE)
    repeated = in_slice.select(*LINE, "slice", F.sum("docs").over(whole_line).alias("docs"), F.max("last_id").over(whole_line).alias("keeper")).where(
        F.col("docs") >= min_docs).drop("docs")
    lost = ordered.join(repeated, [*LINE, "slice"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    # Neighbouring positions differ by the same number from their rank, equal rows counted once.
    run = F.col("position") - F.dense_rank().over(Window.partitionBy(*DOCUMENT).orderBy("position"))
    runs = lost.select(*DOCUMENT, "position", run.alias("run")).groupBy(*DOCUMENT, "run").agg(
        F.min("position").alias("start"), (F.max("position") - F.min("position") + 1).alias("length"))
    return runs.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("lost"))


def keep_flags(n_lines: Column, lost: Column) -> Column:
    """A flag for every line of a document: whether it stays."""
    end = lambda run: run["start"] + run["length"]
    runs = F.transform(lost, lambda run, i: F.concat(
        F.array_repeat(F.lit(True), run["start"] - F.when(i > 0, end(F.get(lost, i - 1))).otherwise(0)), F.array_repeat(F.lit(False), run["length"])))
    return F.concat(F.flatten(runs), F.array_repeat(F.lit(True), n_lines - end(F.element_at(lost, -1))))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the lines that stand in at least ``min_docs`` documents.

    Lines are compared without white space at their ends and without regard to
    the case of A to Z; shorter ones than ``min_chars`` characters always stay.
    Of a repeated line only the document with the largest id keeps its copies,
    all of them.

    Returns ``doc_id``, ``n_lines`` before dropping, ``n_dropped``, ``lost``
    (the runs of lines that go, null if none does) and the ``text`` that stays.
    A null text is one empty line.  Rows that repeat an id count as one document;
    those without an id count together as one that comes before all others.  Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    maps = lost_runs(docs, min_chars, min_docs).select(F.col("doc_id").alias("lost_id"), F.col("text_hash").alias("lost_hash"), "lost")
    joined = docs.join(maps, F.col("doc_id").eqNullSafe(F.col("lost_id")) & (F.col("text_hash") == F.col("lost_hash")), "left")
    n_lines = F.size(_lines(F.col("text")))
    flagged = F.arrays_zip(_lines(F.col("text")).alias("line"), keep_flags(n_lines, F.col("lost")).alias("stays"))
    kept = F.array_join(F.transform(F.filter(flagged, lambda x: x["stays"]), lambda x: x["line"]), "\n")
    n_dropped = F.aggregate("lost", F.lit(0).cast("long"), lambda n, run: n + run["length"])
    return joined.select("doc_id", n_lines.cast("long").alias("n_lines"), F.coalesce(n_dropped, F.lit(0)).alias("n_dropped"), "lost",
                         F.when(F.col("lost").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("text"))
