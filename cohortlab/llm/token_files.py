"""Token-id files: one zstandard frame per document, with a dictionary shared by all.

A folder holds three Parquet tables.  ``dictionary`` has one row: the
zstandard dictionary, its hash and the width of a stored id.  ``blocks`` has
the documents in ascending order of their ids: each row packs the frames of
consecutive documents into one payload, with their ends in it as offset index and the number of ids before it in its part,
so one short document is read by slicing and decompressing its frame alone.
``parts`` has, for each part of the order, the number of ids before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cohortlab.llm.arrow import text_slices
from cohortlab.llm.byte_bpe import loaded

#: Documents (about) from which the dictionary is trained, ids that each gives to it, and its size in bytes.
TRAINED_ON, TRAINING_IDS, DICTIONARY_BYTES = 1000, 4096, 65_536
#: A block is closed when its frames reach this size; a frame is never split.
BLOCK_BYTES = 4_000_000
LEVEL = 6
#: Stands for a missing id where ids are put in order: it comes first.
NO_ID = -(1 << 63)

BLOCKS = ("part int, before long, first_id long, last_id long, dictionary_hash string, "
          "doc_ids array<long>, n_tokens array<long>, ends array<long>, payload binary")


def stored(ids: bytes, width: int) -> bytes:
    """Ids (unsigned 32-bit) as they are kept in a frame."""
    return np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def with_end(ids: bytes, end_id: int) -> bytes:
    return ids + int(end_id).to_bytes(4, "little")


def train_dictionary(docs: DataFrame, definition: str, end_id: int, width: int) -> bytes:
    """A zstandard dictionary from the id arrays of about ``TRAINED_ON`` documents, chosen by a hash of their ids.

    It only affects sizes.  Tables too small to train on give an empty one.
    """
    every = max(1, docs.count() // TRAINED_ON)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).limit(2 * TRAINED_ON)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            ids = [stored(with_end(x, end_id)[-4 * TRAINING_IDS:], width) for x in loaded(definition).encode(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    samples = [bytes(r.ids) for r in chosen.mapInArrow(run, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes each whole text, appends ``end_id`` and writes the folder ``path``, which must not exist.

    ``definition`` is a byte-level tokenizer as the tokenizers library's JSON.
    A null text counts as empty (its only id is ``end_id``); documents without
    an id come first; rows that repeat an id are all kept, next to each other.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    width = 2 if max(len(loaded(definition).lengths), end_id + 1) <= 1 << 16 else 4
    dictionary = train_dictionary(docs, definition, end_id, width)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(bytearray(dictionary), name, width)], "dictionary binary, dictionary_hash string, width int").coalesce(
        1).write.parquet(f"{path}/dictionary")

    # The order's parts are cut at quantiles of the ids alone, so texts are read and encoded once.  An id that fills
    # several parts is several cuts, and its rows are dealt out over those parts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = [i / parts for i in range(1, parts)] or [0.5]
    cuts = docs.agg(F.percentile_approx(F.coalesce("doc_id", F.lit(NO_ID)), at, 100 * parts)).first()[0] or []

    def part_of(ids: pa.Array) -> np.ndarray:
        ids = ids.fill_null(NO_ID).to_numpy(zero_copy_only=False)
        lowest, highest = np.searchsorted(cuts, ids, "left"), np.searchsorted(cuts, ids, "right")
        return (lowest + np.arange(len(ids)) % (highest - lowest + 1)).astype(np.int32)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch, texts in text_slices(batches):
            ids = [with_end(x, end_id) for x in loaded(definition).encode(texts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part_of(batch.column(0))), batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array([pack.compress(stored(x, width)) for x in ids], pa.binary())],
                ["part", "doc_id", "n_tokens", "frame"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, rows, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            ids, counts, frames = zip(*rows, strict=True)
            known = [i for i in ids if i is not None]
            row = {"part": part, "before": before, "first_id": min(known, default=None), "last_id": max(known, default=None),
                   "dictionary_hash": name, "doc_ids": ids, "n_tokens": counts, "ends": np.cumsum([*map(len, frames)]).tolist(),
                   "payload": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                rows.append(row)
                size += len(row[2])
                if size >= BLOCK_BYTES:
                    yield block()
                    before, rows, size = before + sum(r[1] for r in rows), [], 0
        if rows:
            yield block()

    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                        ("dictionary_hash", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                        ("ends", pa.list_(pa.int64())), ("payload", pa.binary())])
    frames = docs.mapInArrow(compress, "part int, doc_id long, n_tokens long, frame binary")
    ordered = frames.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("doc_id", "n_tokens", "frame")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of a folder that ``write_token_files`` made: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before it, ``ids`` are
    little-endian unsigned 32-bit integers.  With ``doc_ids`` only those
    documents are decompressed, from the blocks whose range of ids can hold
    them.
    """
    used = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, name, width = bytes(used.dictionary), used.dictionary_hash, used.width
    blocks = spark.read.parquet(f"{path}/blocks")
    wanted = None if doc_ids is None else {*doc_ids}
    if wanted is not None:
        blocks = blocks.where((F.col("first_id") <= max(wanted, default=NO_ID)) & (F.col("last_id") >= min(wanted, default=0)))
    # One row for each part, at most as many as shuffle partitions.
    blocks = blocks.join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_frame = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for i in range(len(batch)):
                start, hashed, ids, counts, ends, payload = (c[i].as_py() for c in batch.columns)
                if hashed != name:
                    raise ValueError(f"block needs dictionary {hashed}, the folder has {name}")
                starts = start + np.cumsum([0, *counts[:-1]])
                chosen = [k for k, x in enumerate(ids) if wanted is None or x in wanted]
                frames = (payload[ends[k - 1] if k else 0:ends[k]] for k in chosen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[k] for k in chosen], pa.int64()), pa.array([int(starts[k]) for k in chosen], pa.int64()),
                     pa.array([counts[k] for k in chosen], pa.int64()),
                     pa.array([np.frombuffer(open_frame.decompress(x), f"<u{width}").astype("<u4").tobytes() for x in frames],
                              pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.select((F.col("start") + F.col("before")).alias("start"), "dictionary_hash", "doc_ids", "n_tokens", "ends", "payload").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary")


def checksums(documents: DataFrame) -> DataFrame:
    """``ids`` as an unsigned CRC-32."""
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
