"""Near duplicates by fast similarity sketching, banding and exact verification.

A document is its set of word shingles.  The sketch has a fixed number of
coordinates.  In each round every shingle is hashed to one coordinate and a
value, and coordinates that are still empty take the smallest value they get;
after as many rounds as coordinates, each round fills one of them with the
smallest value of all shingles.  So every coordinate fills, at a cost that
hardly depends on their number, and equal coordinates are as frequent as
common shingles, with Chernoff-like bounds.

Documents that agree on all coordinates of a band are compared on their full
sets.  First each is compared with the smallest document of its bucket; what
that links is one component.  Then documents of different components that
still share a bucket are compared, so no group of copies is expanded into its
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlab.llm.arrow import text_slices
from cohortlab.session import work_dir

SHINGLE = 5
#: Links have ``100 * intersection >= LEAST_PERCENT * union``.
LEAST_PERCENT = 75
#: A pair at the threshold misses all bands with probability (1 - 0.75 ** 6) ** 64, about 4 in a million.
BANDS, ROWS = 64, 6
COORDINATES = BANDS * ROWS
#: Byte coordinates that two documents must share before their sets are compared in the second pass.  At the
#: threshold 288 are expected with a deviation of 8.5: this is more than 5 deviations below.
LEAST_EQUAL = 242
#: Rows of a large bucket that are compared with as many others in one step.
BLOCK_ROWS = 1000
ONE, TWO, THREE = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: each input bit changes each output bit with probability one half."""
    x = (x ^ (x >> np.uint64(30))) * TWO
    x = (x ^ (x >> np.uint64(27))) * THREE
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    A-Z are lower-cased; words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle, a text without words has none.
    """
    words = [t.encode().lower().split() for t in texts]
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    flat = np.fromiter((xxhash.xxh3_64_intdigest(w) for row in words for w in row), dtype=np.uint64, count=lengths.sum())
    out = []
    for start, n in zip((np.cumsum(lengths) - lengths).tolist(), lengths.tolist(), strict=True):
        size = min(n, SHINGLE)
        hashes = np.full(max(0, n - size + 1) if n else 0, size, dtype=np.uint64)
        for k in range(size):
            hashes = mix(hashes * ONE + flat[start + k:start + k + len(hashes)])
        out.append(np.unique(hashes))
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``COORDINATES`` 64-bit values for each set; sets must not be empty."""
    t = COORDINATES
    out = np.full(len(sets) * t, EMPTY, dtype=np.uint64)
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for i in range(2 * t):
        hashed = mix(shingles + np.uint64((i + 1) * int(ONE) % 2**64))
        place = owner * t + ((hashed >> np.uint64(32)) * np.uint64(t) >> np.uint64(32)).astype(np.int64) if i < t else owner * t + i - t
        free = out[place] == EMPTY
        np.minimum.at(out, place[free], mix(hashed[free] ^ THREE) >> np.uint64(1))
        unfilled = (out.reshape(-1, t) == EMPTY).any(axis=1)
        if not unfilled.any():
            break
        keep = unfilled[owner]
        if not keep.all():
            shingles, owner = shingles[keep], owner[keep]
    return out.reshape(-1, t)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    bands = sketch.reshape(len(sketch), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * ONE + bands[:, :, k])
    return keys.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash``, ``keys`` (of the bands) and ``sketch`` (a byte of each coordinate)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            sets = shingle_sets(texts)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys, small, hashes = [None] * len(sets), [None] * len(sets), [None] * len(sets)
            for at in range(0, len(full), 500):
                some = full[at:at + 500]
                sketch = sketches([sets[i] for i in some])
                for i, k, s in zip(some, band_keys(sketch), sketch.astype(np.uint8), strict=True):
                    keys[i], small[i], hashes[i] = k, s.tobytes(), xxhash.xxh3_128_digest(sets[i].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(hashes, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(small, pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "keys", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_hash binary, keys array<long>, sketch binary")


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets are similar enough for a link."""
    if not 100 * min(len(x), len(y)) >= LEAST_PERCENT * max(len(x), len(y)) > 0:
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= LEAST_PERCENT * (len(x) + len(y) - common)


def listed(ids: DataFrame, path: str) -> DataFrame:
    """The different ``ids`` (one column) as ``doc_id``, stored.

    So Spark knows how few they are: a join sends them to the documents and
    need not shuffle every text for a handful of them.
    """
    return saved(ids.toDF("doc_id").distinct(), path)


def overlaps(docs: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the sizes of their shingle sets' intersection (``common``) and union (``total``)."""
    docs = docs.join(listed(pairs.select(F.explode(F.array("a", "b"))), path), "doc_id", "left_semi")
    b = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    texts = pairs.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(b, "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left in text_slices(batches, "text_a"):
            right = batch.column(3).to_pylist()
            different = [*{*left, *right}]
            sets = dict(zip(different, shingle_sets(different), strict=True))
            common = [len(np.intersect1d(sets[x], sets[y], assume_unique=True)) for x, y in zip(left, right, strict=True)]
            total = [len(sets[x]) + len(sets[y]) - n for x, y, n in zip(left, right, common, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(common, pa.int64()), pa.array(total, pa.int64())],
                                             ["a", "b", "common", "total"])

    return texts.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long, common long, total long")


def components(edges: DataFrame, path: str) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected with, for all ids of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node tells its larger
    neighbours, then its smaller ones, of the smallest it knows.  The number of
    steps grows with the logarithm of the longest path.
    """
    spark, seen, step = edges.sparkSession, None, 0
    high_low = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    while True:
        both = high_low.unionByName(high_low.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        told = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        told.where("a != b").distinct().write.parquet(f"{path}/{step}")
        high_low = spark.read.parquet(f"{path}/{step}")
        now = high_low.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return high_low.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen, step = now, step + 1


def saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def unsettled(shared: DataFrame, compared: DataFrame, joined: DataFrame) -> DataFrame:
    """Rows of buckets that may hold links between components, with their ``component`` and whether it is the first document's (``main``).

    One minus the similarity is a metric.  So a row of the first document's
    component can only be linked with another row if its distance from the
    first document falls short of the other's by no more than a link allows;
    the rows nearer to the first document are left out.
    """
    component = lambda of, name: joined.select(F.col("id").alias(of), F.col("component").alias(name))
    pairs = compared.select(F.col("a").alias("id"), F.col("b").alias("hub"), (1 - F.col("common") / F.col("total")).alias("distance")).join(
        component("id", "own_component"), "id", "left").join(component("hub", "hub_component"), "hub", "left").select(
        "id", "hub", "distance", F.coalesce("own_component", "id").alias("component"),
        (F.coalesce("own_component", "id") == F.coalesce("hub_component", "hub")).alias("main"))
    shared = shared.where("n > 2").select("key", "id", "hub")
    others = shared.join(pairs.where("NOT main"), ["id", "hub"])
    nearest = others.groupBy("key").agg(F.min("distance").alias("nearest"))
    reach = 1 - LEAST_PERCENT / 100 + 1e-9  # a little more, for rounding
    mains = shared.join(nearest, "key").join(pairs.where("main"), ["id", "hub"]).where(F.col("distance") >= F.col("nearest") - reach)
    return others.select("key", "id", "component", "main").unionByName(mains.select("key", "id", "component", "main"))


def other_links(docs: DataFrame, rows: DataFrame, signed: DataFrame, path: str) -> DataFrame:
    """Links between different components in one bucket, its first document aside; ``rows`` as from ``unsettled``.

    Rows of the first document's component are only compared with the others.
    Large buckets are cut into blocks, and each pair of blocks is a step of its
    own: nothing is left out, and no task holds a whole bucket.  A step compares
    sketches, then the full sets of pairs that it is the first to meet, and
    returns only links.
    """
    other = F.when(~F.col("main"), F.col("component"))
    sizes = rows.groupBy("key").agg(
        F.count_if(~F.col("main")).alias("others"), F.count_if("main").alias("mains"),
        (F.min(other) != F.max(other)).alias("mixed")).where("mixed OR mains > 0").drop("mixed")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.greatest(F.when(F.col("main"), blocks("mains")).otherwise(blocks("others")), F.lit(1))).cast("int")
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    step = lambda i, j, with_main, left: F.struct(
        F.xxhash64("key", i, j, F.lit(with_main)).alias("step"), "key", F.lit(left).alias("left"))
    mine = F.col("own")
    steps = F.when(F.col("main"), F.transform(upto(blocks("others")), lambda i: step(i, mine, True, False))).otherwise(F.concat(
        F.transform(upto(blocks("mains")), lambda j: step(mine, j, True, True)),
        F.transform(F.sequence(mine, blocks("others") - 1), lambda j: step(mine, j, False, True)),
        F.transform(F.sequence(F.lit(0), mine), lambda i: step(i, mine, False, False))))
    dealt = rows.join(sizes, "key").withColumn("own", own).select("id", "component", F.explode(steps).alias("s")).select("s.*", "id", "component")
    used = listed(rows.join(sizes, "key").select("id"), path)
    signed, docs = (x.join(used, "doc_id", "left_semi") for x in (signed, docs))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    together = dealt.join(signed.select(F.col("doc_id").alias("id"), "sketch", "keys"), "id").join(texts, "id").select(
        "step", "key", "left", "id", "component", "sketch", "keys", "text").repartition("step").sortWithinPartitions("step")

    def alike(table: pa.Table) -> pa.RecordBatch:
        step_, key, left, ids, component = (table.column(i).to_numpy() for i in range(5))
        sketch_ = np.frombuffer(b"".join(table.column(5).to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)
        keys = table.column(6).combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        cuts = [0, *(np.flatnonzero(np.diff(step_)) + 1).tolist(), len(step_)]
        near = []
        for start, end in zip(cuts, cuts[1:], strict=False):
            other = start + np.flatnonzero(~left[start:end])
            for i in start + np.flatnonzero(left[start:end]):
                apart = other[component[other] != component[i]]
                apart = apart[(sketch_[apart] == sketch_[i]).sum(axis=1) >= LEAST_EQUAL]
                first = (keys[apart] == keys[i]).argmax(axis=1)
                near += [(i, j) for j in apart[keys[i][first] == key[i]].tolist()]
        used = sorted({i for pair in near for i in pair})
        sets = dict(zip(used, shingle_sets(table.column(7).take(used).to_pylist()), strict=True)) if used else {}
        linked = [(ids[i], ids[j]) for i, j in near if similar(sets[i], sets[j])]
        return pa.RecordBatch.from_arrays([pa.array([max(x) for x in linked], pa.int64()), pa.array([min(x) for x in linked], pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            steps_ = table.column(0).to_numpy()
            whole = int(np.searchsorted(steps_, steps_[-1])) if len(steps_) else 0
            rest = table.slice(whole)
            if whole:
                yield alike(table.slice(0, whole))
        if rest is not None and len(rest):
            yield alike(rest)

    return together.mapInArrow(run, "a long, b long").distinct()


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose shingle sets are alike, directly or through others.

    One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (it is the
    smallest).  Null and empty texts link with nothing.  A row without an id
    links with nothing either: its component is null and it is kept.  Rows that
    share an id are one document to others.  Other columns are not read.
    """
    path = work_dir(docs.sparkSession, "near_copies")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = saved(signatures(docs), f"{path}/signatures")
    with_set = signed.where("doc_id IS NOT NULL AND set_hash IS NOT NULL")
    # Of documents with the same set only the first goes on.
    same = saved(with_set.groupBy("set_hash").agg(F.min("doc_id").alias("first_id")), f"{path}/same")
    firsts = with_set.join(same, (with_set["set_hash"] == same["set_hash"]) & (with_set["doc_id"] == same["first_id"])).select("doc_id", "keys")
    banded = firsts.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    shared = saved(banded.join(buckets, "key"), f"{path}/shared")
    stars = saved(shared.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), f"{path}/stars")
    compared = saved(overlaps(docs, stars, f"{path}/in_stars"), f"{path}/compared")
    joined = components(compared.where(100 * F.col("common") >= LEAST_PERCENT * F.col("total")).select("a", "b"), f"{path}/joined")
    rows = saved(unsettled(shared, compared, joined), f"{path}/unsettled")
    late = saved(other_links(docs, rows, with_set, f"{path}/in_steps"), f"{path}/late")
    if not late.isEmpty():
        joined = components(late.union(joined), f"{path}/all_joined")
    first = F.coalesce("first_id", "doc_id")
    grouped = signed.select("doc_id", "n_shingles", "set_hash").join(same, "set_hash", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), first).alias("id")).join(joined, "id", "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
