"""Phrases whose words keep company, mined from a prefix-free parse of the corpus.

The parse cuts every text where the hash of two neighbouring words says so.  A
chunk reaches a few words into the next one, so each phrase lies whole in the
chunk that holds its first word.  As the cuts depend on content alone, copied
texts and shared passages give equal chunks: the dictionary of distinct chunks
with their frequencies stands for the corpus, and phrases are counted in it
once for all copies, each in the chunk that owns its first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cohortlab.llm.arrow import text_slices
from cohortlab.session import work_dir

#: Words of the longest phrase, and of a chunk on average (without those that it shares with the next).
LONGEST, CHUNK_WORDS = 4, 24
#: Word pairs are counted in this many buckets (a power of two).  A phrase can be frequent only if the buckets of its pairs are.
PAIR_BUCKETS = 1 << 27
#: A word that many phrases begin or end with meets them in this many groups.
SPREAD = 16

BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_IS_BREAK, _IS_WORD = (np.array([(b in BREAKS) if breaks else b not in BREAKS + BLANKS for b in range(256)]) for breaks in (True, False))
_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_BASE, _WORD_BASE_INVERSE = 0x100000001B3, pow(0x100000001B3, -1, 1 << 64)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two hashes in their order."""
    h = (a ^ (a >> np.uint64(29))) * np.uint64(_MULTIPLIER) + b
    return (h ^ (h >> np.uint64(32))) * np.uint64(_MULTIPLIER)


@dataclass
class Words:
    """The words of several texts: where each begins and ends in ``data``, its text and hash, and whether its piece goes on after it."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray
    joined: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        encoded = [x.encode() for x in texts]
        data = _LOWER[np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)]
        is_word = _IS_WORD[data]
        edges = np.flatnonzero(np.diff(is_word, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        powers = np.full(len(data), _WORD_BASE, np.uint64)
        powers[0] = 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers), out=sums[1:])
        powers[1:] = _WORD_BASE_INVERSE
        hashes = (sums[ends] - sums[starts]) * np.cumprod(powers)[starts]
        breaks = np.cumsum(_IS_BREAK[data])
        joined = np.append(breaks[starts[1:]] == breaks[ends[:-1] - 1], False) if len(starts) else np.zeros(0, bool)
        owner = np.searchsorted(np.cumsum([len(x) + 1 for x in encoded]), starts, "right")
        return cls(data, starts, ends, owner, hashes, joined)


def chunks(words: Words) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Text number, words owned and content of every chunk: words with one blank between them, or a line break where a piece ends."""
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), []
    new_text = np.append(True, words.owner[1:] != words.owner[:-1])
    pair = mixed(words.hashes, np.append(words.hashes[1:], np.uint64(0)))
    cuts = np.flatnonzero(new_text | ((pair >> np.uint64(20)) % np.uint64(CHUNK_WORDS) == 0))
    following = np.append(cuts[1:], n)
    text_ends = np.append(np.flatnonzero(new_text)[1:], n)[np.cumsum(new_text)[cuts] - 1]
    reach = np.minimum(following + LONGEST - 1, text_ends)
    # One separator stays after each word.
    data = words.data.copy()
    data[words.ends] = np.where(words.joined, ord(" "), ord("\n"))
    stays = _IS_WORD[words.data]
    stays[words.ends] = True
    packed = data[stays].tobytes()
    at = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    spans = zip(at[cuts].tolist(), (at[reach] - 1).tolist(), strict=True)
    return words.owner[cuts], following - cuts, [packed[a:b] for a, b in spans]


def parse(docs: DataFrame) -> DataFrame:
    """The dictionary of the parse of ``lang`` and ``text``: each distinct chunk, the words that it owns and how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            text, owned, content = chunks(Words.of(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(owned), pa.array(content, pa.binary()).cast(pa.string())],
                                             ["lang", "owned", "chunk"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, owned long, chunk string").groupBy("lang", "owned", "chunk").agg(
        F.count("*").alias("times"))


def owned_words(batch: pa.RecordBatch, texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of dictionary rows, which of them are their chunk's own, and how often each occurs."""
    words = Words.of(texts)
    first = np.searchsorted(words.owner, np.arange(len(texts)))
    own = np.arange(len(words.starts)) - first[words.owner] < batch.column(1).to_numpy()[words.owner]
    return words, own, batch.column(3).to_numpy()[words.owner]


def pair_buckets(words: Words) -> np.ndarray:
    """The bucket of each word with the next one."""
    return (mixed(words.hashes[:-1], words.hashes[1:]) % np.uint64(PAIR_BUCKETS)).astype(np.int64)


def frequent_pairs(dictionary: DataFrame, least: int) -> np.ndarray:
    """The buckets that hold at least ``least`` word pairs, one bit each: 16 MB whatever the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "chunk"):
            words, own, times = owned_words(batch, texts)
            counted = np.flatnonzero((own & words.joined)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(pair_buckets(words)[counted]), pa.array(times[counted])], ["bucket", "times"])

    counts = dictionary.mapInArrow(run, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("n")).where(F.col("n") >= least)
    number = F.col("bucket") + 1  # Spark's bitmaps count from 1, each holds 4,096 bytes.
    parts = counts.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    bits = np.zeros((PAIR_BUCKETS // 32_768, 4096), np.uint8)
    for row in parts.collect():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def count_phrases(dictionary: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, its ``size`` in words and its number ``a`` of occurrences, where that is at least ``least``."""
    pairs = dictionary.sparkSession.sparkContext.broadcast(frequent_pairs(dictionary, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "chunk"):
            words, own, times = owned_words(batch, texts)
            languages = batch.column(0).dictionary_encode()
            language = languages.indices.to_numpy()[words.owner]
            bucket = pair_buckets(words)
            # Where a word and the next are in one piece and may be a frequent pair.
            linked = np.append(words.joined[:-1] & ((pairs.value[bucket >> 3] >> (bucket & 7).astype(np.uint8)) & 1).astype(bool), False)
            data, hashes, whole = words.data.tobytes(), mixed(language.astype(np.uint64), words.hashes), own
            for size in range(1, LONGEST + 1):
                if size > 1:
                    whole = whole[:-1] & linked[size - 2:len(linked) - 1]
                    hashes = mixed(hashes[:-1], words.hashes[size - 1:])
                at = np.flatnonzero(whole)
                if not len(at):
                    break
                _, first, group = np.unique(hashes[at], return_index=True, return_inverse=True)
                sums = np.bincount(group, weights=times[at]).astype(np.int64)
                found = at[first]
                phrases = [data[a:b] for a, b in zip(words.starts[found].tolist(), words.ends[found + size - 1].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [languages.dictionary.take(pa.array(language[found])), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(np.full(len(found), size, np.int32)), pa.array(sums)], ["lang", "phrase", "size", "a"])

    return dictionary.mapInArrow(run, "lang string, phrase string, size int, a long").groupBy("lang", "phrase", "size").agg(
        F.sum("a").alias("a")).where(F.col("a") >= least)


def with_weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``l``, ``r`` and ``score`` of the cut between two words that scores lowest; of equal cuts the first one counts."""
    spread = lambda size: F.when(size == 1, F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).otherwise(F.lit(0))
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - size)").alias("right"),
        spread(F.col("cut")).alias("left_group"), spread(F.col("size") - F.col("cut")).alias("right_group"))
    groups = F.explode(F.expr(f"sequence(0L, if(size = 1, {SPREAD - 1}L, 0L))"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name), groups.alias(f"{part}_group")),
                         ["lang", part, f"{part}_group"])
    score = F.expr("cast(2000000 as decimal(18, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")).select(
        "lang", "phrase", "size", "a", "weakest.l", "weakest.r", "weakest.score")


def mine_phrases(docs: DataFrame, least: int = 30, best: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``best`` phrases of 2 to 4 words in each language, by how often their words stand together.

    Texts are compared without regard to the case of A to Z and cut at ``.,;:!?``
    and line breaks; a phrase lies within one piece.  Phrases that occur fewer
    than ``least`` times don't count, nor do those of which at least 80% lie in
    a longer phrase.  Returns ``lang``, ``rank``, ``phrase``, its occurrences
    ``a``, those of the two parts at its weakest cut ``l`` and ``r``, the
    language's words ``n`` and ``score``, floor(2,000,000 a / (l + r)).  A null
    text is empty, a null language is ``und``; other columns are not read.
    """
    path, spark = work_dir(docs.sparkSession, "phrases"), docs.sparkSession
    parse(docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))).write.parquet(
        f"{path}/dictionary")
    dictionary = spark.read.parquet(f"{path}/dictionary").select("lang", "owned", "chunk", "times")
    count_phrases(dictionary, least).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    phrases, totals = counts.where("size > 1"), dictionary.groupBy("lang").agg(F.sum(F.col("owned") * F.col("times")).alias("n"))
    # What each longer phrase holds: the phrases of ``length`` words that end with its word number ``end``.
    held = counts.where("size > 2").withColumn("length", F.explode(F.expr("sequence(2, size - 1)"))).withColumn(
        "end", F.explode(F.expr("sequence(length, size)"))).groupBy(
        "lang", F.expr("substring_index(substring_index(phrase, ' ', end), ' ', -length)").alias("phrase")).agg(F.max("a").alias("longer"))
    free = phrases.join(held, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * cast(longer as decimal(19, 0)) < 80 * cast(a as decimal(19, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = with_weakest_cut(free.drop("longer"), counts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
