"""Token counts of a SentencePiece BPE model, by merging many words at once in numpy arrays.

The model writes a space as a mark and never has a piece that goes from another
character to a mark, so a text falls into independent words, each led by its
marks.  All new words of a batch lie one after the other in flat arrays.  In
each step every word merges its pair of the best rank, all words at the same
time; the symbols that are left in the end are its tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from cohortlab.llm.arrow import text_slices
from cohortlab.llm.recent import RecentValues

MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: Longer words go to the library one by one: merging them step by step would take a time that grows with their square.
LONGEST_WORD = 1000
NO_PAIR = np.iinfo(np.int32).max


class PieceCounter:
    """Counts the tokens of texts under a SentencePiece BPE model (its serialized bytes)."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
                   or self.library.is_unused(i) for i in range(size)]
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        if self.library.normalize("a  ﬁ ") != f"{MARK}a{MARK}{MARK}ﬁ{MARK}" or any(
                re.search(f"[^{MARK}]{MARK}", p) for p, s in zip(pieces, special, strict=True) if not s):
            raise ValueError("needs a model without text normalisation whose pieces have marks in front only")
        ids = {p: i for i, (p, s) in enumerate(zip(pieces, special, strict=True)) if not s}
        order = sorted(ids, key=lambda p: (-self.library.get_score(ids[p]), ids[p]))
        rank = {ids[p]: r for r, p in enumerate(order)}
        pairs = {(ids[p[:k]] << 32 | ids[p[k:]]): i for p, i in ids.items() for k in range(1, len(p))
                 if p[:k] in ids and p[k:] in ids}
        keys = sorted(pairs)
        self._keys = np.array(keys or [-1], dtype=np.int64)
        self._merged = np.array([pairs[k] for k in keys] or [0], dtype=np.int64)
        self._rank = np.array([rank[pairs[k]] for k in keys] or [NO_PAIR], dtype=np.int64)
        # Pieces that may merge further at a better rank than their own: of these, only a word's first pair merges in a step.
        self._eager = np.zeros(size, dtype=bool)
        for key, whole in pairs.items():
            for part in (key >> 32, key & 0xFFFFFFFF):
                self._eager[part] |= rank[whole] < rank[part]
        self._of_character = np.full(0x110000, -1, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self._of_character[ord(piece)] = i
        self._words = RecentValues(self.count_words)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merged piece and the rank of neighbours; ``NO_PAIR`` where they form no piece."""
        key = np.where((left < 0) | (right < 0), -2, left << 32 | right)
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return self._merged[at], np.where(self._keys[at] == key, self._rank[at], NO_PAIR)

    def count_words(self, words: list[str]) -> list[int]:
        """The number of tokens of each word (its leading marks included)."""
        counts = np.zeros(len(words), dtype=np.int64)
        short = [i for i, w in enumerate(words) if len(w) <= LONGEST_WORD]
        for i in {*range(len(words))}.difference(short):
            counts[i] = len(self.library.encode(words[i][1:], num_threads=1))
        lengths = np.array([len(words[i]) for i in short], dtype=np.int64)
        points = np.frombuffer("".join(words[i] for i in short).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        symbols, word = self._of_character[points], np.repeat(np.array(short, dtype=np.int64), lengths)
        # Characters outside the vocabulary stay alone and count as their UTF-8 bytes.
        unknown = symbols < 0
        width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        np.add.at(counts, word[unknown], width[unknown] - 1)
        while len(symbols):
            same = word[1:] == word[:-1]
            merged, rank = self._pairs(symbols[:-1], np.where(same, symbols[1:], -1))
            first = np.flatnonzero(np.concatenate([[True], ~same]))
            best = np.minimum.reduceat(np.append(rank, NO_PAIR), first)
            sizes = np.diff(np.append(first, len(symbols)))
            open_words = np.repeat(best < NO_PAIR, sizes)
            np.add.at(counts, word[first[best == NO_PAIR]], sizes[best == NO_PAIR])
            take = np.append((rank == np.repeat(best, sizes)[:-1]) & (rank < NO_PAIR), False)
            at = np.flatnonzero(take)
            if not len(at):
                break
            # Pairs that overlap (as in "aaa") merge from the left, every other one of a run.
            new_run = np.concatenate([[True], np.diff(at) > 1])
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            keep = (np.arange(len(at)) - run_start) % 2 == 0
            first_of_word = np.concatenate([[True], word[at][1:] != word[at][:-1]])
            at = at[keep & (first_of_word | ~self._eager[merged[at]])]
            symbols = symbols.copy()
            symbols[at] = merged[at]
            open_words[at + 1] = False
            symbols, word = symbols[open_words], word[open_words]
        return counts.tolist()

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        words = [WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        known = self._words.covering({w for row in words for w in row})
        return [sum(map(known.__getitem__, row)) for row in words]


@lru_cache(maxsize=4)
def loaded(model: bytes) -> PieceCounter:
    """One counter for all tasks of a Python worker."""
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The length of each whole text in bytes and in tokens, and whether it has more than ``limit`` tokens.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_tokens``,
    ``over_limit``.  A null text counts as empty: 0 bytes, 0 tokens.  Repeated
    rows and null ids are kept; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = loaded(model)
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counter.count(texts), pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                          F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    counted = columns.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
