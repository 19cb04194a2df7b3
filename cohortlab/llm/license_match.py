"""License notices found word by word and weighed by conditional compression.

A passage that repeats a notice compresses much better when the compressor knows
the notice already.  So the passage around a word such as "license" is compressed
with each known wording as raw dictionary, and the wordings are ranked by the
bytes that they save.  The first of them that the text repeats word by word, with
few differences and none in a number or in a word that tells licenses apart, is
reported with the exact differences.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from cohortlab.llm.arrow import text_slices
from cohortlab.llm.license_notices import NOTICES

#: One of these is part of every notice.
CUE = (r"(?i)licen[cs]e|permission|redistribution|public\W+domain|creative\W*commons|\bcc(?:0|\W+by)|gpl|gfdl|apache"
       r"|[em]u?pl\W*v?\d")
WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: The share of a notice's words that may be missing or added.
MOST_DIFFERENT = 0.15
#: Words that tell licenses apart and so, like numbers, are never missing or added.
TELLING = {"apache", "mozilla", "eclipse", "mit", "bsd", "gnu", "lesser", "library", "affero", "organization",
           "noncommercial", "sharealike", "noderivatives", "noderivs"}
#: A version right behind a license's name.
VERSION = re.compile(r"(?i)[\s,(-]*(?:version|v\.?)?\s*\d")


def word_list(text: str) -> list[str]:
    return [plain(w) for w in WORD.findall(text)]


def plain(word: str) -> str:
    """The word in lower case and American spelling."""
    return word.lower().replace("licence", "license")


def costs(words: list[str]) -> list[int]:
    """Differences that the words before each place count for; a number or telling word counts for more than any notice may have."""
    return [0, *accumulate(1000 if w in TELLING or any(c.isdigit() for c in w) else 1 for w in words)]


class NoticeFinder:
    def __init__(self, notices: Mapping[str, str | Iterable[str]]):
        wordings = {(name, tuple(word_list(text))) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)}
        #: Each wording with its license, its different words and the number of differences that it may have.
        self._notices = [(name, words, frozenset(words), int(MOST_DIFFERENT * len(words))) for name, words in sorted(wordings) if words]
        self._around = max((len(words) + slack for _, words, _, slack in self._notices), default=0)
        #: Licenses that have versions: their name alone does not stand for a version that is not known.
        self._versioned = {m[1] for name in notices if (m := re.fullmatch(r"(.+)-\d+(?:\.\d+)*", name))}
        self._alone = zstandard.ZstdCompressor(level=3)
        self._given = lru_cache(maxsize=100)(self._compressor)

    def _compressor(self, notice: tuple[str, ...]) -> zstandard.ZstdCompressor:
        text = " ".join(notice).encode()
        if len(text) < 8:  # too short for a dictionary
            return self._alone
        return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def saved(self, notice: tuple[str, ...], passage: list[str]) -> tuple[int, float]:
        """The bytes that the notice saves on the passage, and their share of the passage's compressed size."""
        raw = " ".join(passage).encode()
        alone = len(self._alone.compress(raw))
        fewer = alone - len(self._given(notice).compress(raw))
        return fewer, fewer / alone

    def ranked(self, words: list[str], cue: int) -> list[tuple[int, float, str, tuple[str, ...], int]]:
        """Bytes saved, their share, license, wording and allowed differences, most bytes first.

        Left out are wordings with more words that the text has nowhere near
        than they may have differences: they can't be confirmed.
        """
        there, found = set(words), []
        for name, notice, different, slack in self._notices:
            if len(different - there) <= slack:
                found.append((*self.saved(notice, words[max(0, cue - len(notice)):cue + len(notice)]), name, notice, slack))
        return sorted(found, key=lambda x: (-x[0], -len(x[3]), x[2], x[3]))

    @staticmethod
    def compare(notice: tuple[str, ...], slack: int, words: list[str], cue: int) -> tuple[int, int, list[str], list[str]] | None:
        """The notice's place around word ``cue`` with the fewest differences, at most ``slack``.

        Where it starts and ends in the words, its words that are missing there, and words added.
        """
        missing, added = costs(notice), costs(words)
        # Chains of equal words, each with its last pair of words, differences, pairs (negative), start and the chain before.
        chains: list[tuple[int, int, int, int, int, int]] = []
        for j, word in enumerate(words):
            for i in (i for i, w in enumerate(notice) if w == word):
                ways = [(missing[i], -1, j, -1)] if j <= cue else []
                for k in range(len(chains) - 1, -1, -1):
                    last_i, last_j, different, pairs, start, _ = chains[k]
                    if added[j] - added[last_j + 1] > slack:
                        break
                    if last_i < i and last_j < j:
                        gap = missing[i] - missing[last_i + 1] + added[j] - added[last_j + 1]
                        ways.append((different + gap, pairs - 1, start, k))
                if ways and (best := min(ways))[0] <= slack:
                    chains.append((i, j, *best))
        ends = [(different + missing[-1] - missing[i + 1], pairs, start, k)
                for k, (i, j, different, pairs, start, _) in enumerate(chains) if j >= cue]
        if not ends or min(ends)[0] > slack:
            return None
        _, _, start, k = min(ends)
        end, in_notice, in_text = chains[k][1] + 1, set(), set()
        while k >= 0:
            in_notice.add(chains[k][0])
            in_text.add(chains[k][1])
            k = chains[k][5]
        return (start, end, [w for i, w in enumerate(notice) if i not in in_notice],
                [words[j] for j in range(start, end) if j not in in_text])

    def find(self, text: str) -> list[dict]:
        """The notices of a text, in its order.

        Each cue behind the notice before it gives the notice around it that
        saves most bytes, of those that the exact wording confirms.
        """
        spans = [m.span() for m in WORD.finditer(text)]
        found, at, free, covered = [], 0, 0, 0
        for cue in re.finditer(CUE, text):
            if cue.start() < covered:
                continue
            while spans[at][1] <= cue.start():
                at += 1
            low = max(free, at - self._around)
            words = [plain(text[a:b]) for a, b in spans[low:at + self._around]]
            for _, saved, name, notice, slack in self.ranked(words, at - low):
                if not (place := self.compare(notice, slack, words, at - low)):
                    continue
                start, end, missing, added = place
                covered_to = spans[low + end - 1][1]
                if name in self._versioned and VERSION.match(text, covered_to):
                    continue
                found.append({"license": name, "start": spans[low + start][0], "end": covered_to, "saved": saved, "missing": missing, "added": added})
                free, covered = low + end, covered_to
                break
        return found


def find_licenses(docs: DataFrame, notices: Mapping[str, str | Iterable[str]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each license notice in each whole text.

    ``doc_id``, ``license``, ``start`` and ``end`` in characters, ``saved`` (the
    share of the passage's compressed size that the notice saves), and the
    words ``missing`` and ``added``.  Null texts and texts without a notice give
    no row, repeated rows give their notices again; other columns are not read.
    """
    notices = dict(NOTICES if notices is None else notices)
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                        ("saved", pa.float64()), ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch, texts in text_slices(batches):
            rows = [{"doc_id": i} | x for i, text in zip(batch.column(0).to_pylist(), texts, strict=True) for x in finder.find(text)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    cued = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(F.col("text").rlike(CUE))
    return cued.mapInArrow(run, "doc_id long, license string, start long, end long, saved double, missing array<string>, added array<string>")
