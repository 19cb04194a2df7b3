"""Byte-level BPE encoding and decoding with the tokenizers library.

A byte-level vocabulary writes each of the 256 bytes as one printable
character.  Texts are encoded in Arrow batches.  Words recur, so a text is cut
into chunks (white space and what follows it) at places that the vocabulary's
split pattern never crosses, and each different chunk is encoded once.
Decoding looks up the bytes of every id; a character whose bytes lie in several
tokens comes together again because bytes, not characters, are joined.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from cohortlab.llm.arrow import text_slices
from cohortlab.llm.recent import RecentValues

#: White space, then other characters.  U+001C to U+001F count as white space in Python's ``re`` only.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
SPACES = frozenset(re.findall(r"[^\S\x1c-\x1f]", "".join(map(chr, range(0x3001)))))
#: Chunks joined into one text for the library, which has a cost for every call and text.
CHUNKS_A_CALL = 500


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable and no space, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


def tokenizer_from_ranks(ranks: bytes) -> str:
    """The tokenizers library's JSON for a rank file (lines of a base64 token and its rank).

    Rank files merge any two neighbours that form a known token, lowest rank
    first.  So every split of a token into two known tokens becomes a merge, in
    the order of ranks, and a chunk that is itself a token is taken whole.
    """
    rank_of = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    shown = byte_characters()
    as_text = {token: "".join(shown[b] for b in token) for token in rank_of}
    merges = [[as_text[token[:i]], as_text[token[i:]]] for token in sorted(rank_of, key=rank_of.get)
              for i in range(1, len(token)) if token[:i] in rank_of and token[i:] in rank_of]
    model = {"type": "BPE", "vocab": {as_text[t]: r for t, r in rank_of.items()}, "merges": merges, "ignore_merges": True}
    split = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": True}
    return json.dumps({"version": "1.0", "added_tokens": [], "normalizer": None, "pre_tokenizer": split,
                       "post_processor": None, "decoder": split, "model": model})


class ByteBpe:
    """A byte-level tokenizer given as the tokenizers library's JSON."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        added = {t.content for t in self.library.get_added_tokens_decoder().values()}
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            tokens[i] = token.encode() if token in added else bytes(byte_of[c] for c in token)
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self._chunks = RecentValues(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        # A chunk with white space only in front can stand among others; the first and last of a text stand alone.
        inner = [i for i, c in enumerate(chunks) if c[0] in SPACES and c[-1] not in SPACES]
        groups = [inner[i:i + CHUNKS_A_CALL] for i in range(0, len(inner), CHUNKS_A_CALL)]
        groups += [[i] for i in sorted({*range(len(chunks))}.difference(inner))]
        out = [b""] * len(chunks)
        texts = ["".join(map(chunks.__getitem__, g)) for g in groups]
        for group, found in zip(groups, self.library.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, dtype="<u4")
            if len(group) == 1:
                out[group[0]] = ids.tobytes()
                continue
            token_ends = np.cumsum(self.lengths[ids])
            chunk_ends = np.cumsum([*map(len, map(str.encode, map(chunks.__getitem__, group)))])
            cuts = np.searchsorted(token_ends, chunk_ends)
            if not np.array_equal(token_ends[cuts], chunk_ends):
                raise ValueError("the tokenizer joins words across white space; it is not a byte-level BPE of this kind")
            raw, start = ids.tobytes(), 0
            for i, end in zip(group, (4 * (cuts + 1)).tolist(), strict=True):
                out[i] = raw[start:end]
                start = end
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        chunks = [CHUNK.findall(text) for text in texts]
        ids = self._chunks.covering(set().union(*chunks))
        return [b"".join(map(ids.__getitem__, row)) for row in chunks]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for; valid UTF-8 only if no character is cut off at the ends."""
        ids = np.frombuffer(ids, dtype="<u4")
        lengths = self.lengths[ids]
        first = np.cumsum(lengths) - lengths
        return self._bytes[np.repeat(self._starts[ids] - first, lengths) + np.arange(lengths.sum())].tobytes()

    def offsets(self, ids: bytes, text: str) -> np.ndarray:
        """For each id the first and the end position, in characters of ``text``, of what it covers.

        Tokens that share a character all cover the whole character.
        """
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        starts_character = (raw & 0xC0) != 0x80
        character = np.append(np.cumsum(starts_character) - 1, starts_character.sum())
        ends = np.cumsum(self.lengths[np.frombuffer(ids, dtype="<u4")])
        return np.stack([character[np.concatenate([[0], ends[:-1]])], character[ends - 1] + 1], axis=1) if len(ends) else np.empty((0, 2), int)


@lru_cache(maxsize=4)
def loaded(definition: str) -> ByteBpe:
    """One tokenizer for all tasks of a Python worker."""
    return ByteBpe(definition)


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes each whole text and decodes it again.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids`` (binary,
    little-endian unsigned 32-bit) and ``decoded`` (binary).  A null text counts
    as empty and gives no ids; a null ``doc_id`` and repeated rows are kept.
    Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(definition)
        for batch, texts in text_slices(batches):
            ids = bpe.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([bpe.decode(x) for x in ids], pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")


def digests(encoded: DataFrame) -> DataFrame:
    """``ids`` and ``decoded`` as lowercase hexadecimal SHA-256 digests."""
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))

