"""Language identification with a linear-chain conditional random field.

Every word of a text gets a label, its language, from its affixes, character
n-grams and a lexicon of frequent words, and from the labels of its
neighbours: learned transitions let a text switch languages, but not at every
doubtful word.  The forward-backward algorithm gives each word's label
probabilities; their sums decide for the text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cohortlab.llm.arrow import text_slices
from cohortlab.llm.recent import RecentValues

UNDETERMINED = "und"
#: Most documents of each language that the model is fitted on, and the characters that each gives to it.
TRAINED_ON, PASSAGE = 400, 2_000
#: Parts of a language's documents that are searched for training documents side by side.
PARTS = 256
#: Hashed features; words of each language in the lexicon.
FEATURES, LEXICON = 1 << 16, 2_000
#: Training sequences join pieces of passages, so that they switch languages.
SEQUENCE, PIECE, BATCH, EPOCHS = 60, 15, 64, 4
#: What a worker keeps of the words' scores, in bytes. It stays taken for a while after the last task, when later stages need the room.
KEPT_BYTES = 50_000_000
PRIME = np.uint64(0x9E3779B97F4A7C15)


def features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all words one after the other, and how many each word has.

    Hashes of the word, of its runs of 2 and 3 characters and of its first and
    last 4, with the ends marked; behind them the language whose lexicon has it.
    """
    points = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words], dtype=np.int64)
    word = np.repeat(np.arange(len(words)), lengths)
    starts = np.cumsum(lengths) - lengths
    place, room = np.arange(len(points)) - starts[word], lengths[word]
    powers = np.cumprod(np.full(int(lengths.max(initial=4)), PRIME, dtype=np.uint64))
    found = [(np.arange(len(words)), np.add.reduceat(points * powers[place], starts) if len(words) else points)]
    for n in (2, 3, 4):
        at = np.flatnonzero((place <= room - n) & ((n < 4) | (place == 0) | (place == room - n)))
        found.append((word[at], sum(points[at + k] * powers[k] for k in range(n)) * np.uint64(2 * n + 1)))
    known = [(i, FEATURES + lexicon[w]) for i, w in enumerate(words) if w in lexicon]
    owner = np.concatenate([w for w, _ in found] + [np.array([i for i, _ in known], dtype=np.int64)])
    hashed = [((h ^ h >> np.uint64(29)) * PRIME >> np.uint64(40)).astype(np.int64) % FEATURES for _, h in found]
    values = np.concatenate([*hashed, np.array([f for _, f in known], dtype=np.int64)])
    return values[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


def letters(word: str) -> str:
    """The word in lower case without what is no letter at its ends; empty if it has no letter."""
    if word.isalpha():
        return word.lower()
    kept = [i for i, c in enumerate(word) if c.isalpha()]
    return word[kept[0]:kept[-1] + 1].lower() if kept else ""


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: list[str]) -> list[bytes]:
        """For each word its score in each language and whether it has a letter, as 32-bit floats."""
        bare = [letters(w) for w in words]
        some = np.array([bool(w) for w in bare])
        out = np.zeros((len(words), len(self.languages) + 1), dtype=np.float32)
        if some.any():
            flat, sizes = features([w for w in bare if w], self.lexicon)
            out[some, :-1] = np.add.reduceat(self.weights[flat], np.cumsum(sizes) - sizes, axis=0)
            out[some, -1] = 1
        return [row.tobytes() for row in out]


def forward_backward(scores: np.ndarray, transitions: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled messages of many chains at once.

    ``scores`` holds the first words of all chains, then the second ones, and so
    on; ``active[t]`` chains reach word ``t``, longest first.  Returns forward
    messages, backward messages and the exponentials of the scores; forward
    times backward is in proportion to the label probabilities.
    """
    weights, steps = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(transitions)
    forward, backward = np.empty_like(weights), np.ones_like(weights)
    starts = (np.cumsum(active) - active).tolist()
    sizes = active.tolist()
    for t, (start, n) in enumerate(zip(starts, sizes, strict=True)):
        now = weights[start:start + n] if t == 0 else (forward[starts[t - 1]:starts[t - 1] + n] @ steps) * weights[start:start + n]
        forward[start:start + n] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(sizes) - 1, 0, -1):
        start, n = starts[t], sizes[t]
        before = (weights[start:start + n] * backward[start:start + n]) @ steps.T
        backward[starts[t - 1]:starts[t - 1] + n] = before / before.sum(axis=1, keepdims=True)
    return forward, backward, weights


def fit(passages: list[tuple[str, str]], seed: int = 0) -> LanguageModel | None:
    """Maximum likelihood by stochastic gradients (AdaGrad) over ``(language, text)``; None without any word."""
    pieces, counts = [], defaultdict(Counter)
    for language, text in passages:
        words = [w for w in map(letters, text.split()) if w]
        counts[language].update(words)
        pieces += [(language, words[i:i + PIECE]) for i in range(0, len(words), PIECE)]
    languages = sorted(language for language, c in counts.items() if c)
    if not languages:
        return None
    lexicon = {}
    for k, language in enumerate(languages):
        for word, n in sorted(counts[language].items(), key=lambda x: (-x[1], x[0]))[:LEXICON]:
            if n >= 3 and n > 0.8 * sum(c[word] for c in counts.values()):
                lexicon[word] = k
    size = len(languages)
    model = LanguageModel(languages, lexicon, np.zeros((FEATURES + size, size), dtype=np.float32), np.zeros((size, size)))
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, p in pieces for w in p}))}
    all_features, all_sizes = features([*vocabulary], lexicon)
    all_starts = np.cumsum(all_sizes) - all_sizes
    draw, number = np.random.default_rng(seed), {x: k for k, x in enumerate(languages)}
    past, past_steps = np.full(model.weights.shape, 1e-6, dtype=np.float32), np.full((size, size), 1e-6)
    for _ in range(EPOCHS):
        order = [pieces[i] for i in draw.permutation(len(pieces))]
        words, labels = np.array([vocabulary[w] for _, p in order for w in p]), np.array([number[x] for x, p in order for _ in p])
        length = min(SEQUENCE, len(words))
        chains = len(words) // length
        at = np.arange(chains * length).reshape(chains, length)
        for start in range(0, chains, BATCH):
            chosen = at[start:start + BATCH].T.ravel()
            n = len(chosen) // length
            sizes = all_sizes[words[chosen]]
            starts = np.cumsum(sizes) - sizes
            flat = all_features[np.repeat(all_starts[words[chosen]] - starts, sizes) + np.arange(sizes.sum())]
            scores = np.add.reduceat(model.weights[flat], starts, axis=0).astype(float)
            forward, backward, weights = forward_backward(scores, model.transitions, np.full(length, n))
            errors = forward * backward
            errors /= errors.sum(axis=1, keepdims=True)
            truth = labels[chosen]
            errors[np.arange(len(chosen)), truth] -= 1
            pairs = forward[:-n, :, None] * np.exp(model.transitions) * (weights * backward)[n:, None, :]
            expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            np.subtract.at(expected, (truth[:-n], truth[n:]), 1)
            used, place = np.unique(flat, return_inverse=True)
            each = np.repeat(errors / n, sizes, axis=0)
            gradient = np.stack([np.bincount(place, each[:, k], len(used)) for k in range(size)], axis=1) + 1e-4 * model.weights[used]
            past[used] += gradient ** 2
            model.weights[used] -= 0.1 * gradient / np.sqrt(past[used])
            expected = expected / n + 1e-3 * model.transitions
            past_steps += expected ** 2
            model.transitions = np.clip(model.transitions - 0.1 * expected / np.sqrt(past_steps), -10, 10)
    return model


class Labeller:
    """Applies a model to many texts at a time."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._known = RecentValues(model.emissions, KEPT_BYTES)

    def words(self, texts: list[str]) -> list[tuple[list[str], np.ndarray]]:
        """The words of each text and the probabilities of their labels; 0 for words without letters."""
        words = [t.split() for t in texts]
        known = self._known.covering({w for row in words for w in row})
        size = len(self.model.languages)
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        rows = np.frombuffer(b"".join(known[w] for row in words for w in row), dtype=np.float32).reshape(-1, size + 1)
        if not len(rows):
            return [([], np.empty((0, size))) for _ in texts]
        # Word t of all texts that have one, longest text first, follows word t - 1 of all.
        rank = np.empty(len(texts), dtype=np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(texts))
        active = len(texts) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), "right")
        place = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        to = (np.cumsum(active) - active)[place] + np.repeat(rank, lengths)
        scores = np.empty((len(rows), size))
        scores[to] = rows[:, :-1]
        forward, backward, _ = forward_backward(scores, self.model.transitions, active)
        found = (forward * backward)[to]
        found *= rows[:, -1:] / found.sum(axis=1, keepdims=True)
        return [*zip(words, np.split(found, np.cumsum(lengths)[:-1]), strict=True)]

    def texts(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text and the mean probability of its words in it."""
        languages, scores = [], []
        for _, found in self.words(texts):
            total = found.sum(axis=0)
            best = int(total.argmax())
            sure = total[best] > 0
            languages.append(self.model.languages[best] if sure else UNDETERMINED)
            scores.append(min(1.0, float(total[best] / total.sum())) if sure else 0.0)
        return languages, scores


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fits a model on at most ``TRAINED_ON`` rows (``doc_id``, ``text``, ``lang``) of each language, chosen by a hash.

    A long text gives a passage from a place that its hash chooses.  Rows
    without text or language are passed over.
    """
    start = F.pmod(F.xxhash64(F.lit(11), "text"), F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1).cast("int") + 1
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(
        F.col("lang").cast("string").alias("lang"), F.substring("text", start, F.lit(PASSAGE)).alias("text"), F.xxhash64(F.lit(7), "doc_id").alias("at"))

    def first(found: DataFrame, *groups: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*groups).orderBy("at", "text"))
        return found.withColumn("place", place).where(F.col("place") <= TRAINED_ON).drop("place")

    chosen = first(first(rows.withColumn("part", F.pmod("at", F.lit(PARTS))), "lang", "part"), "lang")
    return fit(sorted((r.lang, r.text) for r in chosen.select("lang", "text").collect()))


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row, from its whole text alone.

    ``und`` with score 0 if the text is null or has no letter, or if there was
    nothing to learn from.  Repeated rows are kept; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model) if model else None
        for batch, texts in text_slices(batches):
            found = labeller.texts(texts) if labeller else ([UNDETERMINED] * len(texts), [0.0] * len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found[0], pa.string()), pa.array(found[1], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel | None, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text has a language that scores ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model) if model else None
        for batch, texts in text_slices(batches, text_col):
            scores = labeller.texts(texts)[1] if labeller else [0.0] * len(texts)
            yield batch.filter(pa.array([s > 0 and s >= least for s in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id"):
    """True for the quarter of the documents that training leaves out: CRC-32 of the id's text is 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))
