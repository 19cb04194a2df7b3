"""Quality filtering by weak supervision.

Rules look at counts of a text and vote that it is good or bad, or abstain.
Expectation-maximisation over the votes of all documents estimates how often
each rule is right about good documents and about each kind of bad ones, without labels.  A
document stays if its posterior probability of being good is high enough, so a
single doubtful sign doesn't remove it.  Everything runs as DataFrame
functions; the driver sees one count for each pattern of votes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from cohortlab.session import work_dir

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
#: Words in a window that counts as repeated.
WINDOW = 5
GOOD, BAD, ABSTAIN = 1, -1, 0
#: The logarithm of the chance of what doesn't happen.
NEVER = -200.0
#: How good a document with a bad vote is taken to be before the first round.  Starts from 0.01 to 0.3 give the same verdicts.
DOUBT = 0.1


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words which the array holds twice or more."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(
        *[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = let(placed, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(
            x["h"] == F.get(s, i - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))), lambda x: x["i"])))
        return let(twins, lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, n: a + n))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text (null: all 0).

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, of
    ``#*$%&|<>``; ``n_lines`` with a word and ``n_dup_lines``, those equal to an
    earlier one; ``n_repeat_words``, words in repeated windows; ``n_upper``,
    capital letters.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    only = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]+", ""))
    parts = docs.select(F.col(id_col).cast("long").alias("doc_id"), words.alias("words"), lines.alias("lines"),
                        only("#*$%&|<>").alias("n_symbols"), only(r"\p{Lu}").alias("n_upper"))
    counts = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")), "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"), "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("words")), "n_upper": F.col("n_upper")}
    return parts.select("doc_id", *[c.cast("long").alias(name) for name, c in counts.items()])


def votes() -> dict[str, Column]:
    """The vote of each rule on a row of ``text_counts``."""
    n_words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))

    def by(value: Column, good: float, bad: float) -> Column:
        return F.when(value > bad, BAD).when(value < good, GOOD).otherwise(ABSTAIN)

    mean_length = F.col("word_chars") / n_words
    return {
        "few_symbols": by(F.col("n_symbols") / n_words, 0.05, 0.2),
        "few_capitals": by(F.col("n_upper") / chars, 0.1, 0.3),
        "few_repeated_words": by(F.col("n_repeat_words") / n_words, 0.05, 0.2),
        "few_repeated_lines": F.when(F.col("n_lines") < 2, ABSTAIN).otherwise(by(F.col("n_dup_lines") / F.col("n_lines"), 0.1, 0.3)),
        "usual_word_length": F.when((mean_length < 2) | (mean_length > 15), BAD).when(
            mean_length.between(3, 10), GOOD).otherwise(ABSTAIN),
    }


@dataclass
class VoteModel:
    """Logarithms of the share of each kind of document, good ones first, and of the chance of each vote of each rule in it."""

    shares: list[float]
    chances: list[list[dict[int, float]]]

    def quality(self, cast: Sequence[int]) -> float:
        """The posterior probability that a document with these votes is good."""
        return self.posterior(cast)[0]

    def posterior(self, cast: Sequence[int]) -> list[float]:
        logs = [share + sum(chance[v] for chance, v in zip(chances, cast, strict=True))
                for share, chances in zip(self.shares, self.chances, strict=True)]
        weights = [math.exp(x - max(logs)) for x in logs]
        return [w / sum(weights) for w in weights]


def estimate(patterns: Sequence[tuple[tuple[int, ...], int]], rules: int, rounds: int = 500) -> VoteModel:
    """Expectation-maximisation over counted patterns of votes.

    Bad texts differ in kind: one is full of symbols, another repeats itself,
    so rules agree on some and not on others.  A document is good, or of a kind
    of bad text that one of the rules is there to find and always votes
    against.  How often the other rules vote either way or abstain on that
    kind, and how often each is wrong about good documents, is estimated.

    A bad vote without the company that it usually has thus turns out to be a
    mistake.  Votes alone can't tell a kind that only one rule ever notices
    from mistakes of that rule; there the start decides, which trusts the rule.
    """
    belongs = []
    for cast, _ in patterns:
        against = [float(v == BAD) for v in cast]
        good = DOUBT if any(against) else 1.0
        belongs.append([good] + [(1 - good) * a / max(1.0, sum(against)) for a in against])
    for _ in range(rounds):
        model = _fit(patterns, belongs, rules)
        updated = [model.posterior(cast) for cast, _ in patterns]
        change = max((abs(a - b) for x, y in zip(belongs, updated, strict=True) for a, b in zip(x, y, strict=True)), default=0)
        belongs = updated
        if change < 1e-6:
            break
    return _fit(patterns, belongs, rules)


def _fit(patterns: Sequence[tuple[tuple[int, ...], int]], belongs: list[list[float]], rules: int) -> VoteModel:
    """The most likely model if each pattern's documents belong to the kinds in these shares."""
    shares, chances, least = [], [], 1e-3  # a trace of a document for each vote, so that no logarithm is of 0
    for kind in range(rules + 1):
        counts = [{v: least for v in (GOOD, BAD, ABSTAIN)} for _ in range(rules)]
        for (cast, n), share in zip(patterns, belongs, strict=True):
            for j, v in enumerate(cast):
                counts[j][v] += n * share[kind]
        total = sum(n * share[kind] for (_, n), share in zip(patterns, belongs, strict=True)) + 3 * least
        shares.append(math.log(total))
        chances.append([{v: math.log(c / total) for v, c in each.items()} for each in counts])
        if kind:
            chances[kind][kind - 1] = {BAD: 0.0, GOOD: NEVER, ABSTAIN: NEVER}
    return VoteModel(shares, chances)


def quality_column(model: VoteModel, rules: Sequence[str]) -> Column:
    """``VoteModel.quality`` as a column over the rules' votes."""
    def log(kind: int) -> Column:
        parts = [F.when(F.col(rule) == GOOD, c[GOOD]).when(F.col(rule) == BAD, c[BAD]).otherwise(c[ABSTAIN])
                 for rule, c in zip(rules, model.chances[kind], strict=True)]
        return reduce(Column.__add__, parts, F.lit(model.shares[kind]))

    return 1 / reduce(Column.__add__, [F.exp(log(kind) - log(0)) for kind in range(1, len(model.shares))], F.lit(1.0))


def judge_quality(docs: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, votes and verdict for each document.

    One row per input row: the columns of ``text_counts``, a column for each
    rule's vote (1 good, -1 bad, 0 abstains), ``quality``, the posterior
    probability that the document is good, ``base_failed`` (fewer than 10
    words, or over a fifth of them in repeated windows) and ``kept``.  Null and
    empty texts fail.  Other columns are not read.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "quality_votes")
    text_counts(docs, id_col, text_col).select("*", *[v.alias(k) for k, v in votes().items()]).write.parquet(f"{path}/votes")
    voted, rules = spark.read.parquet(f"{path}/votes"), [*votes()]
    patterns = [(tuple(r[k] for k in rules), r["count"]) for r in voted.groupBy(*rules).count().collect()]  # 3 to the power of the rules at most
    model = estimate(sorted(patterns), len(rules))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return voted.withColumn("quality", quality_column(model, rules)).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least))
