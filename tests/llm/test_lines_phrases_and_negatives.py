"""Repeated lines, phrases and hard negatives against plain versions, on made-up rows with odd ones among them."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cohortlab.llm import hard_negatives, line_dedup, phrase_mining

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, lang string, lost string, n int, phrase string, position int"


def made_up_texts():
    """Sentences from few words, so that lines and phrases repeat; some lines differ in case and margins only."""
    draw = random.Random(5)
    words = ["The", "river", "rose", "É", "日本", "by", "night", "field", "x" * 50]
    lines = [" ".join(draw.choices(words, k=draw.randint(1, 14))) for _ in range(40)]
    change = [str.upper, str.lower, lambda x: f" \t{x}\x0b\r", lambda x: x, lambda x: x.replace(" ", "  ", 1), lambda x: x.replace(" ", ", ", 1)]
    texts = ["\n".join(draw.choice(change)(draw.choice(lines)) for _ in range(draw.randint(0, 12))) for _ in range(120)]
    return [*texts, None, "", "\n", "\n\n ", " ", "no line of this text is repeated anywhere else in the table", "word " * 30_000, lines[0]]


def documents(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], "x", 0, "y", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, rows[4][1], "en", "x", 0, "y", 1), (None, rows[5][1], "en", "x", 0, "y", 1)], SCHEMA)


def test_repeated_lines(spark):
    docs = documents(spark)
    rows = [(r.doc_id, (r.text or "").split("\n")) for r in docs.collect()]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    found = defaultdict(set)
    for i, lines in rows:
        for line in lines:
            found[key(line)].add(-1 if i is None else i)
    keeper = {k: max(ids) for k, ids in found.items() if len(k) >= 20 and len(ids) >= 3}
    want = Counter()
    for i, lines in rows:
        kept = [x for x in lines if keeper.get(key(x), i if i is not None else -1) == (-1 if i is None else i)]
        want[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    got = line_dedup.drop_repeated_lines(docs, min_chars=20, min_docs=3)
    assert Counter(tuple(r) for r in got.select("doc_id", "n_lines", "n_dropped", "text").collect()) == want
    assert sum(k[2] for k in want) > 100 and len({*keeper.values()}) > 5
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
    assert {r.n_dropped for r in line_dedup.drop_repeated_lines(docs, min_docs=1000).collect()} == {0}


def plain_phrases(rows, least, best):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        frequent, longer, scored = {p: a for p, a in found.items() if len(p) > 1 and a >= least}, Counter(), []
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        for p, a in frequent.items():
            if 100 * longer[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:best])]
    return sorted(out)


def test_phrases(spark):
    docs = documents(spark)
    rows = [(r.lang, r.text) for r in docs.collect()]
    for least, best in ((3, 50), (30, 2000)):
        want = plain_phrases(rows, least, best)
        assert want and sorted(map(tuple, phrase_mining.mine_phrases(docs, least, best).collect())) == want
    assert phrase_mining.mine_phrases(docs.limit(0)).count() == 0


def test_chunks_own_every_word_once_and_share_content():
    text = " ".join(f"w{i % 97}" for i in range(5000))
    words = phrase_mining.Words.of([text, "", "Two words", text])
    owner, owned, content = phrase_mining.chunks(words)
    assert owned.sum() == len(words.starts) == 10_002
    first, last = ([c for o, c in zip(owner, content) if o == i] for i in (0, 3))
    assert first == last and len({*first}) < len(first) / 5 and b"two words" in content


def test_hard_negatives(spark):
    draw = np.random.default_rng(7)
    vectors = np.concatenate([draw.standard_normal((1500, 12)), draw.integers(-1, 2, (1500, 12)), np.ones((200, 12))])
    rows = [(i, v.tolist(), int(draw.integers(0, 3)), 0, 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1, 0, 0), (5100, [None] * 12, 1, 0, 0), (5200, [float("inf")] * 12, 1, 0, 0), (5300, [1.0] * 12, None, 0, 0),
           (None, [1.0] * 12, 1, 0, 0), (5400, [2.0, 3.0], 1, 0, 0), (5500, [], 1, 0, 0), rows[100]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, rank int, shard int")
    scaled, labels, want = np.floor(vectors * 256).astype(int), np.array([r[2] for r in rows]), []
    for anchor in range(0, len(rows), 100):
        scores = scaled @ scaled[anchor]
        order = [i for i in np.lexsort((np.arange(len(rows)), -scores)).tolist() if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            s = scores[positive]
            found = [i for i in order if labels[i] != labels[anchor] and 30 * s <= 100 * scores[i] <= 90 * s][:10]
            want += [(anchor, positive, rank + 1, i, s, scores[i]) for rank, i in enumerate(found)]
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 100 == 0).collect())) == sorted(want)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_threshold_stops_early_and_scores_exactly():
    ids, largest = np.arange(10_000), 1 << 40
    values = np.stack([ids * 1000, ids * 900, np.full(10_000, largest)])
    lists = hard_negatives.CandidateLists(ids, ids % 2, values.tobytes(), np.argsort(values, axis=1).astype(np.int32).tobytes())
    scored, score = [], lists.scores
    lists.scores = lambda rows, anchor: scored.append(len(rows)) or score(rows, anchor)
    anchor = np.array([3, 2, 1 << 20])
    (rows, scores), = lists.best(anchor, ids % 2 == 0, [(0, hard_negatives.LARGEST)], 3)
    assert rows.tolist() == [9998, 9996, 9994] and sum(scored) < 1000
    assert scores.tolist() == [int(i) * 4800 + (largest << 20) for i in rows]  # too large to be exact as floating-point numbers
