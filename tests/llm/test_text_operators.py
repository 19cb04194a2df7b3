"""Text operators against brute-force versions and the tokenizer libraries, on small made-up rows with odd ones among them."""

import base64
import cProfile
import hashlib
import re
import zlib
from collections import Counter
from functools import lru_cache
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from cohortlab.llm import (byte_bpe, jobs, language_crf, license_match, near_dedup, quality_votes, source_mix, stages,
                           token_counts, token_files)
from cohortlab.session import work_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PROSE = "The river rose in the night and by morning the lower fields were under water. Nobody had expected so much rain. "
TEXTS = ["", None, " ", "a", "one two three four", PROSE, PROSE * 300, "tab\tand  two spaces \n\n end ", "é日本語 👩🏽‍💻 ́x", "a" * 3000,
         "<|endoftext|> <s> </s>", "x\x1cy\x00z \x85 \xa0q", PROSE]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with repeated rows, a null id and source, and extra columns whose names clash with those of the operators."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en", i, "x") for i, t in enumerate(TEXTS)]
    rows += [rows[5], (None, PROSE, "s1", None, 0, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_tokens int, component_id string")


def ids_of(numbers):
    return np.array(numbers, dtype="<u4").tobytes()


def test_encoding_equals_the_rank_files_own_library_and_decodes(docs):
    ranks = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
    definition = byte_bpe.tokenizer_from_ranks(ranks)
    got = byte_bpe.encode_documents(docs, definition).collect()
    want = Counter((r.doc_id, ids_of(library.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in docs.collect())
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got) == want
    assert byte_bpe.digests(byte_bpe.encode_documents(docs.where("doc_id = 1"), definition)).first().ids_sha256 == hashlib.sha256().hexdigest()
    text = "né 日本"
    ids = byte_bpe.loaded(definition).encode([text])[0]
    spans = byte_bpe.loaded(definition).offsets(ids, text)
    assert spans[0][0] == 0 and spans[-1][1] == len(text) and all(a < b for a, b in spans)


def test_words_not_seen_before_need_no_calls_of_their_own():
    """Made-up words; a function call for each would cost more than the library's own work."""
    words = [f" w{i}é" for i in range(20_000)]
    bpe, profile = byte_bpe.ByteBpe(jobs.tokenizer_file("byte_bpe_50k.json").decode()), cProfile.Profile()
    ids = profile.runcall(bpe.encode, ["".join(words)])
    assert bpe.decode(ids[0]).decode() == "".join(words)
    assert sum(s.callcount for s in profile.getstats()) < len(words)


def test_token_files_round_trip(spark, docs):
    definition = jobs.tokenizer_file("byte_bpe_50k.json").decode()
    library, path = Tokenizer.from_str(definition), work_dir(spark, "test_token_files") + "/files"
    token_files.write_token_files(docs, path, definition)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    want = Counter((r.doc_id, ids_of([*library.encode(r.text or "", add_special_tokens=False).ids, 0])) for r in docs.collect())
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == want
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda x: -1 if x is None else x)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()
    one = token_files.read_token_files(spark, path, [6])
    assert token_files.checksums(one).first().ids_crc32 == zlib.crc32(next(i for d, i in want if d == 6))


def test_token_counts_equal_the_library(docs):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = token_counts.count_tokens(docs, model, limit=100).collect()
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in docs.collect())
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)


def test_mix_takes_each_sources_target(spark, docs):
    rows = source_mix.mix_sources(docs).collect()
    sizes = Counter((r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect())
    assert Counter((r.doc_id, r["size"]) for r in rows) == sizes and all(r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size and abs(sum(r.taken for r in own) - own[0].target) <= 1
    total = sum(r["size"] for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * total) < 1e-6 * total
    assert source_mix.repeat_documents(docs, source_mix.mix_sources(docs)).columns == docs.columns


def test_text_counts_equal_brute_force(spark, docs):
    more = spark.createDataFrame([(90, "a b c d e f a b c d e x"), (91, "w " * 40), (92, "l1\nl1\n \n\nl2 | # \nl1")], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(more)
    want = Counter()
    for r in both.collect():
        text = r.text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        want[r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)] += 1
    got = quality_votes.judge_quality(both).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and not (r.base_failed and r.kept) for r in got)


def test_quality_weighs_rules_by_the_company_of_their_votes(spark):
    """Made-up votes of four rules: three agree on one kind of bad text, the fourth alone sees another, and each errs at times."""
    draw, votes = np.random.default_rng(2), []
    for kind, n in (("good", 6000), ("repeats", 600), ("symbols", 300)):
        bad = {"good": (0.01, 0.002, 0.002, 0.0), "repeats": (0.95, 0.95, 0.95, 0.0), "symbols": (0.01, 0.002, 0.002, 1.0)}[kind]
        votes += [(kind, tuple(-1 if x < p else 0 if y < 0.05 else 1 for x, y, p in zip(*draw.random((2, 4)), bad, strict=True))) for _ in range(n)]
    patterns = Counter(v for _, v in votes)
    model = quality_votes.estimate(sorted(patterns.items()), 4)
    assert model.quality((-1, 1, 1, 1)) > 0.5 > model.quality((-1, -1, -1, 1)) and model.quality((1, 1, 1, -1)) < 0.5
    assert np.mean([(model.quality(v) >= 0.5) == (kind == "good") for kind, v in votes]) > 0.99
    # Bayes' rule document by document gives the same posterior, and counting with it gives the model back.
    belongs = []
    for _, cast in votes:
        weights = [np.exp(share) * np.prod([np.exp(c[v]) for c, v in zip(chances, cast, strict=True)])
                   for share, chances in zip(model.shares, model.chances, strict=True)]
        belongs.append(np.array(weights) / sum(weights))
        assert abs(belongs[-1][0] - model.quality(cast)) < 1e-9
    for rule in range(4):
        wrong = sum(b[0] for b, (_, cast) in zip(belongs, votes, strict=True) if cast[rule] == -1) / sum(b[0] for b in belongs)
        assert abs(wrong - np.exp(model.chances[0][rule][-1])) < 1e-4
    names = ["a", "b", "c", "d"]
    table = spark.createDataFrame([*patterns], ", ".join(f"{n} int" for n in names))
    for row in table.withColumn("quality", quality_votes.quality_column(model, names)).collect():
        assert abs(row.quality - model.quality(row[:4])) < 1e-9


def test_near_copies_equal_brute_force(spark):
    """Made-up texts: chains of ever more changed copies, exact copies, short and empty texts."""
    draw = np.random.default_rng(1)
    rows = [(i, t) for i, t in enumerate(["", None, "two words", "two  WORDS", "a b c d e", "unlike anything else in here at all"])]
    for group in range(12):
        words = [f"w{x}" for x in draw.integers(0, 5000, 60)]
        for _ in range(8):
            rows.append((len(rows), " ".join(words)))
            words[draw.integers(60)] = f"new{len(rows)}"
    rows += [rows[10], (None, "two words")]
    got = near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    smallest = {i: i for i in sets if i is not None}
    for _ in smallest:
        for i in smallest:
            for j in smallest:
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0:
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
        if all(smallest[smallest[i]] == smallest[i] for i in smallest):
            break
    assert {r.doc_id: r.component_id for r in got} == smallest | {None: None}
    assert len(got) == len(rows) and all(r.n_shingles == len(sets[r.doc_id]) for r in got)


def test_different_texts_under_one_id_are_both_kept(spark):
    """Made-up texts: id 3 has a copy of text 1 and a text of its own, id 4 the same row twice, rows without id stay."""
    own, other = "a text of its own that nothing else in this table resembles", "yet another one about rivers and the fields beside them"
    rows = [(1, PROSE), (3, PROSE), (3, own), (4, other), (4, other), (5, own), (None, own), (None, own)]
    got = stages.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert got.columns == ["doc_id", "text"]
    assert Counter(map(tuple, got.collect())) == Counter([(1, PROSE), (3, own), (4, other), (None, own), (None, own)])


def test_few_copies_go_without_a_shuffle_of_all_texts(spark):
    table = spark.createDataFrame([(i, PROSE * (i + 1)) for i in range(6)], "doc_id long, text string")
    kept = stages.drop_near_copies(spark, table, "")
    assert [r.doc_id for r in kept.collect()] == [0]
    assert "SortMergeJoin" not in kept._jdf.queryExecution().toString()


def test_language_of_words_and_texts(spark):
    """Made-up sentences in two languages; the model labels a text that switches between them."""
    english = [f"the {a} and the {b} were walking through the old garden with their friends" for a in ("cat", "king", "boy", "horse") for b in ("dog", "queen", "girl")]
    german = [f"der {a} und die {b} gingen durch den alten garten mit ihren freunden" for a in ("hund", "mann", "junge", "vogel") for b in ("katze", "frau", "blume")]
    labelled = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate([("en", t) for t in english] + [("de", t) for t in german] + [(None, "x"), ("fr", None)])],
                                     "doc_id long, text string, lang string")
    model = language_crf.train(labelled)
    words, found = language_crf.Labeller(model).words(["the friends were walking mit ihren freunden durch den garten 12"])[0]
    assert [model.languages[p.argmax()] for p in found[:-1]] == ["en"] * 4 + ["de"] * 6 and found[-1].sum() == 0
    odd = spark.createDataFrame([(1, None), (2, "12 -- 3"), (3, "the old garden"), (None, "die alten blumen")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_crf.identify(odd, model).collect()} == {1: "und", 2: "und", 3: "en", None: "de"}
    assert {r.lang_pred for r in language_crf.identify(odd, language_crf.train(labelled.limit(0))).collect()} == {"und"}


def test_labelling_many_words_keeps_few_of_their_scores():
    """Made-up words, scored alike; what a worker keeps of them stays small."""
    model = SimpleNamespace(languages=["de", "en"], transitions=np.zeros((2, 2)), emissions=lambda words: [np.array([0, 1, 1], np.float32).tobytes()] * len(words))
    labeller = language_crf.Labeller(model)
    for i in range(10):
        assert labeller.texts([" ".join(f"word{i}x{k}" for k in range(50_000))])[0] == ["en"]
    assert labeller._known._bytes < 80_000_000


@lru_cache
def finder():
    return license_match.NoticeFinder(license_match.NOTICES)


def test_license_notices_and_their_differences(spark):
    """Made-up texts around well-known notices."""
    rows = [(1, f"{PROSE}\nLicensed under the Apache License, Version 2.0.\n{PROSE}"), (2, "licensed under the Apache License, version 3.0"),
            (3, "This work is licensed under the\nGNU General Public License version 3"), (4, "He lost his driving license."), (5, None), (6, ""),
            (7, "Released under the MIT License. Licensed under CC BY-NC 4.0.")]
    got = license_match.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "Apache-2.0"), (3, "GPL-3.0"), (7, "MIT"), (7, "CC-BY-NC-4.0")}
    first = next(r for r in got if r.doc_id == 1)
    assert rows[0][1][first.start:first.end] == "Licensed under the Apache License, Version 2.0"


def test_different_notices_side_by_side():
    """Made-up texts under two licenses, one of which is worded like those of its whole family."""
    gnu = "This work is licensed under the GNU General Public License, version 3"
    for other, name in (("Released under the MIT License", "MIT"), ("Licensed under CC BY 4.0", "CC-BY-4.0")):
        assert [x["license"] for x in finder().find(f"{gnu}. {other}.")] == ["GPL-3.0", name]
        assert [x["license"] for x in finder().find(f"{other}. {gnu}.")] == [name, "GPL-3.0"]


def test_the_same_notice_twice():
    """A made-up list of components under one license, and a changed notice before an exact one."""
    text = "parser: Released under the MIT License. lexer: Released under the MIT License. printer: Released under the MIT License."
    assert [(x["license"], x["start"]) for x in finder().find(text)] == [("MIT", m.start()) for m in re.finditer("Released", text)]
    text = "A: licensed under the known Apache License, Version 2.0. B: licensed under the Apache License, Version 2.0."
    assert [(x["start"], x["added"]) for x in finder().find(text)] == [(3, ["known"]), (60, [])]


def test_savings_rank_the_wordings_and_words_confirm_them():
    """Made-up licenses, one worded like the start of another."""
    known = license_match.NoticeFinder({"short": "under the terms of the harbour license", "other": "under the terms of the meadow license of 1999",
                                        "long": "under the terms of the harbour license as printed by the town library board"})
    words = license_match.word_list(text := "All maps are given away under the terms of the harbour license as printed by the town library board.")
    ranked = known.ranked(words, words.index("license"))
    assert [x[2] for x in ranked] == ["long", "short"] and ranked[0][0] > ranked[1][0] > 0
    assert [x["license"] for x in known.find(text)] == ["long"]
    assert [x["license"] for x in known.find("under the terms of the harbour license as read by the old town library")] == ["short"]


@pytest.mark.parametrize("notice, name", [
    ("licensed under the MIT License", "MIT"), ("This project uses the MIT Licence.", "MIT"), ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License", "GPL"),
    ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU Lesser General Public License as published "
     "by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.", "LGPL-3.0"),
    ("under the terms of version 2 of the GNU General Public License", "GPL-2.0"), ("The code is GPLv3.", "GPL-3.0"), ("Apache 2.0 license", "Apache-2.0"),
    ("Apache License\nVersion 2.0, January 2004", "Apache-2.0"), ("under the Apache License, version 3.0", None),
    ("Creative Commons Attribution 4.0 International License", "CC-BY-4.0"), ("Text is available under CC BY-SA 3.0", "CC-BY-SA-3.0"),
    ("a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC-BY-NC-SA-4.0"),
    ("see https://creativecommons.org/licenses/by-nd/4.0/", "CC-BY-ND-4.0"), ("BSD 3-Clause License", "BSD-3-Clause"),
    ("Mozilla Public License Version 2.0", "MPL-2.0"), ("made available under the terms of the Eclipse Public License v2.0", "EPL-2.0"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted", "ISC/grant"),
    ("He had no permission and no license.", None)])
def test_usual_wordings(notice, name):
    """Notices as files and web pages carry them, in made-up surroundings."""
    found = finder().find(f"{PROSE}{notice}\n{PROSE}")
    assert [x["license"] for x in found] == ([name] if name else [])


def test_stages_keep_all_columns_whatever_their_names(spark):
    """Made-up documents whose extra columns have the names that the stages use themselves."""
    rows = [(i, f"{PROSE}{' '.join(f'w{i}x{k}' for k in range(60))}", "en", f"s{i % 2}", i, 5, "x", i) for i in range(8)] + [(7, PROSE + "other " * 2, "en", "s0", 1, 1, "y", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, taken_id long, taken_copies int, document_number string, n long")
    for stage in (stages.identify_languages, stages.judge_quality, stages.drop_near_copies, stages.mix_sources):
        for given in (table, table.limit(0)):
            got = stage(spark, given, "")
            assert got.columns == table.columns
            assert {*map(tuple, got.collect())} <= {*rows} and (got.count() > 0) == (given is table)
    assert stages.encode(spark, table, "").count() == len(rows)
    assert stages.encode(spark, table.limit(0), "").count() == 0


def test_empty_table(spark, docs):
    none = docs.limit(0)
    assert near_dedup.find_near_copies(none).count() == 0
    assert quality_votes.judge_quality(none).count() == 0
    assert source_mix.mix_sources(none).count() == 0
    path = work_dir(spark, "test_empty") + "/files"
    token_files.write_token_files(none, path, jobs.tokenizer_file("byte_bpe_50k.json").decode())
    assert token_files.read_token_files(spark, path).count() == 0


