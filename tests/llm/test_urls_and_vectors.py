"""URL verdicts against a plain version of the rules, and nearest vectors against brute force; all rows are made up."""

import numpy as np
from pyspark.sql import functions as F

from cohortlab.llm import hash_forest, url_filter

RULES = (("allow", "com/"), ("block", "bad.com/x/"), ("allow", "www.bad.com/x/"))


def test_urls(spark):
    urls = {"http://Bad.COM/x/1?q#f": ("bad.com", "/x/1", "block"), "https://www.bad.com/x/": ("www.bad.com", "/x/", "allow"),
            "http://notbad.com/x/": ("notbad.com", "/x/", "allow"), "ftp://a.bad.com?x": ("a.bad.com", "", None), "no scheme": ("", "", None),
            None: ("", "", None), "": ("", "", None), "http://spam.org/x/9": ("spam.org", "/x/9", None)}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    labelled = spark.createDataFrame([(f"http://spam{i}.org/x/", "block") for i in range(20)] + [(f"http://news{i}.net/", "allow") for i in range(20)],
                                     "url string, verdict string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, RULES, labelled).collect()}
    for i, (host, path, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path) == (host, path) and (verdict is None) == (got[i].rule is None)
        assert got[i].verdict == verdict or verdict is None
    assert got[7].verdict == "block"
    assert {r.verdict for r in url_filter.judge_urls(pages, (), labelled.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((6000, 16)).astype(np.float32)
    vectors[1000:3000] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(7000, None), (7020, [0.0] * 16), (7040, [float("nan")] * 16), (7060, [1.0, None]), (7080, [1.0, 2.0]), (None, [1.0] * 16), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = hash_forest.nearest(table, F.col("vec_id") % 100 == 0, k=5).collect()
    exact, found = vectors.astype(float), 0
    assert len(got) == 60 * 5
    for query in range(0, 6000, 100):
        scores = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(6000), -scores)) if i != query][:5]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        found += len({r.vec_id for r in mine} & {*best})
    assert found >= 0.9 * 60 * 5
    assert hash_forest.nearest(table.limit(0), F.lit(True)).count() == 0


def test_a_forest_scores_part_of_its_vectors_and_finds_the_nearest():
    """Made-up vectors without any groups, the hardest case; few vectors are met whole."""
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((12_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    asked, found, met = vectors[:60], 0, 0
    for query, candidates in zip(asked, hash_forest.HashForest(vectors).candidates(asked), strict=True):
        found += len({*np.argsort(-(vectors @ query))[:20]} & {*candidates})
        met += len(candidates)
    assert found >= 0.9 * 60 * 20 and met < 0.4 * 60 * len(vectors)
    assert [len(c) for c in hash_forest.HashForest(vectors[:50]).candidates(asked[:2])] == [50, 50]
