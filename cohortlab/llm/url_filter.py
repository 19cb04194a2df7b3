"""URL filtering: rules for known sites, a logistic regression for the rest.

The model reads hashed character n-grams of host and path.  It is trained on a
small table of labelled URLs and scores all others inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

ALLOW, BLOCK = "allow", "block"
#: (verdict, host followed by the start of a path): holds for the host and all its subdomains.
Rule = tuple[str, str]
GRAMS, FEATURES = (3, 4), 1 << 14
#: Most labelled URLs that the model is trained on, chosen by a hash.
TRAINED_ON = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def n_grams(host: Column, path: Column) -> Column:
    """Character n-grams of the host (with its ends marked) and of the path, told apart by a prefix."""
    return F.concat(*[F.transform(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)), lambda g, k=kind: F.concat(F.lit(k), g))
                      for kind, text in (("h", F.concat(F.lit("^"), host, F.lit("$"))), ("p", path)) for n in GRAMS])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """A verdict for each URL: that of the longest rule that fits, else the model's.

    ``labelled`` has ``url`` and ``verdict`` (allow or block); without it the
    model learns from those URLs of ``pages`` that a rule decides.  At most
    ``TRAINED_ON`` labelled URLs are used, weighted so that both verdicts count
    alike.  If all labels agree, so do the model's verdicts; without labels it
    allows.  Returns one row per input row: ``page_id``, ``host``, ``path``,
    ``rule``, ``verdict``, ``p_block``.  A null URL has empty parts.
    """
    host, path = host_and_path(F.col("url"))

    def parsed(urls: DataFrame) -> DataFrame:
        return urls.withColumn("host", host).withColumn("path", path)

    judged = parsed(pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url")))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumn("rule", rule).withColumn("by_rule", verdict)
    known = judged.select("host", "path", F.col("by_rule").alias("verdict")) if labelled is None else parsed(
        labelled.select("url", "verdict")).select("host", "path", "verdict")
    sample = known.where(F.col("verdict").isin(ALLOW, BLOCK)).orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(TRAINED_ON)
    sample = sample.select("host", "path", (F.col("verdict") == BLOCK).cast("double").alias("label")).checkpoint()
    n, blocked = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < blocked < n:
        p_block = F.lit(1.0 if n and blocked else 0.0)
        scored = judged.withColumn("p_block", p_block)
    else:
        hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
        weight = F.when(F.col("label") == 1, n / (2 * blocked)).otherwise(n / (2 * (n - blocked)))
        rows = hashed.transform(sample.withColumn("grams", n_grams(F.col("host"), F.col("path"))).withColumn("weight", weight))
        model = LogisticRegression(maxIter=50, regParam=0.001, weightCol="weight").fit(rows.select("features", "label", "weight"))
        scored = model.transform(hashed.transform(judged.withColumn("grams", n_grams(F.col("host"), F.col("path"))))).withColumn(
            "p_block", vector_to_array("probability")[1])
    return scored.select("page_id", "host", "path", "rule", F.coalesce(
        "by_rule", F.when(F.col("p_block") >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"), "p_block")
