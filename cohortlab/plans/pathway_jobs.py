"""Jobs on the feature-major pathway scores and the clinical categories."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import ID_TAG_PATTERN, extract_cycle, strip_id_tag
from cohortlab.operators.cohort import MANY_ROWS, pathway_matrix, pathway_names, scores_by_run
from cohortlab.session import work_dir
from cohortlab.sources.tables import read_table

# A cycle-1 tag: underscore, one upper-case letter, underscore, C1 at the end.
CYCLE1_TAG = r"_[A-Z]_C1$"
CATEGORICAL_CLINICAL = ("ecog", "visceral_mets", "prior_therapy", "enrolment_site")


def pathway_matrix_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per sample tag: batches, rows, pathways covered, missing scores, completeness and repeats.

    Tags scored in more than one batch are written to a quarantine table.
    The pathways seen are bits of a few numbers, first of each run of a tag in a
    batch, then of the tag, so the pooled control tag (in every batch) never
    gathers in one task.
    """
    p = read_table(spark, data_dir, "pathway_scores")
    pathways = pathway_names(p)
    total, words = len(pathways), range(-(-len(pathways) // 64))
    runs = scores_by_run(p, pathways).distinct().groupBy("batch_id", "sample_tag").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("score").isNull()).alias("n_missing"),
        *[F.bit_or(F.when(F.floor(F.col("place") / 64) == w, F.expr("shiftleft(1L, place % 64)"))).alias(f"seen{w}") for w in words])
    tags = runs.groupBy("sample_tag").agg(F.count("*").alias("n_batches"), F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing"),
                                          *[F.bit_or(f"seen{w}").alias(f"seen{w}") for w in words])
    seen = sum((F.coalesce(F.bit_count(f"seen{w}"), F.lit(0)) for w in words), F.lit(0)).cast("long")
    per_tag = tags.select("sample_tag", "n_batches", "n_rows", seen.alias("n_pathways"), "n_missing")
    out = per_tag.select("*", ((F.col("n_pathways") == total) & (F.col("n_missing") == 0)).alias("complete"),
                         (F.col("n_batches") > 1).alias("repeated")).checkpoint(eager=True)
    out.where("repeated").select("sample_tag", "n_batches").write.mode("overwrite").parquet(
        f"{out_dir or work_dir(spark, 'pathway_matrix_check')}/quarantined_tags")
    return out


def single_runs(scores: DataFrame, tags: DataFrame) -> DataFrame:
    """The distinct scores of the tags with one batch; ``tags`` has each tag's number of ``batches``.

    Tags in very many batches, like the pooled control, leave before the scores move to the task of their tag.
    """
    frequent = tags.where(F.col("batches") > MANY_ROWS).select("sample_tag")  # at most one for so many runs
    rest = scores.join(F.broadcast(frequent), "sample_tag", "left_anti").repartition("sample_tag")
    return rest.distinct().join(tags.where("batches > 1").select("sample_tag"), "sample_tag", "left_anti")


def select_pathways_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance of cycle-1 patient scores per pathway; keep all when p < n/2, else the top fifth."""
    p = read_table(spark, data_dir, "pathway_scores").where(F.col("sample_tag").rlike(CYCLE1_TAG))
    tags = p.select("sample_tag", "batch_id").distinct().groupBy("sample_tag").agg(F.count("*").alias("batches")).checkpoint(eager=True)
    n = tags.where("batches = 1").count()
    stats = single_runs(p, tags).groupBy("pathway").agg(
        F.count("score").alias("n_values"), F.var_pop("score").alias("variance")).checkpoint(eager=True)
    n_pathways = stats.count()
    keep_all = n_pathways < n / 2
    cut = math.ceil(0.2 * n_pathways)
    # One row per pathway: the ranking spans the gene-set list, not the samples.
    ranked = stats.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("variance").desc_nulls_last(), "pathway")).cast("int"))
    return ranked.withColumn("selected", F.lit(True) if keep_all else F.col("rank") <= cut)


def approx_pathway_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch quartiles of every pathway's scores (rank error at most n / accuracy) with exact counts."""
    p = read_table(spark, data_dir, "pathway_scores").where(F.col("score").isNotNull())
    q = F.percentile_approx("score", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return p.groupBy("pathway").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "pathway", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3"))


def transpose_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (batch, scored sample tag) with its sample id, cycle and one column per pathway."""
    m = pathway_matrix(read_table(spark, data_dir, "pathway_scores"))
    cols = [c for c in m.columns if c not in ("batch_id", "sample_tag")]
    return m.select("batch_id", "sample_tag", strip_id_tag(F.col("sample_tag")).alias("sample_id"),
                    extract_cycle(F.col("sample_tag")).alias("cycle"), *cols)


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical code per distinct value of each clinical text predictor; nulls and unseen values
    share the last code.  Counts per value come from one grouped aggregate; the code window runs
    over distinct values only."""
    c = read_table(spark, data_dir, "clinical_sheet")
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(k).alias("value"))
                                for k in CATEGORICAL_CLINICAL]))
    counts = c.select(pairs.alias("_p")).select("_p.*").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows"))
    seen = counts.where(F.col("value").isNotNull())
    coded = seen.withColumn("code", (F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1)
                            .cast("int"))
    # One row for each column, also for one without any value.
    columns = spark.createDataFrame([(name,) for name in CATEGORICAL_CLINICAL], "column_name string")
    k = columns.join(seen, "column_name", "left").groupBy("column_name").agg(F.count("value").cast("int").alias("k"))
    nulls = (k.join(counts.where(F.col("value").isNull()), "column_name", "left")
             .select("column_name", F.lit(None).cast("string").alias("value"), F.col("k").alias("code"),
                     F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
    return coded.select("column_name", "value", "code", "n_rows").unionByName(nulls)


PATHWAY_MATRIX_CHECK_SQL = """
WITH p AS (SELECT DISTINCT batch_id, pathway, sample_tag, CASE WHEN isnan(score) THEN NULL ELSE score END AS score
           FROM pathway_scores),
t AS (SELECT count(DISTINCT pathway) AS total FROM p)
SELECT sample_tag, count(DISTINCT batch_id) AS n_batches, count(*) AS n_rows, count(DISTINCT pathway) AS n_pathways,
       count(*) FILTER (WHERE score IS NULL) AS n_missing,
       count(DISTINCT pathway) = any_value(t.total) AND count(*) FILTER (WHERE score IS NULL) = 0 AS complete,
       count(DISTINCT batch_id) > 1 AS repeated
FROM p, t GROUP BY sample_tag
"""

SELECT_PATHWAYS_BY_VARIANCE_SQL = """
WITH p AS (SELECT DISTINCT batch_id, pathway, sample_tag, CASE WHEN isnan(score) THEN NULL ELSE score END AS score
           FROM pathway_scores WHERE regexp_matches(sample_tag, '_[A-Z]_C1$')),
ok AS (SELECT * FROM p WHERE sample_tag IN (SELECT sample_tag FROM p GROUP BY sample_tag
                                            HAVING count(DISTINCT batch_id) = 1)),
s AS (SELECT pathway, count(score) AS n_values, var_pop(score) AS variance FROM ok GROUP BY pathway),
np AS (SELECT (SELECT count(DISTINCT sample_tag) FROM ok) AS n, (SELECT count(*) FROM s) AS p)
SELECT pathway, n_values, variance, rank,
       CASE WHEN np.p < np.n / 2.0 THEN true ELSE rank <= ceil(0.2 * np.p) END AS selected
FROM (SELECT *, row_number() OVER (ORDER BY variance DESC NULLS LAST, pathway) AS rank FROM s), np
"""

ENCODE_CATEGORICALS_SQL = """
WITH v AS (
  SELECT 'ecog' AS column_name, ecog AS value FROM clinical_sheet
  UNION ALL SELECT 'visceral_mets', visceral_mets FROM clinical_sheet
  UNION ALL SELECT 'prior_therapy', prior_therapy FROM clinical_sheet
  UNION ALL SELECT 'enrolment_site', enrolment_site FROM clinical_sheet),
c AS (SELECT column_name, value, count(*) AS n_rows FROM v GROUP BY column_name, value),
k AS (SELECT column_name, count(value) AS k FROM c GROUP BY column_name)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code,
       n_rows
FROM c WHERE value IS NOT NULL
UNION ALL
SELECT k.column_name, NULL, k.k::INT, coalesce(c.n_rows, 0) FROM k LEFT JOIN c ON c.column_name = k.column_name
                                                          AND c.value IS NULL
"""
