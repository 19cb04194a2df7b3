"""Cleaning the six study inputs and joining them into a modelling cohort.

Inputs and their fixed cleaning:

* ``outcomes`` -- the outcome sheet with its labels; tumour fraction at or
  above the cutoff and a value in the experiment's label column.
* ``sites``    -- binding-site features at time point 1 with tumour fraction
  at or above the cutoff.
* ``burden``   -- copy-number summary of one cycle (matched exactly) with
  tumour fraction at or above the cutoff.
* ``clinical`` -- the clinical sheet keyed by sample id, missing tokens nulled.
* ``pathways`` -- gene-set scores reshaped to one row per batch and tagged
  sample, tags of one cycle, tag stripped to the sample id.
* ``entropy``  -- fragment-entropy features of one cycle, tag stripped.

Identical rows count once.  Rows whose non-key values are all null drop, and
columns that hold no value after the filters are not offered for selection.
A sample id still on more than one cleaned row of an input is quarantined:
joining it would multiply cohort rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import (count_non_null, extract_cycle, missing_token_to_null,
                                         strip_id_tag, text_to_double)
from cohortlab.operators import labels as L
from cohortlab.session import work_dir
from cohortlab.sources.tables import read_table

INPUTS = ("outcomes", "sites", "burden", "clinical", "pathways", "entropy")
CHOICE_COLUMN = {
    "outcomes": "outcome_cols", "sites": "site_cols", "burden": "burden_cols",
    "clinical": "clinical_cols", "pathways": "pathway_cols", "entropy": "entropy_cols",
}
SOURCE_TABLE = {
    "outcomes": "outcome_sheet", "sites": "site_features", "burden": "genome_burden",
    "clinical": "clinical_sheet", "pathways": "pathway_scores", "entropy": "entropy_features",
}
KEY = "Sample_ID"
# Selector names an experiment may list; None means "no selection".
SELECTORS = ("variable_features", "absolute_PCA", "boruta_rf", "smv_rfe", "mrmr", "ElasticNet")
# Experiments are study settings, not data; more than this many is a mistake.
MAX_EXPERIMENTS = 10_000


@dataclass(frozen=True)
class Experiment:
    """One study setting: label, selectors, filters and per-input column choices."""

    name: str
    responder_group: str | None
    selectors: tuple = (None,)
    tfx_cutoff: float = 0.03
    cycle_filter: str = "C1"
    choices: dict = field(default_factory=dict)

    def choice(self, input_name: str):
        return self.choices.get(input_name)

    @property
    def label_known(self) -> bool:
        return self.responder_group in L.label_names()


# The study's fixed cleaning, used where no experiment is named.
STUDY_DEFAULT = Experiment(
    name="study", responder_group=f"{L.LABEL_PREFIX}survival_days_252_cutoff",
    tfx_cutoff=0.03, cycle_filter="C1", choices={name: () for name in INPUTS})


def load_experiments(spark: SparkSession, data_dir: str) -> list[Experiment]:
    """The experiments table as settings objects (a bounded, fixed-size table)."""
    rows = read_table(spark, data_dir, "experiments").limit(MAX_EXPERIMENTS + 1).collect()
    if len(rows) > MAX_EXPERIMENTS:
        raise ValueError(f"more than {MAX_EXPERIMENTS} experiments")
    out = []
    for r in rows:
        choices = {}
        for name, col in CHOICE_COLUMN.items():
            v = r[col]
            choices[name] = None if v is None else tuple(v)
        sel = r["feature_selection_methods"]
        out.append(Experiment(
            name=r["experiment"], responder_group=r["responder_group"],
            selectors=tuple(sel) if sel is not None else (None,),
            tfx_cutoff=r["tfx_cutoff"], cycle_filter=r["cycle_filter"], choices=choices))
    return sorted(out, key=lambda e: e.name)


# ---------------------------------------------------------------- raw inputs

@dataclass
class StudyInputs:
    """Distinct rows of each study input, stored once and shared by all experiments."""

    outcomes: DataFrame          # labelled outcome sheet
    sites: DataFrame
    burden: DataFrame
    clinical: DataFrame          # keyed by Sample_ID, missing tokens nulled
    pathways: DataFrame          # (batch_id, sample_tag, <pathway columns>)
    entropy: DataFrame
    rows_in: dict = field(default_factory=dict)   # lazily counted raw rows

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def normalize_clinical(clinical: DataFrame) -> DataFrame:
    """Missing-value tokens in text cells become null; numeric text becomes double."""
    cols = []
    for f in clinical.schema.fields:
        c = F.col(f.name)
        if f.name == KEY or not isinstance(f.dataType, T.StringType):
            cols.append(c)
        elif f.name == "psa_baseline":
            cols.append(text_to_double(missing_token_to_null(c)).alias(f.name))
        else:
            cols.append(missing_token_to_null(c).alias(f.name))
    return clinical.select(*cols)


def pathway_names(scores: DataFrame) -> list[str]:
    """The distinct pathways: a feature list, bounded by the gene-set collection, not by the number of samples."""
    return sorted(r[0] for r in scores.select("pathway").distinct().collect())


def scores_by_run(scores: DataFrame, pathways: list[str]) -> DataFrame:
    """(batch_id, sample_tag, place, score) with the place of the pathway in the list; all scores of a (batch, tag) are in one task."""
    places = scores.sparkSession.createDataFrame(list(enumerate(pathways)), "place int, pathway string")
    return (scores.join(F.broadcast(places), "pathway", "left").select("batch_id", "sample_tag", "place", "score")
            .repartition("batch_id", "sample_tag"))


def pathway_matrix(scores: DataFrame, pathways: list[str] | None = None) -> DataFrame:
    """Feature-major scores to one row per (batch_id, sample_tag), one column per pathway.

    Identical rows count once, as they have the same largest score.  The scores
    move once, to the task of their (batch, tag), which then does all the
    grouping; a tag scored in every batch never gathers in one task.
    """
    if pathways is None:
        pathways = pathway_names(scores)
    return (scores_by_run(scores, pathways).groupBy("batch_id", "sample_tag")
            .pivot("place", list(range(len(pathways))))
            .agg(F.max("score")).toDF("batch_id", "sample_tag", *pathways))


def load_inputs(spark: SparkSession, data_dir: str) -> StudyInputs:
    """Read and deduplicate the six inputs; label the outcome sheet.

    Each input is stored once as Parquet, so that every later step reads only
    the columns it names.  Pathway rows without any score are left out, which
    spares the steps that need no more than their ids from reading the scores.
    """
    outcomes = L.add_outcome_labels(read_table(spark, data_dir, "outcome_sheet").distinct())
    sites = read_table(spark, data_dir, "site_features").distinct()
    burden = read_table(spark, data_dir, "genome_burden").distinct()
    clinical = normalize_clinical(read_table(spark, data_dir, "clinical_sheet").distinct())
    pathways = pathway_matrix(read_table(spark, data_dir, "pathway_scores"))
    pathways = _drop_empty_rows(pathways, pathways.columns[2:])
    entropy = read_table(spark, data_dir, "entropy_features").distinct()
    inputs, folder = StudyInputs(outcomes, sites, burden, clinical, pathways, entropy), work_dir(spark, "inputs")

    def store(name: str) -> None:
        rows = inputs.get(name)
        rows.write.parquet(f"{folder}/{name}")
        setattr(inputs, name, spark.read.schema(rows.schema).parquet(f"{folder}/{name}"))

    with ThreadPoolExecutor(len(INPUTS)) as pool:
        list(pool.map(store, INPUTS))
    return inputs


# ---------------------------------------------------------------- cleaning

def non_key_columns(df: DataFrame, input_name: str) -> list[str]:
    """Columns that are data rather than keys for the given cleaned input."""
    drop = {KEY, "experiment", "batch_id", "sample_tag"}
    return [c for c in df.columns if c not in drop]


SITE_TIME_POINT = 1


def settings_frame(spark: SparkSession, experiments: list[Experiment]) -> DataFrame:
    """The experiments as a small table (experiment, label, cutoff, cycle).

    Its size is checked when the experiments are loaded, so joins broadcast it.
    """
    if len(experiments) > MAX_EXPERIMENTS:
        raise ValueError(f"more than {MAX_EXPERIMENTS} experiments")
    schema = T.StructType([
        T.StructField("experiment", T.StringType()),
        T.StructField("responder_group", T.StringType()),
        T.StructField("tfx_cutoff", T.DoubleType()),
        T.StructField("cycle_filter", T.StringType()),
        T.StructField("site_time_point", T.IntegerType()),
    ])
    rows = [(e.name, e.responder_group, float(e.tfx_cutoff) if e.tfx_cutoff is not None else None,
             e.cycle_filter, SITE_TIME_POINT) for e in experiments]
    return F.broadcast(spark.createDataFrame(rows, schema))


def _drop_empty_rows(df: DataFrame, data_cols: list[str]) -> DataFrame:
    return df.where(count_non_null(data_cols) > 0)


def clean_stacked(inputs: StudyInputs, input_name: str, settings: DataFrame) -> DataFrame:
    """One input cleaned for every experiment at once, with an ``experiment`` column.

    Each input meets the broadcast settings table in an equi-join on the value
    its filter compares (label name, time point or cycle), so the input is
    scanned once however many experiments there are.  For ``outcomes`` the
    experiment's label column is copied into ``group``.
    """
    if input_name == "outcomes":
        df = inputs.outcomes
        data_cols = [c for c in df.columns if c != KEY]
        pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("_label_name"), F.col(n).alias("group"))
                                    for n in L.label_names()]))
        df = _drop_empty_rows(df, data_cols).select("*", pairs.alias("_lab")).select(
            *[F.col(c) for c in df.columns], "_lab._label_name", "_lab.group")
        df = (df.where(F.col("group").isNotNull())
              .join(settings, F.col("_label_name") == settings["responder_group"])
              .where(F.col("TFx_C1") >= F.col("tfx_cutoff")))
        return df.select("experiment", *[F.col(c) for c in inputs.outcomes.columns], "group")
    if input_name == "sites":
        df = inputs.sites
        data_cols = [c for c in df.columns if c != KEY]
        df = (_drop_empty_rows(df, data_cols)
              .join(settings, F.col("time_point") == settings["site_time_point"])
              .where(F.col("tumor_fraction") >= F.col("tfx_cutoff")))
        return df.select("experiment", *inputs.sites.columns)
    if input_name == "burden":
        df = inputs.burden
        data_cols = [c for c in df.columns if c != KEY]
        df = (_drop_empty_rows(df, data_cols)
              .join(settings, F.col("time_point") == settings["cycle_filter"])
              .where(F.col("tumor_fraction") >= F.col("tfx_cutoff")))
        return df.select("experiment", *inputs.burden.columns)
    if input_name == "clinical":
        df = inputs.clinical
        data_cols = [c for c in df.columns if c != KEY]
        # The clinical sheet has no experiment-dependent filter: it is cleaned once
        # and matched on Sample_ID alone.
        return _drop_empty_rows(df, data_cols)
    if input_name == "pathways":
        df = inputs.pathways
        data_cols = [c for c in df.columns if c not in ("batch_id", "sample_tag")]
        df = (df.withColumn("_cycle", extract_cycle(F.col("sample_tag")))
              .join(settings, F.col("_cycle") == settings["cycle_filter"]))
        return df.select("experiment", strip_id_tag(F.col("sample_tag")).alias(KEY), "batch_id", "sample_tag",
                         *data_cols)
    if input_name == "entropy":
        df = inputs.entropy
        data_cols = [c for c in df.columns if c != "sample_tag"]
        df = (_drop_empty_rows(df, data_cols)
              .join(settings, F.col("cycle") == settings["cycle_filter"]))
        return df.select("experiment", strip_id_tag(F.col("sample_tag")).alias(KEY), *inputs.entropy.columns)
    raise KeyError(input_name)


def _group_keys(df: DataFrame) -> list[str]:
    return ["experiment", KEY] if "experiment" in df.columns else [KEY]


def repeated_keys(cleaned: DataFrame) -> DataFrame:
    """([experiment,] Sample_ID, n_rows) for ids on more than one cleaned row.

    The count aggregates partially per map task, so a hot id adds one row per
    task to the shuffle rather than all its rows.
    """
    keys = _group_keys(cleaned)
    return cleaned.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


# An id on more rows than this is dropped before the rows are joined, so that they don't meet in one task.
MANY_ROWS = 1_000


def without_frequent_keys(cleaned: DataFrame) -> DataFrame:
    """The cleaned rows without ids that are on very many of them, like a pooled control's.

    There is at most one such id for every ``MANY_ROWS`` rows, so they are broadcast.
    """
    keys = _group_keys(cleaned)
    frequent = repeated_keys(cleaned).where(F.col("n_rows") > MANY_ROWS).select(*keys)
    return cleaned.join(F.broadcast(frequent), keys, "left_anti")


def column_presence(cleaned: dict[str, DataFrame]) -> dict[tuple[str, str], list[str]]:
    """For each (experiment, input): the non-key columns holding at least one value.

    One aggregate per input over all experiments; the collected result has one
    row per experiment and is bounded by experiments x columns.
    """
    out = {}
    for name, df in cleaned.items():
        cols = [c for c in non_key_columns(df, name) if c != "group"]
        grouped = df.groupBy("experiment") if "experiment" in df.columns else df.groupBy()
        counts = grouped.agg(*[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(cols)])
        for r in counts.collect():
            exp = r["experiment"] if "experiment" in df.columns else None
            out[(exp, name)] = [c for i, c in enumerate(cols) if r[f"_n{i}"] > 0]
    return out


def presence_for(presence: dict, exp_name: str, input_name: str) -> list[str]:
    """Columns with a value in one experiment's cleaned input (experiment-free inputs apply to all)."""
    if (None, input_name) in presence:
        return presence[(None, input_name)]
    # An experiment whose label matches no row still cleans this input like the others.
    every = [c for (_, name), cols in presence.items() if name == input_name for c in cols]
    return presence.get((exp_name, input_name)) or list(dict.fromkeys(every))


def resolve_choice(choice, present: list[str]) -> list[tuple[str, bool]]:
    """Columns an input contributes: None -> none; () -> all present; a list -> exactly those."""
    if choice is None:
        return []
    if len(choice) == 0:
        return [(c, True) for c in present]
    have = set(present)
    seen = []
    for c in choice:
        if (c, c in have) not in seen:
            seen.append((c, c in have))
    return seen


def cohort_column_names(chosen: dict[str, list[str]]) -> dict[tuple[str, str], str]:
    """Output name of each (input, column): prefixed with the input name when the name clashes."""
    owners: dict[str, list[str]] = {}
    for name in INPUTS:
        for c in chosen.get(name, []):
            owners.setdefault(c, []).append(name)
    reserved = {KEY, "group", "label", "experiment"}
    out = {}
    for name in INPUTS:
        for c in chosen.get(name, []):
            clash = len(owners[c]) > 1 or c in reserved
            out[(name, c)] = f"{name}_{c}" if clash else c
    return out


@dataclass
class CohortBuild:
    """Everything the cohort job produces, lazily."""

    members: DataFrame                    # experiment, Sample_ID, group, label
    wide: dict[str, DataFrame]            # experiment -> wide cohort with chosen columns
    chosen: dict[str, dict[str, list[tuple[str, bool]]]]   # experiment -> input -> (column, present)
    quarantined: DataFrame                # experiment, input_name, Sample_ID, n_rows
    errors: dict[str, str]                # experiment -> error for failed experiments
    cleaned: dict[str, DataFrame]         # input -> stacked cleaned rows, repeated ids included
    experiments: list = field(default_factory=list)


def build_cohorts(inputs: StudyInputs, experiments: list[Experiment]) -> CohortBuild:
    """Label, clean, choose columns and inner-join the six inputs for every experiment.

    Membership is one stacked join on (experiment, Sample_ID) with the ids that
    each cleaned input has on a single row; the wide cohorts join the chosen
    columns onto those members per experiment, only when they are used.
    """
    settings = settings_frame(inputs.outcomes.sparkSession, experiments)
    cleaned = {name: clean_stacked(inputs, name, settings) for name in INPUTS}
    presence = column_presence(cleaned)
    reps = []
    members = cleaned["outcomes"].select("experiment", KEY, "group", L.encode(F.col("group")).alias("label"))
    for name, rows in cleaned.items():
        keys = _group_keys(rows)
        members = members.join(rows.groupBy(*keys).agg(F.count("*").alias("n_rows")).where("n_rows = 1"), keys, "left_semi")
        r = repeated_keys(rows)
        if "experiment" not in r.columns:
            r = r.withColumn("experiment", F.lit(None).cast("string"))
        reps.append(r.withColumn("input_name", F.lit(name)))
    quarantined = reduce(lambda a, b: a.unionByName(b), reps).select("experiment", "input_name", KEY, "n_rows")
    members = members.checkpoint(eager=True)

    wide, chosen_all, errors = {}, {}, {}
    for exp in experiments:
        if not exp.label_known:
            errors[exp.name] = f"unknown label column {exp.responder_group!r}"
        chosen = {name: resolve_choice(exp.choice(name), presence_for(presence, exp.name, name))
                  for name in INPUTS}
        chosen_all[exp.name] = chosen
        present = {name: [c for c, ok in chosen[name] if ok] for name in INPUTS}
        names = cohort_column_names(present)
        cohort = members.where(F.col("experiment") == exp.name).drop("experiment")
        for name in INPUTS:
            if present[name]:
                side = cleaned[name]  # a member is on one row of it
                if "experiment" in side.columns:
                    side = side.where(F.col("experiment") == exp.name)
                side = without_frequent_keys(side)
                cols = [F.col(c).alias(names[(name, c)]) for c in present[name]]
                cohort = cohort.join(side.select(KEY, *cols), KEY, "inner")
        wide[exp.name] = cohort
    return CohortBuild(members=members, wide=wide, chosen=chosen_all, quarantined=quarantined,
                       errors=errors, cleaned=cleaned, experiments=list(experiments))
