"""Study tables with declared schemas.

Each reader checks the declared columns, casts them to their declared types,
turns NaN into null in every floating-point column (missing is one state, not
two) and returns the table.  Inputs whose feature columns depend on the tool
that wrote them (site features, entropy features) declare their key columns and
require every other column to be numeric; those are read as double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import DECIMAL_PATTERN, missing_token_to_null, nan_to_null, text_to_double

OUTCOME_SHEET = T.StructType([
    T.StructField("Sample_ID", T.StringType()),
    T.StructField("survival_days", T.DoubleType()),
    T.StructField("PSA_prog_days", T.DoubleType()),
    T.StructField("PSA_Progression", T.IntegerType()),
    T.StructField("tfx_prog_days", T.DoubleType()),
    T.StructField("T_cycles", T.IntegerType()),
    T.StructField("TFx_C1", T.DoubleType()),
    T.StructField("LOH_Score_C1", T.DoubleType()),
    T.StructField("TMB_C1", T.DoubleType()),
    T.StructField("enrolment_site", T.StringType()),
])

SITE_FEATURES_KEYS = T.StructType([
    T.StructField("Sample_ID", T.StringType()),
    T.StructField("time_point", T.IntegerType()),
    T.StructField("tumor_fraction", T.DoubleType()),
])

GENOME_BURDEN = T.StructType([
    T.StructField("Sample_ID", T.StringType()),
    T.StructField("time_point", T.StringType()),
    T.StructField("tumor_fraction", T.DoubleType()),
    T.StructField("FGA", T.DoubleType()),
    T.StructField("LOH_fraction", T.DoubleType()),
    T.StructField("ploidy", T.DoubleType()),
    T.StructField("segment_count", T.IntegerType()),
])

CLINICAL_SHEET = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("Sample_ID", T.StringType()),
    T.StructField("age_at_start", T.IntegerType()),
    T.StructField("ecog", T.StringType()),
    T.StructField("gleason_score", T.IntegerType()),
    T.StructField("psa_baseline", T.StringType()),
    T.StructField("alp_baseline", T.DoubleType()),
    T.StructField("ldh_baseline", T.DoubleType()),
    T.StructField("visceral_mets", T.StringType()),
    T.StructField("prior_therapy", T.StringType()),
    T.StructField("enrolment_site", T.StringType()),
    T.StructField("notes", T.StringType()),
])

PATHWAY_SCORES = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("pathway", T.StringType()),
    T.StructField("sample_tag", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

ENTROPY_FEATURES_KEYS = T.StructType([
    T.StructField("sample_tag", T.StringType()),
    T.StructField("cycle", T.StringType()),
])

_CHOICE = T.ArrayType(T.StringType())
EXPERIMENTS = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("responder_group", T.StringType()),
    T.StructField("feature_selection_methods", _CHOICE),
    T.StructField("tfx_cutoff", T.DoubleType()),
    T.StructField("cycle_filter", T.StringType()),
    T.StructField("outcome_cols", _CHOICE),
    T.StructField("site_cols", _CHOICE),
    T.StructField("burden_cols", _CHOICE),
    T.StructField("clinical_cols", _CHOICE),
    T.StructField("pathway_cols", _CHOICE),
    T.StructField("entropy_cols", _CHOICE),
])

SCORE_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("Sample_ID", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("score", T.DoubleType()),
])

# Declared schemas of the fixed-layout tables; open-layout ones list their keys.
DECLARED = {
    "outcome_sheet": OUTCOME_SHEET,
    "genome_burden": GENOME_BURDEN,
    "clinical_sheet": CLINICAL_SHEET,
    "pathway_scores": PATHWAY_SCORES,
    "experiments": EXPERIMENTS,
    "score_log": SCORE_LOG,
}
OPEN_LAYOUT = {
    "site_features": SITE_FEATURES_KEYS,
    "entropy_features": ENTROPY_FEATURES_KEYS,
}


class SchemaError(ValueError):
    """A table lacks a declared column or holds one of an unusable type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, name: str, schema: T.StructType, open_layout: bool) -> DataFrame:
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            raise SchemaError(f"{name}: missing declared column {field.name!r}")
        cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    if open_layout:
        declared = {f.name for f in schema.fields}
        for fname, dtype in present.items():
            if fname in declared:
                continue
            if not isinstance(dtype, (T.NumericType, T.NullType)):
                raise SchemaError(f"{name}: feature column {fname!r} is {dtype.simpleString()}, not numeric")
            cols.append(F.col(fname).cast(T.DoubleType()).alias(fname))
    out = df.select(*cols)
    return out.select(*[
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in out.schema.fields
    ])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one study table from ``data_dir`` with its declared schema, NaN as null."""
    raw = spark.read.parquet(table_path(data_dir, name))
    if name in DECLARED:
        return _conform(raw, name, DECLARED[name], open_layout=False)
    if name in OPEN_LAYOUT:
        return _conform(raw, name, OPEN_LAYOUT[name], open_layout=True)
    raise KeyError(f"unknown study table {name!r}")


# Widest text row the readers accept: feature-major matrices have one column per sample.
MAX_TEXT_COLUMNS = 1_000_000


def read_cells(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """The cells of a delimited text export with a header, as unchanged text.

    Quoted cells may hold separators, line breaks and doubled quotes.  A file
    is therefore read by one task; large exports should come as several files.
    """
    return (spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True)
            .option("maxColumns", MAX_TEXT_COLUMNS).option("inferSchema", False).option("mode", "FAILFAST").csv(path))


def read_keyed_text(spark: SparkSession, path: str, sep: str = ",", key: str | None = None,
                    table: str | None = None) -> DataFrame:
    """Read a delimited text export with a header; its first column is the key (renamed ``key`` if given).

    Cells are read as text and missing-value tokens become null.  With
    ``table`` the result is conformed to that study table's declared schema
    (as ``read_table`` does for Parquet).  Otherwise a column is numeric (double)
    when every non-missing cell is a decimal number, found with one aggregate
    over all columns; other columns stay text.
    """
    raw = read_cells(spark, path, sep)
    first = raw.columns[0]
    key = key or first
    cols = [missing_token_to_null(F.col(f"`{c}`")).alias(key if c == first else c) for c in raw.columns]
    text = raw.select(*cols)
    if table is not None:
        if table in DECLARED:
            return _conform(_typed(text, DECLARED[table]), table, DECLARED[table], open_layout=False)
        if table in OPEN_LAYOUT:
            keys = {f.name for f in OPEN_LAYOUT[table].fields}
            numeric = [c for c in text.columns if c not in keys]
            typed = text.select(*[F.col(f"`{c}`") for c in text.columns if c in keys],
                                *[text_to_double(F.col(f"`{c}`")).alias(c) for c in numeric])
            return _conform(_typed(typed, OPEN_LAYOUT[table]), table, OPEN_LAYOUT[table], open_layout=True)
        raise KeyError(f"unknown study table {table!r}")
    others = [c for c in text.columns if c != key]
    if not others:
        return text
    bad = text.agg(*[F.count_if(F.col(f"`{c}`").isNotNull() & ~F.trim(F.col(f"`{c}`")).rlike(DECIMAL_PATTERN))
                     .alias(f"_{i}") for i, c in enumerate(others)]).first()
    return text.select(F.col(f"`{key}`"), *[text_to_double(F.col(f"`{c}`")).alias(c) if bad[f"_{i}"] == 0
                                     else F.col(f"`{c}`") for i, c in enumerate(others)])


def _typed(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Text cells of the declared columns turned into their declared types (numbers via ``text_to_double``)."""
    declared = {f.name: f.dataType for f in schema.fields}
    out = []
    for c in text.columns:
        dtype = declared.get(c)
        col = F.col(f"`{c}`")
        if isinstance(dtype, T.NumericType) and dict(text.dtypes)[c] == "string":
            col = text_to_double(col).cast(dtype)
        elif isinstance(dtype, T.ArrayType) and dict(text.dtypes)[c] == "string":
            # A list cell is written as JSON text, e.g. ["a", "b"].
            col = F.from_json(col, dtype)
        elif dtype is not None and not isinstance(dtype, T.StringType):
            col = col.cast(dtype)
        out.append(col.alias(c))
    return text.select(*out)


def read_keyed_csv(spark: SparkSession, path: str, key: str | None = None, table: str | None = None) -> DataFrame:
    """Comma-separated export with a header; the first column is the key."""
    return read_keyed_text(spark, path, ",", key, table)


def read_keyed_tsv(spark: SparkSession, path: str, key: str | None = None, table: str | None = None) -> DataFrame:
    """Tab-separated export with a header; the first column is the key."""
    return read_keyed_text(spark, path, "\t", key, table)
