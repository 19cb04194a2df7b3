"""Native column expressions: missing values, sample-id tags, numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing draw-and-cycle tag on a sample id: underscore, one upper-case
# letter, underscore, 'C' and digits, at the very end (``PT00001234_A_C1``).
ID_TAG_PATTERN = r"_[A-Z]_C[0-9]+$"
# The treatment cycle at the end of a tagged id, kept with its 'C'.
CYCLE_PATTERN = r"(C[0-9]+)$"

# Cell texts that mean "missing" in exported sheets (matched after trimming,
# exact case); an empty or blank cell is missing as well.
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# White space around a cell's text.
WHITE_SPACE = " \t\n\r\f\v"

# A decimal number, optionally signed, with optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(c: Column) -> Column:
    """NaN becomes null so that missing has one representation."""
    return F.nanvl(c, F.lit(None).cast("double"))


def strip_id_tag(c: Column) -> Column:
    """The sample id with one trailing ``_<letter>_C<digits>`` tag removed."""
    return F.regexp_replace(c, ID_TAG_PATTERN, "")


def extract_cycle(c: Column) -> Column:
    """The trailing ``C<digits>`` of a tagged id, or null when there is none."""
    return F.nullif(F.regexp_extract(c, CYCLE_PATTERN, 1), F.lit(""))


def missing_token_to_null(c: Column) -> Column:
    """Null when the trimmed text is empty or a missing-value token, else the text unchanged."""
    trimmed = F.trim(c, F.lit(WHITE_SPACE))
    return F.when((trimmed == "") | trimmed.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def text_to_double(c: Column) -> Column:
    """Numeric text (after trimming) as double; anything else null."""
    trimmed = F.trim(c, F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def count_non_null(cols: list[str]) -> Column:
    """How many of the listed columns hold a value."""
    if not cols:
        return F.lit(0)
    total = F.col(cols[0]).isNotNull().cast("int")
    for c in cols[1:]:
        total = total + F.col(c).isNotNull().cast("int")
    return total
