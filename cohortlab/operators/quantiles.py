"""Exact quantiles without a buffer of all values.

A sketch of bounded size gives, for every wanted position, a narrow range of
values that must hold it.  One pass then counts the values below each range
and those inside by value; only a range still too full is narrowed again.
"""

from __future__ import annotations

from math import ceil, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rank error of the sketch is one in this many rows.
ACCURACY = 10_000
#: Distinct values of all ranges that are brought together at the end.
FEW = 100_000


def exact_quantiles(df: DataFrame, columns: list[str], shares: list[float]) -> dict[str, list[float] | None]:
    """The quantiles at ``shares`` of each column's non-null values, interpolated linearly at position share * (n - 1).

    None for a column without values.
    """
    sketch = lambda c, at: F.percentile_approx(F.col(c).cast("double"), F.array(*map(F.lit, at)), ACCURACY)
    margin = 2 / ACCURACY
    bounds = [x for s in shares for x in (max(0.0, s - margin), min(1.0, s + margin))]
    row = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)], *[sketch(c, bounds).alias(f"q{i}") for i, c in enumerate(columns)]).first()
    ranges, wanted = {}, {}
    for i, c in enumerate(columns):
        for k, share in enumerate(shares if row[f"n{i}"] else []):
            at = share * (row[f"n{i}"] - 1)
            wanted[c, k] = at
            ranges[c, k] = (row[f"q{i}"][2 * k], row[f"q{i}"][2 * k + 1])
    found = _search(df, ranges, wanted)
    return {c: [found[c, k] for k in range(len(shares))] if row[f"n{i}"] else None for i, c in enumerate(columns)}


def _search(df: DataFrame, ranges: dict, wanted: dict) -> dict:
    """The values at the wanted positions, each known to lie near its range."""
    if not ranges:
        return {}
    keys = list(ranges)
    value = lambda key: F.col(key[0]).cast("double")
    counts = df.agg(*[F.count_if(value(k) < ranges[k][0]).alias(f"b{i}") for i, k in enumerate(keys)],
                    *[F.count_if(value(k).between(*ranges[k])).alias(f"i{i}") for i, k in enumerate(keys)]).first()
    below, inside = ({k: counts[f"{x}{i}"] for i, k in enumerate(keys)} for x in "bi")
    # A sketch may miss by a little: such a range grows to all values on that side.
    wider = {k: (ranges[k][0] if below[k] <= floor(wanted[k]) else float("-inf"),
                 ranges[k][1] if below[k] + inside[k] > ceil(wanted[k]) else float("inf")) for k in keys}
    if wider != ranges:
        return _search(df, wider, wanted)
    if sum(inside.values()) > FEW and any(low < high for low, high in ranges.values()):
        narrower = _narrowed(df, ranges, below, inside, wanted)
        if narrower != ranges:
            return _search(df, narrower, wanted)
    inner = F.explode(F.array(*[F.when(value(k).between(*ranges[k]), F.struct(F.lit(i).alias("i"), value(k).alias("v"))) for i, k in enumerate(keys)]))
    rows = df.select(inner.alias("x")).where("x IS NOT NULL").groupBy("x.i", "x.v").count().orderBy("i", "v").collect()
    out = {}
    for i, k in enumerate(keys):
        seen, at = below[k], {}
        for r in (r for r in rows if r["i"] == i):
            for position in (floor(wanted[k]), ceil(wanted[k])):
                if seen <= position < seen + r["count"]:
                    at[position] = r["v"]
            seen += r["count"]
        low, high = at[floor(wanted[k])], at[ceil(wanted[k])]
        out[k] = low + (wanted[k] - floor(wanted[k])) * (high - low)
    return out


def _narrowed(df: DataFrame, ranges: dict, below: dict, inside: dict, wanted: dict) -> dict:
    """Each range cut by a sketch of the values inside it."""
    aggregates = []
    for i, k in enumerate(ranges):
        v = F.col(k[0]).cast("double")
        share = (wanted[k] - below[k]) / inside[k]
        at = F.array(F.lit(max(0.0, share - 2 / ACCURACY)), F.lit(min(1.0, share + 2 / ACCURACY)))
        aggregates.append(F.percentile_approx(F.when(v.between(*ranges[k]), v), at, ACCURACY).alias(f"q{i}"))
    row = df.agg(*aggregates).first()
    return {k: tuple(row[f"q{i}"]) for i, k in enumerate(ranges)}
