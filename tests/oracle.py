"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ("outcome_sheet", "site_features", "genome_burden", "clinical_sheet", "pathway_scores",
          "entropy_features", "experiments", "score_log")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    try:
        f = float(v)
        if isinstance(v, (float,)) or type(v).__name__ in ("Decimal", "float64"):
            return None if math.isnan(f) else f
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def _key(row):
    # Floats are rounded for ordering only; values are compared unrounded, within the tolerance.
    return tuple((0, "") if v is None else (1, str(round(v, 6) if isinstance(v, float) else v)) for v in row)


def assert_same(spark_df, con, sql, columns=None, tol=1e-6):
    columns = columns or spark_df.columns
    a = sorted(rows_of_spark(spark_df, columns), key=_key)
    b = sorted(rows_of_sql(con, sql, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} sql {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"{c}: {x} != {y} in {ra} vs {rb}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {ra} vs {rb}"
