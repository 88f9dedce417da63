"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("expression_counts", "sample_sheet", "gene_annotation", "gene_lengths", "series_lines")


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and pd.isna(x) and not math.isnan(x)) else None
                         for x in rec))
    return out


def _key(row):
    return tuple((0, 0.0, "") if x is None else (1, round(x, 6), "") if isinstance(x, float)
                 else (2, 0.0, str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(spark_df, expected: pd.DataFrame, ignore=(), limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the expected rows, as messages."""
    cols = [c for c in spark_df.columns if c not in ignore]
    actual_pd = spark_df.select(*cols).toPandas()
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return [f"expected result lacks columns {missing}"]
    a = sorted(_rows(actual_pd, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != expected {len(e)}")
        sa, se = set(map(_key, a)), set(map(_key, e))
        problems += [f"extra {r}" for r in list(sa - se)[:limit]]
        problems += [f"missing {r}" for r in list(se - sa)[:limit]]
        return problems
    for ra, re_ in zip(a, e):
        if not all(_close(x, y) for x, y in zip(ra, re_)):
            problems.append(f"{ra} != {re_}")
            if len(problems) >= limit:
                break
    return problems
