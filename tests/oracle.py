"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["census_records", "imputed_rows", "scoring_requests", "model_scores", "param_grid", "embeddings"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns, digits):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    return sorted(out, key=key)


def spark_rows(df, digits=6):
    pdf = pd.DataFrame([r.asDict(recursive=True).values() for r in df.collect()], columns=df.columns)
    return rows_of(pdf, list(df.columns), digits) if len(pdf) else []


def assert_matches(df, base_dir: str, sql: str, digits: int = 6):
    expected = duck(base_dir, sql)
    cols = list(df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    got = spark_rows(df, digits)
    want = rows_of(expected, cols, digits) if len(expected) else []
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
