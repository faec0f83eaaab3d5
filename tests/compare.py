"""Comparing a Spark job's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "news_articles", "news_comments", "comment_vectors", "labeled_comments", "labeled_vectors",
    "fine_labels", "emotion_classes", "emotion_head", "keyword_stopwords", "word_vectors",
]


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        if path.is_dir():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        elif path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        # DuckDB hands DATE columns to pandas as midnight timestamps
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    rows = [tuple(_norm(v, digits) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def mismatch(spark_df, sql: str, base_dir: str, digits: int = 6) -> str | None:
    """``None`` when the Spark result equals the reference result, else a short description."""
    ours = spark_rows(spark_df)
    ref = duckdb_result(sql, base_dir)
    if list(ref.columns) != list(ours.columns):
        return f"columns differ: {list(ours.columns)} vs {list(ref.columns)}"
    a = normalized_rows(ours, list(ours.columns), digits)
    b = normalized_rows(ref, list(ref.columns), digits)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first differing row:\n  spark:     {x}\n  reference: {y}"
    return None
