"""Compare a job's rows with its reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "bronze_posts",
    "feed_listing",
    "checkpoints",
    "post_vectors",
    "search_requests",
    "sentiment_words",
]


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _value(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp | _dt.date):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_value(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def canonical_rows(df: pd.DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(_value(v) for v in row) for row in df[columns].itertuples(index=False, name=None))


def differences(actual: pd.DataFrame, expected: pd.DataFrame, limit: int = 5) -> list[str]:
    """Human-readable differences between two results compared as multisets of rows."""
    if sorted(actual.columns) != sorted(expected.columns):
        return [f"columns differ: {sorted(actual.columns)} vs {sorted(expected.columns)}"]
    columns = list(expected.columns)
    a, e = canonical_rows(actual, columns), canonical_rows(expected, columns)
    if a == e:
        return []
    extra, missing = list((a - e).elements()), list((e - a).elements())
    out = [f"{len(actual)} rows vs {len(expected)} expected; {len(extra)} extra, {len(missing)} missing"]
    out += [f"extra   {r}"[:400] for r in extra[:limit]]
    out += [f"missing {r}"[:400] for r in missing[:limit]]
    return out
