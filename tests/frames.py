"""Comparison of Spark results with DuckDB results."""

import math

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("telemetry_raw", "sites", "chargers"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) is None else pd.Timestamp(v).tz_convert(None)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _rows(df: pd.DataFrame, cols):
    return [tuple(_norm(x) for x in rec) for rec in df[cols].itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, 0) if v is None else (1, v) if isinstance(v, (int, float)) else (1, str(v)) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-6):
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a, b = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    a.sort(key=_key)
    b.sort(key=_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, rb)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
