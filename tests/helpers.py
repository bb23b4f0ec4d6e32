"""Comparison of job results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "organizations", "auth_accounts", "users", "reg_events", "participants", "roster",
    "upload_files", "sheet_rows", "checkin_requests", "event_edits", "search_terms", "change_log",
    "door_arrivals", "staff_edits",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    return duck(tables_dir).sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps({str(k): v[k] for k in sorted(v)}, ensure_ascii=False)
    if isinstance(v, (list, tuple)):
        if all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return json.dumps(dict(sorted(v)), ensure_ascii=False)
        return json.dumps([_norm(x) for x in v], ensure_ascii=False)
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: json.dumps(r, default=str))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    rows = []
    for r in df.select(*columns).collect():
        rows.append(tuple(_norm(r[c].asDict() if hasattr(r[c], "asDict") else r[c]) for c in columns))
    return sorted(rows, key=lambda r: json.dumps(r, default=str))


def assert_same(df, tables_dir: str, sql: str, columns=None):
    ref = run_sql(tables_dir, sql)
    missing = [c for c in ref.columns if c not in df.columns]
    assert not missing, f"columns missing from the job: {missing}"
    columns = columns or [c for c in df.columns if c in ref.columns]
    expected = rows_of(ref, columns)
    got = spark_rows(df, columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"first difference:\n got {g}\n exp {e}"
