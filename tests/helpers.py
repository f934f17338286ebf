"""Comparison helpers: run DuckDB SQL over the Parquet tables and compare row multisets."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def tables_dir(sf: str = "sf0.01") -> str:
    return str(data_root() / sf)


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for f in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            items = [r[i] for i in range(len(r))]
        else:
            items = list(r)
        out.append(tuple(_norm(x, digits) for x in items))
    return sorted(out, key=_key)


def assert_same_rows(spark_rows, expected_rows, digits: int = 9):
    got = normalise(spark_rows, digits)
    want = normalise(expected_rows, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
