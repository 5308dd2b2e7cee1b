"""Compare a Spark result with DuckDB over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ("flower_readings", "reading_corrections", "reading_files", "upload_batches", "sites", "species_codes")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        aware = v if v.tzinfo else v.astimezone()
        delta = aware.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return ("t", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(v, date):
        return ("d", v.toordinal())
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        f = float(v)
        return ("n", "nan") if math.isnan(f) else ("n", f)
    return ("s", v)


def _key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, ""))
        elif kind == "n" and v == "nan":
            out.append((2, ""))
        elif kind == "n":
            out.append((1, round(v, 6)))
        else:
            out.append((1, v))
    return out


def _close(a, b, rel=1e-7, abs_tol=1e-9):
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "n" and kb == "n":
        if va == "nan" or vb == "nan":
            return va == vb
        return math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol)
    return va == vb


def assert_same_rows(spark_rows, sql_rows, columns):
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    right = sorted(([_norm(v) for v in r] for r in sql_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)}, sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y), f"row {i} column {c}: spark {x} != sql {y}\nspark row {a}\nsql row {b}"
