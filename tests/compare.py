"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("bronze_events", "csv_records", "feature_export")


def data_dir(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'odd', ...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{float(v):.9e}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _rows(sql, tables_dir, keep):
    cols, rows = duckdb_rows(sql, tables_dir)
    idx = [cols.index(c) for c in keep]
    return cols, [tuple(_norm(r[i]) for i in idx) for r in rows]


def assert_same_rows(df, sql: str, tables_dir: str, ordered: bool = False, tol: float = 1e-9,
                     ignore: tuple[str, ...] = ()) -> None:
    """Assert the DataFrame equals the DuckDB result as a multiset (or in order).

    Statements round with a ``+ 1e-9`` nudge; a value within 1e-9 of a rounding
    tie may round either way, so the statement is also run with ``- 1e-9`` and
    each value may match either result.
    """
    cols, _ = duckdb_rows(sql, tables_dir)
    keep = [c for c in cols if c not in ignore]
    got_cols = [c for c in df.columns if c not in ignore]
    assert sorted(got_cols) == sorted(keep), (df.columns, cols)
    got = [tuple(_norm(r[c]) for c in keep) for r in df.select(*keep).collect()]
    _, up = _rows(sql, tables_dir, keep)
    _, down = _rows(sql.replace("+ 1e-9", "- 1e-9"), tables_dir, keep)
    assert len(got) == len(up), (len(got), len(up))
    if not ordered:
        got, up, down = (sorted(x, key=_key) for x in (got, up, down))
    bad = [(g, e) for g, e, f in zip(got, up, down)
           if not all(_close(a, b, tol) or _close(a, c, tol) for a, b, c in zip(g, e, f))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
