"""Compare a Spark result with a DuckDB statement over the same table folder."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

from emberline import schemas


def tables_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _sort_key(row, places: int):
    return tuple((x is None, str(round(x, places)) if isinstance(x, float) else str(x))
                 for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) \
            and isinstance(a, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def diff(spark_df, base_dir: str, sql: str, rel: float = 1e-9, show: int = 5):
    """Return a list of problems (empty when the two results are equal as multisets).

    Floating-point values are compared with a relative tolerance, as the two
    engines may sum in different orders.
    """
    cols, duck_rows = duckdb_result(base_dir, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
        return problems
    left = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
        return problems
    for places in (4, 2, 0):
        ls = sorted(left, key=lambda r: _sort_key(r, places))
        rs = sorted(right, key=lambda r: _sort_key(r, places))
        bad = [(a, b) for a, b in zip(ls, rs)
               if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b))]
        if not bad:
            return problems
    problems.append(f"{len(bad)} rows differ, first: {bad[:show]}")
    return problems
