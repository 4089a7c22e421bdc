"""Compare a Spark DataFrame with the rows of a DuckDB query over the same Parquet tables."""

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLE_NAMES = (
    "leagues", "platforms", "player_snapshots", "ladder_payloads", "account_lookups",
    "snapshot_manifest", "snapshot_files", "outage_payloads", "object_versions",
)


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, repr(v) if isinstance(v, (tuple, date)) else v)
        for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> list:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str, columns: list) -> list:
    rel = con.sql(sql)
    got = rel.columns
    assert [c.lower() for c in got] == [c.lower() for c in columns], f"columns {got} != {columns}"
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def assert_same_rows(df, con, sql: str) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows; return the row count."""
    mine = sorted(spark_rows(df), key=_sort_key)
    theirs = sorted(duck_rows(con, sql, df.columns), key=_sort_key)
    assert len(mine) == len(theirs), f"{len(mine)} rows != {len(theirs)} expected"
    for i, (a, b) in enumerate(zip(mine, theirs)):
        assert len(a) == len(b)
        ok = all(_close(x, y) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n  spark {a}\n  duck  {b}"
    return len(mine)


def assert_rows_close(got: list, want: list) -> None:
    """Assert two row lists hold the same multiset, floats compared with a tolerance."""
    got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
