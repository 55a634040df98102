"""DuckDB helpers: the same tables as views, and row comparison with rounded doubles."""

import datetime as dt
import os

import duckdb
import pytest

TABLES = ["conditions", "patients", "encounters", "condition_codes", "news_posts", "news_outlets"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=12):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(df) -> list:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    got = rows_of(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want


def assert_close(df, con, sql):
    """Like ``assert_same``, for sums of fractions, whose last digits depend on the order of the rows."""
    split = lambda row: (repr([v for v in row if not isinstance(v, float)]), [v for v in row if isinstance(v, float)])
    got, want = (sorted(map(split, rows)) for rows in (rows_of(df), duck_rows(con, sql)))
    assert [k for k, _ in got] == [k for k, _ in want]
    assert all(x == pytest.approx(y, rel=1e-9) for (_, x), (_, y) in zip(got, want))
