"""Comparing a Spark result with oracle SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("place_lines", "bike_trips", "zones", "channels", "chat_updates", "chat_log",
          "movies", "ratings", "dock_reports")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, repr(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, rel: float = 1e-9, ordered: bool = False) -> None:
    """Assert that ``df`` and the SQL give the same columns and multiset of rows."""
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert _close(g, e, rel), (g, e)


def shuffled_bytes(df) -> int:
    """Size of the shuffle files that computing all rows of ``df`` leaves."""
    manager = df.sparkSession.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def sizes() -> dict[str, int]:
        files = manager.getAllFiles()
        files = [files.apply(i) for i in range(files.size())]
        return {f.getPath(): f.length() for f in files if f.getName().endswith(".data")}

    before = sizes()
    df.write.format("noop").mode("overwrite").save()
    return sum(n for path, n in sizes().items() if path not in before)
