"""Helpers comparing a Spark result with DuckDB running reference SQL on the same files."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{round(v, 9):.9f}")
    if isinstance(v, bool):
        return (3, str(v))
    return (4, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_key(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, data_dir: str, tables: list[str]) -> None:
    names, expected = duckdb_rows(sql, data_dir, tables)
    assert spark_df.columns == names, (spark_df.columns, names)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = normalise(actual), normalise(expected)
    diff = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diff, diff[:5]
