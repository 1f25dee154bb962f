"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("l", tuple(_norm(x) for x in v.values()))
    if v is None:
        return ("n",)
    return ("v", v)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, data_dir, sql, ordered=False):
    cols, expected = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of(df)
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        assert got == exp
    else:
        assert sorted(got, key=repr) == sorted(exp, key=repr)
