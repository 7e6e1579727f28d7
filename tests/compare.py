"""Order-insensitive comparison of a Spark result with a DuckDB result.

Rows are compared as Python tuples (so null and NaN stay apart); numbers match
within a small tolerance, everything else exactly.
"""

import datetime
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, float):
        return (1, "") if math.isnan(v) else (2, v)
    if isinstance(v, (int, Decimal)):
        return (2, float(v))
    if isinstance(v, datetime.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return (3, v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (4, bytes(v).hex())
    return (5, str(v))


def _key(row):
    return tuple((k, round(x, 5) if k == 2 else x) for k, x in row)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(got_cols, got, exp_cols, exp, rel=1e-9, abs_=1e-6):
    assert list(got_cols) == list(exp_cols), (list(got_cols), list(exp_cols))
    assert len(got) == len(exp), (len(got), len(exp))
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in exp), key=_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x[0] == 2 and y[0] == 2:
                assert math.isclose(x[1], y[1], rel_tol=rel, abs_tol=abs_), (ra, rb)
            else:
                assert x == y, (ra, rb)


def check_query(df, con, sql, **tol):
    cols, exp = duck_rows(con, sql)
    assert_same_rows(df.columns, spark_rows(df), cols, exp, **tol)
