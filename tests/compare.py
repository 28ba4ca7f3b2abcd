"""Row-set comparison of a Spark result with a DuckDB result."""

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(spark_df, con, sql, columns=None, rel=1e-6):
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = rows_of([dict(zip(names, r)) for r in cur.fetchall()], columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), f"{c}: {a} != {b}\n{g}\n{w}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r}\n{g}\n{w}"
