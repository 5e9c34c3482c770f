"""Turn Spark and DuckDB results into comparable, order-free multisets of plain tuples."""

import datetime
import decimal
import math
from collections import Counter


def _plain(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def spark_rows(df):
    return Counter(tuple(_plain(x) for x in row) for row in df.collect())


def duck_rows(con, sql):
    return Counter(tuple(_plain(x) for x in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql):
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())}; extra {extra}; missing {missing}")
