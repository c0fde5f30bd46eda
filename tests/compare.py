"""Order-insensitive comparison of Spark results with pandas frames."""

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def norm(value):
    if value is None:
        return None
    if isinstance(value, np.generic):
        value = value.item()
    if value is pd.NA or value is pd.NaT:
        return None
    if hasattr(value, "isoformat") and not isinstance(value, (dt.date, dt.datetime)):
        value = value.to_pydatetime()
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 6)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.time() == dt.time(0):
            return value.date().isoformat()
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "tolist"):
        return tuple(norm(v) for v in value.tolist())
    return value


def spark_rows(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def pandas_rows(pdf):
    import pandas as pd
    out = []
    for row in pdf.itertuples(index=False):
        vals = []
        for v in row:
            if v is pd.NaT:
                v = None
            elif isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            vals.append(norm(v))
        out.append(tuple(vals))
    return out


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual, expected):
    a = sorted(actual, key=sort_key)
    b = sorted(expected, key=sort_key)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
