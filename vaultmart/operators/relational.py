"""Joins of large tables, and joins and picks on attribute tuples where NULL equals NULL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def growing(df: DataFrame) -> DataFrame:
    """Let the next join with ``df`` shuffle it, however small it seems.

    Spark takes a stored table for as large as its compressed files. A few MB
    of them can hold millions of keys, which would fill the driver's memory on
    their way to all executors.
    """
    return df.hint("merge")


def join_on_tuple(left: DataFrame, right: DataFrame, attrs: list[str], how: str = "inner") -> DataFrame:
    """Join on a tuple of columns with NULL-safe equality, keeping the left copies.

    Spark plans ``<=>`` keys as an ordinary equi-join (hash or sort-merge), so
    this scales like any keyed join.
    """
    renamed = growing(right.select(*[F.col(c).alias(f"_r_{c}") if c in attrs else F.col(c)
                                     for c in right.columns]))
    cond: Column = reduce(lambda a, b: a & b,
                          [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in attrs])
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in attrs])


def tuple_key(attrs: list[str]) -> Column:
    """128 bits of hashes that stand for a tuple of columns, NULL equal to NULL.

    A join on them shuffles 16 bytes for each row instead of all attributes.
    """
    nulls = sum((F.col(c).isNull().cast("int") * F.lit(1 << i) for i, c in enumerate(attrs)), F.lit(0))
    return F.struct(F.xxhash64(nulls, *attrs).alias("high"), F.xxhash64(F.lit("low"), nulls, *attrs).alias("low"))


def latest_tuple(df: DataFrame, keys: list[str], attrs: list[str], order_col: str,
                 out: str = "_tuple") -> DataFrame:
    """Per key, the distinct attribute tuple whose lowest ``order_col`` is highest.

    Distinct tuples are formed first (NULL equal to NULL), each remembers its
    lowest order value, and the tuple with the highest such value wins. So
    values A, B, A in order resolve to B. Both steps are partial aggregations.
    """
    firsts = df.groupBy(*keys, *attrs).agg(F.min(order_col).alias("_first"))
    return (firsts.groupBy(*keys)
            .agg(F.max_by(F.struct(*attrs), "_first").alias(out))
            .select(*keys, *[F.col(f"{out}.{a}").alias(a) for a in attrs]))


def first_occurrence(df: DataFrame, attrs: list[str], stamp: str, order_col: str) -> DataFrame:
    """Per distinct tuple, the earliest ``stamp`` holding it and its lowest ``order_col`` there."""
    per_stamp = df.groupBy(stamp, *attrs).agg(F.min(order_col).alias("_first"))
    return (per_stamp.groupBy(*attrs)
            .agg(F.min(F.struct(stamp, "_first")).alias("_s"))
            .select(*attrs, F.col(f"_s.{stamp}").alias("first_extracted_at"),
                    F.col("_s._first").alias("_first")))
