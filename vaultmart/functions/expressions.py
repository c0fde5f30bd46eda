"""Scalar column expressions, all native Spark functions (no Python UDFs).

Money arrives as doubles holding two-place values. Sums are taken over
``DECIMAL(18,2)`` casts so that they are exact and independent of the order
in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """A two-place money value as an exact decimal."""
    return col(c).cast(MONEY)


def money_sum(c) -> Column:
    """Exact sum of two-place values; NULLs ignored, NULL when all are NULL."""
    return F.sum(money(c))


def money_total(c) -> Column:
    """Exact sum of two-place values, 0 when all are NULL."""
    return F.coalesce(F.sum(money(c)), F.lit(0).cast(MONEY_SUM))


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero; NULL if either is NULL."""
    return F.timestamp_diff("DAY", col(start), col(end)).cast("int")


def hash_key(c) -> Column:
    """Lower-case hex MD5 of a business key's decimal text (1 -> c4ca4238...)."""
    return F.md5(col(c).cast("string"))


def token(c, kind: str = "text") -> Column:
    """One record-hash token: ``<length>:<text>``, or ``N`` for NULL.

    ``kind`` chooses the text form: ``text`` as given, ``timestamp`` as
    ``YYYY-MM-DD HH:MM:SS`` and ``money`` with exactly two decimals.
    """
    c = col(c)
    if kind == "timestamp":
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif kind == "money":
        text = c.cast(MONEY).cast("string")
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text))


def record_hash(columns: dict[str, str]) -> Column:
    """MD5 over the tokens of the given columns in ascending name order.

    Length-prefixed tokens keep ("ab", "c") and ("a", "bc") apart, and a
    NULL token keeps (NULL, "x") and ("x", NULL) apart.
    """
    tokens = [token(name, kind) for name, kind in sorted(columns.items())]
    return F.md5(F.concat(*tokens))


def round_whole_even(c) -> Column:
    """Round to a whole number, ties to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(col(c), 0)


def round_2dp(c) -> Column:
    """Round to two decimals, halves away from zero (1.005 -> 1.01)."""
    return F.round(col(c).cast("decimal(38,18)"), 2)


def exact_mean(total, count) -> Column:
    """Mean of integers as a decimal with 18 places, so that later rounding sees exact halves."""
    return col(total).cast("decimal(20,0)") / F.nullif(col(count), F.lit(0)).cast("decimal(20,0)")


def percent_of(part, total) -> Column:
    """``part / total * 100`` over exact decimals; NULL when the total is NULL or zero.

    Both sides are cast to ``DECIMAL(24,2)`` first so that the quotient keeps
    14 decimal places (wider operands would leave Spark only 6, enough to
    turn 1.4849996 into a false half).
    """
    return (col(part).cast("decimal(24,2)")
            / F.nullif(col(total), F.lit(0)).cast("decimal(24,2)") * 100)


def month_label(ts) -> Column:
    """Month number of a timestamp as unpadded text, '1' to '12'."""
    return F.month(col(ts)).cast("string")


def month_abbrev(ts) -> Column:
    """Upper-case English month abbreviation, 'JAN' to 'DEC'."""
    return F.upper(F.date_format(col(ts), "MMM"))


def same(a, b) -> Column:
    """NULL-safe equality."""
    return col(a).eqNullSafe(col(b))


def ts_literal(value) -> Column:
    """A zone-less timestamp literal, so comparisons with the sheets' columns need no cast."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
