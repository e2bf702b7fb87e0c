"""Exact integer arithmetic on 64-bit columns.

Spark's ``/`` always returns a double, which cannot hold picosecond timestamps exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: int) -> Column:
    """``floor(a / b)`` for a positive integer ``b``, exact for 64-bit ``a``.

    ``a - pmod(a, b)`` is an exact multiple of ``b``; dividing it in double precision is
    off by far less than 0.5, so rounding recovers the exact quotient.
    """
    return F.round((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def floor_mod(a: Column, b: int) -> Column:
    """``a mod b`` in ``[0, b)`` for a positive integer ``b``."""
    return F.pmod(a, F.lit(b))


def trunc_div(a: Column, b: int) -> Column:
    """``a div b`` truncated toward zero for a positive integer ``b``, exact for 64-bit ``a``.

    ``a % b`` keeps the sign of ``a``, so ``a - a % b`` is the exact multiple of ``b``
    nearer zero.
    """
    return F.round((a - a % F.lit(b)) / F.lit(b)).cast("bigint")
