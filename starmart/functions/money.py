"""Exact money arithmetic.

Money is ``decimal(18,2)``. Sums stay decimal (Spark widens them to
``decimal(28,2)``), and a mean is the exact quotient rounded half away from zero to
whole cents, computed in integer cents so that no intermediate rounding can move
a value across a half-cent boundary, whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def as_money(col: Column) -> Column:
    return col.cast(MONEY)


def _idiv(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero, exact for 64-bit operands."""
    return F.call_function("div", a, b)


def half_up_div(total: Column, n: Column) -> Column:
    """``total / n`` rounded half away from zero to 2 places, as ``decimal(18,2)``.

    ``total`` is a money amount with two decimals, ``n`` a positive count. NULL when
    either is NULL or ``n`` is 0.
    """
    cents = (total * 100).cast("bigint")
    n = n.cast("bigint")
    q_abs = _idiv(F.abs(cents) * 2 + n, n * 2)
    q = F.when(cents < 0, -q_abs).otherwise(q_abs)
    return F.when(n > 0, (q.cast("decimal(20,0)") / 100).cast(MONEY))


def sales_measures(price: Column | str = "price") -> list[Column]:
    """The three line measures every sales report shares.

    ``n_lines`` counts lines (copies included), ``revenue`` is the exact sum of
    non-NULL prices and ``n_priced`` the number of non-NULL prices, the divisor of
    the mean item price. They are additive, so they can be pre-aggregated on any
    finer key and summed again.
    """
    p = F.col(price) if isinstance(price, str) else price
    return [
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(p).alias("revenue"),
        F.count(p).alias("n_priced"),
    ]


def merge_measures() -> list[Column]:
    """Re-aggregate pre-aggregated :func:`sales_measures` columns."""
    return [
        F.sum("n_lines").alias("n_lines"),
        F.sum("revenue").alias("revenue"),
        F.sum("n_priced").alias("n_priced"),
    ]


def finish_measures() -> list[Column]:
    """Final ``n_lines, revenue, avg_price`` columns from the additive measures."""
    return [
        F.col("n_lines").cast("bigint").alias("n_lines"),
        as_money(F.col("revenue")).alias("revenue"),
        half_up_div(F.col("revenue"), F.col("n_priced")).alias("avg_price"),
    ]
