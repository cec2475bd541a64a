"""Exact money arithmetic on decimals.

Amounts are kept as decimals end to end. The operands are cast to the narrowest
decimal types that hold them, so the product of quantity, price and discount
factor stays exact (scale 8, precision at most 37) and is rounded only once, half
away from zero, to the requested scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"


def _factor(discount: Column, sign: int) -> Column:
    one = F.lit(1).cast("decimal(1,0)")
    disc = discount.cast("decimal(5,4)")
    return (one - disc) if sign < 0 else (one + disc)


def _gross(qty: Column, price: Column) -> Column:
    return qty.cast("decimal(10,0)") * price.cast("decimal(19,4)")


def net_amount(qty: Column, price: Column, discount: Column, scale: int = 4) -> Column:
    """qty x price x (1 - discount), rounded once half away from zero.

    NULL when any operand is NULL. With scale 4 the result is money,
    decimal(19,4); with scale 6 it is decimal(38,6).
    """
    exact = _gross(qty, price) * _factor(discount, -1)
    target = MONEY if scale == 4 else f"decimal(38,{scale})"
    return F.round(exact, scale).cast(target)


def uplift_amount(qty: Column, price: Column, discount: Column) -> Column:
    """qty x price x (1 + discount), rounded once to money (the alternative rule)."""
    exact = _gross(qty, price) * _factor(discount, 1)
    return F.round(exact, 4).cast(MONEY)


def gross_amount(qty: Column, price: Column) -> Column:
    """qty x price, exact at four decimals."""
    return _gross(qty, price)


def discount_amount(qty: Column, price: Column, discount: Column) -> Column:
    """qty x price x discount, exact at eight decimals."""
    return _gross(qty, price) * discount.cast("decimal(5,4)")


def to_money(amount: Column) -> Column:
    """Round to four decimals, half away from zero, as decimal(19,4)."""
    return F.round(amount, 4).cast(MONEY)
