"""Exact money arithmetic on decimals.

Spark widens a decimal product to ``p1 + p2 + 1`` digits and, past 38
digits, silently drops scale by rounding. Every amount below is therefore
cast to a width whose products still fit in 38 digits, so each step is exact
and rounding happens only where the report asks for it (half away from zero,
which is what ``F.round`` does on decimals).

Widths used here:

* unit price or cost: decimal(15,4); a fraction: decimal(5,4);
* gross amount (price times units): decimal(24,4), at most 20 integer digits;
* net invoice amount, rounded to cents: decimal(22,2);
* net amount after both deductions: decimal(28,6);
* a share of the net amount (freight, other, marketing): decimal(34,10).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

GROSS = "decimal(24,4)"
NET_INVOICE = "decimal(22,2)"
NET = "decimal(28,6)"
COST_SHARE = "decimal(34,10)"



def _one() -> Column:
    return F.lit(Decimal("1")).cast("decimal(1,0)")


def _millionth() -> Column:
    return F.lit(Decimal("0.000001")).cast("decimal(7,6)")


def times_quantity(unit_price: Column, quantity: Column) -> Column:
    """Exact price times units as decimal(24,4); NULL when either is NULL."""
    return (unit_price.cast("decimal(15,4)") * quantity.cast("decimal(20,0)")).cast(GROSS)


def after_discount(amount: Column, fraction: Column, amount_type: str) -> Column:
    """Exact ``amount * (1 - fraction)``, before any rounding."""
    return amount.cast(amount_type) * (_one() - fraction.cast("decimal(5,4)"))


def round_cents(amount: Column) -> Column:
    """Round half away from zero to two places."""
    return F.round(amount, 2)


def share_of(amount: Column, fraction: Column) -> Column:
    """Exact ``amount * fraction`` for a net amount and a decimal(5,4) fraction."""
    return (amount.cast(NET) * fraction.cast("decimal(5,4)")).cast(COST_SHARE)


def millions_2dp(total: Column) -> Column:
    """An exact sum in millions, rounded half away from zero to two places.

    Multiplying by the decimal 0.000001 keeps the value exact before the
    single rounding step; dividing would round once inside the division.
    """
    return F.round(total.cast("decimal(30,6)") * _millionth(), 2).cast("decimal(38,2)")


def pct(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.when(whole.cast("double") != 0, part.cast("double") * 100 / whole.cast("double"))
