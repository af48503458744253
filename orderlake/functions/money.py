"""Exact money arithmetic. Amounts are decimals throughout and round half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import MONEY_TOTAL

CENT = Decimal("0.01")


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning zero if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def to_cents(amount: str) -> Column:
    """Convert to integer cents, which sum much faster and support amounts up to 9 * 10^16."""
    return (F.col(amount) * 100).cast("bigint")


def from_cents(cents: str) -> Column:
    return (F.col(cents) * F.lit(CENT)).cast(MONEY_TOTAL)


def mean_amount(total: Column, count: Column) -> Column:
    """Compute the mean, rounded once to cents.

    Spark's decimal `avg` first rounds to six places, and double rounding can be off by a cent.
    """
    return F.round(F.try_divide(total, count), 2).cast(MONEY_TOTAL)


def discounted_amount(quantity: str, unit_price: str, discount_pct: str) -> Column:
    """Compute quantity times price less a percentage discount, rounded once to cents."""
    unrounded = (
        F.col(quantity) * F.col(unit_price) * (100 - F.col(discount_pct)) * F.lit(CENT)
    )
    return F.round(unrounded, 2).cast(MONEY_TOTAL)
