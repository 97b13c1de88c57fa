"""Exact decimal arithmetic on prices, commissions and their totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(8,2)"
AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(26,2)"


def sale_amount() -> Column:
    """Return the total sale amount: the ticket price times the quantity sold."""
    return (F.col("pricepaid").cast(PRICE_TYPE) * F.col("qtysold")).cast(AMOUNT_TYPE)


def commission_percent(ratio_places: int | None = None) -> Column:
    """Return the commission as a percentage of the sale amount, or null if the amount is zero.

    Some SQL engines keep only two decimal places in decimal division, so they report 8.00 when
    the true rate is 7.50. Pass ``ratio_places=2`` to reproduce that rounding.
    """
    ratio = F.try_divide(F.col("commission").cast(PRICE_TYPE), sale_amount())
    if ratio_places is not None:
        ratio = F.round(ratio, ratio_places)
    return F.round(ratio * 100, 2).cast(AMOUNT_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column, returning null if it has no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_money_or_zero(amount: Column | str) -> Column:
    """Sum a monetary column, returning zero if it has no non-null values."""
    return sum_or_zero(amount).cast(TOTAL_TYPE)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a numeric column, returning zero if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
