"""Percentages, ratios and monetary totals for reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` rounded half up to two decimals. Integer arithmetic keeps ties exact."""
    basis_points = F.call_function("div", count * 20_000 + total, total * 2)
    return (basis_points * F.lit(Decimal("0.01"))).cast("decimal(5,2)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def to_money(amount: Column) -> Column:
    """Cast an amount to the decimal type used for all totals, treating null as zero."""
    return F.coalesce(amount, F.lit(0)).cast("decimal(38,2)")


def sum_money(amount: Column | str) -> Column:
    """Sum amounts to two decimal places, returning zero if all are null."""
    return to_money(F.sum(amount))
