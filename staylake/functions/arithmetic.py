"""Decimal arithmetic helpers. Ties round away from zero and division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, covar_pop, lit, stddev_pop, try_divide, when

MONEY_TYPE = "decimal(20,2)"

# Precision is high enough for any count or monetary sum, yet leaves quotients a scale of 14.
_OPERAND_TYPE = "decimal(24,2)"


def quotient(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient of two counts or monetary amounts."""
    return try_divide(dividend.try_cast(_OPERAND_TYPE), divisor.try_cast(_OPERAND_TYPE))


def ratio(dividend: Column, divisor: Column, data_type: str = MONEY_TYPE) -> Column:
    """Return the quotient rounded to `data_type`."""
    return quotient(dividend, divisor).try_cast(data_type)


def percentage(part: Column, total: Column, data_type: str = "decimal(5,2)") -> Column:
    """Return `part` as a percentage of `total`."""
    return ratio(part * 100, total, data_type)


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percentage change from `previous` to `value`."""
    return percentage(value - previous, previous, "decimal(18,2)")


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning null if there are no non-null values."""
    return F.sum(amount).try_cast(MONEY_TYPE)


def sum_money_or_zero(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).try_cast(MONEY_TYPE)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant.

    Spark's `corr` raises on a constant column in ANSI mode. Constant columns are detected by
    comparing min and max, since rounding error can leave their variance slightly above zero.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
