"""Exact arithmetic on token amounts and block numbers."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit

AMOUNT_TYPE = "decimal(20,6)"
TOTAL_TYPE = "decimal(30,6)"
AMOUNT_DIGITS = 20
SMALLEST_UNIT = Decimal("0.000001")


def token_amount(units: Column) -> Column:
    """Convert a digit string in the token's base units to an exact decimal token amount."""
    return (units.try_cast(f"decimal({AMOUNT_DIGITS},0)") * lit(SMALLEST_UNIT)).cast(
        AMOUNT_TYPE
    )


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate amounts to an exact sum, returning zero if there are none."""
    return or_zero(F.sum(amount)).cast(TOTAL_TYPE)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )
