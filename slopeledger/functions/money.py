"""Exact decimal arithmetic for billing and reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, try_divide
from pyspark.sql.types import DecimalType

from slopeledger.schema import TOTAL

# Exclusive upper bound on the absolute value of a price or a single payment.
MONEY_LIMIT = 100_000_000


def is_within_money_limit(amount: Column) -> Column:
    """Check whether an amount is within the valid range for a price or payment."""
    return F.abs(amount) < MONEY_LIMIT


def format_euros(amount: Column) -> Column:
    """Format an amount for an invoice, e.g. ``-1287.50€``."""
    return concat(amount.cast("decimal(38,2)").cast("string"), lit("€"))


def rounded_ratio(
    dividend: Column, divisor: Column, result_type: DecimalType
) -> Column:
    """Divide and round half away from zero to the scale of ``result_type``; null on a zero divisor.

    Sums have maximum decimal precision, so Spark reduces their quotient to scale 6. Narrowing the
    operands first gives scale 14, which keeps double rounding from affecting the reported digits.
    """
    operand_type = DecimalType(24, 2)
    return try_divide(dividend.cast(operand_type), divisor.cast(operand_type)).cast(
        result_type
    )


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change to two decimal places, or null if ``before`` is zero."""
    return rounded_ratio((after - before) * 100, before, TOTAL)
