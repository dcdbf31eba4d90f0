"""Parsing, aggregation and division of monetary amounts using exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
RATE_TYPE = "decimal(34,24)"

# Spark's cast also accepts exponents, tabs and non-Latin digits, which are invalid in amounts.
_UNSIGNED_NUMBER_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)"


def parse_money(column: str) -> Column:
    """Parse a currency string such as ``-$1,200.505``, rounding half away from zero.

    Removes all dollar signs and commas, then ignores leading and trailing spaces. Returns null
    unless the cleaned string is a plain decimal number with magnitude below 100,000,000.
    """
    cleaned = F.replace(F.replace(column, F.lit("$")), F.lit(","))
    return F.when(
        cleaned.rlike(rf"^ *+[+-]?+{_UNSIGNED_NUMBER_PATTERN} *+\z"),
        cleaned.try_cast(AMOUNT_TYPE),
    )


def is_malformed_amount(column: str) -> Column:
    """Check whether the value fails to parse as an amount. Nulls are not considered malformed."""
    return F.col(column).isNotNull() & parse_money(column).isNull()


def parse_rate(column: str) -> Column:
    """Parse a decimal rate such as ``0.0675``; null for percent signs or non-numeric text."""
    text = F.col(column)
    return F.when(
        text.rlike(rf"^ *+{_UNSIGNED_NUMBER_PATTERN} *+\z"), text.try_cast(RATE_TYPE)
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, preserving the numeric type."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(20,0)") / 100).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide to two decimal places, rounding half away from zero; null if the denominator is zero.

    Spark rounds decimal division at a scale it chooses, so double rounding can be off by a cent.
    Subtracting the remainder first truncates the quotient to three places, keeping rounding exact.
    """
    divisor = F.when(denominator != 0, denominator)
    scaled = numerator * F.lit(1000).cast("decimal(4,0)")
    thousandths = ((scaled - scaled % divisor) / divisor).cast("decimal(21,0)")
    return (thousandths / 1000).cast(TOTAL_TYPE)


def percent(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage to two decimal places; null if the denominator is zero."""
    return safe_divide(numerator * 100, denominator)


def compute_included_tax(gross: Column, rate: Column) -> Column:
    """Compute the tax portion of a tax-inclusive amount, rounded half away from zero.

    Uses gross minus net, because multiplying by a high-scale rate would exceed decimal precision.
    """
    gross_cents = to_cents(F.abs(gross))
    divisor = rate + 1
    net_cents = F.call_function("div", gross_cents, divisor) + (
        gross_cents % divisor * 2 > divisor
    ).cast("int")
    return from_cents(
        F.when(gross < 0, net_cents - gross_cents).otherwise(gross_cents - net_cents)
    )
