"""Column expressions for display names and labels in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_PREFIX_LENGTH = 3


def sku_category(sku: Column | str) -> Column:
    """Extract the category prefix from a SKU, preserving whitespace and case."""
    return F.substring(sku, 1, CATEGORY_PREFIX_LENGTH)


def name_or_unknown(name_col: str) -> Column:
    """Return the name, or ``Unknown`` if it is null or empty."""
    return F.when(F.col(name_col) != "", F.col(name_col)).otherwise("Unknown")


def name_or_sku(name_col: str, sku_col: str) -> Column:
    """Return the name; if null or empty, use ``SKU: <sku>``, or ``Unknown`` if the SKU is null."""
    fallback = F.coalesce(F.concat(F.lit("SKU: "), sku_col), F.lit("Unknown"))
    return F.when(F.col(name_col) != "", F.col(name_col)).otherwise(fallback)


def format_yes_no(flag_col: str) -> Column:
    """Format a boolean as ``Yes`` or ``No``, treating null as false."""
    return F.when(F.col(flag_col), "Yes").otherwise("No")
