"""Text formatting of prices and sizes for the dashboard ladder."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimals shown for a price when a market has no display precision.
DEFAULT_DIGITS = 2

# Size pattern: thousands separators, 1 to 10 decimals, never an exponent.
SIZE_PATTERN = "#,##0.0#########"


def format_price(price: Column, digits: Column) -> Column:
    """``$`` and the price with thousands separators and ``digits`` decimals.

    ``format_number`` rounds the double's exact binary value, halves to even,
    so 2.675 shows as 2.67 and 30000.125 as 30,000.12. The digit count may
    differ per row, hence the SQL function rather than the Python wrapper,
    which only takes a constant.
    """
    digits = F.coalesce(digits, F.lit(DEFAULT_DIGITS))
    return F.concat(F.lit("$"), F.call_function("format_number", price, digits))


def format_size(size: Column) -> Column:
    """Size with thousands separators and 1 to 10 decimals, trailing zeros dropped."""
    return F.call_function("format_number", size, F.lit(SIZE_PATTERN))
