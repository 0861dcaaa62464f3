"""Parse and format spreadsheet-style amounts: plain decimal strings with a comma or point separator."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    raise_error,
    replace,
    substring_index,
    when,
)

# Optional surrounding spaces and sign, at least one ASCII digit, at most one separator, and a magnitude below 10^12.
_AMOUNT_PATTERN = r"\A *+[+-]?+(?=[.,]?[0-9])0*+[0-9]{0,12}+(?:[.,][0-9]*+)?+ *+\z"

# Fast path: most amounts are fixed surcharges. Checking for them first skips the regex match,
# which would otherwise be the largest cost of reading a feed.
_COMMON_AMOUNTS = ("0", "1", "0,5", "2,5")

# Number format with enough decimal places for the smallest double, and no trailing zeros.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def money_type(scale: int) -> str:
    """Return the decimal type for an amount with ``scale`` decimal places."""
    return f"decimal(18,{scale})"


def normalize_decimal_separator(text: Column) -> Column:
    """Replace every comma with a decimal point."""
    return replace(text, lit(","), lit("."))


def is_valid_amount(text: Column) -> Column:
    """Check whether the text is a valid amount; null for null input.

    Spark's own cast is more lenient: it also accepts exponents, tabs and non-ASCII digits.
    """
    return text.isin(*_COMMON_AMOUNTS) | text.rlike(_AMOUNT_PATTERN)


def parse_amount(valid_text: Column, scale: int) -> Column:
    """Cast text that has passed ``is_valid_amount`` to a decimal, rounding once (half away from zero)."""
    return normalize_decimal_separator(valid_text).try_cast(money_type(scale))


def parse_money(text: Column, scale: int = 2, *, strict: bool = False) -> Column:
    """Validate and parse an amount. Invalid text yields null, or fails the job if ``strict``."""
    amount = when(is_valid_amount(text), parse_amount(text, scale))
    if strict:
        return amount.when(
            text.isNotNull(), raise_error(concat(lit("Unreadable amount: "), text))
        )
    return amount


def plain_decimal_text(number: Column) -> Column:
    """Format a double in its shortest form without an exponent: 12.0 becomes ``12`` and 1.0E-4 becomes ``0.0001``."""
    text = number.cast("string")
    return (
        when(text.endswith(".0"), substring_index(text, ".", 1))
        .when(
            text.contains("E"),
            call_function(
                "format_number", text.cast("double"), lit(_FULL_PRECISION_FORMAT)
            ),
        )
        .otherwise(text)
    )
