"""Parsing and formatting of plain-text literals, as used in CSV fields and SQL statements."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when

from zonalog.functions.text import trim_bytes

# Spark's casts also accept padding, a plus sign, "NaN" or "yes", so text is validated against a pattern first.
INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?"
NUMBER_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]++)?"
BOOLEAN_PATTERN = "(?i:true|false)"


def cast_if_matches(text: Column, pattern: str, spark_type: str) -> Column:
    """Cast text that fully matches a regex. Return null for any other text and for out-of-range numbers."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(spark_type))


def format_amount(amount: Column) -> Column:
    """Format a decimal or double with two decimal places, or at full precision if it has more."""
    rounded = amount.try_cast("decimal(18,2)")
    full_precision = replace(amount.cast("string"), lit("Infinity"), lit("1e999"))
    return when(rounded == amount, rounded.cast("string")).otherwise(full_precision)


def quoted_pattern(quote: str) -> str:
    """Return a regex for one quoted literal. It never backtracks, so it is safe for literals of any length."""
    return f"{quote}[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+{quote}"


def unquote(literal: Column, quote: str) -> Column:
    """Strip a literal's enclosing quotes and unescape doubled quotes inside it."""
    return replace(trim_bytes(literal, 1, 1), lit(quote * 2), lit(quote))
