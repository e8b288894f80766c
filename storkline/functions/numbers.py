"""Numeric parsing for manually entered cells.

Strings are converted to integers by shifting the decimal point, never via a double or a fixed-scale decimal, so
'9007199254740993' stays exact and '34.99999999999999999999' is not rounded up.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storkline.functions.text import trim

NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_SIMPLE_NUMBER_PATTERN = r"\A *+[0-9]{1,18}+(?:[.][0-9]*+)?+ *+\z"
_OVERFLOW_DIGITS = 20
_BIGINT_LIMIT = 2.0**63


def is_number(text: Column) -> Column:
    """Return whether a trimmed string is a decimal number in ASCII digits, with optional sign and exponent."""
    return text.rlike(NUMBER_PATTERN)


def _significant_digits(number: Column) -> Column:
    return F.regexp_replace(number, r"\A[+-]?[0.]*|[.]|[eE].*", "")


def _count_integer_digits(number: Column) -> Column:
    """Count the digits in the integer part, ignoring leading zeros. A very large exponent gives infinity."""
    decimal_places = F.length(F.regexp_extract(number, "[.]([0-9]*)", 1))
    exponent = F.when(
        number.rlike("[eE]"), F.regexp_extract(number, "[eE](.*)", 1).cast("double")
    )
    count = (
        F.length(_significant_digits(number)) - decimal_places + exponent.otherwise(0.0)
    )
    return F.greatest(count, F.lit(0.0))


def _truncate(number: Column) -> Column:
    width = F.least(_count_integer_digits(number), F.lit(_OVERFLOW_DIGITS)).cast("int")
    sign = F.when(number.startswith("-"), "-0").otherwise("0")
    return F.concat(sign, F.rpad(_significant_digits(number), width, "0")).try_cast(
        "bigint"
    )


def to_integer(cell: Column) -> Column:
    """Parse a string cell as a bigint, truncating toward zero. Return null if it is non-numeric or overflows."""
    # Wrapping the rare slow path in a lambda keeps it out of codegen. If inlined, four such columns would make
    # the generated row loop too large for the JVM to compile.
    slow_path = F.transform(
        F.array(trim(cell)), lambda text: F.when(is_number(text), _truncate(text))
    )[0]
    fast_path = F.substring_index(cell, ".", 1).cast("bigint")
    return F.when(cell.rlike(_SIMPLE_NUMBER_PATTERN), fast_path).when(
        cell.isNotNull(), slow_path
    )


def has_fraction(number: Column) -> Column:
    """Return whether a numeric string has a non-zero fractional part: true for '3.45E1', false for '3.40E1'."""
    return F.length(
        F.btrim(_significant_digits(number), F.lit("0"))
    ) > _count_integer_digits(number)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def to_double(text: Column) -> Column:
    """Parse a cleaned string as a double. Return null if it is non-numeric or overflows."""
    return finite_or_null(F.when(is_number(text), text.cast("double")))


def exact_integer(value: Column) -> Column:
    """Cast a floating-point value to bigint if the cast is lossless, otherwise return null."""
    in_range = (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT)
    return F.when(in_range & (F.rint(value) == value), value.cast("bigint"))


def resists_integer(value: Column) -> Column:
    """Return whether casting a floating-point value to bigint is lossy. Null and NaN count as missing, not lossy."""
    return value.isNotNull() & ~F.isnan(value) & exact_integer(value).isNull()
