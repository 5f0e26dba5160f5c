"""Strict number parsing and exactly rounded arithmetic, independent of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, nullif, regexp_replace, when

from starwright.functions.columns import ColumnLike, as_column

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)\z"


def parse_integer(text: ColumnLike, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as an integer. Return null on invalid input or overflow."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(
    text: ColumnLike, precision: int, scale: int, *, half_even: bool = False
) -> Column:
    """Parse optionally signed ASCII digits with at most one decimal point. Return null on invalid input or overflow.

    Any digits beyond ``scale`` are rounded half away from zero, or half to even if ``half_even`` is set.
    """
    text = digits = as_column(text)
    if half_even:
        # The two rounding modes differ only on an exact tie after an even digit, so truncate that case before casting.
        even_digit_lookbehind = (
            rf"(?<=\.[0-9]{{{scale - 1}}}[02468])"
            if scale
            else r"(?<=\.)(?<![13579]\.)"
        )
        digits = regexp_replace(text, rf"{even_digit_lookbehind}50*\z", "0")
    return when(
        text.rlike(_DECIMAL_PATTERN), digits.try_cast(f"decimal({precision},{scale})")
    )


def rounded_quotient(
    numerator: ColumnLike, denominator: ColumnLike, precision: int = 12, scale: int = 2
) -> Column:
    """Divide integers or decimals, rounding the exact quotient half away from zero. Return null on division by zero.

    Spark's decimal division already rounds its result, so rounding again can be off by one in the last place.
    Truncating to ``scale + 1`` decimal places first avoids this double rounding error.
    """
    scale_factor = 10 ** (scale + 1)
    scaled_numerator = as_column(numerator) * expr(f"{scale_factor}BD")
    truncated = call_function(
        "div", scaled_numerator, nullif(as_column(denominator), lit(0))
    )
    return (truncated * expr(f"1E-{scale + 1}BD")).cast(f"decimal({precision},{scale})")


def rounded_mean(value: str, precision: int = 12, scale: int = 2) -> Column:
    """Aggregate a column or SQL expression to the exact mean of its non-null values, rounded once."""
    return rounded_quotient(f"sum({value})", f"count({value})", precision, scale)


def percent(part: ColumnLike, total: ColumnLike) -> Column:
    """Return ``part`` as a percentage of ``total``, exactly rounded to two decimal places."""
    return rounded_quotient(as_column(part) * 100, total, precision=6, scale=2)


def money_sum(amount: str, scale: int = 2) -> Column:
    """Aggregate a column or SQL expression to its exact sum, as a decimal wide enough to avoid overflow."""
    return expr(f"CAST(sum({amount}) AS decimal(28,{scale}))")
