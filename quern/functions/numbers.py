"""Integer arithmetic, decimal rounding and bucketing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    greatest,
    isnan,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    repeat,
    replace,
    split_part,
    substring_index,
    try_divide,
    upper,
    when,
)


def is_present(value: Column | str) -> Column:
    """Return true if the value is neither null nor NaN."""
    return isnotnull(value) & ~isnan(value)


def divide_toward_zero(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return divide_toward_zero(dividend - pmod(dividend, lit(divisor)), divisor)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value between ``low`` and ``high``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def rescale(
    value: Column, source_range: tuple[int, int], target_range: tuple[int, int]
) -> Column:
    """Clamp the value to ``source_range`` and map it linearly to an integer in ``target_range``."""
    (source_low, source_high), (target_low, target_high) = source_range, target_range
    scaled = (clamp(value, source_low, source_high) - source_low) * (
        target_high - target_low
    )
    offset = divide_toward_zero(scaled.cast("bigint"), source_high - source_low)
    return (offset + target_low).cast("int")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_quotient(numerator: Column, count: Column, decimals: int) -> Column:
    """Return ``numerator / count`` as a decimal, rounded half away from zero, or null if the count is 0.

    Decimal division avoids floating-point error that could round an exact tie, such as 3.345, the wrong way.
    """
    return F.round(
        try_divide(numerator.cast("decimal(22,2)"), count.cast("decimal(19,0)")),
        decimals,
    )


def percent_share(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal place, or 0 if the total is 0."""
    share = rounded_quotient(part.cast("bigint") * 100, total, 1)
    return coalesce(share.cast("double"), lit(0.0))


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format the value with exactly ``decimals`` decimal places, rounding half away from zero."""
    return value.try_cast(f"decimal(38,{decimals})").cast("string")


def round_numeric_string(text: Column, decimals: int, shift: int = 0) -> Column:
    """Multiply a numeric string of any magnitude by ``10 ** shift`` and format it to ``decimals`` decimal places.

    Rounds half away from zero. The input may use scientific notation and have up to 38 significant digits.
    """
    mantissa = substring_index(upper(text), "E", 1)
    exponent = (
        coalesce(split_part(upper(text), lit("E"), lit(2)).try_cast("int"), lit(0))
        + shift
    )
    # Values that overflow the decimal type need no rounding, only zero padding.
    num_zeros = exponent + decimals - length(split_part(mantissa, lit("."), lit(2)))
    digits = concat(replace(mantissa, lit(".")), repeat(lit("0"), num_zeros))
    padded = (
        regexp_replace(digits, f"[0-9]{{{decimals}}}$", ".$0") if decimals else digits
    )
    return coalesce(
        format_fixed_point(
            concat(mantissa, lit("E"), exponent) if shift else text, decimals
        ),
        padded,
    )


def truncate_numeric_string(text: Column) -> Column:
    """Return the integer part of a numeric string of any magnitude.

    Inputs in scientific notation may have up to 18 significant digits.
    """
    fixed_point = when(
        upper(text).contains("E"), round_numeric_string(text, 18)
    ).otherwise(text)
    return round_numeric_string(substring_index(fixed_point, ".", 1), 0)


def bucketize(
    value: Column, buckets: Iterable[tuple[float, str]], below: str
) -> Column:
    """Return the label of the bucket with the highest lower bound <= ``value``, or ``below`` if there is none."""
    label = lit(below)
    for lower_bound, name in sorted(buckets):
        label = when(value >= lower_bound, name).otherwise(label)
    return label
