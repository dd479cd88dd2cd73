"""Exact decimal arithmetic on numeric strings. Ties round away from zero (HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

NUMBER_PATTERN = r"\A([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"
# Spark's cast rejects zero with a large exponent, and stalls on extremely small numbers.
_ROUNDS_TO_ZERO = r"\A[+-]?(?:[0.]++[eE]|[\d.]++[eE]-0*+\d{6})"


def is_number(text: Column) -> Column:
    """Check for digits with an optional sign, decimal point and exponent. Rejects NaN and `1.5d`."""
    return text.rlike(NUMBER_PATTERN)


def is_negative(text: Column) -> Column:
    """Return true if the string is a negative number of any magnitude. Never returns null."""
    return F.coalesce(text.rlike(r"\A-[0.]*+[1-9]") & is_number(text), F.lit(False))


def parse_decimal(text: Column, decimal_type: str = MONEY_TYPE) -> Column:
    """Parse and round a string to `decimal_type`, returning null on invalid input or overflow."""
    return F.when(is_number(text), _round_to_decimal(text, decimal_type))


def canonical_number(text: Column) -> Column:
    """Normalize a numeric string to canonical form: `5`, `5.00` and `.5e1` all become `5e0`."""
    mantissa = F.substring_index(F.substring_index(text, "e", 1), "E", 1)
    exponent = F.substr(text, F.length(mantissa) + 2)
    signed_digits = F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0"))
    digits = F.ltrim(signed_digits, F.lit("+-0"))
    shift = F.length(F.substring_index(mantissa, ".", 1)) - F.length(signed_digits)
    shifted_exponent = (exponent.try_cast("decimal(37,0)") + shift).cast("string")
    power = F.when(exponent == "", shift.cast("string")).otherwise(shifted_exponent)
    canonical = F.concat(
        F.when(text.startswith("-"), "-").otherwise(""), digits, F.lit("e"), power
    )
    return F.when(digits == "", "0").otherwise(F.coalesce(canonical, text))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity without converting to floating point."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total` to two decimals, or 0 if `total` is zero or null."""
    percentage = F.try_divide(part.cast("decimal(19,0)") * 100, total)
    return F.coalesce(percentage, F.lit(0)).cast("decimal(5,2)")


def sum_money(amount: Column | str) -> Column:
    """Sum decimal amounts, returning null if all are null."""
    return F.sum(amount).try_cast(MONEY_TOTAL_TYPE)


def sum_money_or_zero(amount: Column | str) -> Column:
    """Sum decimal amounts, returning 0 if all are null."""
    return F.coalesce(F.sum(amount), F.lit(0)).try_cast(MONEY_TOTAL_TYPE)


def parse_wide_decimal(text: Column) -> Column:
    """Parse a numeric string into a (nearest integer, signed fraction) struct for exact aggregation.

    A decimal column is limited to 38 digits, too few for both very large values and the long
    fractions in floating-point exports. The struct holds up to 38 integer and 24 fractional digits.
    """
    fractions = [
        _round_to_decimal(text, f"decimal(37,{scale})")
        - _round_to_decimal(text, f"decimal({37 - scale},0)")
        for scale in (24, 10)
    ]
    fraction = F.coalesce(
        *(candidate.cast("decimal(28,24)") for candidate in fractions), F.lit(0)
    )
    parts = F.struct(
        _round_to_decimal(text, "decimal(38,0)").alias("whole"),
        fraction.cast("decimal(28,24)").alias("rest"),
    )
    return F.when(text.isNotNull(), parts)


def exact_sum(number: Column) -> Column:
    """Sum non-negative `parse_wide_decimal` values, rounding once. Return 0 if there are none."""
    total = _combine_and_round(_sum_integer_parts(number), F.sum(number["rest"]))
    return F.when(F.count(number) == 0, F.lit(0).cast(MONEY_TOTAL_TYPE)).otherwise(
        total
    )


def exact_mean(number: Column) -> Column:
    """Average non-negative `parse_wide_decimal` values, rounding once."""
    count = F.count(number).cast("decimal(13,0)")
    integer_sum = _sum_integer_parts(number)
    remainder = F.try_mod(integer_sum, count)
    fraction = F.try_divide(remainder + F.sum(number["rest"]), count)
    return _combine_and_round(F.try_divide(integer_sum - remainder, count), fraction)


def _round_to_decimal(number_text: Column, decimal_type: str) -> Column:
    castable = F.when(number_text.rlike(_ROUNDS_TO_ZERO), "0").otherwise(number_text)
    return castable.try_cast(decimal_type)


def _sum_integer_parts(number: Column) -> Column:
    return F.when(
        F.count(number["whole"]) == F.count(number), F.try_sum(number["whole"])
    )


def _combine_and_round(integer_part: Column, fraction: Column) -> Column:
    # A non-negative number can have a negative fraction, so round ties toward positive infinity.
    cents = F.floor(fraction + F.lit("0.005").cast("decimal(3,3)"), 2)
    return (integer_part.try_cast("decimal(30,0)") + cents).try_cast(MONEY_TOTAL_TYPE)
