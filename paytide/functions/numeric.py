"""Ratios and rounding.

Published figures use three rules for rounding to two decimal places, which differ on ties:

=====================  =====  =====  =====  ===================================
rule                   2.675  1.015  0.125  used for
=====================  =====  =====  =====  ===================================
``round_measure``      2.68   1.01   0.12   growth, ticket size and shares
``round_binary``       2.67   1.01   0.12   figures read from indicator sheets
``round_half_away``    2.68   1.02   0.13   analyses of exact 2-decimal values
=====================  =====  =====  =====  ===================================
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, try_divide, try_mod, when

LAKHS_PER_MILLION = 10
MILLION = 1_000_000
CRORE = 10_000_000

# Doubles represent every integer up to this value exactly.
_MAX_EXACT_INTEGER = float(2**53)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; a zero denominator returns null instead of an error or infinity."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return safe_ratio(part, total) * 100


def percent_change(current: Column, earlier: Column) -> Column:
    """Return the percentage change from ``earlier`` to ``current``."""
    return (safe_ratio(current, earlier) - 1) * 100


def average_ticket_size(value_cr: Column, volume_mn: Column) -> Column:
    """Compute rupees per payment from a value in crores and a volume in millions."""
    return safe_ratio(value_cr.cast("double") * (CRORE // MILLION), volume_mn)


def growth_divergence(volume_growth: Column, value_growth: Column) -> Column:
    """Return volume growth minus value growth, in percentage points."""
    return volume_growth - value_growth


def lakh_to_million(lakhs: Column) -> Column:
    """Convert a count from lakhs to millions, rounded to two decimal places."""
    return round_binary(lakhs / LAKHS_PER_MILLION)


def to_hundredths(number: Column) -> Column:
    """Scale by 100 and round to an integer-valued double, so that sums are exact."""
    return rint(number.cast("double") * 100)


def round_measure(number: Column) -> Column:
    """Round to two decimal places: multiply by 100 as a double, round half to even, divide by 100."""
    return to_hundredths(number) / 100


def round_binary(number: Column) -> Column:
    """Round half to even to two decimal places, based on the exact binary value of the double.

    Multiplying by 100 can produce a tie even when the exact product is not one. Dekker's error-free
    product (1971) recovers the rounding error of the multiplication, and its sign breaks such a tie.
    """
    scaled = number * 100
    split_product = number * float(2**27 + 1)
    high_part = split_product - (split_product - number)
    rounding_error = (high_part * 100 - scaled) + (number - high_part) * 100
    return (
        when(F.abs(scaled) >= _MAX_EXACT_INTEGER, number)
        .when(
            F.abs(scaled - rint(scaled)) == 0.5,
            rint(scaled + signum(rounding_error) / 2) / 100,
        )
        .otherwise(rint(scaled) / 100)
    )


def round_half_away(hundredths: Column) -> Column:
    """Convert a value in hundredths to units with two decimal places, rounding half away from zero."""
    half_even = rint(hundredths)
    is_tie = F.abs(hundredths - half_even) == 0.5
    return (
        when(is_tie, hundredths + signum(hundredths) / 2).otherwise(half_even + 0.0)
        / 100
    )


def exact_percent_change(current: Column, earlier: Column) -> Column:
    """Return the percentage change between two-decimal values, rounded half away from zero without float error.

    A single division of integer-valued doubles can neither create nor lose a tie while the numerator
    is small enough, so only very large changes fall back to slower decimal arithmetic.
    """
    base = to_hundredths(earlier)
    numerator = (to_hundredths(current) - base) * 10_000

    decimal_base = earlier.try_cast("decimal(26,2)")
    decimal_change = current.try_cast("decimal(26,2)") - decimal_base
    dividend = F.abs(decimal_change) * 20_000 + F.abs(decimal_base)
    divisor = F.abs(decimal_base) * 2
    magnitude = try_divide(dividend - try_mod(dividend, divisor), divisor * 100)

    return when(
        F.abs(numerator) < _MAX_EXACT_INTEGER / 2,
        round_half_away(try_divide(numerator, base)),
    ).otherwise(magnitude.cast("double") * signum(numerator) * signum(base))
