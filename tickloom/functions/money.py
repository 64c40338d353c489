"""Exact arithmetic on prices."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    nullif,
    rint,
    shiftright,
    try_divide,
)

from tickloom.functions.columns import as_column

PRICE_PLACES = 4
UNITS_PER_DOLLAR = 10**PRICE_PLACES

_DIGIT_BITS = 20
_DIGIT_MASK = 2**_DIGIT_BITS - 1


def exact_pct(pct: float) -> Column:
    """Return a percentage as a decimal literal, so that comparisons with prices stay exact."""
    return lit(Decimal(str(pct)))


def price_units() -> Column:
    """Return the price in ten-thousandths of a dollar. A double preserves all 12 of its digits."""
    return rint(col("price").cast("double") * UNITS_PER_DOLLAR).cast("bigint")


def notional() -> Column:
    """Return a trade's exact notional value in dollars."""
    return col("price") * col("volume")


def notional_digits() -> list[Column]:
    """Split a trade's notional in price units into four base-2^20 digits, least significant first.

    The notional itself can overflow a BIGINT, and high-precision decimals are slow to sum. Each
    digit can be summed as a BIGINT over 2^43 trades without overflow.
    """
    units, volume = price_units(), col("volume")
    low = units.bitwiseAND(_DIGIT_MASK) * volume
    high = shiftright(units, _DIGIT_BITS) * volume + shiftright(low, _DIGIT_BITS)
    lower_digits = [low, high, shiftright(high, _DIGIT_BITS)]
    top_digit = shiftright(high, 2 * _DIGIT_BITS)
    return [*(digit.bitwiseAND(_DIGIT_MASK) for digit in lower_digits), top_digit]


def notional_from_digits(digit_sums: Sequence[Column]) -> Column:
    """Reconstruct the exact notional in dollars from sums of :func:`notional_digits`."""
    units = digit_sums[-1].cast("decimal(19,0)")
    for digit_sum in reversed(digit_sums[:-1]):
        units = units * 2**_DIGIT_BITS + digit_sum
    dollars = units.cast("decimal(34,0)") * lit(Decimal(1) / UNITS_PER_DOLLAR)
    return dollars.cast("decimal(38,4)")


def total_notional() -> Column:
    """Return an aggregate expression for the exact total notional in dollars."""
    return notional_from_digits([F.sum(digit) for digit in notional_digits()])


def average_price(amount: Column | str, weight: Column | str) -> Column:
    """Divide a decimal ``amount`` by an integer ``weight`` as a double; null if the weight is zero.

    Both operands are scaled to integers first, so the division is usually the only rounding step.
    """
    units = (as_column(amount) * UNITS_PER_DOLLAR).cast("decimal(38,0)")
    return try_divide(
        units.cast("double"), as_column(weight).cast("double") * UNITS_PER_DOLLAR
    )


def rounded_average_price(amount: Column | str, weight: Column | str) -> Column:
    """Divide ``amount`` by ``weight``, rounding half away from zero to four decimal places.

    Decimal division already rounds its result. To avoid double-rounding errors, the last digit
    is determined from the exact remainder.
    """
    units = (as_column(amount) * UNITS_PER_DOLLAR).cast("decimal(38,0)")
    divisor = nullif(as_column(weight), lit(0)).cast("decimal(19,0)")
    remainder = units % divisor
    carry = call_function("div", remainder * 2, divisor)
    return (((units - remainder) / divisor + carry) / UNITS_PER_DOLLAR).cast(
        "decimal(28,4)"
    )


def float_change_pct(new: Column | str, old: Column | str) -> Column:
    """Compute percent change using doubles to match the alert rules; null if ``old`` is zero."""
    new = as_column(new).cast("double")
    old = as_column(old).cast("double")
    return try_divide(new - old, old) * 100


def change_pct(new: Column | str, old: Column | str) -> Column:
    """Compute percent change from the exact price difference; null if ``old`` is zero."""
    new, old = as_column(new), as_column(old)
    return try_divide(((new - old) * 100).cast("double"), old.cast("double"))
