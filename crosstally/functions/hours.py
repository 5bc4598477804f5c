"""Fixed-point arithmetic on hours, stored as integer micro-hours.

Hours have six decimal places. Storing them as integers makes sums and comparisons exact, so 0.1 + 0.2 equals
0.3 regardless of row order, at a fraction of the cost of decimal arithmetic. Columns in this unit have
``micros`` in their name and are converted to doubles only for output.

A single value fits in 64 bits, but a sum of ten can overflow, so all sums use ``TOTAL_TYPE``.
"""

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    regexp_extract,
    replace,
    rint,
    when,
)

MICROS_PER_HOUR = 1_000_000
TOTAL_TYPE = "decimal(38,0)"

# Cell values have up to 18 digits in micro-hours. The high and low nine digits are summed separately as 64-bit ints.
SPLIT_BASE = 10**9

_HOURS_PER_MICRO = Decimal("0.000001")
_MAX_EXACT_DOUBLE_INT = 2**53
_NUMBER_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_SHORT_NUMBER_PATTERN = r"[0-9]{1,9}+(?:\.[0-9]{1,6}+)?+"


def to_micros(hours: Column) -> Column:
    """Convert hours to micro-hours, rounding half away from zero. Return null for NaN and magnitudes >= 10^12."""
    return (hours.try_cast("decimal(18,6)") * MICROS_PER_HOUR).cast("bigint")


def parse_micros(cell: Column, unit: str = "") -> Column:
    """Parse a cell as micro-hours after removing every occurrence of ``unit``. Return null if it is not numeric.

    Accepts an optional sign, ASCII digits with an optional decimal point, an optional exponent and surrounding
    whitespace. Nearly all cells have at most 15 digits, which a double preserves exactly, so they take a fast
    path. The rest fall back to a slower decimal cast.
    """
    text = _strip_unit(unit, cell)
    fast_path_micros = rint(text.try_cast("double") * float(MICROS_PER_HOUR)).cast(
        "bigint"
    )
    return when(_is_short_number(cell, unit), fast_path_micros).otherwise(
        _parse_general_number(text)
    )


def is_number(cell: Column, unit: str = "") -> Column:
    """Return whether ``parse_micros`` can parse a cell. Faster than parsing, since it rarely computes the value."""
    return (
        _is_short_number(cell, unit)
        | _parse_general_number(_strip_unit(unit, cell)).isNotNull()
    )


def sum_micros(micros: Column | str) -> Column:
    """Aggregate function: sum micro-hours without overflow. Return 0 if there are no values."""
    return coalesce(F.sum(_to_column(micros).cast(TOTAL_TYPE)), lit(0))


def sum_cell_micros(micros: Column | str) -> Column:
    """Aggregate function: sum cell values without the per-row decimal arithmetic of ``sum_micros``.

    Return null if there are no values.
    """
    high_sum, low_sum = map(F.sum, split_high_low(micros))
    return high_sum.cast(TOTAL_TYPE) * SPLIT_BASE + low_sum


def split_high_low(micros: Column | str) -> tuple[Column, Column]:
    """Split a cell's micro-hours into the quotient and remainder of division by ``SPLIT_BASE``."""
    return (
        _integer_divide(_to_column(micros), SPLIT_BASE),
        _to_column(micros) % SPLIT_BASE,
    )


def micros_to_hours(micros: Column | str) -> Column:
    """Convert micro-hours to hours, as the nearest double."""
    micros = _to_column(micros)
    micros_double = micros.cast("double")
    return when(
        F.abs(micros_double) < _MAX_EXACT_DOUBLE_INT, micros_double / MICROS_PER_HOUR
    ).otherwise((micros * lit(_HOURS_PER_MICRO)).cast("double"))


def rounded_hours(micros: Column | str) -> Column:
    """Return hours rounded for the summary: multiply the double by 100, round half to even, and divide by 100.

    This differs from ``round`` and ``bround``, which use the decimal representation: 1.015 rounds to 1.01 here.
    """
    return rint(micros_to_hours(micros) * 100) / 100 + 0.0


def format_hours(micros: Column | str) -> Column:
    """Format as hours with two decimals, rounding half away from zero. Never emits digit separators or ``-0.00``."""
    micros = _to_column(micros)
    micros_per_hundredth = MICROS_PER_HOUR // 100
    hundredths = _integer_divide(
        F.abs(micros) + micros_per_hundredth // 2, micros_per_hundredth
    )
    sign = when((micros < 0) & (hundredths > 0), "-").otherwise("")
    integer_part = _integer_divide(hundredths, 100)
    fractional_part = hundredths % 100
    return concat(
        sign,
        integer_part.cast("string"),
        lit("."),
        lpad(fractional_part.cast("string"), 2, "0"),
    )


def format_exact_hours(micros: Column | str) -> Column:
    """Format as hours with all six decimal places."""
    return (_to_column(micros) * lit(_HOURS_PER_MICRO)).cast("string")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _strip_unit(unit: str, cell: Column) -> Column:
    return replace(cell, lit(unit)) if unit else cell


def _is_short_number(cell: Column, unit: str) -> Column:
    optional_unit = f"(?:{re.escape(unit)})?+" if unit else ""
    return cell.rlike(rf"^{_SHORT_NUMBER_PATTERN}{optional_unit}\z")


def _parse_general_number(text: Column) -> Column:
    number_text = regexp_extract(text, _NUMBER_PATTERN, 1)
    magnitude = F.abs(number_text.try_cast("double"))
    # Check the magnitude first, because a decimal cast would fully expand an exponent such as 1e-999999999.
    return when(
        text.rlike(_NUMBER_PATTERN),
        when(magnitude < 1e-7, lit(0)).when(magnitude <= 1e12, to_micros(number_text)),
    )


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
