"""Column expressions over the days of a month: 31-element arrays of daily values, and integer day bitmasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bitwise_not,
    call_function,
    col,
    expr,
    getbit,
    lit,
    lpad,
    size,
    transform,
    when,
    zip_with,
)

from crosstally.functions.hours import TOTAL_TYPE

MAX_DAYS_IN_MONTH = 31


def day_indexes() -> Column:
    """Return an array of the 0-based day indexes of a month."""
    return expr(f"sequence(0, {MAX_DAYS_IN_MONTH - 1})")


def day_bitmask(index: Column) -> Column:
    """Return a bitmask with only the day at ``index`` set."""
    return call_function("shiftleft", lit(1), index)


def has_day(mask: Column | str, index: Column) -> Column:
    """Return whether the day at ``index`` is set in ``mask``."""
    return getbit(mask, index) == 1


def days_except(mask: Column, excluded_mask: Column) -> Column:
    """Return a bitmask of the days set in ``mask`` but not in ``excluded_mask``."""
    return mask.bitwiseAND(bitwise_not(excluded_mask))


def worked_days_mask(micros: str) -> Column:
    """Return a bitmask of the days with positive hours in a daily array."""
    last_day_bit = 1 << (MAX_DAYS_IN_MONTH - 1)
    return expr(
        f"aggregate({micros}, 0, (days, value) -> shiftright(days, 1) | if(value > 0, {last_day_bit}, 0))"
    )


def month_total(micros: str) -> Column:
    """Return the sum of a daily array."""
    return expr(
        f"aggregate({micros}, CAST(0 AS {TOTAL_TYPE}), (so_far, value) -> so_far + value)"
    )


def count_differing_days(left_micros: str, right_micros: str) -> Column:
    """Count the days on which two daily arrays differ."""
    matches = zip_with(left_micros, right_micros, lambda left, right: left == right)
    return when(col(left_micros) == col(right_micros), 0).otherwise(
        size(array_remove(matches, True))
    )


def mask_hours(micros: Column, mask: Column) -> Column:
    """Zero out the days of a daily array that are not set in ``mask``."""
    return transform(
        micros, lambda value, index: when(has_day(mask, index), value).otherwise(0)
    )


def zero_hours_array() -> Column:
    """Return a daily array of zeros."""
    return expr(f"array_repeat(CAST(0 AS {TOTAL_TYPE}), {MAX_DAYS_IN_MONTH})")


def day_labels(mask: Column) -> Column:
    """Return the days set in ``mask`` as two-digit day-of-month labels, in ascending order."""
    indexes = F.filter(day_indexes(), lambda index: has_day(mask, index))
    return transform(indexes, lambda index: lpad((index + 1).cast("string"), 2, "0"))
