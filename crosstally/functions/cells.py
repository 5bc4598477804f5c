"""Column expressions over the cell array of a sheet row. Column indexes are 1-based."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, get, size, transform, when


def cell_at(cells: Column | str, col_no: Column | int) -> Column:
    """Return the cell at ``col_no``, or null if the row is too short."""
    return get(cells, col_no - 1)


def cells_from(cells: Column | str, col_no: Column | int) -> Column:
    """Return the cells from ``col_no`` to the end of the row."""
    return F.slice(cells, col_no, size(cells))


def find_first_column(
    cells: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the index of the first cell that matches ``predicate``, or null if none does."""
    return array_min(_matching_column_indexes(cells, predicate))


def find_last_column(
    cells: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the index of the last cell that matches ``predicate``, or null if none does."""
    return array_max(_matching_column_indexes(cells, predicate))


def _matching_column_indexes(
    cells: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    return transform(cells, lambda cell, index: when(predicate(cell), index + 1))
