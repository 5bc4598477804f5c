"""Skew-safe ranking within groups of any size. Unlike a plain window, these avoid sending a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
)

from crosstally.operators.joins import join_lookup
from crosstally.workspace import checkpoint

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def first_value(value_col: str, order_by: str) -> Column:
    """Return an aggregate for the first non-null value of ``value_col``, ordered by ``order_by``."""
    return min_by(value_col, when(col(value_col).isNotNull(), col(order_by)))


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, a 1-based row number by ``order_by`` within each group. Only identical rows may tie.

    The rows are range-partitioned and sorted. A row's number is its index in its partition plus the sizes of all
    preceding partitions, so only one count per partition is collected. Without ``within``, the result stays sorted.
    """
    sorted_df = checkpoint(
        df.orderBy(*within, *order_by).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    numbered_df = sorted_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )
    if not within:
        return numbered_df
    group_starts = numbered_df.groupBy(*within).agg(
        F.min(output_col).alias("group_start")
    )
    return (
        join_lookup(numbered_df, group_starts, within, "inner", match_nulls=True)
        .withColumn(output_col, col(output_col) - col("group_start") + 1)
        .drop("group_start")
    )


def with_previous_row(
    df: DataFrame, within: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, the preceding row in the group as a struct (or null), and ``place``, a global row number."""
    numbered_df = with_row_number(df, [*within, *order_by], "place")
    lagged_df = numbered_df.select(
        *within,
        (col("place") + 1).alias("place"),
        struct(*df.columns).alias("previous"),
    )
    return numbered_df.join(lagged_df, [*within, "place"], "left")


def top_n_per_group(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank_no``. Spark applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= n)
