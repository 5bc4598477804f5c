"""Aggregate each system's hours into monthly rows per person.

``scope`` lists additional key columns that separate independent comparisons. ``lines`` restricts an aggregation to a
subset of the sheet lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, transform, when

from crosstally.functions.hours import micros_to_hours
from crosstally.operators.joins import (
    with_exists_flag,
    repartition_by_row_count,
    join_lookup,
)
from crosstally.operators.mapping import (
    get_alias_targets,
    explode_fanout_salts,
    name_salt,
    with_fanout_salt_counts,
)
from crosstally.operators.months import (
    downcast_arrays,
    pack_days,
    sum_months,
    unpack_days,
    upcast_arrays,
    filter_nonempty_months,
)
from crosstally.operators.ranking import first_value
from crosstally.operators.sheets import PrimarySheets, SecondarySheets

# Encodes a line's input position as one number, which unlike a struct can be used in a hash aggregation buffer.
_POSITION_EXPR = "CAST(file_id AS DECIMAL(19,0)) * 10000000000000000000BD + row_no"


def with_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` column that orders the lines by file and row."""
    return lines.withColumn("position", expr(_POSITION_EXPR))


def filter_has_email(df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null email."""
    return df.where(col("email").isNotNull())


def named(df: DataFrame) -> DataFrame:
    """Keep the primary rows that have both an email and a name. Only these rows are reconciled."""
    return df.where(col("email").isNotNull() & col("full_name").isNotNull())


def primary_days(primary: PrimarySheets) -> DataFrame:
    """Return the dated cells of lines that have an email and a name, with blanks filled with 0."""
    return _fill_blanks_with_zero(primary.dated_cells(named(primary.lines())))


def sum_primary(
    primary: PrimarySheets, scope: Sequence[str] = (), lines: DataFrame | None = None
) -> DataFrame:
    """Aggregate to one monthly row per raw email and name, with the ``position`` of its first line.

    A sheet without dates yields rows with a null month and no records, since it can still supply an email's name.
    """
    lines = primary.lines() if lines is None else lines
    cells = primary.cells(named(lines)).where(
        col("work_date").isNotNull() | (col("dated_columns") == 0)
    )
    # Comparing positions is expensive, so consider only the cells where a line starts a new month.
    starts_new_month = expr(
        "coalesce(col_no, 1) = 1 OR NOT get(months, col_no - 2) <=> work_month"
    )
    position = expr(f"min({_POSITION_EXPR}) FILTER (WHERE opens_month)").alias(
        "position"
    )
    days = _fill_blanks_with_zero(cells).withColumn("opens_month", starts_new_month)
    return pack_days(days, [*scope, "email", "full_name"], position)


def sum_by_alias(
    secondary: SecondarySheets,
    scope: Sequence[str] = (),
    lines: DataFrame | None = None,
) -> DataFrame:
    """Aggregate to one monthly row per raw alias, including the null alias."""
    lines = secondary.lines() if lines is None else lines
    return filter_nonempty_months(
        pack_days(secondary.dated_cells(lines), [*scope, "alias"])
    )


def resolve_aliases(
    months: DataFrame, mapping: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join secondary monthly rows to the ``email`` and ``project`` of each complete mapping line for their alias.

    The join on alias is null-safe. Duplicate mapping lines multiply the hours instead of duplicating rows.
    """
    copies = col("copies")
    resolved = join_lookup(
        months,
        get_alias_targets(mapping, scope),
        [*scope, "alias"],
        "inner",
        match_nulls=True,
    )
    scaled_micros = when(copies == 1, col("micros")).otherwise(
        transform("micros", lambda value: value * copies)
    )
    return (
        upcast_arrays(resolved, "micros")
        .withColumn("micros", scaled_micros)
        .drop("alias", "copies")
    )


def sum_by_project(
    months: DataFrame,
    mapping: DataFrame,
    scope: Sequence[str] = (),
    summed_by_alias: bool = False,
) -> DataFrame:
    """Roll up monthly rows per alias to one monthly row per mapped email and project.

    Set ``summed_by_alias`` if the input is unique per alias and month. Then only email and project pairs with
    multiple aliases need aggregating, and all other rows skip that shuffle.
    """
    keys = [*scope, "email", "project"]
    if not summed_by_alias:
        # Spark sizes tasks by bytes, so downcast rows would leave each task with twice as many sums in memory.
        return sum_months(
            resolve_aliases(upcast_arrays(months, "micros"), mapping, scope), keys
        )
    multi_alias_keys = (
        get_alias_targets(mapping, scope).groupBy(*keys).count().where("count > 1")
    )
    multi_alias_df = resolve_aliases(
        months, join_lookup(mapping, multi_alias_keys, keys, "left_semi"), scope
    )
    single_alias_df = resolve_aliases(
        months, join_lookup(mapping, multi_alias_keys, keys, "left_anti"), scope
    )
    return sum_months(multi_alias_df, keys).unionByName(single_alias_df)


def build_roster(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each email that has a name, with its first ``full_name`` by ``position``."""
    return (
        named(df)
        .groupBy(*scope, "email")
        .agg(first_value("full_name", "position").alias("full_name"))
    )


def compute_primary_daily_hours(
    primary: PrimarySheets, mapping: DataFrame
) -> DataFrame:
    """Compute hours per name and day, repeated for each of the email's mapping lines. Unmapped emails become null.

    Each mapping line is replicated to every salt used by its email's names, so that a shared email is unpacked
    across many tasks.
    """
    months = downcast_arrays(
        pack_days(primary_days(primary), ["email", "full_name"]), "micros"
    )
    months, mapping_lines = with_fanout_salt_counts(
        mapping, months.select("*", name_salt()), mapping
    )
    mapping_lines = mapping_lines.withColumns(
        {"mapped_email": col("email"), "lane": pmod(F.hash("ord"), "lanes")}
    )
    salts = named(primary.written_people()).select("email", name_salt()).distinct()
    mapping_lines = join_lookup(
        mapping_lines.drop("lanes"), salts.hint("merge"), "email", "inner"
    )
    keys = ["email", "salt", "lane"]
    joined = join_lookup(
        repartition_by_row_count(explode_fanout_salts(months), keys, primary.row_count),
        mapping_lines,
        keys,
    )
    # An email with multiple salt buckets is always mapped, so drop the unmatched rows from its empty buckets.
    days = unpack_days(
        joined.where("mapped_email IS NOT NULL OR lanes = 1"),
        ("narrow_micros", "micros"),
    )
    hours = coalesce(micros_to_hours("narrow_micros"), micros_to_hours("micros")).alias(
        "hours"
    )
    return days.select(
        col("mapped_email").alias("email"),
        "full_name",
        "work_date",
        "alias",
        "project",
        hours,
    )


def compute_secondary_daily_hours(
    secondary: SecondarySheets, mapping: DataFrame
) -> DataFrame:
    """Compute hours per email, day and project."""
    days = unpack_days(sum_by_project(sum_by_alias(secondary), mapping))
    return days.select(
        "email", "work_date", "project", micros_to_hours("micros").alias("hours")
    )


def unpivot_primary_cells(primary: PrimarySheets) -> DataFrame:
    """Unpivot lines that have an email to one row per dated cell, with its source location. Blanks become 0."""
    cells = _fill_blanks_with_zero(
        primary.dated_cells(filter_has_email(primary.lines()))
    )
    return cells.select(
        "file_id",
        "row_no",
        "col_no",
        "email",
        "full_name",
        "work_date",
        micros_to_hours("micros").alias("hours"),
    )


def unpivot_secondary_cells(
    secondary: SecondarySheets, mapping: DataFrame
) -> DataFrame:
    """Unpivot to one row per dated numeric cell, with its source location and whether its alias is mapped."""
    lines = with_exists_flag(
        secondary.lines(), mapping, "alias", "is_known", match_nulls=True
    )
    cells = secondary.dated_cells(lines).where(col("micros").isNotNull())
    return cells.select(
        "file_id",
        "row_no",
        "col_no",
        "alias",
        "work_date",
        micros_to_hours("micros").alias("hours"),
        "is_known",
    )


def _fill_blanks_with_zero(cells: DataFrame) -> DataFrame:
    return cells.withColumn("micros", coalesce("micros", lit(0)))
