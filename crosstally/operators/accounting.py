"""Audit sheet hours: trace them to their source cells and find those that the report drops or double-counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, bool_or, col, count, lit, when

from crosstally.functions.hours import micros_to_hours, sum_cell_micros, sum_micros
from crosstally.functions.months import month_total
from crosstally.operators.joins import with_exists_flag, join_lookup, union_all
from crosstally.operators.mapping import get_alias_targets, build_email_directory
from crosstally.operators.months import unpack_days, filter_nonempty_months
from crosstally.operators.normalize import (
    build_roster,
    named,
    sum_by_alias,
    sum_by_project,
    sum_primary,
    filter_has_email,
)
from crosstally.operators.reconcile import join_monthly_hours
from crosstally.operators.sheets import (
    PrimarySheets,
    SecondarySheets,
    Sheets,
    union_by_side,
)
from crosstally.workspace import checkpoint_all

_MAX_FILTER_ALIASES = 100


def trace_email(
    primary: PrimarySheets, secondary: SecondarySheets, mapping: DataFrame, email: str
) -> DataFrame:
    """Return every cell, on either side, that contributes non-zero hours to this email."""
    aliases = mapping.where(col("email") == email).select("alias").distinct()
    candidate_lines = _filter_by_aliases(secondary, aliases).lines()
    lines_by_side = {
        primary.side: primary.lines().where(col("email") == email),
        secondary.side: join_lookup(
            candidate_lines, aliases, "alias", "left_semi", match_nulls=True
        ),
    }

    def select_nonzero_cells(sheets: Sheets) -> DataFrame:
        nonzero_cells = sheets.dated_cells(lines_by_side[sheets.side]).where(
            col("micros") != 0
        )
        hours = micros_to_hours("micros").alias("hours")
        return nonzero_cells.select(
            "file_id", "row_no", "col_no", "written_name", "work_date", "cell", hours
        )

    return union_by_side(select_nonzero_cells, (primary, secondary))


def build_hours_waterfall(
    primary: PrimarySheets, secondary: SecondarySheets, mapping: DataFrame
) -> DataFrame:
    """Aggregate the dated numeric cells of all files by the first rule, if any, that excludes them from the summary."""
    has_name = col("full_name").isNotNull().alias("has_name")
    by_email, by_alias = checkpoint_all(
        _aggregate_hours_by(primary, col("email"), has_name),
        _aggregate_hours_by(secondary, col("alias")),
    )
    is_rejected = col("problem").isNotNull()

    primary_status = (
        when(is_rejected, "rejected_file")
        .when(col("email").isNull(), "no_email")
        .when(~col("has_name"), "no_name")
        .when(~col("is_mapped"), "unmapped")
        .otherwise("reported")
    )
    roster = by_email.where(~is_rejected & col("has_name"))
    is_complete = col("email").isNotNull() & col("project").isNotNull()
    alias_flags = (
        with_exists_flag(mapping, roster, "email", "on_roster")
        .groupBy("alias")
        .agg(
            bool_or(is_complete).alias("is_complete"),
            bool_or(is_complete & col("on_roster")).alias("on_roster"),
        )
    )
    secondary_status = (
        when(is_rejected, "rejected_file")
        .when(col("is_complete").isNull(), "unmapped")
        .when(~col("is_complete"), "incomplete_mapping")
        .when(~col("on_roster"), "off_roster")
        .otherwise("reported")
    )
    classified_by_side = {
        primary.side: with_exists_flag(
            by_email, mapping, "email", "is_mapped"
        ).withColumn("fate", primary_status),
        secondary.side: join_lookup(
            by_alias, alias_flags, "alias", match_nulls=True
        ).withColumn("fate", secondary_status),
    }
    return (
        union_by_side(
            lambda sheets: classified_by_side[sheets.side], (primary, secondary)
        )
        .where(col("n_cells") > 0)
        .groupBy("side", "fate")
        .agg(
            F.sum("n_cells").alias("n_cells"),
            micros_to_hours(sum_micros("micros")).alias("hours"),
        )
    )


def sum_off_roster_hours(
    primary: PrimarySheets, secondary: SecondarySheets, mapping: DataFrame
) -> DataFrame:
    """Sum secondary hours by email and project for mapped people who are not named in any primary sheet."""
    off_roster_mapping = join_lookup(
        mapping, named(primary.lines()).select("email").distinct(), "email", "left_anti"
    )
    daily_hours = unpack_days(
        sum_by_project(sum_by_alias(secondary), off_roster_mapping)
    )
    return daily_hours.groupBy("email", "project").agg(
        count("*").alias("n_days"),
        F.min("work_date").alias("first_date"),
        F.max("work_date").alias("last_date"),
        micros_to_hours(sum_cell_micros("micros")).alias("hours"),
    )


def find_inflated_totals(
    primary: PrimarySheets, secondary: SecondarySheets, mapping: DataFrame
) -> DataFrame:
    """Find people whose reported totals differ from the sum of their source cells, counting each cell once."""
    by_name, by_alias = checkpoint_all(sum_primary(primary), sum_by_alias(secondary))
    detail = join_monthly_hours(
        by_name, sum_by_project(by_alias, mapping), mapping, build_roster(by_name)
    )
    alias_totals = by_alias.groupBy("alias").agg(
        sum_micros(month_total("micros")).alias("source_secondary")
    )
    alias_targets = get_alias_targets(mapping).select("alias", "email").distinct()
    partial_totals = [
        filter_nonempty_months(by_name).select(
            "email", month_total("micros").alias("source_primary")
        ),
        join_lookup(
            alias_targets, alias_totals, "alias", "inner", match_nulls=True
        ).drop("alias"),
        filter_has_email(detail).select(
            "email",
            month_total("primary_micros").alias("reported_primary"),
            month_total("secondary_micros").alias("reported_secondary"),
        ),
    ]
    total_cols = [
        "source_primary",
        "reported_primary",
        "source_secondary",
        "reported_secondary",
    ]
    inflated_totals = (
        union_all(partial_totals)
        .groupBy("email")
        .agg(
            count("reported_primary").alias("detail_rows"),
            *(sum_micros(name).alias(name) for name in total_cols)
        )
        .where(
            "detail_rows > 0 AND (source_primary <> reported_primary OR source_secondary <> reported_secondary)"
        )
    )
    return inflated_totals.join(build_email_directory(mapping), "email").select(
        "email",
        "mapping_lines",
        *(micros_to_hours(name).alias(name) for name in total_cols)
    )


def _filter_by_aliases(
    secondary: SecondarySheets, aliases: DataFrame
) -> SecondarySheets:
    """Drop rows that contain none of the aliases before they are shuffled for the header join.

    The filter is skipped if there are too many aliases or if one is null.
    """
    alias_values = [row.alias for row in aliases.take(_MAX_FILTER_ALIASES + 1)]
    if len(alias_values) > _MAX_FILTER_ALIASES or None in alias_values:
        return secondary
    rows = secondary.rows.where(
        arrays_overlap("cells", lit(alias_values).cast("array<string>"))
    )
    return SecondarySheets(rows, secondary.layout, secondary.files)


def _aggregate_hours_by(sheets: Sheets, *keys: Column) -> DataFrame:
    """Count and sum the dated numeric cells of all files. Keys without such cells are kept with a count of 0."""
    cells = sheets.cells(sheets.lines(include_rejected=True))
    masked_cells = cells.withColumn(
        "micros", when(col("work_date").isNotNull(), col("micros"))
    )
    return masked_cells.groupBy("problem", *keys).agg(
        count("micros").alias("n_cells"), sum_cell_micros("micros").alias("micros")
    )
