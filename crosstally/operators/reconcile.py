"""Core reconciliation: compare the hours in both systems per person, day and project.

The detail is computed as monthly rows with two arrays, ``primary_micros`` and ``secondary_micros``.
``detail_rows`` unpacks them into the daily rows of the report.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    first,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from crosstally.functions.hours import micros_to_hours, sum_micros
from crosstally.functions.months import (
    count_differing_days,
    days_except,
    month_total,
    zero_hours_array,
    mask_hours,
    worked_days_mask,
)
from crosstally.operators.joins import repartition_by_row_count, join_lookup, union_all
from crosstally.operators.mapping import (
    LINES_PER_LANE,
    build_email_directory,
    get_email_projects,
    explode_fanout_salts,
    fanout_salt_count,
    name_salt,
    with_fanout_salt_counts,
)
from crosstally.operators.months import (
    downcast_arrays,
    unpack_days,
    upcast_arrays,
    filter_nonempty_months,
)
from crosstally.operators.normalize import (
    build_roster,
    sum_by_alias,
    sum_by_project,
    sum_primary,
)
from crosstally.operators.sheets import PrimarySheets, SecondarySheets
from crosstally.workspace import checkpoint_all

DETAIL_KEYS = ("work_date", "email", "full_name", "alias", "project")
MICROS_COLUMNS = ("primary_micros", "secondary_micros")


def reconcile_sheets(
    primary: PrimarySheets,
    secondary: SecondarySheets,
    mapping: DataFrame,
    scope: Sequence[str] = (),
    weighted: bool = False,
) -> DataFrame:
    """Reconcile all accepted sheets and return the detail as monthly rows."""
    monthly_sums = sum_primary(primary, scope), sum_by_alias(secondary, scope)
    return reconcile(*monthly_sums, mapping, scope, weighted, summed_by_alias=True)


def reconcile(
    primary: DataFrame,
    secondary: DataFrame,
    mapping: DataFrame,
    scope: Sequence[str] = (),
    weighted: bool = False,
    summed_by_alias: bool = False,
) -> DataFrame:
    """Reconcile aggregated monthly rows from any source and return the detail as monthly rows.

    ``primary`` has one monthly row per ``email`` and ``full_name``, with a sortable ``position``; ``secondary`` has an
    ``alias``. ``scope`` lists key columns of all three inputs that separate independent comparisons. With ``weighted``
    (intended for ``summarize``), rows from duplicate mapping lines collapse into one row with a ``copies`` count.
    Set ``summed_by_alias`` only if ``secondary`` is unique per alias and month; this saves a shuffle.
    """
    secondary = downcast_arrays(secondary, "micros") if summed_by_alias else secondary
    primary, secondary = checkpoint_all(downcast_arrays(primary, "micros"), secondary)
    secondary_by_project = sum_by_project(secondary, mapping, scope, summed_by_alias)
    return join_monthly_hours(
        primary,
        secondary_by_project,
        mapping,
        build_roster(primary, scope),
        scope,
        weighted,
    )


def join_monthly_hours(
    primary: DataFrame,
    secondary: DataFrame,
    mapping: DataFrame,
    roster: DataFrame,
    scope: Sequence[str] = (),
    weighted: bool = False,
) -> DataFrame:
    """Join primary sums per email and name to secondary sums per email and project.

    * A primary sum appears once per mapping line of its email, joined to the secondary sum of that project.
    * Secondary days missing from the email's primary sums appear once, with 0 primary hours.
    * ``roster`` provides the ``full_name`` per email, or per email and month. People who are not on it are dropped.
    * Unmapped people keep their name from the sheet. Their email appears only in ``sheet_email``.

    A shared email may have millions of names. To avoid skew, the outer join runs on slots (one row per email,
    project and month), and the names are joined last, on a key salted by name. A slot is replicated only to the
    salts that its names use, so unskewed emails add no overhead. Conversely, the slots of an email with very many
    mapping lines are distributed across fan-out salts (``lane``), and its primary sums are replicated to each.

    ``primary`` is read several times, so it should be checkpointed. The hours arrays stay downcast through all
    joins (see ``downcast_arrays``).
    """
    person_keys = [*scope, "email"]
    primary = downcast_arrays(filter_nonempty_months(primary), "micros").select(
        *person_keys,
        "work_month",
        name_salt(),
        col("full_name").alias("written_name"),
        col("days").alias("primary_days"),
        col("micros").alias("primary_micros"),
        col("narrow_micros").alias("narrow_primary_micros"),
    )
    secondary = downcast_arrays(secondary, "micros").withColumnsRenamed(
        {
            "days": "secondary_days",
            "micros": "secondary_micros",
            "narrow_micros": "narrow_secondary_micros",
        }
    )
    coverage = primary.groupBy(*person_keys, "work_month").agg(
        bit_or("primary_days").alias("covered_days"), collect_set("salt").alias("salts")
    )
    roster_keys = [key for key in roster.columns if key != "full_name"]
    slots = _build_slots(
        coverage,
        secondary,
        get_email_projects(mapping, scope),
        person_keys,
        roster_keys,
    )
    people = roster.join(build_email_directory(mapping, scope), person_keys, "left")
    slots = join_lookup(slots, people, roster_keys, "inner")

    join_keys = [*person_keys, "work_month", "salt", "lane"]
    primary_row_count = primary.count()
    (primary,) = with_fanout_salt_counts(mapping, primary, scope=scope)
    slots = _split_by_fanout_salt(_replicate_by_name_salt(slots))
    joined_df = upcast_arrays(
        slots.join(
            repartition_by_row_count(
                explode_fanout_salts(primary), join_keys, primary_row_count
            ),
            join_keys,
            "left",
        ),
        *MICROS_COLUMNS,
    )
    days_mask = coalesce("primary_days", "spare_days")
    masked_secondary = when(
        days_except(col("secondary_days"), days_mask) == 0, col("secondary_micros")
    ).otherwise(mask_hours(col("secondary_micros"), days_mask))
    is_mapped = col("mapping_lines").isNotNull()
    detail = joined_df.select(
        *scope,
        "work_month",
        col("email").alias("sheet_email"),
        when(is_mapped, col("email")).alias("email"),
        when(is_mapped, col("full_name"))
        .otherwise(col("written_name"))
        .alias("full_name"),
        "alias",
        "project",
        "team",
        days_mask.alias("days"),
        coalesce("primary_micros", zero_hours_array()).alias("primary_micros"),
        coalesce(masked_secondary, zero_hours_array()).alias("secondary_micros"),
        "copies",
    )
    return (
        detail
        if weighted
        else detail.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
            "copies"
        )
    )


def unpack_daily_detail(detail: DataFrame) -> DataFrame:
    """Explode the monthly detail into one row per day, with both sides' micro-hours and their ``delta_micros``."""
    daily_df = unpack_days(detail, MICROS_COLUMNS)
    return daily_df.withColumn(
        "delta_micros", col("primary_micros") - col("secondary_micros")
    )


def detail_rows(detail: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the detail in report format: one row per person, day and project."""
    return unpack_daily_detail(detail).select(
        *scope, *DETAIL_KEYS, *hours_comparison_columns()
    )


def hours_comparison_columns() -> list[Column]:
    """Return the ``hours_primary``, ``hours_secondary`` and ``delta`` columns, derived from both sides' micro-hours."""
    primary = col("primary_micros")
    secondary = col("secondary_micros")
    return [
        micros_to_hours(primary).alias("hours_primary"),
        micros_to_hours(secondary).alias("hours_secondary"),
        micros_to_hours(primary - secondary).alias("delta"),
    ]


def report_sort_order() -> list[Column]:
    """Return the sort order of the report's daily rows: email, date and project, with nulls last."""
    return [asc_nulls_last(column) for column in ("email", "work_date", "project")]


def total_micros_aggregates() -> list[Column]:
    """Return aggregate expressions that sum each side's micro-hours."""
    return [sum_micros(column).alias(column) for column in MICROS_COLUMNS]


def with_monthly_metrics(detail: DataFrame) -> DataFrame:
    """Replace each monthly row's two arrays with their totals, and add metrics derived from them.

    ``primary_days`` and ``secondary_days`` are bitmasks of the days worked, and ``mismatch_rows`` counts the days on
    which the two systems differ.
    """
    return detail.withColumns(
        {
            "primary_days": worked_days_mask("primary_micros"),
            "secondary_days": worked_days_mask("secondary_micros"),
            "mismatch_rows": count_differing_days(*MICROS_COLUMNS),
        }
    ).withColumns({column: month_total(column) for column in MICROS_COLUMNS})


def is_mismatch() -> Column:
    """Return whether a day's primary and secondary hours differ. No tolerance is applied."""
    return col("primary_micros") != col("secondary_micros")


def mismatch_kind() -> Column:
    """Classify the difference between a day's primary and secondary hours, or return null if they match."""
    primary = col("primary_micros")
    secondary = col("secondary_micros")
    return (
        when(primary == secondary, None)
        .when(secondary == 0, "only_primary")
        .when(primary == 0, "only_secondary")
        .when(primary > secondary, "primary_higher")
        .otherwise("secondary_higher")
    )


def _build_slots(
    coverage: DataFrame,
    secondary: DataFrame,
    projects: DataFrame,
    person_keys: Sequence[str],
    roster_keys: Sequence[str],
) -> DataFrame:
    """Full outer join both sides into one row (slot) per email, project and month.

    The key is unique on each side, so the join can be a union and a group-by. Unlike a join, that can run on data
    partitioned by ``roster_keys``, so the subsequent roster join needs no extra shuffle. The slots are partitioned
    by their full key only if some email has too many projects for one task.
    """
    group_keys = list(
        dict.fromkeys([*roster_keys, *person_keys, "project", "work_month"])
    )
    fits_one_task = (
        projects.groupBy(*person_keys)
        .count()
        .where(col("count") > LINES_PER_LANE)
        .isEmpty()
    )
    union_df = union_all([join_lookup(coverage, projects, person_keys), secondary])
    aggregates = [
        first(column, ignorenulls=True).alias(column)
        for column in union_df.columns
        if column not in group_keys
    ]
    return (
        union_df.repartition(*(roster_keys if fits_one_task else group_keys))
        .groupBy(*group_keys)
        .agg(*aggregates)
    )


def _replicate_by_name_salt(slots: DataFrame) -> DataFrame:
    """Replicate each slot once per name salt, plus once with a null salt if it has ``spare_days``.

    ``spare_days`` is the bitmask of secondary days that no primary sum covers.
    """
    uncovered_days = days_except(
        col("secondary_days"), coalesce("covered_days", lit(0))
    )
    salts = coalesce("salts", array())
    salts = when(col("spare_days") != 0, concat(salts, array(lit(None)))).otherwise(
        salts
    )
    copies = when(col("salt").isNotNull(), coalesce("copies", lit(1))).otherwise(1)
    salted_df = slots.withColumn("spare_days", uncovered_days).withColumn(
        "salt", explode(salts)
    )
    return salted_df.withColumn("copies", copies)


def _split_by_fanout_salt(slots: DataFrame) -> DataFrame:
    """Split each slot's ``copies`` into chunks and hash each chunk to one of its email's fan-out salts (``lane``)."""
    first_copy = col("first_copy")
    chunks_df = slots.withColumn(
        "first_copy", explode(sequence(lit(1), "copies", lit(LINES_PER_LANE)))
    )
    return chunks_df.withColumns(
        {
            "lane": pmod(F.hash("project", first_copy), fanout_salt_count()),
            "copies": least(col("copies") - first_copy + 1, lit(LINES_PER_LANE)),
        }
    )
