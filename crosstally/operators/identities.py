"""Identity resolution: the people directory and data quality checks for the mapping."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    when,
)

from crosstally.functions.hours import micros_to_hours, sum_cell_micros, sum_micros
from crosstally.functions.months import worked_days_mask
from crosstally.functions.text import normalize_text
from crosstally.operators.joins import with_exists_flag, join_lookup, force_shuffle
from crosstally.operators.mapping import MAPPING_FIELDS, build_email_directory
from crosstally.operators.months import pack_days, sum_months
from crosstally.operators.normalize import (
    named,
    with_position,
    primary_days,
    sum_by_alias,
    sum_primary,
    filter_has_email,
)
from crosstally.operators.ranking import first_value, with_row_number
from crosstally.operators.reconcile import (
    total_micros_aggregates,
    with_monthly_metrics,
    reconcile,
)
from crosstally.operators.sheets import PrimarySheets, SecondarySheets, Sheets
from crosstally.workspace import checkpoint

# Default team for emails that are not in the mapping.
NO_TEAM = "N/A"


def build_directory(primary: PrimarySheets, mapping: DataFrame) -> DataFrame:
    """Return one name, alias and team per email in the sheets or the mapping, keeping the first occurrence."""
    people = _get_first_full_names(primary.lines()).join(
        build_email_directory(mapping), "email", "full"
    )
    line_count = coalesce("mapping_lines", lit(0))
    team = when(line_count > 0, col("team")).otherwise(NO_TEAM)
    return people.select(
        "email",
        "full_name",
        "alias",
        team.alias("team"),
        line_count.alias("mapping_lines"),
    )


def find_unmapped_lines(sheets: Sheets, mapping: DataFrame) -> DataFrame:
    """Return the sheet lines whose email or alias is not in the mapping."""
    lines = sheets.lines().where(col(sheets.identity).isNotNull() & ~sheets.is_footer())
    return force_shuffle(
        join_lookup(
            lines,
            mapping.select(sheets.identity).distinct(),
            sheets.identity,
            "left_anti",
        )
    )


def find_unmapped_names(primary: PrimarySheets, mapping: DataFrame) -> DataFrame:
    """Return the ``email`` and first ``full_name`` of each unmapped person in the primary sheets."""
    return _get_first_full_names(find_unmapped_lines(primary, mapping))


def find_unmapped_people(primary: PrimarySheets, mapping: DataFrame) -> DataFrame:
    """Return unmapped emails with their hours and any mapped email that matches after normalization."""
    line_totals = (
        primary.cells(find_unmapped_lines(primary, mapping))
        .groupBy("file_id", "stripe", "row_no", "email", "full_name")
        .agg(
            sum_cell_micros(when(col("work_date").isNotNull(), col("micros"))).alias(
                "micros"
            )
        )
    )
    people = (
        with_position(line_totals)
        .groupBy("email")
        .agg(
            first_value("full_name", "position").alias("full_name"),
            count_distinct("file_id").alias("n_files"),
            micros_to_hours(sum_micros("micros")).alias("hours"),
        )
    )
    normalized_mapping = filter_has_email(mapping).withColumn(
        "folded_email", normalize_text(col("email"))
    )
    similar_emails = normalized_mapping.groupBy("folded_email").agg(
        min_by("email", "ord").alias("similar_email")
    )
    people = people.withColumn("folded_email", normalize_text(col("email")))
    return join_lookup(people, similar_emails, "folded_email").drop("folded_email")


def find_unmapped_aliases(secondary: SecondarySheets, mapping: DataFrame) -> DataFrame:
    """Return unmapped aliases with their days and hours, which are excluded from the reports."""
    cells = secondary.dated_cells(find_unmapped_lines(secondary, mapping)).where(
        col("micros").isNotNull()
    )
    return cells.groupBy("alias").agg(
        count_distinct("file_id").alias("n_files"),
        count_distinct("work_date").alias("n_days"),
        F.min("work_date").alias("first_date"),
        F.max("work_date").alias("last_date"),
        micros_to_hours(sum_cell_micros("micros")).alias("hours"),
    )


def links_by_hours(
    primary: PrimarySheets,
    secondary: SecondarySheets,
    mapping: DataFrame,
    min_days: int,
) -> DataFrame:
    """Match unmapped aliases to emails with identical daily hours over a whole month, ignoring names.

    A month counts only if it has at least ``min_days`` worked days and its pattern of hours is unique on both sides.
    Common patterns, such as eight hours on every weekday, are therefore aggregated and filtered out before the join.
    An alias that matches different emails in different months is flagged ``is_ambiguous``. Each alias produces at
    most one row per month.
    """

    def get_unique_patterns(months: DataFrame, id_column: str) -> DataFrame:
        patterns = months.groupBy("work_month", "micros").agg(
            F.min(id_column).alias(id_column), count("*").alias("n")
        )
        return patterns.where("n = 1").drop("n")

    by_email = get_unique_patterns(pack_days(primary_days(primary), ["email"]), "email")
    by_alias = get_unique_patterns(
        sum_by_alias(secondary).where(col("alias") != secondary.layout.total_label),
        "alias",
    )
    unmapped = by_alias.join(mapping.select("alias").distinct(), "alias", "left_anti")
    return (
        unmapped.withColumn("n_days", bit_count(worked_days_mask("micros")))
        .where(col("n_days") >= min_days)
        .join(by_email, ["work_month", "micros"])
        .groupBy("alias", "email")
        .agg(count("*").alias("n_months"), F.sum("n_days").alias("n_days"))
        .withColumn("is_ambiguous", count("*").over(Window.partitionBy("alias")) > 1)
    )


def find_mapping_problems(
    primary: PrimarySheets, secondary: SecondarySheets, mapping: DataFrame
) -> DataFrame:
    """Return one row per mapping line and failed check, flagging lines that drop or duplicate hours or are unused."""
    first_occurrences = mapping.groupBy(*MAPPING_FIELDS).agg(
        F.min("ord").alias("first_ord")
    )
    lines = join_lookup(mapping, first_occurrences, MAPPING_FIELDS, match_nulls=True)

    email_counts = (
        filter_has_email(mapping).groupBy("email").agg(count("*").alias("email_lines"))
    )
    lines = join_lookup(
        lines,
        with_exists_flag(email_counts, primary.lines(), "email", "email_used"),
        "email",
    )
    alias_counts = mapping.groupBy("alias").agg(
        count_distinct("email").alias("alias_emails")
    )
    lines = join_lookup(
        lines,
        with_exists_flag(alias_counts, secondary.lines(), "alias", "alias_used"),
        "alias",
    )

    checks = {
        **{f"no_{field}": col(field).isNull() for field in MAPPING_FIELDS},
        "repeated_line": col("ord") > col("first_ord"),
        "repeated_email": col("email_lines") > 1,
        "shared_alias": col("alias_emails") > 1,
        "unused": ~(col("email_used") | col("alias_used")).eqNullSafe(True),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return lines.select("ord", explode(problems).alias("problem"), *MAPPING_FIELDS)


def find_name_variants(primary: PrimarySheets) -> DataFrame:
    """The names of every email that has several, numbered by first appearance. The report shows number 1."""
    names = checkpoint(
        with_position(named(primary.lines()))
        .groupBy("email", "full_name")
        .agg(F.min("position").alias("position"), count("*").alias("n_rows"))
    )
    emails = names.groupBy("email").agg(
        min_by("full_name", "position").alias("shown"), count("*").alias("n_names")
    )
    variants = join_lookup(names, emails.where(col("n_names") > 1), "email", "inner")
    is_normalized_match = normalize_text(col("full_name")) == normalize_text(
        col("shown")
    )
    return with_row_number(
        variants, ["position"], "variant_no", within=["email"]
    ).select(
        "email",
        "full_name",
        "variant_no",
        "n_rows",
        is_normalized_match.alias("same_when_folded"),
    )


def sum_by_normalized_identity(
    primary: PrimarySheets, secondary: SecondarySheets, mapping: DataFrame
) -> DataFrame:
    """Compute totals per person after normalizing the case, whitespace and Unicode form of emails and aliases."""
    email = _normalize_identity("email")
    alias = _normalize_identity("alias")
    normalized_primary = filter_has_email(
        sum_primary(primary).withColumn("email", email)
    )
    detail = reconcile(
        sum_months(
            normalized_primary,
            ["email", "full_name"],
            F.min("position").alias("position"),
        ),
        sum_by_alias(secondary).withColumn("alias", alias),
        checkpoint(mapping.withColumns({"email": email, "alias": alias})),
    )
    by_person = with_monthly_metrics(filter_has_email(detail)).groupBy(
        "email", "full_name"
    )
    return by_person.agg(
        *total_micros_aggregates(), F.sum("mismatch_rows").alias("mismatch_rows")
    ).select(
        "email",
        "full_name",
        micros_to_hours("primary_micros").alias("total_primary"),
        micros_to_hours("secondary_micros").alias("total_secondary"),
        micros_to_hours(col("primary_micros") - col("secondary_micros")).alias(
            "hour_difference"
        ),
        "mismatch_rows",
    )


def _get_first_full_names(lines: DataFrame) -> DataFrame:
    return (
        with_position(filter_has_email(lines))
        .groupBy("email")
        .agg(first_value("full_name", "position").alias("full_name"))
    )


def _normalize_identity(column: str) -> Column:
    normalized = normalize_text(col(column))
    return when(normalized != "", normalized)
