"""End-to-end comparison of standalone files, from three input paths to the report tables and workbook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, format_string, lit

from crosstally.jobs.report import publish, reconcile_checked, report_tables
from crosstally.layout import Layout
from crosstally.operators.ranking import with_row_number
from crosstally.operators.reconcile import detail_rows, report_sort_order
from crosstally.operators.sheets import PrimarySheets, SecondarySheets, union_by_side
from crosstally.operators.summary import summarize
from crosstally.sinks.store import TableStore
from crosstally.sinks.workbooks import (
    DEFAULT_SYSTEM_NAMES,
    render_tabs,
    save_workbooks,
    with_file_names,
    render_workbooks_for_keys,
)
from crosstally.sources.folders import read_files, read_mapping, read_sheet_rows
from crosstally.sources.wide_tables import to_sheet_rows
from crosstally.validation import InputError
from crosstally.workspace import checkpoint

ROWS_PER_WORKBOOK = 1_000_000


def compare_files(
    spark: SparkSession,
    primary_path: str,
    secondary_path: str,
    mapping_path: str,
    layout: Layout,
    output: str,
    strict: bool = False,
    systems: tuple[str, str] = DEFAULT_SYSTEM_NAMES,
    workbook: bool = True,
) -> TableStore:
    """Compare .xlsx or .csv sheets using a mapping CSV. Each path can be a file or a directory.

    A secondary path ending in ``.parquet`` is read as a wide table with one column per day. Rejected sheets are
    quarantined with their ``path``, and the run fails if all sheets on either side are rejected. For a large report,
    the ``workbook`` is split into numbered volumes that are written in parallel.
    """
    mapping_df = read_mapping(read_files(spark, mapping_path), layout)
    primary_files = read_files(spark, primary_path)
    secondary_paths_df, secondary_rows_df = _read_secondary(spark, str(secondary_path))
    paths_by_side = {"primary": primary_files.paths, "secondary": secondary_paths_df}
    sides = PrimarySheets(read_sheet_rows(primary_files), layout), SecondarySheets(
        secondary_rows_df, layout
    )
    detail_df, rejected_df = reconcile_checked(*sides, mapping_df, strict)

    quarantine_df = union_by_side(
        lambda sheets: paths_by_side[sheets.side], sides
    ).join(rejected_df, ["side", "file_id"])
    for side, paths_df in paths_by_side.items():
        _require_accepted_file(paths_df, quarantine_df.where(col("side") == side))
    detail_df = checkpoint(detail_df)
    if not workbook:
        return publish(output, **report_tables(detail_df), quarantine=quarantine_df)

    store = publish(
        output,
        **report_tables(detail_df),
        workbooks=_build_workbooks(detail_df, systems),
        quarantine=quarantine_df,
    )
    save_workbooks(store)
    return store


def _build_workbooks(detail_df: DataFrame, systems: tuple[str, str]) -> DataFrame:
    """Render a single workbook, or multiple volumes in report order if there are too many rows.

    Each person's full summary goes in the volume that contains their first detail row.
    """
    daily_df = detail_rows(detail_df)
    if daily_df.count() <= ROWS_PER_WORKBOOK:
        workbook_df = render_workbooks_for_keys(
            detail_df.sparkSession.range(1),
            detail_df.withColumn("id", lit(0).cast("bigint")),
            systems,
        )
        return with_file_names(workbook_df.drop("id"), lit("comparison_report"))

    sort_keys = [*report_sort_order(), "full_name", "hours_primary", "hours_secondary"]
    volume_no = ceil(col("place") / ROWS_PER_WORKBOOK)
    with_volume_df = (
        with_row_number(daily_df, sort_keys, "place")
        .withColumn("volume", volume_no)
        .drop("place")
    )
    summary_df = summarize(detail_df).join(
        with_volume_df.groupBy("email").agg(F.min("volume").alias("volume")), "email"
    )
    volumes_df = render_tabs(with_volume_df, summary_df, "volume", systems)
    return with_file_names(
        volumes_df, format_string("comparison_report-%05d", "volume")
    ).drop("volume")


def _read_secondary(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the secondary input and return its file paths and sheet rows."""
    if path.rstrip("/").endswith(".parquet"):
        paths_df = spark.range(1, 2).select(
            col("id").alias("file_id"), lit(path).alias("path")
        )
        return paths_df, to_sheet_rows(spark.read.parquet(path), file_id=1)
    files = read_files(spark, path)
    return files.paths, read_sheet_rows(files)


def _require_accepted_file(files_df: DataFrame, rejected_df: DataFrame) -> None:
    first_rejected = rejected_df.orderBy("file_id").first()
    if (
        first_rejected is not None
        and files_df.join(rejected_df, "file_id", "left_anti").isEmpty()
    ):
        row_suffix = (
            ""
            if first_rejected.bad_row is None
            else f" in row {first_rejected.bad_row}"
        )
        raise InputError(
            f"No {first_rejected.side} sheet is accepted. {first_rejected.path} has {first_rejected.reason}{row_suffix}."
        )
