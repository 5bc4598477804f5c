"""Export correction sheets that can be loaded into the secondary system to make it match the primary."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit

from crosstally.operators.corrections import STATUS_READY, build_correction_lines
from crosstally.operators.person_days import compare_person_months
from crosstally.operators.sheets import PrimarySheets, SecondarySheets
from crosstally.sinks.csv import new_export_folder, write_month_sheets
from crosstally.sinks.store import TableStore, partition_by_month, replace
from crosstally.workspace import new_scratch_path, run_concurrently


def export_corrections(
    primary: PrimarySheets,
    secondary: SecondarySheets,
    mapping_df: DataFrame,
    output: str,
) -> TableStore:
    """Write the ``ready`` and ``withheld`` correction tables, and export the ready lines as CSV sheets.

    The ``sheets`` table records each month's export ``folder``. It is committed after the CSV files are written, so a
    rerun replaces all months atomically and an interrupted run replaces none.
    """
    spark = mapping_df.sparkSession
    partitioning = partition_by_month("work_month")
    is_ready = col("status") == STATUS_READY
    corrections_df = build_correction_lines(
        compare_person_months(primary, secondary, mapping_df), mapping_df
    )
    # Each month has its own header and needs a separate write. Stage by month so each write scans only one partition.
    staging_store = TableStore(spark, new_scratch_path(spark, "corrections"))
    staging_store.commit(lines=replace(corrections_df, partitioning))
    export_dir = new_export_folder(f"{output}/csv")

    def write_month(month: str) -> None:
        month_df = staging_store.read("lines", [month]).where(is_ready)
        write_month_sheets(
            month_df,
            date.fromisoformat(month),
            secondary.layout,
            f"{export_dir}/{month}",
        )

    run_concurrently(spark, write_month, staging_store.partitions("lines"))
    ready_df, withheld_df = (
        staging_store.read("lines").where(condition)
        for condition in (is_ready, ~is_ready)
    )
    sheets_df = ready_df.groupBy("work_month").agg(count("*").alias("n_lines"))
    sheets_df = sheets_df.withColumn(
        "folder", concat_ws("/", lit(export_dir), "work_month")
    )
    store = TableStore(spark, output)
    store.commit(
        ready=replace(ready_df, partitioning),
        withheld=replace(withheld_df),
        sheets=replace(sheets_df),
    )
    return store
