"""Queries that unpivot the sheets to long format or validate them before reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.layout import Layout
from crosstally.operators.normalize import (
    unpivot_primary_cells,
    unpivot_secondary_cells,
)
from crosstally.operators.sheets import Sheets, union_by_side, materialize_file_metadata
from crosstally.plans.defaults import LAYOUT
from crosstally.sources.tables import SourceTables


def sheet_date_axis(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Return each sheet's labels with their parsed dates, flagging non-date labels and duplicate dates."""
    return union_by_side(Sheets.labels, SourceTables(spark, data_dir, layout).sides)


def primary_long_hours(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Unpivot the primary sheets to one row per line and date, with blanks as 0 and each value's source position."""
    return unpivot_primary_cells(SourceTables(spark, data_dir, layout).primary)


def secondary_long_hours(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Unpivot the secondary sheets to one row per non-empty day cell, flagging whether its alias is mapped."""
    tables = SourceTables(spark, data_dir, layout)
    return unpivot_secondary_cells(tables.secondary, tables.mapping)
