"""Render the report as styled workbooks: a comparison tab highlighting differences, a summary tab and two charts.

Spark sorts the rows and serializes each to XML. Python only zips each workbook's rows with the static parts.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from string import ascii_uppercase

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    unix_date,
    when,
)

from crosstally.functions.text import format_label_list
from crosstally.operators.joins import union_all
from crosstally.operators.reconcile import detail_rows, report_sort_order
from crosstally.operators.summary import summarize
from crosstally.sinks import xlsx
from crosstally.sinks.store import TableStore
from crosstally.sinks.xlsx import (
    COMPARISON_TAB,
    ROW_NUMBER_PLACEHOLDER,
    MAX_ROWS_PER_TAB,
    SUMMARY_TAB,
    CellStyle,
    pack_workbook,
)

DEFAULT_SYSTEM_NAMES = ("Primary", "Secondary")

_UNIX_EPOCH_SERIAL = 25_569
# Most control characters are illegal in XML, so they are rendered as the Unicode replacement character.
_ILLEGAL_XML_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"

# Pickle the xlsx module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def render_workbooks(
    detail_df: DataFrame,
    key: str,
    systems: tuple[str, str] = DEFAULT_SYSTEM_NAMES,
    rows_per_tab: int = MAX_ROWS_PER_TAB,
) -> DataFrame:
    """Render one workbook per value of the BIGINT column ``key``. ``systems`` labels the two sides in headers.

    Rows beyond the tab limit overflow into additional tabs. A task buffers only one compressed workbook at a time.
    """
    return render_tabs(
        detail_rows(detail_df, [key]),
        summarize(detail_df, [key]),
        key,
        systems,
        rows_per_tab,
    )


def render_tabs(
    daily_df: DataFrame,
    summary_df: DataFrame,
    key: str,
    systems: tuple[str, str] = DEFAULT_SYSTEM_NAMES,
    rows_per_tab: int = MAX_ROWS_PER_TAB,
) -> DataFrame:
    """Render workbooks like ``render_workbooks``, from precomputed daily and summary rows for each ``key``."""
    tab_dfs = {COMPARISON_TAB: daily_df, SUMMARY_TAB: summary_df}
    combined_df = union_all(
        df.withColumn("tab", lit(tab)) for tab, df in tab_dfs.items()
    )

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rendered_rows = (
            row
            for batch in batches
            for row in zip(*(batch[name].to_numpy().tolist() for name in batch))
        )
        for key_value, workbook_rows in groupby(rendered_rows, itemgetter(0)):
            xml_by_tab = (
                (tab, map(itemgetter(2), tab_rows))
                for tab, tab_rows in groupby(workbook_rows, itemgetter(1))
            )
            yield pd.DataFrame(
                [(key_value, *pack_workbook(xml_by_tab, systems, rows_per_tab))]
            )

    xml = when(col("tab") == COMPARISON_TAB, _row_xml(_comparison_cells())).otherwise(
        _row_xml(_summary_cells())
    )
    return (
        combined_df.repartition(key)
        .sortWithinPartitions(
            key,
            "tab",
            *report_sort_order(),
            "full_name",
            "hours_primary",
            "hours_secondary",
        )
        .select(key, "tab", xml.alias("xml"))
        .mapInPandas(
            pack_partition,
            f"{key} BIGINT, detail_rows BIGINT, summary_rows BIGINT, workbook BINARY",
        )
    )


def render_workbooks_for_keys(
    keys_df: DataFrame,
    detail_df: DataFrame,
    systems: tuple[str, str] = DEFAULT_SYSTEM_NAMES,
) -> DataFrame:
    """Render a workbook for each key in the single-column ``keys_df``. Keys without rows get headers only."""
    (key,) = keys_df.columns
    empty_workbook = pack_workbook([], systems)._asdict()
    unmatched_keys_df = keys_df.join(detail_df.select(key).distinct(), key, "left_anti")
    empty_workbooks_df = unmatched_keys_df.withColumns(
        {name: lit(value) for name, value in empty_workbook.items()}
    )
    return render_workbooks(detail_df, key, systems).unionByName(empty_workbooks_df)


def with_file_names(workbooks_df: DataFrame, stem: Column) -> DataFrame:
    """Add the ``file_name`` column used by ``save_workbooks``."""
    return workbooks_df.withColumn("file_name", concat(stem, lit(".xlsx")))


def get_workbook_folder(store: TableStore) -> str:
    """Return the URI of the workbook directory for the store's latest commit."""
    return store.uri(f"xlsx/{store.version:08}")


def save_workbooks(store: TableStore) -> None:
    """Write each row of the stored ``workbooks`` table to a file, from the executors.

    Each file is written to a temporary path and then renamed, so a lost executor leaves no partial workbook. Spark
    has no writer for such files. This fails on file systems that Arrow cannot access, but the table stays complete.
    """
    output_uri = get_workbook_folder(store).replace("s3a://", "s3://", 1)

    def write_partition(rows: Iterable[Row]) -> None:
        fs, output_dir = FileSystem.from_uri(output_uri)
        fs.create_dir(output_dir)
        for row in rows:
            temp_path = f"{output_dir}/.{uuid.uuid4().hex}.draft"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(row.workbook)
            fs.move(temp_path, f"{output_dir}/{row.file_name}")

    store.read("workbooks").select("file_name", "workbook").foreachPartition(
        write_partition
    )


def _comparison_cells() -> list[Column]:
    delta = col("delta")
    return [
        _number_cell(unix_date("work_date") + _UNIX_EPOCH_SERIAL, CellStyle.DATE),
        *(
            _text_cell(col(name), CellStyle.TEXT)
            for name in ("email", "full_name", "alias", "project")
        ),
        *(
            _number_cell(col(name), CellStyle.HOURS)
            for name in ("hours_primary", "hours_secondary")
        ),
        when(delta != 0, _number_cell(delta, CellStyle.MISMATCH)).otherwise(
            _number_cell(delta, CellStyle.HOURS)
        ),
    ]


def _summary_cells() -> list[Column]:
    return [
        *(_text_cell(col(name)) for name in ("email", "full_name")),
        *(
            _text_cell(format_label_list(col(name)))
            for name in ("days_only_primary", "days_only_secondary")
        ),
        *(
            _number_cell(col(name))
            for name in ("total_primary", "total_secondary", "hour_difference")
        ),
        _text_cell(col("team")),
    ]


def _row_xml(cells: Sequence[Column]) -> Column:
    """Build a ``<row>`` element. Each item in ``cells`` is the part of a ``<c>`` element after its cell reference."""
    cell_prefixes = (
        lit(f'<c r="{letter}{ROW_NUMBER_PLACEHOLDER}"') for letter in ascii_uppercase
    )
    return concat(
        lit(f'<row r="{ROW_NUMBER_PLACEHOLDER}">'),
        *map(concat, cell_prefixes, cells),
        lit("</row>"),
    )


def _number_cell(value: Column, style: CellStyle = CellStyle.PLAIN) -> Column:
    return concat(lit(f' s="{style}"><v>'), value.cast("string"), lit("</v></c>"))


def _text_cell(value: Column, style: CellStyle = CellStyle.PLAIN) -> Column:
    escaped = regexp_replace(
        value, f"[{_ILLEGAL_XML_CHARS}]", "\N{REPLACEMENT CHARACTER}"
    )
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        escaped = replace(escaped, lit(character), lit(entity))
    escaped = when(value.rlike(rf"[&<>\r{_ILLEGAL_XML_CHARS}]"), escaped).otherwise(
        value
    )
    prefix = lit(f' s="{style}" t="inlineStr"><is><t xml:space="preserve">')
    return coalesce(
        concat(prefix, escaped, lit("</t></is></c>")), lit(f' s="{style}"/>')
    )
