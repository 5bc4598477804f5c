"""Parse the person-by-date sheets of both systems from a table of raw rows.

The table has ``file_id``, ``row_no`` and ``cells``, an array of strings, so that sheets of any period and width
share one schema and one scan. The first pass collects per-file metadata. The second pass joins that metadata to
the body rows; the joined rows are called lines.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_repeat,
    array_size,
    broadcast,
    col,
    concat,
    count,
    datediff,
    explode,
    expr,
    first,
    get,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
    zeroifnull,
)

from crosstally.functions.cells import cell_at, cells_from
from crosstally.functions.dates import month_of, parse_date
from crosstally.functions.hours import is_number, parse_micros
from crosstally.functions.text import is_missing, null_if_missing, trim_whitespace
from crosstally.layout import Layout
from crosstally.operators.joins import repartition_by_row_count, join_lookup, union_all
from crosstally.workspace import checkpoint_all

# Salt the header join by blocks of rows (stripes), so that a large file is spread across tasks.
STRIPE_ROWS = 4096
_NUM_STRIPES = 8192
# Broadcasting this many file ids takes a few tens of megabytes.
MOST_BROADCAST_IDS = 1_000_000


class Sheets(ABC):
    """Base class for the sheets of both systems. Methods return lazily evaluated results.

    ``row_count`` is the number of ``rows``, if known. It is only used to size tasks and does not affect results.
    """

    side: ClassVar[str]
    identity: ClassVar[str]

    def __init__(
        self,
        rows: DataFrame,
        layout: Layout,
        files: DataFrame | None = None,
        row_count: int = 0,
    ):
        self.rows = rows
        self.layout = layout
        self.row_count = row_count
        self._files = files

    @property
    @abstractmethod
    def header_row(self) -> int:
        """The row number of the header."""

    @property
    @abstractmethod
    def first_body_row(self) -> int:
        """The row number of the first data row."""

    @property
    @abstractmethod
    def unlabelled_columns(self) -> int:
        """The number of leading columns that are identified by position and need no header."""

    @abstractmethod
    def micros(self, cell: Column) -> Column:
        """Parse a cell as micro-hours, or return null if it holds no number."""

    @abstractmethod
    def is_footer(self) -> Column:
        """Return whether a line is a totals row."""

    @abstractmethod
    def _holds_label(self, col_no: Column) -> Column:
        """Return whether the header cell at ``col_no`` is treated as a label."""

    @abstractmethod
    def _label_date(self, label: Column) -> Column:
        """Parse a trimmed label as a date, or return null if it is not one."""

    @abstractmethod
    def _checked_rows(self) -> DataFrame:
        """Flag all rows with ``is_unreadable``. A row may repeat per error; ``opens_row`` is true for one copy."""

    @abstractmethod
    def _judge(self, files: DataFrame) -> DataFrame:
        """Validate each file, adding ``problem`` and any file metadata that ``_identities`` needs."""

    @abstractmethod
    def _identities(self) -> dict[str, Column]:
        """Return the columns that identify the person on a line."""

    @abstractmethod
    def _parsed_columns(self) -> dict[str, Column]:
        """Return a row's ``cell_micros``, plus a pruned ``cells`` array if ``_identities`` needs one."""

    @property
    def body(self) -> DataFrame:
        """The raw data rows, from ``first_body_row`` onward."""
        return self.rows.where(col("row_no") >= self.first_body_row)

    @property
    def files(self) -> DataFrame:
        """File metadata, one row per file.

        ``header`` holds the header cells, or null. Three arrays are aligned with it by index: the trimmed ``labels``,
        and ``dates`` and ``months``, which are null except in the ``dated_columns``. ``body_rows`` counts the lines.
        ``problem`` is the rejection reason, or null if the file is accepted; ``bad_row`` is the first invalid row.
        """
        if self._files is None:
            self._files = self._judge(self._gather_files())
        return self._files

    def labels(self) -> DataFrame:
        """Return one row per file and label, with its ``work_date`` and whether an earlier column has that date."""
        headers = self.rows.where(col("row_no") == self.header_row).withColumnRenamed(
            "cells", "header"
        )
        labels_df = self._with_dates(headers).select(
            "*", posexplode_outer("labels").alias("index", "label")
        )
        col_no = col("index") + 1
        work_date = get("dates", "index")
        is_duplicate = work_date.isNotNull() & (
            array_position("dates", work_date) < col_no
        )
        return labels_df.where(col("label").isNotNull()).select(
            "file_id",
            col_no.alias("col_no"),
            "label",
            work_date.alias("work_date"),
            is_duplicate.alias("is_repeat"),
        )

    def with_files(self, files: DataFrame) -> Self:
        """Return a copy that uses a filtered or extended ``files``. Added columns appear on every line."""
        return type(self)(self.rows, self.layout, files, self.row_count)

    def with_file_columns(self, **columns: Column) -> Self:
        """Return a copy with extra columns that are computed once per file and appear on every line."""
        return self.with_files(self.files.withColumns(columns))

    def parsed(self) -> Self:
        """Return a copy for aggregations that need a cell's ``micros`` but not its text. Materialize ``files`` first.

        Each row's numbers are parsed into ``cell_micros`` during the scan. They take half the space of the raw
        strings in the shuffle for the header join.
        """
        parsed_df = self.rows.withColumns(self._parsed_columns())
        return type(self)(parsed_df, self.layout, self.files, self.row_count)

    def lines(self, include_rejected: bool = False) -> DataFrame:
        """Return the body rows of accepted files, with their identity columns and the columns of ``files``."""
        files = (
            self.files
            if include_rejected
            else self.files.where(col("problem").isNull())
        )
        stripes = expr(
            f"sequence(0L, least(last_row div {STRIPE_ROWS}, {_NUM_STRIPES - 1}))"
        )
        salted_files = files.withColumn("stripe", explode(stripes))
        body = self.body.withColumn(
            "stripe", expr(f"row_no div {STRIPE_ROWS} % {_NUM_STRIPES}")
        )
        join_keys = ["file_id", "stripe"]
        # Count parsed rows double: Spark sizes tasks by bytes and would put twice as many of them in each task.
        weighted_row_count = self.row_count * (
            2 if "cell_micros" in body.columns else 1
        )
        lines = repartition_by_row_count(
            body.withColumns(self._positional_columns()), join_keys, weighted_row_count
        ).join(salted_files, join_keys)
        return lines.withColumns(self._identities())

    def cells(self, lines: DataFrame) -> DataFrame:
        """Unpivot to one row per line and header column, with ``col_no``, its date, the ``cell`` and its ``micros``.

        A line from a file without a header yields one row in which all of these are null.
        """
        index = col("index")
        cell = get("cells", index)
        month = get("months", index)
        return lines.select(
            "*", posexplode_outer("dates").alias("index", "work_date")
        ).withColumns(
            {
                "col_no": index + 1,
                "work_month": month,
                "day_index": datediff("work_date", month),
                "cell": cell,
                "micros": (
                    get("cell_micros", index)
                    if "cell_micros" in lines.columns
                    else self.micros(cell)
                ),
            }
        )

    def dated_cells(self, lines: DataFrame) -> DataFrame:
        """Return the rows of ``cells`` whose column header is a date."""
        return self.cells(lines).where(col("work_date").isNotNull())

    def _positional_columns(self) -> dict[str, Column]:
        """Return the columns that can be read without the header. Queries that need only these shuffle no cells."""
        return {}

    def _gather_files(self) -> DataFrame:
        row_no = col("row_no")
        is_body = row_no >= self.first_body_row
        is_header = row_no == self.header_row
        row_metadata = self._checked_rows().select(
            "file_id",
            when(is_header, col("cells")).alias("header"),
            when(is_body & col("opens_row"), row_no).alias("body_row"),
            when(col("is_unreadable"), row_no).alias("bad_row"),
        )
        by_file = self._with_dates(row_metadata).groupBy("file_id")
        files = by_file.agg(
            *(
                first(column, ignorenulls=True).alias(column)
                for column in ("header", "labels", "dates")
            ),
            count("body_row").alias("body_rows"),
            zeroifnull(F.max("body_row")).alias("last_row"),
            F.min("bad_row").alias("bad_row"),
        )
        dated_column_count = zeroifnull(array_size(array_compact("dates")))
        return files.withColumns(
            {
                "months": transform("dates", month_of),
                "dated_columns": dated_column_count,
            }
        )

    def _with_dates(self, headers: DataFrame) -> DataFrame:
        def extract_label(cell: Column, index: Column) -> Column:
            return when(
                self._holds_label(index + 1),
                trim_whitespace(null_if_missing(cell, self.layout.missing_tokens)),
            )

        labelled_df = headers.withColumn("labels", transform("header", extract_label))
        return labelled_df.withColumn("dates", transform("labels", self._label_date))

    def _text_at(self, col_no: Column | int) -> Column:
        return null_if_missing(cell_at("cells", col_no), self.layout.missing_tokens)


class PrimarySheets(Sheets):
    """Sheets that identify people by ``email`` and ``full_name``.

    Parsing is strict: a blank cell is 0 hours, and a single unparseable cell rejects the whole file.
    """

    side = "primary"
    identity = "email"

    @property
    def header_row(self) -> int:
        return self.layout.header_row

    @property
    def first_body_row(self) -> int:
        return self.layout.first_body_row

    @property
    def unlabelled_columns(self) -> int:
        return self.layout.first_hours_column - 1

    def micros(self, cell: Column) -> Column:
        return parse_micros(cell, self.layout.hours_unit)

    def is_footer(self) -> Column:
        return (
            col("full_name").eqNullSafe(self.layout.total_label) & col("email").isNull()
        )

    def written_people(self) -> DataFrame:
        """Return the ``email`` and ``full_name`` of each body row, including rejected files. Needs no header join."""
        return self.body.withColumns(self._positional_columns()).select(
            "email", "full_name"
        )

    def unreadable_cells(self) -> DataFrame:
        """Return every unparseable hours cell, even if its column has no date or its row has no email."""
        invalid_df = self._checked_rows().where("is_unreadable").drop("index")
        cells = invalid_df.select(
            "*", posexplode(self._hours_cells()).alias("index", "other_cell")
        )
        return cells.where("cell = other_cell").select(
            "file_id",
            "row_no",
            (col("index") + self.layout.first_hours_column).alias("col_no"),
            self._text_at(self.layout.email_column).alias("email"),
            "cell",
        )

    def _holds_label(self, col_no: Column) -> Column:
        return col_no >= self.layout.first_hours_column

    def _label_date(self, label: Column) -> Column:
        return parse_date(label, self.layout.date_formats)

    def _checked_rows(self) -> DataFrame:
        # A row has few distinct values. Exploding them keeps the check in whole-stage codegen, unlike ``exists``.
        distinct_cells = when(
            col("row_no") >= self.first_body_row, array_distinct(self._hours_cells())
        )
        checked_df = self.rows.select(
            "*", posexplode_outer(distinct_cells).alias("index", "cell")
        ).withColumns(
            {
                "opens_row": zeroifnull("index") == 0,
                "is_unreadable": self._is_unreadable(col("cell")),
            }
        )
        return checked_df.where("opens_row OR is_unreadable")

    def _hours_cells(self) -> Column:
        return cells_from("cells", self.layout.first_hours_column)

    def _is_unreadable(self, cell: Column) -> Column:
        return ~is_missing(cell, self.layout.missing_tokens) & ~is_number(
            cell, self.layout.hours_unit
        )

    def _judge(self, files: DataFrame) -> DataFrame:
        return files.withColumn(
            "problem", when(col("bad_row").isNotNull(), "bad_hours")
        )

    def _positional_columns(self) -> dict[str, Column]:
        # The cells before the hours may hold long notes, so null them out to keep them out of the shuffle.
        null_padding = array_repeat(lit(None).cast("string"), self.unlabelled_columns)
        return {
            "email": self._text_at(self.layout.email_column),
            "full_name": self._text_at(self.layout.name_column),
            "cells": concat(null_padding, self._hours_cells()),
        }

    def _identities(self) -> dict[str, Column]:
        return {"written_name": col("full_name")}

    def _parsed_columns(self) -> dict[str, Column]:
        return {
            "cell_micros": transform(self._positional_columns()["cells"], self.micros)
        }


class SecondarySheets(Sheets):
    """Sheets that identify people by ``alias``.

    Parsing is lenient: a non-numeric cell produces no record. A file is rejected only if it has no alias
    column.
    """

    side = "secondary"
    identity = "alias"
    header_row = 1
    first_body_row = 2
    unlabelled_columns = 0

    def micros(self, cell: Column) -> Column:
        return parse_micros(cell)

    def is_footer(self) -> Column:
        return col("alias").eqNullSafe(self.layout.total_label)

    def _holds_label(self, col_no: Column) -> Column:
        return col_no != array_position("header", self.layout.alias_header)

    def _label_date(self, label: Column) -> Column:
        return parse_date(label, self.layout.date_formats, self.layout.year)

    def _checked_rows(self) -> DataFrame:
        return self.rows.withColumns(
            {"opens_row": lit(True), "is_unreadable": lit(False)}
        )

    def _judge(self, files: DataFrame) -> DataFrame:
        alias_column = zeroifnull(
            array_position("header", self.layout.alias_header)
        ).cast("int")
        return files.withColumns(
            {
                "alias_column": alias_column,
                "problem": when(alias_column == 0, "no_name_column"),
            }
        )

    def _identities(self) -> dict[str, Column]:
        alias = self._text_at(col("alias_column"))
        return {"alias": alias, "written_name": alias}

    def _parsed_columns(self) -> dict[str, Column]:
        # Keep the raw text at every position that is an alias column in some file. Sheet width bounds this collect.
        alias_columns = [
            col_no
            for (col_no,) in self.files.select("alias_column").distinct().collect()
        ]
        leading_cells = F.slice("cells", 1, max(alias_columns, default=0))
        return {
            "cell_micros": transform("cells", self.micros),
            "cells": transform(
                leading_cells,
                lambda cell, index: when((index + 1).isin(alias_columns), cell),
            ),
        }


def materialize_file_metadata(*sides: Sheets) -> list[Sheets]:
    """Compute and checkpoint each side's file metadata, for jobs that use it more than once."""
    checkpointed_files = checkpoint_all(*(sheets.files for sheets in sides))
    return [
        sheets.with_files(files) for sheets, files in zip(sides, checkpointed_files)
    ]


def filter_by_file_ids(selected_files: DataFrame, *sides: Sheets) -> list[Sheets]:
    """Filter each side to the sheets whose ``file_id`` is in ``selected_files``.

    The id range is pushed down to the scan, so a batch of recent files skips the older row groups. Other unselected
    rows are dropped before parsing by a semi join, which broadcasts the ids if the batch is small.
    """
    ids = selected_files.select("file_id")
    min_id, max_id, id_count = ids.agg(
        F.min("file_id"), F.max("file_id"), count("*")
    ).first()

    def filter_sheets(sheets: Sheets) -> Sheets:
        rows = sheets.rows.where(col("file_id").between(min_id, max_id))
        if id_count <= MOST_BROADCAST_IDS:
            return type(sheets)(
                rows.join(broadcast(ids), "file_id", "left_semi"), sheets.layout
            )
        return type(sheets)(
            join_lookup(rows, ids, "file_id", "left_semi"), sheets.layout
        )

    return [filter_sheets(sheets) for sheets in sides]


def union_by_side(
    operator: Callable[[Sheets], DataFrame], sides: Iterable[Sheets]
) -> DataFrame:
    """Apply ``operator`` to each side and union the results, with a leading ``side`` column."""
    return union_all(
        operator(sheets).select(lit(sheets.side).alias("side"), "*") for sheets in sides
    )
