"""Read raw files into DataFrames and parse them as reconciliation inputs."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_replace, shiftleft

from crosstally.layout import Layout
from crosstally.operators.joins import join_lookup
from crosstally.operators.ranking import with_row_number
from crosstally.sources.csv_files import (
    csv_rows,
    mapping_lines,
    parse_mappings,
    unusable_mapping_files,
)
from crosstally.sources.workbooks import (
    decode_workbooks,
    get_decoded_rows,
    get_decode_failures,
)
from crosstally.validation import InputError
from crosstally.workspace import checkpoint

# Bits reserved for the line number within a mapping file. This is enough because its text cannot exceed 2 GB.
_LINE_BITS = 31


@dataclass(frozen=True)
class FileSet:
    """A set of files. ``contents`` scans ``file_id`` and ``content``; ``paths`` maps ``file_id`` to ``path``."""

    contents: DataFrame
    paths: DataFrame

    def identified(self, df: DataFrame) -> DataFrame:
        """Return rows derived from ``contents``, keyed by the ``file_id`` used in ``paths``."""
        return df


class _PathKeyedFiles(FileSet):
    """Files keyed by path so they are decoded in the scan stage. Numeric IDs are joined onto the decoded rows."""

    def identified(self, df: DataFrame) -> DataFrame:
        return join_lookup(
            df.withColumnRenamed("file_id", "path"), self.paths, "path", "inner"
        ).select(df.columns)


def read_files(spark: SparkSession, path: str, pattern: str = "*") -> FileSet:
    """Read the file at ``path``, or all files under it matching ``pattern``. IDs are assigned in path order."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    try:
        scan_df = reader.load(str(path))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise InputError(f"Input {path} is absent.") from error
        raise
    # Making the column non-nullable lets Spark evaluate missing-file checks without reading any content.
    content = coalesce("content", lit(b"")).alias("content")
    contents_df = scan_df.select(
        _strip_empty_authority(col("_metadata.file_path")).alias("path"), content
    )
    paths_df = with_row_number(
        _list_indexed_files(scan_df), ["path"], "file_id"
    ).select("file_id", "path")
    empty_files_df = paths_df.join(
        contents_df.select("path"), "path", "left_anti"
    ).select("path", lit(b""))
    return _PathKeyedFiles(
        contents_df.union(empty_files_df).withColumnRenamed("path", "file_id"), paths_df
    )


def read_sheet_rows(files: FileSet) -> DataFrame:
    """Read the rows of .xlsx and .csv sheets. Raises ``InputError`` naming the first file that cannot be decoded."""
    is_csv = lower("file_id").endswith(".csv")
    decoded_df = checkpoint(
        files.identified(decode_workbooks(files.contents.where(~is_csv)))
    )
    _raise_on_failures(get_decode_failures(decoded_df), files)
    return get_decoded_rows(decoded_df).unionByName(
        checkpoint(files.identified(csv_rows(files.contents.where(is_csv))))
    )


def read_mapping(files: FileSet, layout: Layout) -> DataFrame:
    """Combine CSV files into one mapping, in path order. Raises ``InputError`` naming the first invalid file."""
    parsed_df = checkpoint(files.identified(parse_mappings(files.contents, layout)))
    _raise_on_failures(unusable_mapping_files(parsed_df), files)
    return (
        mapping_lines(parsed_df)
        .withColumn("ord", shiftleft("file_id", _LINE_BITS) + col("ord"))
        .drop("file_id")
    )


def _list_indexed_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of every file in the scan's file index, including empty files that the scan skips."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    paths_df = DataFrame(dataset.toDF(), spark)
    return paths_df.select(_strip_empty_authority(col("value")).alias("path"))


def _raise_on_failures(failures_df: DataFrame, files: FileSet) -> None:
    first_failure = failures_df.join(files.paths, "file_id").orderBy("file_id").first()
    if first_failure is not None:
        raise InputError(
            f"Input {first_failure.path} cannot be used: {first_failure.reason}."
        )


def _strip_empty_authority(uri: Column) -> Column:
    return regexp_replace(uri, r"^(\w+):///", "$1:/")
