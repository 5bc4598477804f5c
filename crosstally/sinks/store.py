"""Parquet table store for a job's output, with atomic multi-table commits.

Every write goes to a new directory, ``<table>/<run>/``. Once all writes in a commit have succeeded, a versioned
JSON manifest in ``_commits/`` lists the directories that make up each table. Readers use the latest manifest, so
an interrupted run is never visible, and files that a reader may be using are never overwritten or deleted. A store
supports only one writer at a time.

Appends would otherwise add a directory per commit, so every eighth commit compacts the previous seven, every 64th
compacts the previous 63, and so on. After a million commits, a table has about twenty directories.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, pmod, trunc, xxhash64
from pyspark.sql.types import StructType

from crosstally.functions.dates import month_of
from crosstally.session import RECOMMENDED_SETTINGS
from crosstally.workspace import run_concurrently

COMMITS_PER_MERGE = 8

_UNPARTITIONED = ""
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class Partitioning(NamedTuple):
    """A scheme for partitioning a table into ``<name>=<value>`` directories.

    Values derive from dates and a fixed number of hash buckets, so the date range bounds the partition count.
    """

    name: str
    value: Column

    def values_in(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``, with dates as ``yyyy-MM-dd``. Null dates are excluded."""
        values_df = (
            df.select(self.value.cast("string").alias("value")).dropna().distinct()
        )
        return sorted(row.value for row in values_df.collect())

    def within(self, outer: "Partitioning") -> "Partitioning":
        """Return a composite scheme that subpartitions ``outer`` by this one."""
        value = concat(outer.value.cast("string"), lit("_"), self.value.cast("string"))
        return Partitioning(f"{outer.name}_{self.name}", value)


def partition_by_hash(key: str, num_buckets: int) -> Partitioning:
    """Partition by the hash bucket of a key column."""
    return Partitioning("bucket", pmod(xxhash64(key), lit(num_buckets)))


def partition_by_month(date_col: Column | str) -> Partitioning:
    """Partition by month, using the first day of the month as the partition value."""
    return Partitioning("month", month_of(date_col))


def partition_by_week(date_col: Column | str) -> Partitioning:
    """Partition by week, using its Monday as the partition value."""
    return Partitioning("week", trunc(date_col, "week"))


@dataclass(frozen=True)
class TableChange:
    """A pending write: the new rows and the partitions they overwrite. ``supersedes=None`` overwrites all."""

    rows: DataFrame
    partitioning: Partitioning | None
    supersedes: Collection[str] | None
    merges: bool = False


def replace(
    df: DataFrame,
    partitioning: Partitioning | None = None,
    only: Collection[str] | None = None,
) -> TableChange:
    """Return a change that overwrites a table with ``df``, or just the partitions listed in ``only``."""
    return TableChange(df, partitioning, only)


def append(df: DataFrame, partitioning: Partitioning | None = None) -> TableChange:
    """Return a change that appends ``df`` to a table."""
    return TableChange(df, partitioning, (), merges=True)


class TableStore:
    """A snapshot of the tables in an output directory, taken on open and updated by this instance's commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.version = max(
            (int(name.partition(".")[0]) for name in self._list("_commits/*.json")),
            default=0,
        )
        self._tables = self._read_commit() if self.version else {}

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def uri(self, relative_path: str) -> str:
        """Return the fully qualified URI of a path in the store, for non-Spark writers."""
        return (
            self._files.makeQualified(self._path(f"{self.folder}/{relative_path}"))
            .toUri()
            .toASCIIString()
        )

    def partitions(self, table: str) -> set[str]:
        """Return the partitions that have been written, including empty ones."""
        return set(self._tables[table]["folders"]) if table in self else set()

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. Given ``like``, a missing table reads as empty with that schema."""
        if table not in self:
            if like is None:
                raise LookupError(
                    f"No table {table} has been committed to {self.folder}."
                )
            return self._scan(like.schema, [])
        entry = self._tables[table]
        selected_partitions = entry["folders"] if partitions is None else partitions
        paths = [
            path
            for partition in selected_partitions
            for path in entry["folders"].get(partition, [])
        ]
        return self._scan(StructType.fromJson(entry["schema"]), paths)

    def unseen(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` whose keys are not yet in the table, which makes reprocessing idempotent."""
        return (
            df.join(self.read(table, partitions), list(keys), "left_anti")
            if table in self
            else df
        )

    def extended(
        self,
        table: str,
        df: DataFrame,
        partitioning: Partitioning,
        partitions: Collection[str],
    ) -> TableChange:
        """Return a change that adds ``df`` by rewriting ``partitions``, keeping each in a single directory."""
        return replace(
            df.unionByName(self.read(table, partitions, like=df)),
            partitioning,
            only=partitions,
        )

    def commit(self, **changes: TableChange) -> None:
        """Write the changes, keyed by table name, and publish them atomically."""
        run_id = f"{self.version + 1:08}-{uuid.uuid4().hex[:12]}"
        entries = run_concurrently(
            self.spark,
            lambda table: self._write(table, changes[table], run_id),
            changes,
        )
        manifest = self._tables | dict(zip(changes, entries))

        temp_path = self._path(f"{self.folder}/_commits/{run_id}.draft")
        commit_path = self._commit_path(self.version + 1)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise RuntimeError(
                f"Another run has committed to {self.folder} in the meantime."
            )
        self.version, self._tables = self.version + 1, manifest

    def _write(self, table: str, change: TableChange, run_id: str) -> dict:
        target_dir, df, partition_paths = f"{table}/{run_id}", change.rows, {}
        if change.supersedes is not None:
            cleared_partitions = {partition: [] for partition in change.supersedes}
            partition_paths = (
                self._tables.get(table, {}).get("folders", {}) | cleared_partitions
            )
        if change.merges and (
            paths_to_compact := {
                path
                for paths in partition_paths.values()
                for path in paths
                if self._is_recent(path)
            }
        ):
            df = df.unionByName(self._scan(df.schema, sorted(paths_to_compact)))
            partition_paths = {
                partition: [path for path in paths if path not in paths_to_compact]
                for partition, paths in partition_paths.items()
            }

        if change.partitioning is None:
            df.write.parquet(f"{self.folder}/{target_dir}")
            written_paths = {_UNPARTITIONED: target_dir}
        else:
            partition_col, partition_expr = change.partitioning
            _enable_concurrent_writers(df.sparkSession)
            df.withColumn(partition_col, partition_expr).write.partitionBy(
                partition_col
            ).parquet(f"{self.folder}/{target_dir}")
            written_paths = {
                subdir.partition("=")[2]: f"{target_dir}/{subdir}"
                for subdir in self._list(f"{target_dir}/{partition_col}=*")
            }
        for partition, written_path in written_paths.items():
            partition_paths[partition] = [
                *partition_paths.get(partition, []),
                written_path,
            ]
        return {"schema": change.rows.schema.jsonValue(), "folders": partition_paths}

    def _is_recent(self, folder: str) -> bool:
        """Return whether the next commit should compact this appended directory."""
        compaction_span = 1
        while (self.version + 1) % (compaction_span * COMMITS_PER_MERGE) == 0:
            compaction_span *= COMMITS_PER_MERGE
        return (
            int(folder.split("/")[1].partition("-")[0])
            > self.version + 1 - compaction_span
        )

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return (
                self.spark.range(0)
                .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{path}" for path in paths)
        )

    def _list(self, pattern: str) -> list[str]:
        statuses = self._files.globStatus(self._path(f"{self.folder}/{pattern}"))
        return [status.getPath().getName() for status in statuses or []]

    def _commit_path(self, version: int):
        return self._path(f"{self.folder}/_commits/{version:08}.json")

    def _read_commit(self) -> dict:
        stream = self._files.open(self._commit_path(self.version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures them.

    Without them, a task first sorts all its rows by partition. Daily rows are many times larger than the monthly
    rows the task was sized for, so that sort would exhaust its memory and spill. The setting is never restored,
    because that would fail any write that another thread has already planned without a sort.
    """
    if spark.conf.get(_MAX_WRITERS_SETTING, None) is None:
        spark.conf.set(_MAX_WRITERS_SETTING, RECOMMENDED_SETTINGS[_MAX_WRITERS_SETTING])
