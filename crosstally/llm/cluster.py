"""Utilities for sharing data across executors: materialized tables, broadcast models and salted joins for skew."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from crosstally.workspace import new_scratch_path

MIN_ROWS_PER_LANE = 100

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MaterializeFn = Callable[[DataFrame], DataFrame]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(df: DataFrame, id_column: str) -> GroupedData:
    """Group by a column of consecutive integers and assign the groups to partitions round-robin.

    With only a few large groups, hash partitioning would give some partitions several groups and leave others empty.
    """
    cast_df = df.withColumn(id_column, col(id_column).cast("int"))
    return cast_df.repartitionById(
        shuffle_partitions(df.sparkSession), id_column
    ).groupBy(id_column)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, by default in the shared scratch directory, and read it back.

    The table survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a ``materialize`` function that writes to a new temporary directory, which is deleted on exit."""
    folder = new_scratch_path(spark, "scratch")
    try:
        yield lambda df: materialize(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path, fs = _hadoop_path(spark, folder)
        fs.delete(path, True)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified URI that resolves the same way on every node."""
    path, fs = _hadoop_path(spark, str(folder))
    return fs.makeQualified(path).toUri().toASCIIString()


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its code. Each Python worker caches it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class SkewedKeys:
    """The ``key`` values with more than one partition's share of rows, and the number of salt buckets each needs.

    There cannot be more skewed values than shuffle partitions, which bounds the size of their broadcast.
    """

    def __init__(self, df: DataFrame, key: str):
        self.value = xxhash64(key)
        self.draw = hash_to_unit_interval(*df.columns)
        max_rows = max(
            df.count() // shuffle_partitions(df.sparkSession) + 1, MIN_ROWS_PER_LANE
        )
        counts = (
            df.groupBy(self.value.alias("crowded_value"))
            .count()
            .where(col("count") > max_rows)
        )
        self.crowded = counts.select(
            "crowded_value", ceil(col("count") / max_rows).alias("crowd_lanes")
        ).toArrow()

    def dealt(self, df: DataFrame) -> DataFrame:
        """Add the salt column ``crowd_lane`` to ``df``, which must have the columns of the profiled DataFrame.

        For each key value, salt 0 holds the rows with the lowest ``draw`` hashes.
        """
        return self._with_lane(df, lambda num_salts: floor(self.draw * num_salts))

    def join(
        self, df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Salt ``df`` and join it to ``table``, which should have few rows per key as they are replicated per salt."""
        if not self.crowded.num_rows:
            return df.join(table, list(keys), how)
        replicated_df = self._with_lane(
            table, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )
        return (
            self.dealt(df)
            .join(replicated_df, [*keys, "crowd_lane"], how)
            .drop("crowd_lane")
        )

    def _with_lane(self, df: DataFrame, lane: Callable[[Column], Column]) -> DataFrame:
        skewed_keys_df = broadcast(df.sparkSession.createDataFrame(self.crowded))
        joined_df = df.join(skewed_keys_df, self.value == col("crowded_value"), "left")
        return joined_df.select(
            *df.columns, lane(coalesce("crowd_lanes", lit(1))).alias("crowd_lane")
        )


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on the first join key, to a ``table`` with few rows per key."""
    return SkewedKeys(df, keys[0]).join(df, table, keys, how)


def hash_to_unit_interval(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 32) / 2.0**32


class _CloudpickleWrapper:
    """Serializes a value with cloudpickle and unpickles as that value.

    Broadcasts use the standard pickler, which would only serialize the value's class by reference.
    """

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _hadoop_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
