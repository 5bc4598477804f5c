"""Join and union helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

PAIRS_PER_LANE = 20_000
# This many sheet rows or monthly rows need a few hundred megabytes to aggregate, or to sort as daily rows.
ROWS_PER_TASK = 100_000

_UNBOUNDED_PARTITIONS = 2**24
# Wider shuffles need a cluster tuned for them, so only ``spark.sql.shuffle.partitions`` can raise this limit.
_MAX_TASKS = 20_000


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to the lookup ``table``.

    Adaptive query execution (AQE) broadcasts the table if it is small enough, and otherwise splits the skewed
    partitions. To group the result by the same key, pass it through ``force_shuffle`` first.
    """
    keys = [on] if isinstance(on, str) else list(on)
    table = force_shuffle(table)
    if not match_nulls:
        return df.join(table, keys, how)
    lookup_keys = {key: f"looked_up_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in lookup_keys.items()
    ]
    return df.join(table.withColumnsRenamed(lookup_keys), conditions, how).drop(
        *lookup_keys.values()
    )


def estimate_join_fanout(left: DataFrame, right: DataFrame, *key: str) -> DataFrame:
    """Return each ``key`` present on both sides, with the number of salt buckets (``lanes``) its join output needs."""
    combined = union_all(
        [
            left.selectExpr(*key, "true AS is_left"),
            right.selectExpr(*key, "true AS is_right"),
        ]
    )
    salt_count = F.ceil(count("is_left") / PAIRS_PER_LANE * count("is_right"))
    return (
        combined.groupBy(*key)
        .agg(least(salt_count, count("is_left")).alias("lanes"))
        .where("lanes > 0")
    )


def pair_up(
    left: DataFrame, right: DataFrame, key: str, lanes: DataFrame | None = None
) -> DataFrame:
    """Run a salted many-to-many join on the keys in ``lanes``, which defaults to ``estimate_join_fanout``.

    AQE sizes tasks by input bytes, not by output rows. The left rows of each key are therefore hashed into salt
    buckets, the right rows are replicated to every bucket, and the resulting partitions are not coalesced.

    Broadcast joins are avoided because keys are often exploded from a few rows, and Spark estimates their size from
    the rows before the explode.
    """
    lanes = (estimate_join_fanout(left, right, key) if lanes is None else lanes).hint(
        "merge"
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_salt = pmod(xxhash64(*left.columns), "lanes")
    exploded_salts = explode(sequence(lit(0), col("lanes") - 1))
    left, right = (
        join_lookup(df, lanes, key, "inner")
        .withColumn("lane", salt)
        .drop("lanes")
        .repartition(num_partitions, key, "lane")
        for df, salt in ((left, hashed_salt), (right, exploded_salts))
    )
    return left.join(right.hint("merge"), [key, "lane"]).drop("lane")


def force_shuffle(df: DataFrame) -> DataFrame:
    """Force the next join or aggregation to shuffle, even if ``df`` is already partitioned by its key.

    Spark does not split a skewed join that shares its shuffle with an aggregation. The ``coalesce`` does not merge
    any partitions.
    """
    return df.coalesce(_UNBOUNDED_PARTITIONS)


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for ``row_count`` sheet rows or monthly rows, or ``None`` if Spark's default is enough.

    Spark sizes tasks by compressed bytes, but these rows are at least ten times larger in memory.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        ceil(row_count / ROWS_PER_TASK), max(shuffle_partitions, _MAX_TASKS)
    )
    return (
        num_tasks
        if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition for a join on ``keys``, scaling the task count with the estimated ``row_count`` to limit task size."""
    num_tasks = estimate_task_count(df.sparkSession, row_count)
    return df.repartition(num_tasks, *keys) if num_tasks else df


def with_exists_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag: str, match_nulls: bool = False
) -> DataFrame:
    """Add a boolean column ``flag`` for whether the row's ``key`` exists in ``lookup_df``, without duplicating rows."""
    distinct_keys = lookup_df.select(key).distinct().withColumn(flag, lit(True))
    return join_lookup(df, distinct_keys, key, match_nulls=match_nulls).withColumn(
        flag, col(flag).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
