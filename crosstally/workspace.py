"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="crosstally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputing a result that is read several times."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that Spark plans with the actual file size. Intended for narrow key tables.

    A ``checkpoint`` instead inherits its plan's size estimate, which for a join is the product of its input sizes.
    """
    path = new_scratch_path(rows.sparkSession, "measured")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_shared_folder(spark)
    return run_concurrently(spark, checkpoint, dfs)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
