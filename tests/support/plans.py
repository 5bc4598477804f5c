"""Capture a query's physical plans, including those of its intermediate actions."""

import uuid
from collections import defaultdict
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

_LISTENER_KEY = "test.watcher"


@contextmanager
def watching_plans(spark):
    """Yield a function that calls a query and returns its result and the plans of the result, checkpoints and writes.

    Plans are captured before execution, so they reflect no runtime statistics. The yielded function is thread-safe.
    """
    plans = defaultdict(list)
    dataframe_cls = type(spark.range(1))
    sc = spark.sparkContext

    def patch_action(cls, method_name, get_df):
        original_action = getattr(cls, method_name)

        def wrapper(instance, *args, **kwargs):
            plans[sc.getLocalProperty(_LISTENER_KEY)].append(
                _get_executed_plan(get_df(instance))
            )
            return original_action(instance, *args, **kwargs)

        return patch.object(cls, method_name, wrapper)

    def capture_plans(query, *args, **kwargs):
        capture_id = uuid.uuid4().hex
        sc.setLocalProperty(_LISTENER_KEY, capture_id)
        result = query(*args, **kwargs)
        return result, "".join([_get_executed_plan(result), *plans.pop(capture_id, [])])

    with (
        patch_action(dataframe_cls, "checkpoint", lambda df: df),
        patch_action(DataFrameWriter, "parquet", lambda writer: writer._df),
        patch_action(DataFrameWriter, "csv", lambda writer: writer._df),
    ):
        yield capture_plans


def _get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
