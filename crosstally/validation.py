"""Input validation that fails a job before it writes any output."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from crosstally.workspace import run_concurrently


class InputError(ValueError):
    """Raised when an input is missing, empty or unreadable. The message identifies the input."""


def require_columns(name: str, df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``InputError`` if the input called ``name`` is missing any of ``columns``."""
    actual_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in actual_columns]
    if missing_columns:
        raise InputError(
            f"Input {name} lacks the columns {', '.join(missing_columns)}."
        )


def require_rows(**inputs: DataFrame | None) -> None:
    """Raise ``InputError`` for the first missing input or, if none is missing, for the first empty one."""
    for name, df in inputs.items():
        if df is None:
            raise InputError(f"Input {name} is absent.")

    def check_not_empty(name: str) -> None:
        if inputs[name].isEmpty():
            raise InputError(f"Input {name} is empty.")

    run_concurrently(next(iter(inputs.values())).sparkSession, check_not_empty, inputs)
