"""Inject a crash mid-commit, after the table data is written but before it becomes visible."""

from contextlib import contextmanager
from unittest.mock import patch

from crosstally.sinks.store import TableStore


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_commit(version):
    original_write = TableStore._write

    def write_then_crash(store, *args):
        result = original_write(store, *args)
        if store.version + 1 == version:
            raise SimulatedCrash
        return result

    with patch.object(TableStore, "_write", write_then_crash):
        yield
