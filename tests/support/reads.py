"""Track which table store folders a job scans."""

from collections import defaultdict
from contextlib import contextmanager
from unittest.mock import patch

from crosstally.sinks.store import TableStore


@contextmanager
def folders_read():
    """Yield a dict that records the scanned folders, keyed by table name and pending commit version."""
    original_scan = TableStore._scan
    scanned_folders = defaultdict(set)

    def record_scan(store, schema, folders):
        for folder in folders:
            scanned_folders[folder.partition("/")[0], store.version + 1].add(folder)
        return original_scan(store, schema, folders)

    with patch.object(TableStore, "_scan", record_scan):
        yield scanned_folders
