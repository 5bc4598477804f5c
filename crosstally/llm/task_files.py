"""Direct file I/O from Spark tasks, on any filesystem that Arrow supports."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

_MAX_FILES_PER_TASK = 10**6


def file_number(file_index: int) -> int:
    """Return a number for the task's file at ``file_index`` that is unique in the job and stable across attempts."""
    return TaskContext.get().partitionId() * _MAX_FILES_PER_TASK + file_index


def attempt_file_name(prefix: str, file_index: int) -> str:
    """Return a name for the task's file at ``file_index`` that is unique to this task attempt.

    The task reports the name in its result. Spark keeps the result of only one attempt, so files left by failed or
    discarded speculative attempts are never read.
    """
    return f"{prefix}-{file_number(file_index):012}-{uuid.uuid4().hex[:12]}"


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing, and rename it to ``uri`` once the write succeeds."""
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(
        f"{path}.open", compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(f"{path}.open", path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
