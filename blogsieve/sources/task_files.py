"""Write files with custom names from Spark tasks, which the built-in writers do not support."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def sanitize_path(name: str) -> str:
    """Escape a relative path to prevent traversal and hidden files. Distinct names never collide."""
    unsafe_pattern = re.compile(r"^[._]|[%:\\\x00-\x1f]")
    parts = (
        unsafe_pattern.sub(lambda match: f"%{ord(match[0]):02X}", part)
        for part in name.split("/")
    )
    return "/".join(part or "%" for part in parts)


class TaskFolder:
    """Executor-side access to a shared directory on any file system that Arrow supports."""

    def __init__(self, uri: str):
        self.files, self.path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically. If the task runs twice, only one attempt's output is kept."""
        path = f"{self.path}/{name}"
        parent_dir = posixpath.dirname(path)
        self.files.create_dir(parent_dir)
        staging_path = f"{parent_dir}/_pending-{uuid.uuid4().hex}"
        with self.files.open_output_stream(staging_path, compression=None) as sink:
            yield sink
        self.files.move(staging_path, path)
