"""Append-only and upsert tables that are written in batches and readable as plain Parquet.

Batch writes are atomic and idempotent. A table supports one writer at a time. Internal files and
directories are prefixed with ``_`` so that readers skip them.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from blogsieve.sources.folders import Folder

Transformation = Callable[[DataFrame], DataFrame]

_BATCH_PATTERN = re.compile(r"batch=(\d+)(?:-(\w+))?")
_COMPACTED_PATTERN = re.compile(r"batches-(\d+)-(\d+)")
_VERSION_MARKER = "_batches-"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class BatchLog:
    """An append-only table with one partition per batch.

    Every ``fan_in`` batches are also compacted into one hidden segment using ``combine``, so
    ``read`` opens few files regardless of the number of batches.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        combine: Transformation = _identity,
        fan_in: int = 16,
    ):
        self.folder = folder
        self.schema = schema
        self.combine = combine
        self.fan_in = fan_in
        self._compacted = folder / "_compacted"

    def _batches(self) -> dict[int, re.Match]:
        matches = filter(None, map(_BATCH_PATTERN.fullmatch, self.folder.names()))
        return {int(match[1]): match for match in matches}

    def stored_rows(
        self, first_batch: int = 0, last_batch: float = float("inf")
    ) -> DataFrame:
        """Read an inclusive batch range from the fewest segments, without applying ``combine``."""
        segments = [
            (num, num, f"{self.folder.path}/{match[0]}")
            for num, match in self._batches().items()
        ]
        for match in filter(
            None, map(_COMPACTED_PATTERN.fullmatch, self._compacted.names())
        ):
            segments.append(
                (int(match[1]), int(match[2]), f"{self._compacted.path}/{match[0]}")
            )
        paths = []
        for start, end, path in sorted(
            segments, key=lambda segment: (segment[0], -segment[1])
        ):
            if first_batch <= start and end <= last_batch:
                paths.append(path)
                first_batch = end + 1
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def read(self) -> DataFrame:
        """Read all batches and apply ``combine``."""
        return self.combine(self.stored_rows())

    def has(self, batch_number: int) -> bool:
        """Return whether the given batch has been merged."""
        return batch_number in self._batches()

    def _store(self, folder: Folder, name: str, rows: DataFrame) -> None:
        folder.publish(
            name, lambda staging_dir: self.combine(rows).write.parquet(staging_dir.path)
        )

    def merge(self, batch_df: DataFrame, batch_id: int | str) -> None:
        """Append a batch unless ``batch_id`` (a zero-based number or a one-word label) exists."""
        if isinstance(batch_id, int):
            batch_number, name = batch_id, f"batch={batch_id}"
        else:
            batches = self._batches()
            numbers_by_label = {match[2]: num for num, match in batches.items()}
            batch_number = numbers_by_label.get(batch_id, max(batches, default=-1) + 1)
            name = f"batch={batch_number}-{batch_id}"
        self._store(self.folder, name, batch_df)
        batches_per_segment = self.fan_in
        while (batch_number + 1) % batches_per_segment == 0:
            first_batch = batch_number + 1 - batches_per_segment
            segment_df = self.stored_rows(first_batch, batch_number)
            self._store(
                self._compacted, f"batches-{first_batch}-{batch_number}", segment_df
            )
            batches_per_segment *= self.fan_in


class MergeTable(BatchLog):
    """A table with one row per key, where an upsert only appends its batch to a hidden log.

    ``combine`` reduces rows to one per key and must give the same result when applied in stages
    (e.g. keeping the latest record). Merged batches become visible to readers after ``publish``.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        combine: Transformation,
        fan_in: int = 16,
    ):
        super().__init__(folder.parent / "_log" / folder.name, schema, combine, fan_in)
        self._published = folder

    def publish(self, transform: Transformation = _identity) -> DataFrame:
        """Apply ``transform`` to the current rows, write them to the table path and read them back.

        This rewrites the table, so call it once per run. The previous version is moved to the log.
        """
        table_dir = self._published
        snapshot_df = transform(self.read())
        version_marker = f"{_VERSION_MARKER}{len(self._batches())}"
        existing_names = table_dir.names()
        if version_marker not in existing_names:
            if existing_names and not any(
                name.startswith(_VERSION_MARKER) for name in existing_names
            ):
                raise FileExistsError(
                    f"{table_dir.path} holds other data; choose a new output folder."
                )
            staging_dir = self.folder / f"_pending-{uuid.uuid4().hex}"
            snapshot_df.write.parquet(staging_dir.path)
            (staging_dir / version_marker).touch()
            if table_dir.exists():
                table_dir.move_to(self.folder / f"_superseded-{uuid.uuid4().hex}")
            staging_dir.move_to(table_dir)
        return table_dir.spark.read.schema(snapshot_df.schema).parquet(table_dir.path)
