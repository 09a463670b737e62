"""Size-bounded blocks of arrays, written once to shared storage and read by many tasks.

A shuffle would rewrite each block for every reader, and a broadcast would send it through the
driver. Blocks on a mounted filesystem are memory-mapped, so a task loads only what it accesses.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from blogsieve.operators.skew import MAX_TASKS
from blogsieve.session import new_shared_path
from blogsieve.sources.folders import Folder
from blogsieve.sources.task_files import TaskFolder

Arrays = Mapping[str, np.ndarray | pa.Array]

# Exposes the arrays of one block as attributes.
Block = SimpleNamespace


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``counts``."""
    shifts = (starts + counts - counts.cumsum()).repeat(counts)
    return shifts + np.arange(len(shifts))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start.nonzero()[0]


def map_task_per_number(
    spark: SparkSession,
    numbers: Sequence[int],
    func: Callable[[int], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Return the rows ``func`` produces for each number, one task each up to ``MAX_TASKS``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from func(numbers[index])

    n_tasks = min(len(numbers), MAX_TASKS) or 1
    return spark.range(len(numbers), numPartitions=n_tasks).mapInArrow(
        process_batches, schema
    )


class Blocks(NamedTuple):
    """A directory with one Arrow file per block number in ``numbers``."""

    uri: str
    numbers: Sequence[int] = ()

    @classmethod
    def new(cls, spark: SparkSession, label: str) -> "Blocks":
        """Allocate an unused path in shared storage."""
        return cls(Folder(spark, new_shared_path(spark, label)).uri)

    @property
    def is_mounted(self) -> bool:
        """Whether the files can be memory-mapped. Otherwise, each block is read in full."""
        return self.uri.startswith("file:")

    def fill(
        self, df: DataFrame, num_blocks: int, to_arrays: Callable[[pa.Table], Arrays]
    ) -> "Blocks":
        """Group by ``block`` (below ``num_blocks``) and write each group's ``to_arrays`` output."""

        def write_group(key, group):
            self.write(key[0].as_py(), to_arrays(group))
            return group.select(["block"])[:1]

        groups = df.repartitionById(min(num_blocks, MAX_TASKS), "block").groupBy(
            "block"
        )
        written = groups.applyInArrow(write_group, "block int").collect()
        return self._replace(numbers=sorted(row.block for row in written))

    def write(self, number: int, arrays: Arrays) -> None:
        """Write one block atomically, so it is complete even if its task runs twice."""
        columns = [
            pa.LargeListArray.from_arrays([0, len(arr)], arr) for arr in arrays.values()
        ]
        batch = pa.record_batch(columns, list(arrays))
        with TaskFolder(self.uri).create(f"block-{number}.arrow") as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write_batch(batch)

    def read(self, number: int) -> Block:
        """Read one block as NumPy arrays. ``id`` can be of any type, so it stays an Arrow array."""
        folder = TaskFolder(self.uri)
        opener = pa.memory_map if self.is_mounted else folder.files.open_input_file
        with opener(f"{folder.path}/block-{number}.arrow") as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        arrays = zip(batch.schema.names, (column.values for column in batch.columns))
        return Block(
            **{name: arr if name == "id" else arr.to_numpy() for name, arr in arrays}
        )


class ScratchSpace:
    """Allocates temporary block directories, and deletes only those it allocated."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def new(self, numbers: Sequence[int] = ()) -> Blocks:
        """Allocate an unused path in shared storage and track it for cleanup."""
        blocks = Blocks.new(self._spark, "scratch")._replace(numbers=numbers)
        self._made.add(blocks.uri)
        return blocks

    def keep_only(self, *retained: Blocks) -> None:
        """Delete all tracked block directories except those in ``retained``."""
        for uri in self._made - {blocks.uri for blocks in retained}:
            folder = TaskFolder(uri)
            if folder.files.get_file_info(folder.path).type != fs.FileType.NotFound:
                folder.files.delete_dir(folder.path)
            self._made.remove(uri)


@contextmanager
def scratch_blocks(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a ``ScratchSpace`` that is cleaned up when the ``with`` block exits."""
    scratch = ScratchSpace(spark)
    try:
        yield scratch
    finally:
        scratch.keep_only()
