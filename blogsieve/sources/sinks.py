"""Writers for each output format, and the output directory where a job publishes its results."""

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.session import new_shared_path, create_small_df
from blogsieve.sources.folders import Folder
from blogsieve.sources.tables import Tables
from blogsieve.sources.task_files import TaskFolder, sanitize_path

Writer = Callable[[DataFrame, str], None]

_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet."""
    df.write.parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines, including null fields."""
    df.write.options(**_JSON_OPTIONS).json(path)


def _write_in_tasks(
    df: DataFrame,
    path: str,
    write_fn: Callable[[TaskFolder, Iterator[pa.RecordBatch]], None],
) -> None:
    uri = Folder(df.sparkSession, path).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_fn(TaskFolder(uri), filter(len, batches))
        return iter(())

    df.mapInArrow(write_partition, "nothing int").collect()


def write_json_arrays(df: DataFrame, path: str) -> None:
    """Write ``df`` as standalone JSON array files with one record per line.

    Each non-empty partition is streamed to one file, so no array is shuffled or held in memory.
    """

    def write_batches(folder: TaskFolder, batches: Iterator[pa.RecordBatch]) -> None:
        chunks = (",\n".join(batch["json"].to_pylist()).encode() for batch in batches)
        if first_chunk := next(chunks, None):
            with folder.create(
                f"part-{TaskContext.get().partitionId():05}.json"
            ) as sink:
                sink.write(b"[\n" + first_chunk)
                sink.writelines(b",\n" + chunk for chunk in chunks)
                sink.write(b"\n]\n")

    _write_in_tasks(
        df.select(F.to_json(F.struct("*"), _JSON_OPTIONS).alias("json")),
        path,
        write_batches,
    )


def to_json_array_files(files_df: DataFrame) -> DataFrame:
    """Convert ``(file_name, records)`` rows to ``(file_name, body)`` with a JSON array body."""
    return files_df.select(
        "file_name", F.to_json("records", _JSON_OPTIONS).alias("body")
    )


def write_files(files_df: DataFrame, path: str) -> None:
    """Write each ``(file_name, body)`` row to a file at its sanitized relative path."""

    def write_batches(folder: TaskFolder, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            for name, body in zip(batch["file_name"].to_pylist(), batch["body"]):
                with folder.create(sanitize_path(name or "")) as sink:
                    sink.write(body.as_buffer())

    _write_in_tasks(files_df, path, write_batches)


def load_model(spark: SparkSession, path: str) -> dict:
    """Load the model parameters saved by ``Output.save_model``."""
    return json.loads(spark.read.text(path).first().value)


class Output:
    """A job's output directory, with one subdirectory per result.

    Results are written once and never overwritten. A rerun with the same input files and settings
    skips completed results and writes the rest. Any other run raises an error. If ``path`` is not
    given, a new directory is created under the cluster's shared directory.
    """

    def __init__(self, tables: Tables, path: str | None, job: str, **settings):
        self.folder = Folder(tables.spark, path or new_shared_path(tables.spark, job))
        self._tables = tables
        self._is_named = bool(path)
        self._description = {"job": job, "settings": settings}

    @cached_property
    def _marker(self) -> str:
        input_version = self._tables.version() if self._is_named else None
        provenance = json.dumps([self._description, input_version], sort_keys=True)
        return f"_made-from-{hashlib.sha256(provenance.encode()).hexdigest()[:32]}"

    def write(self, name: str, df: DataFrame, writer: Writer = write_parquet) -> str:
        """Publish ``df`` as the result ``name`` and return its path."""

        def write_with_marker(staging_dir: Folder) -> None:
            writer(df, staging_dir.path)
            (staging_dir / self._marker).touch()

        result_dir = self.folder.publish(name, write_with_marker)
        if not (result_dir / self._marker).exists():
            raise FileExistsError(
                f"{result_dir.path} was made from other inputs or settings; choose a new output folder."
            )
        return result_dir.path

    def save_model(self, name: str, params: dict) -> str:
        """Publish a small set of fitted parameters as one JSON document and return its path."""
        model_df = create_small_df(
            self.folder.spark, [(json.dumps(params),)], "value string"
        )
        return self.write(name, model_df, lambda df, path: df.write.text(path))

    def deliver(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as Parquet and read it back, or return it as is if no path was given."""
        if not self._is_named:
            return df
        return self.folder.spark.read.schema(df.schema).parquet(self.write(name, df))
